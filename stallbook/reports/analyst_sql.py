"""Ad hoc SQL over the star schema."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from stallbook.plans.warehouse import Warehouse

_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_COMMENT = r"--[^\n]*|/\*.*?\*/"
# Match and preserve quoted text and comments so that semicolons inside them are ignored.
_TRAILING_SEMICOLON = re.compile(
    rf"({_QUOTED}|{_COMMENT})|;(?>[\s;]|{_COMMENT})*\Z", re.DOTALL
)


class NotAQueryError(ValueError):
    """Raised when the SQL text is not a single read-only query."""


def run_sql(warehouse: Warehouse, query: str, params: Sequence = ()) -> DataFrame:
    """Run a single query over `fact_sales`, `dim_time`, `dim_vendor` and `dim_product`.

    Spark binds `params` to the `?` placeholders in order, so quotes in a value are treated as data.
    The SQL runs as a subquery, so statements that create, modify or drop data fail to parse.
    This guards against mistakes; it is not a security boundary.

    `dim_time` also exposes `sale_time` as `timestamp`, its name in the operational database.
    """
    tables = warehouse.star().tables()
    tables["dim_time"] = tables["dim_time"].selectExpr("*", "sale_time AS timestamp")
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    body = _TRAILING_SEMICOLON.sub(r"\1", query).replace("{", "{{").replace("}", "}}")
    try:
        return warehouse.spark.sql(
            f"WITH {ctes} (\n{body}\n)", args=list(params), **tables
        )
    except ParseException as error:
        raise NotAQueryError(f"expected one read-only query: {error}") from error
