"""Run a text query on a directory of corpus tables: `python -m stallbook.llm --help`."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stallbook.registry import discover_queries
from stallbook.session import open_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query and write it to Parquet, creating a session if `spark` is None."""
    parser = ArgumentParser(
        prog="python -m stallbook.llm", description="Text corpora on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_queries(["llm"]).items():
        description = inspect.getdoc(query)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--tables", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)

    args = parser.parse_args(argv)
    args.query(spark or open_session(args.local), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
