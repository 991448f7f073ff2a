"""The `stallbook` CLI. Each subcommand is a function in `stallbook.commands`."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook import commands
from stallbook.plans.migration import WarehouseInUseError
from stallbook.registry import discover_queries
from stallbook.reports.analyst_sql import NotAQueryError
from stallbook.reports.dashboard import Dashboard
from stallbook.schemas import MissingColumnsError
from stallbook.session import open_session

COMMANDS = (
    commands.setup,
    commands.record,
    commands.extract,
    commands.load,
    commands.takeover,
    commands.migrate,
    commands.cycle,
    commands.repeat,
    commands.follow,
    commands.peek,
    commands.ingest,
    commands.rebuild,
    commands.correct,
    commands.summarize,
    commands.compact,
    commands.verify,
    commands.dashboard,
    commands.saved,
    commands.sql,
    commands.query,
)

# argparse settings for each command parameter.
OPTIONS = {
    "source": {
        "help": "sqlite:<file>, a JDBC URL, a store, or a folder of input tables"
    },
    "store": {"help": "folder of the operational store"},
    "staging": {"help": "folder of the staging CSV files"},
    "state": {"help": "folder of the extract's run log and mark"},
    "after_id": {
        "type": int,
        "metavar": "ID",
        "help": "the mark of an earlier extractor",
    },
    "warehouse": {"help": "folder of the star schema"},
    "root": {"help": "folder that holds staging, state and warehouse"},
    "landing": {"help": "folder in which Parquet files of new transactions appear"},
    "drain": {"action": "store_true", "help": "work off the backlog and stop"},
    "job": {"choices": ("staging", "star", *commands.LIVE_REPORTS)},
    "live_report": {"choices": commands.LIVE_REPORTS},
    "target": {"help": "folder of the streaming job's tables and progress"},
    "lines": {"help": "Parquet path of the till lines"},
    "feed": {"help": "Parquet path of the deliveries"},
    "old_staging": {"help": "file or folder of the older extractor's CSV"},
    "old_mark": {"help": "text file that holds the older extractor's mark"},
    "old_star": {
        "help": "folder of the old star's tables, each as stored_<name>.parquet"
    },
    "filters": {"help": "Parquet path of the saved selections"},
    "filter_id": {
        "type": int,
        "metavar": "ID",
        "help": "the one selection to report on",
    },
    "report": {"choices": Dashboard.REPORTS},
    "date_start": {"type": date.fromisoformat, "help": "first day, as YYYY-MM-DD"},
    "date_end": {"type": date.fromisoformat, "help": "last day, as YYYY-MM-DD"},
    "vendor_ids": {"type": int, "nargs": "+", "metavar": "ID"},
    "product_ids": {"type": int, "nargs": "+", "metavar": "ID"},
    "vendor_names": {"nargs": "+", "metavar": "NAME"},
    "product_names": {"nargs": "+", "metavar": "NAME"},
    "with_unknown": {
        "action": "store_true",
        "help": "count sales that match no catalog too",
    },
    "labels": {"action": "store_true", "help": "name the columns as readers see them"},
    "text": {"help": "the query, with ? for each value"},
    "values": {
        "nargs": "+",
        "metavar": "VALUE",
        "help": "values for the ? marks, in order",
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "tables": {"help": "folder of the input tables, each stored as <name>.parquet"},
}


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's parameters."""
    parser = ArgumentParser(
        prog="stallbook", description="Point-of-sale warehousing on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--conf", action="append", metavar="KEY=VALUE", help="a Spark setting"
    )
    parser.add_argument(
        "--output", help="write a resulting table to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="or print so many"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        _spark, *parameters = inspect.signature(command).parameters.values()
        for param in parameters:
            kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **kwargs, **OPTIONS[param.name]
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command using `spark`, or a new session if none is provided."""
    arguments = vars(build_parser().parse_args(argv))
    command, cores, output_path, max_rows = map(
        arguments.pop, ("command", "local", "output", "show")
    )
    spark_conf = dict(setting.split("=", 1) for setting in arguments.pop("conf") or [])
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)

    try:
        result = command(spark or open_session(cores, spark_conf), **arguments)
    except (
        FileNotFoundError,
        MissingColumnsError,
        NotAQueryError,
        WarehouseInUseError,
    ) as exc:
        raise SystemExit(f"stallbook: {exc}") from exc
    if isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(max_rows, truncate=False)
    elif result is not None:
        print(json.dumps(result, default=str))
