"""The command line: one subcommand for each job, all working on the store named by ``--store``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from kerbflow.cli import catalog, commands
from kerbflow.sources.dataset import MAX_BYTES_PER_TRIGGER
from kerbflow.sources.store import RideStore
from kerbflow.support.session import create_session_builder

SHARED_OPTIONS = {
    "input": {"help": "where the input lies"},
    "output": {"help": "the folder to publish in"},
    "--city": {"help": "only this city"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "count back from this time, not now",
    },
    "--models": {"help": "where models are kept; by default in the store"},
    "--lags": {
        "choices": ("rows", "clock"),
        "default": "clock",
        "help": "what lags count",
    },
}


def bound(text: str) -> object:
    """A whole number, or ``all`` for no bound."""
    return commands.UNLIMITED if text == "all" else int(text)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(
        prog="kerbflow", description="Ride analytics on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *shared: str) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        command = subcommands.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        command.add_argument(
            "--store", required=True, help="the folder of the ride store"
        )
        command.add_argument(
            "--show", type=int, default=50, help="how many result rows to print"
        )
        for option in shared:
            command.add_argument(option, **SHARED_OPTIONS[option])
        return command

    init = add(commands.run_init)
    for table in ("rides", "drivers", "riders"):
        init.add_argument(
            f"--{table}", help=f"Parquet data that the {table} table starts from"
        )
    add(commands.run_check, "input")
    add(commands.run_load, "input").add_argument("--strict", action="store_true")
    add(commands.run_database).add_argument("direction", choices=("import", "export"))
    add(commands.run_correct, "input")
    add(commands.run_refresh).add_argument(
        "--full", action="store_true", help="redo every day"
    )
    add(commands.run_rate_drivers, "--as-of")

    report = add(commands.run_report, "--city", "--as-of")
    report.add_argument("name", choices=catalog.REPORTS)
    for option in ("--days", "--top-n", "--limit"):
        report.add_argument(option, type=bound, help="a number, or 'all'")
    report.add_argument("--week-start", choices=("sunday", "monday"))
    report.add_argument(
        "--half-even", action="store_const", const=True, help="round like NumPy"
    )
    report.add_argument(
        "--files", help="ride files to answer from if the store is unavailable"
    )
    report.add_argument("--cities", help="the Parquet table of service areas")
    report.add_argument("--output", help="write all rows as JSON to this folder")

    sql = add(commands.run_sql)
    sql.add_argument("statement")
    sql.add_argument("--value", action="append", default=[], metavar="NAME=VALUE")

    export = add(commands.run_export, "--city", "--as-of")
    export.add_argument("what", choices=("rides", "reports", "dashboard"))
    export.add_argument("output", **SHARED_OPTIONS["output"])

    add(commands.run_train, "--models", "--lags").add_argument(
        "--tune", action="store_true"
    )
    evaluate = add(commands.run_evaluate, "--models", "--lags")
    views = "runs", "history", "importances", "baselines", "backtest"
    evaluate.add_argument("what", choices=views)
    forecast = add(commands.run_forecast, "output", "--models", "--city")
    forecast.add_argument("--hours", type=int, default=24, help="from 6 to 48")
    add(commands.run_daily, "input", "--models", "--lags")

    stream = add(commands.run_stream)
    stream.add_argument("name", choices=catalog.STREAMS)
    stream.add_argument("input", help="the folder to watch")
    stream.add_argument(
        "--every", help="the time between batches, such as '30 seconds'"
    )
    stream.add_argument("--batch-bytes", type=int, default=MAX_BYTES_PER_TRIGGER)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, and print the first rows of its result if it has one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbflow").setLevel(logging.INFO)
    result = args.run(
        RideStore(create_session_builder().getOrCreate(), args.store), args
    )
    if result is not None:
        result.show(args.show, truncate=False)
