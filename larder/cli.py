"""The command line: ``python -m larder <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from larder.functions.menu import classify_product
from larder.functions.times import GRAINS, DEFAULT_DATE_FORMATS, DateFormats
from larder.jobs.ingest import SalesStore
from larder.jobs.replenishment import (
    ReplenishmentPaths,
    run_exports_to_orders,
    run_replenishment_job,
)
from larder.jobs.sales import run_sales_job
from larder.operators.catalogue import rule_classifier
from larder.operators.consumption import RECENT_PERIODS
from larder.operators.ordering import PREVIEW_ROWS, sort_order_suggestions
from larder.operators.reports import Reading, preview_sales
from larder.queries.index import get_builtin_queries
from larder.session import build_session
from larder.sources.files import replace_parquet
from larder.sources.policy import read_menu_rules, read_policy
from larder.streaming.exports import LiveExportSales

Command = Callable[[SparkSession, argparse.Namespace], None]


def clean_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of sales report exports into one sorted CSV table."""
    preview_sales(
        run_sales_job(
            spark,
            args.exports,
            args.output,
            args.audit,
            _build_read_options(spark, args),
        ).sales
    ).show()


def replenish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the consumption report and the order suggestions."""
    paths = ReplenishmentPaths(
        args.sales, args.stock, args.purchases, args.report, args.suggestions
    )
    settings = read_policy(spark, args.policy), args.grain, args.recent_periods
    if args.exports:
        result = run_exports_to_orders(
            spark,
            args.exports,
            paths,
            *settings,
            _build_read_options(spark, args),
            args.manifest,
        )
    else:
        result = run_replenishment_job(
            spark, paths, *settings, _build_date_formats(args)
        )
    sort_order_suggestions(result.suggestions).show(PREVIEW_ROWS)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a folder's new exports to a stored table of clean sales."""
    store = SalesStore(spark, args.store, _build_read_options(spark, args))
    store.load_folder(args.exports)
    store.ledger().groupBy("load_no", "status", "reason").count().orderBy(
        "load_no", "status", "reason"
    ).show()


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean exports as they land, and keep daily totals per category."""
    live = LiveExportSales(spark, args.store, args.interval)
    live.start(
        args.exports, reading=_build_read_options(spark, args)
    ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = get_builtin_queries()[args.name](spark, args.tables)
    (replace_parquet(result, args.output) if args.output else result).show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """The parser. Each command's function is set as ``run``."""
    parser = argparse.ArgumentParser(
        prog="larder", description="Sales cleaning and reorder suggestions on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        if run is not query:
            _add_read_options(command)
        return command

    command = add(clean_sales)
    command.add_argument("exports", help="folder of SalesbyItemDetail*.csv files")
    command.add_argument("output", help="folder to replace with the clean sales")
    command.add_argument("--audit", help="folder to replace with one verdict per file")

    command = add(replenish)
    for name in ("sales", "stock", "purchases", "policy"):
        command.add_argument(
            f"--{name}", required=True, help=f"CSV file or folder with the {name}"
        )
    for name in ("report", "suggestions"):
        command.add_argument(
            f"--{name}", required=True, help=f"folder to replace with the {name}"
        )
    command.add_argument(
        "--exports", help="first clean this folder of exports into --sales"
    )
    command.add_argument(
        "--manifest",
        help="with --exports, folder to replace with an account of every input file",
    )
    command.add_argument(
        "--grain", choices=GRAINS, default="week", help="length of a period"
    )
    command.add_argument(
        "--recent-periods",
        type=int,
        default=RECENT_PERIODS,
        help="periods that count as recent",
    )

    for command in (add(ingest), watcher := add(watch)):
        command.add_argument(
            "exports", help="drop folder of SalesbyItemDetail*.csv files"
        )
        command.add_argument("store", help="folder that holds the stored tables")
    watcher.add_argument(
        "--interval", help='keep running and look this often, such as "1 minute"'
    )

    command = add(query)
    command.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    command.add_argument("tables", help="folder of <table>.parquet inputs")
    command.add_argument(
        "--output", help="folder to replace with the result as Parquet"
    )
    return parser


def _add_read_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--day-format",
        action="append",
        default=[],
        help='a format to try first, such as "M/d/yy"',
    )
    command.add_argument(
        "--clock-format",
        action="append",
        default=[],
        help='what may follow it, such as " h:mm a"',
    )
    command.add_argument(
        "--menu-rules", help="CSV of own rules: rule no, keyword, at start, category"
    )
    command.add_argument(
        "--multiline",
        action="store_true",
        help="let quoted cells in exports span lines",
    )


def _build_date_formats(args: argparse.Namespace) -> DateFormats:
    return DateFormats(
        (*args.day_format, *DEFAULT_DATE_FORMATS.days),
        (*args.clock_format, *DEFAULT_DATE_FORMATS.clocks),
    )


def _build_read_options(spark: SparkSession, args: argparse.Namespace) -> Reading:
    classify = (
        rule_classifier(read_menu_rules(spark, args.menu_rules))
        if args.menu_rules
        else classify_product
    )
    return Reading(classify, _build_date_formats(args), args.multiline)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active session, or in a new one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
