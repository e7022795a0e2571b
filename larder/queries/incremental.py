"""Queries that incrementally update a stored table and return the result.

Each query persists its table in ``store``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs.ingest import SalesStore
from larder.jobs.orders import OrderBook
from larder.jobs.report_store import ReportStore
from larder.jobs.sheet_merges import CountStore, PurchaseLedger
from larder.plans.projection import union_all
from larder.session import new_scratch_path
from larder.sources.arrivals import arrival_cutoffs
from larder.sources.exports import Exports
from larder.sources.tables import DATE_COLUMNS, Tables

CATCH_UP_LOADS = 3
UPDATE_DAYS = 28


def incremental_export_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest the exports in batches by arrival time, then reconcile the ledger with the stored sales."""
    exports = Tables(spark, data_dir).exports
    sales_store = SalesStore(spark, store or new_scratch_path(spark, "sales_store"))
    for cutoff in arrival_cutoffs(exports.files, "arrived_at", CATCH_UP_LOADS):
        sales_store.load(
            Exports(exports.files.filter(F.col("arrived_at") <= cutoff), exports.lines)
        )
    return sales_store.reconciliation()


def period_report_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store the weekly report as of 28 days before the latest entry, then upsert the changes since then."""
    tables = Tables(spark, data_dir)
    report = ReportStore(spark, store or new_scratch_path(spark, "weekly_report"))
    if latest_entry_time := _get_latest_entry_time(tables, *DATE_COLUMNS):
        report.update(tables, latest_entry_time - dt.timedelta(days=UPDATE_DAYS))
        report.update(tables, latest_entry_time)
    return report.read_with_changes()


def place_orders_job(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Record the suggested orders in the stored purchase ledger, dated by the latest stock or purchase entry."""
    tables = Tables(spark, data_dir)
    order_book = OrderBook(spark, store or new_scratch_path(spark, "order_book"))
    order_book.start_from(tables.purchases)
    latest_entry_time = _get_latest_entry_time(
        tables, "stock_history", "purchase_history"
    )
    return order_book.place_orders(
        tables.counts, tables.policy, latest_entry_time and latest_entry_time.date()
    )


def merge_count_sheets(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge the uploaded count sheets into the stock history and return the result."""
    tables = Tables(spark, data_dir)
    count_store = CountStore(spark, store or new_scratch_path(spark, "count_store"))
    count_store.start_from(tables.counts)
    count_store.merge(tables.sheets)
    return count_store.read()


def merge_purchase_sheets(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge the uploaded purchase sheets into the purchase ledger and return the result."""
    tables = Tables(spark, data_dir)
    ledger = PurchaseLedger(spark, store or new_scratch_path(spark, "purchase_ledger"))
    ledger.start_from(tables.purchases)
    ledger.merge(tables.sheets)
    return ledger.read()


def _get_latest_entry_time(tables: Tables, *table_names: str) -> dt.datetime | None:
    entry_times = union_all(
        *(tables.read(name).select("entered_at") for name in table_names)
    )
    return entry_times.agg(F.max("entered_at")).toArrow()[0][0].as_py()
