"""A persisted weekly report, updated incrementally from new and late-arriving rows."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import QUANTITY_TYPE
from larder.functions.times import period_start
from larder.jobs.stock_log import StockLog, collect_distinct_weeks
from larder.operators import consumption
from larder.operators.consumption import PERIOD_KEY
from larder.session import materialize
from larder.sources.stored import AppendTable, KeyedTable, claim_store
from larder.sources.tables import Tables

_PRODUCT_SALES_SCHEMA = "period_start date, product_name string, qty_sold decimal(28,6)"
_REPORT_SCHEMA = (
    f"period_start date, ingredient string, estimated_consumption {QUANTITY_TYPE}, consumption_for_average {QUANTITY_TYPE}, "
    f"avg_daily_consumption double, count_intervals bigint, adjustment_count bigint, total_sold_qty {QUANTITY_TYPE}, "
    "product_count bigint"
)


class ReportStore:
    """Stores the weekly report, keyed by week and ingredient, and its underlying stock events and product totals.

    All three are stored by week. An update parses only the rows entered since the previous update and reads
    only the affected weeks.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._updates = AppendTable(
            spark, f"{folder}/updates", "entered_through string"
        )
        self._stock = StockLog(spark, folder)
        self._sold = AppendTable(
            spark, f"{folder}/sold", _PRODUCT_SALES_SCHEMA, week="period_start"
        )
        self._report = KeyedTable(
            spark, f"{folder}/report", PERIOD_KEY, _REPORT_SCHEMA, week="period_start"
        )

    def update(self, tables: Tables, entered_through: dt.datetime) -> None:
        """Ingest history rows entered after the previous watermark, up to and including ``entered_through``.

        The input tables need not contain earlier rows. The watermark is written first, so an interrupted update
        resumes with its original range of rows and a repeated update is a no-op.
        """
        claim_store(self.spark, self.folder, type(self).__name__)
        last_batch = self._updates.last_batch()
        if self._report.last_batch() < last_batch:
            self._apply(
                tables.entered(self._moment(last_batch - 1), self._moment(last_batch)),
                last_batch,
            )
        if (
            watermark := self._moment(last_batch)
        ) is None or watermark < entered_through:
            self._updates.write(
                self.spark.sql(
                    "SELECT :at AS entered_through", {"at": str(entered_through)}
                ),
                last_batch + 1,
            )
            self._apply(tables.entered(watermark, entered_through), last_batch + 1)

    def read(self) -> DataFrame:
        """Return the current report."""
        return self._report.read()

    def read_with_changes(self) -> DataFrame:
        """Return the report with each row marked inserted, updated or unchanged relative to the first batch.

        ``avg_daily_consumption`` is not compared because its floating-point rounding depends on summation order.
        """
        report = self.read()
        exact_values = F.struct(
            *report.drop(*PERIOD_KEY, "avg_daily_consumption").columns
        )
        baseline = self._report.read_batch(1).select(
            *PERIOD_KEY, exact_values.alias("before")
        )
        change_type = (
            F.when(F.isnull("before"), "inserted")
            .when(F.col("before") != exact_values, "updated")
            .otherwise("unchanged")
        )
        return report.join(baseline, list(PERIOD_KEY), "left").select(
            *report.columns, change_type.alias("change")
        )

    def _moment(self, batch_no: int) -> dt.datetime | None:
        return (
            dt.datetime.fromisoformat(self._updates.read_batch(batch_no).first()[0])
            if batch_no
            else None
        )

    def _apply(self, new_data: Tables, batch_no: int) -> None:
        """Apply one batch. Late counts and receipts update their ingredient; late sales update their entire week."""
        sales_by_product = new_data.sales.groupBy(
            period_start("date").alias("period_start"), "product_name"
        )
        self._sold.write(
            sales_by_product.agg(F.sum("qty_sold").alias("qty_sold")), batch_no
        )
        intervals = self._stock.add(
            consumption.build_stock_events(new_data.counts, new_data.purchases),
            batch_no,
        )
        recomputed_rows = materialize(
            consumption.aggregate_period_consumption(intervals)
        )

        affected_weeks = collect_distinct_weeks(
            recomputed_rows.select("period_start").union(
                self._sold.read_batch(batch_no).select("period_start")
            )
        )
        existing_rows = self._report.read(batch_no - 1, affected_weeks)
        retained_rows = existing_rows.select(recomputed_rows.columns).join(
            recomputed_rows, list(PERIOD_KEY), "left_anti"
        )
        sales_totals = consumption.aggregate_period_sales(
            self._sold.read(batch_no, affected_weeks).withColumnRenamed(
                "period_start", "date"
            )
        )
        current_rows = consumption.join_period_sales(
            recomputed_rows.unionByName(retained_rows), sales_totals
        )
        self._report.write(
            current_rows.join(existing_rows, existing_rows.columns, "left_anti"),
            batch_no,
        )
