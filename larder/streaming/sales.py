"""Live tables built from a stream of raw sales rows."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.numbers import QUANTITY_TYPE, total
from larder.functions.times import period_start
from larder.sources.files import escape_glob
from larder.sources.histories import SALES_LAYOUT, load_sales
from larder.sources.stored import AppendTable, KeyedTable
from larder.streaming.base import LiveTable, add_to_totals, first_occurrences

DAYS_UNTIL_CLOSE = 42
SALES_SCHEMA = (
    f"product_name string, qty_sold {QUANTITY_TYPE}, revenue {QUANTITY_TYPE}, date timestamp_ntz, document_number string, "
    "transaction_type string, source_file string"
)


class LiveWeeklySales(LiveTable):
    """Weekly sales totals with exact distinct product counts. Streaming state holds one entry per week and product."""

    @cached_property
    def _weeks(self) -> KeyedTable:
        schema = f"period_start date, total_sold_qty {QUANTITY_TYPE}, product_count bigint, sale_rows bigint"
        return KeyedTable(self.spark, f"{self.folder}/weeks", ["period_start"], schema)

    def start(self, raw_sales: DataFrame) -> StreamingQuery:
        """Start a query that upserts the totals for the weeks affected by each micro-batch."""
        sales = load_sales(raw_sales).withColumn("period_start", period_start("date"))
        # Streaming does not support distinct aggregations, so deduplicate by week and product before counting.
        weekly_products = first_occurrences(
            sales.select("period_start", "product_name")
        )
        combined_df = sales.select("period_start", "qty_sold").unionByName(
            weekly_products, allowMissingColumns=True
        )
        weekly_totals = combined_df.groupBy("period_start").agg(
            total("qty_sold").alias("total_sold_qty"),
            F.count("product_name").alias("product_count"),
            F.count("qty_sold").alias("sale_rows"),
        )
        return self._start(weekly_totals, self._weeks.write)

    def read(self) -> DataFrame:
        """Return one row per week that has sales."""
        return self._weeks.read()


class LiveClosedWeeks(LiveTable):
    """Weekly totals that are final once the week closes. Late-arriving rows are written to a separate table.

    Lateness is determined by each row's ``entered_at``. A watermark would make it depend on micro-batch boundaries.
    """

    @cached_property
    def _weeks(self) -> KeyedTable:
        schema = f"period_start date, on_time_rows bigint, on_time_qty {QUANTITY_TYPE}, late_rows bigint, late_qty {QUANTITY_TYPE}"
        return KeyedTable(self.spark, f"{self.folder}/weeks", ["period_start"], schema)

    @cached_property
    def _late_sales(self) -> AppendTable:
        schema = f"period_start date, {SALES_SCHEMA}, entered_at timestamp_ntz"
        return AppendTable(self.spark, f"{self.folder}/late_sales", schema)

    def start(
        self, raw_sales: DataFrame, days_until_close: int = DAYS_UNTIL_CLOSE
    ) -> StreamingQuery:
        """Start a query that aggregates sales by week. A week closes ``days_until_close`` days after Monday 00:00."""
        sales = SALES_LAYOUT.load(raw_sales, "sales", keep=("entered_at",)).withColumn(
            "period_start", period_start("date")
        )
        is_late = F.datediff("entered_at", "period_start") >= days_until_close
        quantity = F.col("qty_sold")

        def write_batch(batch_df: DataFrame, batch_no: int) -> None:
            self._late_sales.write(batch_df.filter(is_late), batch_no)
            increments = batch_df.groupBy("period_start").agg(
                F.count_if(~is_late).alias("on_time_rows"),
                total(F.when(~is_late, quantity)).alias("on_time_qty"),
                F.count_if(is_late).alias("late_rows"),
                total(F.when(is_late, quantity)).alias("late_qty"),
            )
            add_to_totals(self._weeks, increments, batch_no)

        return self._start(sales, write_batch)

    def read(self) -> DataFrame:
        """Return each week's on-time totals alongside the totals of its late-arriving rows."""
        return self._weeks.read()

    def late_sales(self) -> DataFrame:
        """Return the sales rows that were entered after their week closed."""
        return self._late_sales.read()


class LiveDistinctSales(LiveTable):
    """Deduplicated sales rows, each written exactly once no matter how far apart its duplicates arrive.

    Every distinct row stays in streaming state, so a large stream needs the RocksDB state store, which
    ``build_session`` configures.
    """

    def start(self, raw_sales: DataFrame) -> StreamingQuery:
        """Start a query that appends previously unseen sales rows."""
        distinct_sales = first_occurrences(SALES_LAYOUT.load(raw_sales, "sales"))
        return self._writer(distinct_sales).start(
            f"{self.folder}/sales", format="parquet"
        )

    def read(self) -> DataFrame:
        """Return all distinct sales rows written so far."""
        return self.spark.read.schema(SALES_SCHEMA).parquet(
            escape_glob(f"{self.folder}/sales")
        )
