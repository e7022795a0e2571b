"""Live tables built from streams of raw stock counts and purchases, which may arrive out of order."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.numbers import QUANTITY_TYPE, total
from larder.functions.reorder import ORDER
from larder.jobs.stock_log import StockLog
from larder.operators.consumption import build_stock_events
from larder.operators.ordering import (
    decide_orders,
    filter_pending_orders,
    latest_count_agg,
)
from larder.sources.histories import load_purchase, load_stock
from larder.sources.stored import KeyedTable
from larder.streaming.base import LiveTable


class LiveLatestStock(LiveTable):
    """The latest stock count per ingredient. A late-arriving older count never overwrites a newer one."""

    @cached_property
    def _latest(self) -> KeyedTable:
        schema = (
            f"ingredient string, current_stock {QUANTITY_TYPE}, stock_count_date timestamp_ntz, row_id bigint, "
            "counts_seen bigint"
        )
        return KeyedTable(self.spark, f"{self.folder}/latest", ["ingredient"], schema)

    def start(self, raw_counts: DataFrame) -> StreamingQuery:
        """Start a query that upserts the latest count for the ingredients in each micro-batch."""
        latest_count = latest_count_agg()
        latest_stock = (
            load_stock(raw_counts)
            .groupBy("ingredient")
            .agg(
                latest_count.stock.alias("current_stock"),
                latest_count.date.alias("stock_count_date"),
                latest_count.row_id.alias("row_id"),
                F.count("*").alias("counts_seen"),
            )
        )
        return self._start(latest_stock, self._latest.write)

    def read(self) -> DataFrame:
        """Return one row per ingredient that has a stock count."""
        return self._latest.read()


class LiveConsumption(LiveTable):
    """Consumption intervals, recomputed when a late count splits an interval or a late receipt falls within one.

    Event history is stored in a table rather than in per-ingredient streaming state, which would have to hold
    all of a high-volume ingredient's events in a single value.
    """

    @cached_property
    def _intervals(self) -> KeyedTable:
        schema = (
            "row_id bigint, ingredient string, period_start date, previous_count_date timestamp_ntz, "
            f"current_count_date timestamp_ntz, previous_stock {QUANTITY_TYPE}, current_stock {QUANTITY_TYPE}, "
            f"received_qty_between_counts {QUANTITY_TYPE}, estimated_consumption {QUANTITY_TYPE}, "
            f"consumption_for_average {QUANTITY_TYPE}, days_between_counts bigint, "
            "avg_daily_consumption_interval double, adjustment_flag boolean"
        )
        return KeyedTable(self.spark, f"{self.folder}/intervals", ["row_id"], schema)

    def start(self, raw_counts: DataFrame, raw_purchases: DataFrame) -> StreamingQuery:
        """Start a query that recomputes the weeks around each micro-batch's events and upserts their intervals."""
        stock_log = StockLog(self.spark, self.folder)

        def upsert_intervals(events: DataFrame, batch_no: int) -> None:
            self._intervals.write(stock_log.add(events, batch_no), batch_no)

        return self._start(
            build_stock_events(load_stock(raw_counts), load_purchase(raw_purchases)),
            upsert_intervals,
        )

    def read(self) -> DataFrame:
        """Return the latest version of each interval."""
        return self._intervals.read()


class LiveReorderAlerts(LiveTable):
    """Reorder alerts for the ingredients in the policy. Streaming state holds one stock position per ingredient."""

    @cached_property
    def _alerts(self) -> KeyedTable:
        schema = (
            f"ingredient string, order_status string, suggested_order_qty {QUANTITY_TYPE}, current_stock {QUANTITY_TYPE}, "
            f"pending_order_qty {QUANTITY_TYPE}, required_stock {QUANTITY_TYPE}, stock_count_date timestamp_ntz, "
            "next_expected_delivery timestamp_ntz"
        )
        return KeyedTable(self.spark, f"{self.folder}/alerts", ["ingredient"], schema)

    def start(
        self, raw_counts: DataFrame, raw_purchases: DataFrame, policy: DataFrame
    ) -> StreamingQuery:
        """Start a query that raises, updates and clears alerts. The policy must stay fixed for this output directory.

        An ingredient's stock is 0 until its first count, so the table is initialized with the resulting alerts.
        """
        initial_orders = decide_orders(
            policy.withColumns(
                {"current_stock": F.lit(0), "pending_order_qty": F.lit(0)}
            )
        )
        self._alerts.write(
            initial_orders.filter(F.col("order_status") == ORDER), batch_no=0
        )

        pending = filter_pending_orders(load_purchase(raw_purchases)).drop("date")
        latest_count = latest_count_agg()
        positions = (
            load_stock(raw_counts)
            .unionByName(pending, allowMissingColumns=True)
            .groupBy("ingredient")
            .agg(
                latest_count.stock.alias("current_stock"),
                latest_count.date.alias("stock_count_date"),
                total("ordered_qty").alias("pending_order_qty"),
                F.min("expected_delivery").alias("next_expected_delivery"),
            )
        )

        def upsert_alerts(updated_positions: DataFrame, batch_no: int) -> None:
            self._alerts.write(
                decide_orders(policy.join(updated_positions, "ingredient")), batch_no
            )

        return self._start(positions, upsert_alerts)

    def read(self) -> DataFrame:
        """Return the active alerts. An alert is cleared by upserting the status OK for its ingredient."""
        return (
            self._alerts.read()
            .filter(F.col("order_status") == ORDER)
            .drop("order_status")
        )
