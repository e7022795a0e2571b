"""Stock history: balances, daily positions, stockout periods and inventory ageing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import QUANTITY_TYPE, zero_if_null, total
from larder.functions.times import days_between_counts, elapsed_days
from larder.operators.consumption import (
    estimated_consumption,
    pair_consecutive_counts,
    receipts,
)
from larder.operators.ordering import get_latest_stock, compute_on_order_changes
from larder.plans.projection import union_all
from larder.plans.running import running_totals_per_key
from larder.plans.skew import join_lookup
from larder.plans.timeline import EVENT_ORDER, scan_events
from larder.session import materialize


def compute_ingredient_balance(counts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Summarise each counted ingredient's history in one row, including receipts outside any count interval."""
    deliveries = receipts(purchases)
    is_first = F.isnull("previous_date")
    received_qty = F.col("received_qty")
    gap_days = days_between_counts(F.col("previous_date"), F.col("date"))
    balances = (
        pair_consecutive_counts(counts, deliveries)
        .groupBy("ingredient")
        .agg(
            F.max(F.when(is_first, F.col("stock"))).alias("opening_stock"),
            total(F.when(is_first, received_qty)).alias("received_before"),
            total(F.when(~is_first, received_qty)).alias("received_within"),
            total(estimated_consumption()).alias("net_consumption"),
            F.max(F.when(~is_first, gap_days)).alias("longest_gap_days"),
        )
    )
    receipt_totals = deliveries.groupBy("ingredient").agg(
        F.sum(received_qty).alias("ever_received")
    )
    closing_stock = (
        F.col("opening_stock") + F.col("received_within") - F.col("net_consumption")
    )
    received_after = (
        zero_if_null("ever_received")
        - F.col("received_before")
        - F.col("received_within")
    )
    return balances.join(receipt_totals, "ingredient", "left").select(
        "ingredient",
        "opening_stock",
        closing_stock.cast(QUANTITY_TYPE).alias("closing_stock"),
        "received_before",
        "received_within",
        received_after.cast(QUANTITY_TYPE).alias("received_after"),
        "net_consumption",
        "longest_gap_days",
    )


def classify_adjustment_causes(counts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Classify each negative-consumption interval by whether orders due in it with no recorded receipt explain it."""
    is_pending = F.isnull("received_date")
    quantity = F.col("ordered_qty")
    purchase_events = purchases.select(
        "row_id",
        "ingredient",
        F.coalesce("received_date", "expected_delivery").alias("date"),
        F.when(~is_pending, quantity).alias("received_qty"),
        F.when(is_pending, 1).alias("due_orders"),
        F.when(is_pending, quantity).alias("due_qty"),
    )
    unexplained_qty = -estimated_consumption()
    due_qty = F.col("due_qty")
    cause = F.when(due_qty >= unexplained_qty, "unrecorded_receipt").when(
        due_qty > 0, "partly_unrecorded"
    )
    return (
        pair_consecutive_counts(counts, purchase_events.filter(F.isnotnull("date")))
        .filter(unexplained_qty > 0)
        .select(
            "row_id",
            "ingredient",
            F.col("previous_date").alias("previous_count_date"),
            F.col("date").alias("current_count_date"),
            unexplained_qty.alias("unexplained_qty"),
            "due_orders",
            due_qty.cast(QUANTITY_TYPE),
            cause.otherwise("stock_correction").alias("likely_cause"),
        )
    )


def compute_daily_stock_position(counts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each ingredient's end-of-day stock position for every day from its first count to its last."""
    running_window = (
        Window.partitionBy("ingredient")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    count_day = F.when(F.isnotnull("stock"), F.col("day"))
    positions = _aggregate_daily_changes(counts, purchases).withColumns(
        {
            "last_counted_stock": F.last("stock", ignorenulls=True).over(
                running_window
            ),
            "count_day": F.max(count_day).over(running_window),
            "ever_received": F.sum("received_qty").over(running_window),
            "on_order_qty": F.sum("on_order_change").over(running_window),
            "next_day": F.lead("day").over(
                Window.partitionBy("ingredient").orderBy("day")
            ),
            "final_day": F.max(count_day).over(
                running_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    received_as_of_count = F.when(
        F.isnotnull("stock"), F.col("ever_received") - F.col("received_after_count")
    )
    received_since_count = F.col("ever_received") - F.last(
        received_as_of_count, ignorenulls=True
    ).over(running_window)
    days_to_fill = F.sequence("day", F.least(F.date_sub("next_day", 1), "final_day"))
    return (
        positions.withColumn("received_since_count", received_since_count)
        .filter("count_day IS NOT NULL AND day <= final_day")
        .withColumn("day", F.explode(days_to_fill))
        .select(
            "ingredient",
            "day",
            "last_counted_stock",
            F.datediff("day", "count_day").alias("days_since_count"),
            F.col("received_since_count").cast(QUANTITY_TYPE),
            F.col("on_order_qty").cast(QUANTITY_TYPE),
        )
    )


def find_stockout_periods(counts: DataFrame) -> DataFrame:
    """Find each run of consecutive out-of-stock counts, and the in-stock count that ended it, if any."""
    is_stockout = F.col("stock") <= 0
    date = F.col("date")
    events = counts.select(
        "ingredient",
        "date",
        F.lit(0).alias("kind"),
        "row_id",
        is_stockout.cast("bigint").alias("empty_counts"),
        F.when(is_stockout, date).alias("last_empty_at"),
        F.when(~is_stockout, date).alias("restocked_at"),
    )
    return (
        scan_events(events, _merge_until_restock)
        .filter("empty_counts > 0")
        .select(
            F.col("row_id").alias("first_row_id"),
            "ingredient",
            date.alias("started_at"),
            "last_empty_at",
            "empty_counts",
            "restocked_at",
            elapsed_days(date, F.col("restocked_at")).alias("days_out"),
        )
    )


def compute_stock_age_by_delivery(counts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Allocate on-hand stock to the latest deliveries, assuming FIFO consumption.

    Stock that no delivery accounts for is returned as an extra row with a null ``purchase_row_id``.
    """
    on_hand = materialize(get_latest_stock(counts).filter("current_stock > 0"))
    deliveries = join_lookup(
        receipts(purchases).filter("received_qty > 0"),
        on_hand,
        ["ingredient"],
        ["row_id"],
    )
    # The placeholder lot sorts after every delivery and is large enough to cover any unallocated stock.
    placeholder_lots = on_hand.withColumn("received_qty", F.col("current_stock"))
    lots = union_all(deliveries.filter("date <= stock_count_date"), placeholder_lots)
    newest_first = [F.desc_nulls_last("date"), F.desc("row_id")]
    cumulative_lots = running_totals_per_key(
        lots,
        ["ingredient"],
        newest_first,
        {"covered": F.col("received_qty")},
        identity=["row_id"],
    )
    unallocated_qty = F.col("current_stock") - F.col("covered") + F.col("received_qty")
    return cumulative_lots.filter(unallocated_qty > 0).select(
        "ingredient",
        F.col("row_id").alias("purchase_row_id"),
        F.col("date").alias("received_date"),
        F.least(unallocated_qty, "received_qty")
        .cast(QUANTITY_TYPE)
        .alias("remaining_qty"),
        elapsed_days(F.col("date"), F.col("stock_count_date")).alias("age_days"),
    )


def _aggregate_daily_changes(counts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate events by ingredient and day into the last stock count, receipts and on-order change.

    Events are pre-aggregated by timestamp, so each daily window partition holds at most one row per second.
    """
    events = union_all(
        counts, receipts(purchases).drop("row_id"), compute_on_order_changes(purchases)
    )
    by_timestamp = events.groupBy("ingredient", "date").agg(
        F.max_by("stock", "row_id").alias("stock"),
        total("received_qty").alias("received_qty"),
        total("on_order_change").alias("on_order_change"),
    )
    counted_at = F.when(F.isnotnull("stock"), F.col("date"))
    flagged = by_timestamp.withColumn("day", F.to_date("date")).withColumn(
        "after_count",
        F.col("date") > F.max(counted_at).over(Window.partitionBy("ingredient", "day")),
    )
    return flagged.groupBy("ingredient", "day").agg(
        F.max_by("stock", counted_at).alias("stock"),
        total("received_qty").alias("received_qty"),
        total(F.when(F.col("after_count"), F.col("received_qty"))).alias(
            "received_after_count"
        ),
        total("on_order_change").alias("on_order_change"),
    )


def _merge_until_restock(events: DataFrame, group: Sequence[str]) -> DataFrame:
    """Merge consecutive events into runs that each end at an in-stock count or at the end of the group."""
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(*EVENT_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        events.withColumn("stretch", F.count("restocked_at").over(preceding_window))
        .groupBy(*group, "stretch")
        .agg(
            F.min(F.struct(*EVENT_ORDER)).alias("first"),
            F.sum("empty_counts").alias("empty_counts"),
            F.max("last_empty_at").alias("last_empty_at"),
            F.max("restocked_at").alias("restocked_at"),
            F.bool_or("settled").alias("settled"),
        )
    )
    is_complete = F.expr("settled OR (stretch > 0 AND restocked_at IS NOT NULL)").alias(
        "settled"
    )
    return runs.select(
        *group, "first.*", "empty_counts", "last_empty_at", "restocked_at", is_complete
    )
