"""Order suggestions: required stock minus the latest count and pending orders, in whole packs.

Policy and pack keys are joined without normalization to ingredient names that are trimmed and lower-cased;
``check_policy_coverage`` finds keys that can never match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import QUANTITY_TYPE, zero_if_null, safe_divide, total
from larder.functions.reorder import order_quantity, order_status, stock_shortfall
from larder.functions.times import period_start
from larder.operators import consumption
from larder.plans.projection import union_all, with_columns_no_pushdown
from larder.plans.running import running_totals
from larder.plans.skew import join_lookup

PREVIEW_ROWS = 30
RECENT_MEASURES = (
    "avg_daily_consumption",
    "avg_period_consumption",
    "total_recent_consumption",
    "periods_used",
    "adjustment_count_recent",
)
SUGGESTION_COLUMNS = (
    "ingredient",
    "order_status",
    "suggested_order_qty",
    "current_stock",
    "pending_order_qty",
    "effective_stock",
    "required_stock",
    "raw_order_suggestion",
    "avg_daily_consumption",
    "avg_period_consumption",
    "total_recent_consumption",
    "periods_used",
    "stock_count_date",
    "next_expected_delivery",
    "adjustment_count_recent",
    "order_multiple",
)


def latest_count_agg() -> Column:
    """Return an aggregate of the latest count's ``date``, ``row_id`` and ``stock``, ignoring rows with null stock."""
    return F.max(F.when(F.isnotnull("stock"), F.struct("date", "row_id", "stock")))


def get_latest_stock(counts: DataFrame) -> DataFrame:
    """Return the latest count for each ingredient, breaking timestamp ties by the highest ``row_id``."""
    latest = counts.groupBy("ingredient").agg(latest_count_agg().alias("last"))
    return latest.select(
        "ingredient",
        F.col("last.stock").alias("current_stock"),
        F.col("last.date").alias("stock_count_date"),
    )


def filter_pending_orders(purchases: DataFrame) -> DataFrame:
    """Return purchases with no received date, regardless of how overdue they are."""
    return purchases.filter(F.isnull("received_date"))


def summarize_pending_orders(purchases: DataFrame) -> DataFrame:
    """Compute the on-order quantity and earliest expected delivery for each ingredient with pending orders."""
    return (
        filter_pending_orders(purchases)
        .groupBy("ingredient")
        .agg(
            total("ordered_qty").alias("pending_order_qty"),
            F.min("expected_delivery").alias("next_expected_delivery"),
        )
    )


def compute_on_order_changes(purchases: DataFrame) -> DataFrame:
    """Convert dated purchases to ``on_order_change`` deltas: positive when placed, negative when received."""
    placed_at = F.col("date")
    received_at = F.col("received_date")
    quantity = F.col("ordered_qty")
    closed_at = F.when(received_at.isNotNull(), F.greatest(placed_at, received_at))
    changes = F.stack(F.lit(2), placed_at, quantity, closed_at, -quantity).alias(
        "date", "on_order_change"
    )
    return (
        purchases.filter(placed_at.isNotNull())
        .select("ingredient", changes)
        .filter(F.isnotnull("date"))
    )


def decide_orders(positions: DataFrame) -> DataFrame:
    """Apply the reorder rule to policy rows with ``current_stock`` and ``pending_order_qty`` columns."""
    filled = positions.withColumns(
        {name: zero_if_null(name) for name in ("current_stock", "pending_order_qty")}
    )
    required = F.col("required_stock")
    effective = F.col("current_stock") + F.col("pending_order_qty")
    return filled.withColumns(
        {
            "effective_stock": effective.cast(QUANTITY_TYPE),
            "raw_order_suggestion": stock_shortfall(required, effective).cast(
                QUANTITY_TYPE
            ),
            "suggested_order_qty": order_quantity(
                required, effective, F.col("order_multiple")
            ),
        }
    ).withColumn("order_status", order_status(F.col("suggested_order_qty")))


def compute_order_positions(
    counts: DataFrame, purchases: DataFrame, policy: DataFrame
) -> DataFrame:
    """Return one row per policy ingredient with its stock position and suggested order quantity.

    An ingredient with no counts has zero stock. A delivery received after the latest count is included in
    neither stock nor pending orders; ``adjust_orders_for_late_receipts`` corrects for this.
    """
    with_stock = policy.join(get_latest_stock(counts), "ingredient", "left")
    return decide_orders(
        with_stock.join(summarize_pending_orders(purchases), "ingredient", "left")
    )


def order_suggestion(positions: DataFrame, recent_consumption: DataFrame) -> DataFrame:
    """Enrich order positions with recent consumption metrics, which do not affect the order quantity."""
    joined = positions.join(recent_consumption, "ingredient", "left")
    return joined.withColumns(
        {name: zero_if_null(name) for name in RECENT_MEASURES}
    ).select(*SUGGESTION_COLUMNS)


def aggregate_period_movements(
    counts: DataFrame, purchases: DataFrame, grain: str = "week"
) -> DataFrame:
    """Aggregate counts and purchases for both the report and the suggestions, parsing and shuffling each once.

    Returns the ``aggregate_period_consumption`` rows with each period's ``last`` count, including periods with
    only a first count, plus one row with a null period for each ingredient with pending orders.
    """
    flows = with_columns_no_pushdown(purchases, {"date": F.col("received_date")})
    pending_order = F.when(
        F.isnull("date"), F.struct("ordered_qty", "expected_delivery")
    ).alias("order")
    flows = flows.select(
        "row_id",
        "ingredient",
        "date",
        F.col("ordered_qty").alias("received_qty"),
        pending_order,
    )
    timeline = consumption.pair_consecutive_counts(counts, flows, riders=["order"])
    intervals = timeline.select(
        *consumption.interval_columns(grain), "date", "stock", "order"
    )
    return intervals.groupBy(*consumption.PERIOD_KEY).agg(
        *consumption.period_measures(),
        latest_count_agg().alias("last"),
        F.sum("order.ordered_qty").alias("pending_order_qty"),
        F.min("order.expected_delivery").alias("next_expected_delivery"),
    )


def extract_period_consumption(movements: DataFrame) -> DataFrame:
    """Extract the ``aggregate_period_consumption`` result from ``aggregate_period_movements`` output."""
    return movements.filter("count_intervals > 0").drop(
        "last", "pending_order_qty", "next_expected_delivery"
    )


def suggest_orders(
    movements: DataFrame,
    policy: DataFrame,
    num_periods: int = consumption.RECENT_PERIODS,
) -> DataFrame:
    """Compute the ``order_suggestion`` result from ``aggregate_period_movements`` output."""
    latest = consumption.get_latest_rows(movements, num_periods + 1)
    inventory = latest.groupBy("ingredient").agg(
        F.max("last")["stock"].alias("current_stock"),
        F.max("last")["date"].alias("stock_count_date"),
        total("pending_order_qty").alias("pending_order_qty"),
        F.min("next_expected_delivery").alias("next_expected_delivery"),
    )
    positions = decide_orders(policy.join(inventory, "ingredient", "left"))
    return order_suggestion(
        positions,
        consumption.summarize_recent(extract_period_consumption(latest), num_periods),
    )


def sort_order_suggestions(suggestions: DataFrame) -> DataFrame:
    """Sort suggestions for output by status (OK before Order), descending quantity, then ingredient."""
    return suggestions.orderBy(*_output_sort_order())


def rank_suggestions(
    suggestions: DataFrame, preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Rank all suggestions in output order and flag those included in the preview."""
    projected = suggestions.select("ingredient", "order_status", "suggested_order_qty")
    ranked = running_totals(projected, _output_sort_order(), {"position": F.lit(1)})
    in_preview = (F.col("position") <= preview_rows).alias("in_preview")
    return ranked.select(
        "ingredient", "position", "order_status", "suggested_order_qty", in_preview
    )


def adjust_orders_for_late_receipts(
    positions: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Recompute order quantities, treating deliveries received after the latest count as stock."""
    count_dates = positions.select("ingredient", "stock_count_date")
    joined = join_lookup(
        consumption.receipts(purchases), count_dates, ["ingredient"], ["row_id"]
    )
    late_receipts = joined.filter(
        F.isnull("stock_count_date") | (F.col("date") > F.col("stock_count_date"))
    )
    late_totals = late_receipts.groupBy("ingredient").agg(
        total("received_qty").alias("received_since_count")
    )

    received = zero_if_null("received_since_count")
    adjusted = order_quantity(
        F.col("required_stock"),
        F.col("effective_stock") + received,
        F.col("order_multiple"),
    )
    return positions.join(late_totals, "ingredient", "left").select(
        "ingredient",
        "current_stock",
        "pending_order_qty",
        received.alias("received_since_count"),
        "suggested_order_qty",
        adjusted.alias("adjusted_order_qty"),
        (F.col("suggested_order_qty") - adjusted)
        .cast(QUANTITY_TYPE)
        .alias("avoided_qty"),
    )


def days_of_cover(suggestions: DataFrame) -> DataFrame:
    """Compute days of cover for each policy ingredient at its recent consumption rate, and flag idle stock."""

    def compute_cover_days(stock_col: str) -> Column:
        return safe_divide(F.greatest(stock_col, F.lit(0)), "avg_daily_consumption")

    return suggestions.select(
        "ingredient",
        "current_stock",
        "avg_daily_consumption",
        compute_cover_days("current_stock").alias("days_of_cover"),
        compute_cover_days("effective_stock").alias("days_with_pending"),
        F.datediff("next_expected_delivery", "stock_count_date").alias(
            "days_to_delivery"
        ),
        F.expr(
            "current_stock > 0 AND periods_used > 0 AND total_recent_consumption = 0"
        ).alias("idle"),
    )


def order_history(
    counts: DataFrame, purchases: DataFrame, policy: DataFrame
) -> DataFrame:
    """Compute point-in-time suggestions under ``policy`` as of the end of each week with a count.

    Counts and orders are aggregated to one change per ingredient and week, then carried forward,
    so all weeks are computed in a single pass instead of one run per week.
    """
    week = period_start("date").alias("period_start")
    counted_weeks = (
        counts.select(week).distinct().agg(F.collect_list("period_start")).scalar()
    )
    snapshots = policy.withColumn("weeks", counted_weeks).select(
        "ingredient",
        F.explode("weeks").alias("period_start"),
        "required_stock",
        "order_multiple",
    )
    changes = compute_on_order_changes(purchases).select(
        "ingredient", week, "on_order_change"
    )
    events = union_all(snapshots, counts.select("*", week), changes)
    weekly = events.groupBy("ingredient", "period_start").agg(
        F.max("required_stock").alias("required_stock"),
        F.max("order_multiple").alias("order_multiple"),
        latest_count_agg().alias("last"),
        F.sum("on_order_change").alias("on_order_change"),
    )
    running_window = (
        Window.partitionBy("ingredient")
        .orderBy("period_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    positions = weekly.withColumns(
        {
            "current_stock": F.last("last.stock", ignorenulls=True).over(
                running_window
            ),
            "stock_count_date": F.last("last.date", ignorenulls=True).over(
                running_window
            ),
            "pending_order_qty": F.sum("on_order_change")
            .over(running_window)
            .cast(QUANTITY_TYPE),
        }
    )
    return decide_orders(positions.filter(F.isnotnull("order_multiple"))).select(
        "period_start",
        "ingredient",
        "current_stock",
        "stock_count_date",
        "pending_order_qty",
        "suggested_order_qty",
        "order_status",
    )


def _output_sort_order() -> list[Column]:
    return [F.asc("order_status"), F.desc("suggested_order_qty"), F.asc("ingredient")]
