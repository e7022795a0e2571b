"""Supplier delivery performance: lead times and overdue orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import safe_divide
from larder.functions.reorder import OK, order_quantity
from larder.operators.ordering import filter_pending_orders
from larder.plans.skew import join_lookup
from larder.session import materialize


def is_late_delivery() -> Column:
    """Return whether a purchase was received after its expected delivery day, or null if either date is null."""
    return F.datediff("received_date", "expected_delivery") > 0


def compute_delivery_lead_times(purchases: DataFrame) -> DataFrame:
    """Compute order-to-receipt lead times in calendar days and the late delivery rate per ingredient.

    The exact median keeps one counter per distinct lead time, so it supports partial aggregation.
    """
    lead_days = F.datediff("received_date", "date")
    promised_count = F.count("is_late")
    late_count = F.count_if("is_late")
    enriched = purchases.withColumns(
        {
            "lead": lead_days,
            "is_late": F.when(lead_days.isNotNull(), is_late_delivery()),
        }
    )
    return (
        enriched.groupBy("ingredient")
        .agg(
            F.count("lead").alias("deliveries"),
            F.avg("lead").alias("mean_lead_days"),
            F.median("lead").alias("median_lead_days"),
            F.max("lead").alias("max_lead_days"),
            promised_count.alias("promised"),
            late_count.alias("late"),
            safe_divide(late_count, promised_count).alias("late_share"),
        )
        .filter("deliveries > 0")
    )


def find_overdue_orders(purchases: DataFrame, positions: DataFrame) -> DataFrame:
    """Return pending orders past their expected delivery day, as of the latest order date.

    ``hides_order`` flags orders whose ingredient has an OK status only because its overdue orders still
    count toward effective stock.
    """
    as_of_date = purchases.agg(F.max("date")).scalar()
    pending = filter_pending_orders(purchases).withColumn(
        "days_overdue", F.datediff(as_of_date, "expected_delivery")
    )
    columns = [
        "row_id",
        "ingredient",
        "ordered_qty",
        "expected_delivery",
        "days_overdue",
    ]
    overdue = materialize(pending.filter("days_overdue > 0").select(columns))

    overdue_totals = overdue.groupBy("ingredient").agg(
        F.sum("ordered_qty").alias("overdue_qty")
    )
    adjusted_order_qty = order_quantity(
        F.col("required_stock"),
        F.col("effective_stock") - F.col("overdue_qty"),
        F.col("order_multiple"),
    )
    ingredient_flags = positions.join(overdue_totals, "ingredient").select(
        "ingredient",
        ((F.col("order_status") == OK) & (adjusted_order_qty > 0)).alias("hides_order"),
    )
    flagged = join_lookup(overdue, ingredient_flags, ["ingredient"], ["row_id"], "left")
    return flagged.select(
        *columns, F.coalesce("hides_order", F.lit(False)).alias("hides_order")
    )
