"""Backtesting of the reorder policy on historical weekly consumption, to evaluate and tune required stock levels.

Each week, demand is filled from stock and any unmet demand is lost; the suggested order then arrives with
zero lead time. The simulation aggregates over one ingredient's array of weeks within a single row. Quantities
are integer micro-units (millionths), which are as exact as decimals and several times faster.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import QUANTITY_TYPE, array_sum
from larder.functions.reorder import round_up_to_multiple
from larder.operators.usage import collect_weekly_series
from larder.plans.skew import spread

FILL_PERCENT = 95
_MICROS_PER_UNIT = 10**6


def backtest_policy(weekly: DataFrame, policy: DataFrame) -> DataFrame:
    """Simulate each ingredient's required stock level and pack size, and report stockout weeks and unmet demand."""
    demands = _collect_weekly_demands(
        weekly, policy.filter(F.isnotnull("required_stock"))
    )
    with_target_level = demands.withColumn("level", _to_micros("required_stock"))
    return with_target_level.withColumn(
        "replay", _simulate_inventory(F.col("level"))
    ).select(
        "ingredient",
        F.size("demands").cast("bigint").alias("weeks"),
        "replay.short_weeks",
        "replay.orders_placed",
        _from_micros("total_demand").alias("total_demand"),
        _from_micros("replay.unmet").alias("unmet_qty"),
        _from_micros("replay.ordered").alias("ordered_qty"),
        _from_micros("replay.stock").alias("closing_stock"),
    )


def tune_required_stock(
    weekly: DataFrame, policy: DataFrame, fill_percent: int = FILL_PERCENT
) -> DataFrame:
    """Find an integer stock level that fills ``fill_percent`` of historical demand while one unit less does not.

    Binary search narrows a failing and a passing level until they are adjacent. Pack rounding makes the
    fill rate non-monotonic in the stock level, so other levels may also qualify.
    """

    def make_bounds(failing: Column, passing: Column) -> Column:
        return F.struct(
            failing.cast("bigint").alias("failing"), passing.alias("passing")
        )

    def bisect_bounds(bounds: Column, _: Column) -> Column:
        midpoint = F.shiftright(bounds.failing + bounds.passing, 1)
        return (
            F.when(midpoint == bounds.failing, bounds)
            .when(
                _simulate_inventory(midpoint * _MICROS_PER_UNIT).unmet
                <= F.col("tolerated"),
                make_bounds(bounds.failing, midpoint),
            )
            .otherwise(make_bounds(midpoint, bounds.passing))
        )

    # Truncating an order to whole units loses less than one unit, so this level never causes a stockout.
    upper_bound = F.expr(f"array_max(demands) div {_MICROS_PER_UNIT} + 2")
    max_unmet_demand = F.expr(
        f"CAST(total_demand AS decimal(20)) * {100 - fill_percent} div 100"
    )
    iterations = F.sequence(F.lit(0), F.ceil(F.log2(upper_bound)))
    return (
        _collect_weekly_demands(weekly, policy)
        .withColumn("tolerated", max_unmet_demand)
        .withColumn(
            "tuned_stock",
            F.aggregate(
                iterations, make_bounds(F.lit(-1), upper_bound), bisect_bounds
            ).passing,
        )
        .select(
            "ingredient",
            "required_stock",
            "tuned_stock",
            _from_micros("total_demand").alias("total_demand"),
            _from_micros(
                _simulate_inventory(F.col("tuned_stock") * _MICROS_PER_UNIT).unmet
            ).alias("unmet_qty"),
        )
    )


def _collect_weekly_demands(weekly: DataFrame, policy: DataFrame) -> DataFrame:
    repartitioned = spread(
        weekly.withColumn("demand", _to_micros("consumption_for_average")), "ingredient"
    )
    demands = collect_weekly_series(repartitioned, "demand").select(
        "ingredient",
        F.col("series.value").alias("demands"),
        array_sum("series.value", "bigint").alias("total_demand"),
    )
    # Use a sort-merge join, not a broadcast: Spark would underestimate the array sizes and simulate them all in one task.
    return demands.join(
        policy.withColumn("pack", _to_micros("order_multiple")).hint("merge"),
        "ingredient",
    )


def _simulate_inventory(target_level: Column) -> Column:
    """Return the inventory state after all ``demands``, starting with ``target_level`` in stock and reordering up to it."""

    def make_state(**fields: Column) -> Column:
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def simulate_week(state: Column, demand: Column) -> Column:
        remaining_stock = F.greatest(state.stock - demand, F.lit(0))
        order_qty = round_up_to_multiple(
            target_level - remaining_stock, F.col("pack"), _MICROS_PER_UNIT
        )
        return make_state(
            stock=remaining_stock + order_qty,
            unmet=state.unmet + F.greatest(demand - state.stock, F.lit(0)),
            ordered=state.ordered + order_qty,
            short_weeks=state.short_weeks + (demand > state.stock).cast("bigint"),
            orders_placed=state.orders_placed + (order_qty > 0).cast("bigint"),
        )

    zero = F.lit(0)
    initial_state = make_state(
        stock=F.greatest(target_level, zero),
        unmet=zero,
        ordered=zero,
        short_weeks=zero,
        orders_placed=zero,
    )
    return F.aggregate("demands", initial_state, simulate_week)


def _to_micros(column: str) -> Column:
    return (F.col(column) * _MICROS_PER_UNIT).cast("bigint")


def _from_micros(micros: Column | str) -> Column:
    return F.try_multiply(micros, F.lit(Decimal(1) / _MICROS_PER_UNIT)).cast(
        QUANTITY_TYPE
    )
