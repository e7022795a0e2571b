"""Ingredient consumption from stock movement: previous count plus receipts minus current count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from larder.functions.numbers import QUANTITY_TYPE, zero_if_null, safe_divide, total
from larder.functions.times import days_between_counts, period_start
from larder.plans.projection import union_all, with_columns_no_pushdown
from larder.plans.timeline import EVENT_ORDER, scan_events
from larder.session import materialize

RECENT_PERIODS = 4
PERIOD_KEY = ("period_start", "ingredient")

# A flow sorts before a count with the same timestamp, so an interval is (previous count, current count].
_FLOW, _COUNT = 0, 1
_COUNT_COLUMNS = ("row_id", "ingredient", "date", "stock")
_PREVIOUS_COLUMN_NAMES = {
    "row_id": "previous_row_id",
    "date": "previous_date",
    "stock": "previous_stock",
}


def receipts(purchases: DataFrame) -> DataFrame:
    """Convert delivered purchases to flows, booking the full ordered quantity on the received date."""
    delivered = with_columns_no_pushdown(
        purchases, {"date": F.col("received_date")}
    ).filter("date IS NOT NULL")
    return delivered.selectExpr(
        "row_id", "ingredient", "date", "ordered_qty AS received_qty"
    )


def pair_consecutive_counts(
    counts: DataFrame, flows: DataFrame, riders: Sequence[str] = ()
) -> DataFrame:
    """Add the ``previous_`` row id, date and stock to each count, with the flow totals between the two.

    ``flows`` has ``row_id``, ``ingredient``, ``date`` and any number of amount columns, each summed under
    its own name. An ingredient's first count has no predecessor and includes all flows up to it.
    Counts and flows are unioned into one timeline, replacing a range join with a sort and a running sum.
    Flows with a null date are excluded from the totals and returned as separate rows, along with their
    ``riders``: passthrough columns that are not summed.
    """
    return _pair_events(union_all(counts.select(*_COUNT_COLUMNS), flows), riders)


def estimated_consumption() -> Column:
    """Return the signed stock balance of a ``pair_consecutive_counts`` row, or null for a first count."""
    return (F.col("previous_stock") + F.col("received_qty") - F.col("stock")).cast(
        QUANTITY_TYPE
    )


def compute_stock_consumption(
    counts: DataFrame, purchases: DataFrame, grain: str = "week"
) -> DataFrame:
    """Return one row per interval between consecutive counts of an ingredient, keyed by the closing count.

    Timestamp ties are broken by ``row_id``. A stock increase that exceeds receipts sets
    ``adjustment_flag`` and is treated as zero consumption in averages.
    """
    return _intervals(pair_consecutive_counts(counts, receipts(purchases)), grain)


def build_stock_events(counts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union counts and receipts into one batch or streaming DataFrame. ``stock`` is null for receipts."""
    return union_all(counts.select(*_COUNT_COLUMNS), receipts(purchases))


def compute_intervals_from_events(events: DataFrame) -> DataFrame:
    """Compute the weekly ``compute_stock_consumption`` result from ``build_stock_events`` output."""
    return _intervals(
        _pair_events(events.select(*_COUNT_COLUMNS, "received_qty")), "week"
    )


def interval_columns(grain: str) -> list[Column]:
    """Return the interval columns for a ``pair_consecutive_counts`` row. Consumption is null for a first count."""
    balance = estimated_consumption()
    clamped = F.when(balance < 0, 0).otherwise(balance)
    days = days_between_counts(F.col("previous_date"), F.col("date"))
    return [
        F.col("row_id"),
        F.col("ingredient"),
        period_start("date", grain).alias("period_start"),
        F.col("previous_date").alias("previous_count_date"),
        F.col("date").alias("current_count_date"),
        F.col("previous_stock"),
        F.col("stock").alias("current_stock"),
        F.col("received_qty").cast(QUANTITY_TYPE).alias("received_qty_between_counts"),
        balance.alias("estimated_consumption"),
        clamped.alias("consumption_for_average"),
        days.alias("days_between_counts"),
        safe_divide(clamped, days).alias("avg_daily_consumption_interval"),
        (balance < 0).alias("adjustment_flag"),
    ]


def aggregate_period_consumption(
    intervals: DataFrame, period_cols: Sequence[str] = ("period_start",)
) -> DataFrame:
    """Aggregate consumption by period and ingredient.

    Each interval is assigned entirely to the period of its closing count, and the daily rate is the
    unweighted mean of the interval rates.
    """
    return intervals.groupBy(*period_cols, "ingredient").agg(*period_measures())


def period_measures() -> list[Column]:
    """Return aggregate expressions over ``interval_columns`` that ignore rows not closing an interval."""
    return [
        total("estimated_consumption").alias("estimated_consumption"),
        total("consumption_for_average").alias("consumption_for_average"),
        F.avg("avg_daily_consumption_interval").alias("avg_daily_consumption"),
        F.count("estimated_consumption").alias("count_intervals"),
        F.count_if("adjustment_flag").alias("adjustment_count"),
    ]


def aggregate_period_sales(sales: DataFrame, grain: str = "week") -> DataFrame:
    """Compute the quantity sold and the exact distinct product count for each period with sales."""
    return _aggregate_sales(
        sales.withColumn("period_start", period_start("date", grain)), ["period_start"]
    )


def join_period_sales(consumption: DataFrame, sales_totals: DataFrame) -> DataFrame:
    """Left-join each period's sales totals to its consumption rows, filling missing totals with zero.

    There is no product-to-ingredient mapping, so the totals repeat on every row of a period and must not
    be summed. They are broadcast because they have only one row per calendar period.
    """
    measures = ["total_sold_qty", "product_count"]
    join_keys = [name for name in sales_totals.columns if name not in measures]
    joined = consumption.join(F.broadcast(sales_totals), join_keys, "left")
    return joined.select(
        *consumption.columns, *(zero_if_null(name).alias(name) for name in measures)
    )


def build_period_report(
    sales: DataFrame, counts: DataFrame, purchases: DataFrame, grain: str = "week"
) -> DataFrame:
    """Build a report of consumption by period and ingredient, with each period's sales totals."""
    consumption = aggregate_period_consumption(
        compute_stock_consumption(counts, purchases, grain)
    )
    return join_period_sales(consumption, aggregate_period_sales(sales, grain))


def build_period_report_by_grain(
    sales: DataFrame, intervals: DataFrame, grains: Sequence[str]
) -> DataFrame:
    """Compute the ``build_period_report`` result at multiple grains in a single pass over each input."""
    period_cols = ["grain", "period_start"]

    def explode_grains(df: DataFrame, time_col: str) -> DataFrame:
        periods = (
            F.struct(
                F.lit(g).alias("grain"), period_start(time_col, g).alias("period_start")
            )
            for g in grains
        )
        return df.drop("period_start").select("*", F.inline(F.array(*periods)))

    daily_sales = sales.groupBy(F.to_date("date").alias("day"), "product_name").agg(
        F.sum("qty_sold").alias("qty_sold")
    )
    consumption = aggregate_period_consumption(
        explode_grains(intervals, "current_count_date"), period_cols
    )
    return join_period_sales(
        consumption, _aggregate_sales(explode_grains(daily_sales, "day"), period_cols)
    )


def sort_period_report(report: DataFrame) -> DataFrame:
    """Sort the report by period and ingredient for output."""
    return report.orderBy(*PERIOD_KEY)


def recent_periods(df: DataFrame, num_periods: int = RECENT_PERIODS) -> DataFrame:
    """Return the latest distinct ``period_start`` values. They need not be consecutive or close to today."""
    return (
        df.select("period_start")
        .distinct()
        .orderBy(F.desc("period_start"))
        .limit(num_periods)
    )


def compute_recent_consumption(
    report: DataFrame, num_periods: int = RECENT_PERIODS
) -> DataFrame:
    """Compute each ingredient's consumption over the latest periods of the whole report.

    Averages include only the periods in which the ingredient has a row.
    """
    projected = report.select(
        *PERIOD_KEY,
        "consumption_for_average",
        "avg_daily_consumption",
        "adjustment_count",
    )
    return summarize_recent(get_latest_rows(projected, num_periods), num_periods)


def get_latest_rows(report: DataFrame, num_rows: int) -> DataFrame:
    """Materialize each ingredient's latest rows, the only candidates for recent periods. Null periods rank latest."""
    latest_first = Window.partitionBy("ingredient").orderBy(
        F.desc_nulls_first("period_start")
    )
    return materialize(
        report.withColumn("age", F.row_number().over(latest_first)).filter(
            F.col("age") <= num_rows
        )
    )


def summarize_recent(latest_rows: DataFrame, num_periods: int) -> DataFrame:
    """Aggregate recent consumption per ingredient from ``get_latest_rows`` output, which is read twice."""
    recent = latest_rows.join(
        F.broadcast(recent_periods(latest_rows, num_periods)),
        "period_start",
        "left_semi",
    )
    return recent.groupBy("ingredient").agg(
        safe_divide(F.sum("consumption_for_average"), F.count("*")).alias(
            "avg_period_consumption"
        ),
        F.avg("avg_daily_consumption").alias("avg_daily_consumption"),
        total("consumption_for_average").alias("total_recent_consumption"),
        F.count("*").alias("periods_used"),
        F.sum("adjustment_count").alias("adjustment_count_recent"),
    )


def find_adjustment_exceptions(report: DataFrame) -> DataFrame:
    """Return report rows with stock increases not covered by receipts, and the unexplained quantity."""
    unexplained = F.col("consumption_for_average") - F.col("estimated_consumption")
    return report.filter(F.col("adjustment_count") > 0).select(
        *PERIOD_KEY,
        "count_intervals",
        "adjustment_count",
        "estimated_consumption",
        unexplained.cast(QUANTITY_TYPE).alias("unexplained_qty"),
    )


def _pair_events(events: DataFrame, riders: Sequence[str] = ()) -> DataFrame:
    amount_cols = [
        name for name in events.columns if name not in (*_COUNT_COLUMNS, *riders)
    ]
    events = events.withColumn(
        "kind", F.when(F.isnull("stock"), _FLOW).otherwise(_COUNT)
    )
    dtypes = dict(events.dtypes)
    null_defaults = {
        previous: F.lit(None).cast(dtypes[name])
        for name, previous in _PREVIOUS_COLUMN_NAMES.items()
    }
    is_output_row = (F.col("kind") == _COUNT) | F.isnull("date")

    def aggregate_flows(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Sum flows into the next count. Flows after the partition's last count collapse into a single row."""
        window = Window.partitionBy(*partition_cols).orderBy(*EVENT_ORDER)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        running_sums = {
            name: zero_if_null(F.sum(name).over(running_window)) for name in amount_cols
        }
        collapsed = df.withColumns(
            {**running_sums, "next_kind": F.lead("kind").over(window)}
        )
        collapsed = collapsed.filter(is_output_row | F.isnull("next_kind")).drop(
            "next_kind"
        )
        is_between_counts = F.isnotnull(F.lag("stock").over(window)) & F.isnotnull(
            F.lead("stock").over(window)
        )
        return collapsed.withColumns(
            {
                **{
                    name: _diff_from_previous(name, window).cast(
                        _get_accumulator_type(dtypes[name])
                    )
                    for name in amount_cols
                },
                **{
                    previous: F.coalesce(previous, F.lag(name).over(window))
                    for name, previous in _PREVIOUS_COLUMN_NAMES.items()
                },
                "settled": F.col("settled") | is_between_counts | F.isnull("date"),
            }
        )

    return (
        scan_events(events.withColumns(null_defaults), aggregate_flows)
        .filter(is_output_row)
        .drop("kind")
    )


def _intervals(paired_counts: DataFrame, grain: str) -> DataFrame:
    return paired_counts.filter(F.isnotnull("previous_date")).select(
        interval_columns(grain)
    )


def _aggregate_sales(sales: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    return sales.groupBy(*period_cols).agg(
        total("qty_sold").alias("total_sold_qty"),
        F.count_distinct("product_name").alias("product_count"),
    )


def _diff_from_previous(running_total_col: str, window: WindowSpec) -> Column:
    """Return the change in a running total since the previous row."""
    return F.col(running_total_col) - zero_if_null(
        F.lag(running_total_col).over(window)
    )


def _get_accumulator_type(type_name: str) -> str:
    """Return a fixed type for partial sums. Otherwise, repeated summing would widen precision and reduce scale."""
    return "decimal(26,6)" if type_name.startswith("decimal") else "bigint"
