"""Per-ingredient consumption statistics.

Most are computed from the weekly report. It has one row per ingredient and week regardless of stock count
frequency, so a full series is bounded by the number of weeks and fits in one window partition or array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import (
    QUANTITY_TYPE,
    clamp,
    median_of_sorted,
    zero_if_null,
    percentile_of_sorted,
    safe_divide,
)
from larder.functions.times import period_start

OUTLIER_DEVIATIONS = 5
# Exponential smoothing factor for a four-week span: 2 / (4 + 1).
SMOOTHING_WEIGHT = 0.4
QUANTILE_ACCURACY = 1000


def collect_weekly_series(weekly: DataFrame, measure: str) -> DataFrame:
    """Collect each ingredient's ``series``: an array of (``period_start``, ``value``) structs, oldest first."""
    point = F.struct("period_start", F.col(measure).alias("value"))
    return weekly.groupBy("ingredient").agg(
        F.sort_array(F.collect_list(point)).alias("series")
    )


def prorate_weekly_consumption(intervals: DataFrame) -> DataFrame:
    """Prorate each interval's consumption over the days after its opening count, and sum it by week."""
    last_day = F.to_date("current_count_date")
    date_ranges = intervals.withColumns(
        {
            "first_day": F.least(
                F.date_add(F.to_date("previous_count_date"), 1), last_day
            ),
            "last_day": last_day,
        }
    )
    week_starts = F.sequence(
        period_start("first_day"), "last_day", F.expr("INTERVAL 7 DAYS")
    )
    weeks = date_ranges.withColumn("period_start", F.explode(week_starts)).withColumns(
        {
            "start": F.greatest(F.datediff("first_day", "period_start"), F.lit(0)),
            "end": F.least(F.datediff("last_day", "period_start") + 1, F.lit(7)),
        }
    )
    daily_rate = safe_divide(
        "consumption_for_average", F.datediff("last_day", "first_day") + 1
    )
    weekday_mask = F.expr("shiftleft(1, end) - shiftleft(1, start)")
    return weeks.groupBy("period_start", "ingredient").agg(
        F.sum(daily_rate * (F.col("end") - F.col("start"))).alias(
            "prorated_consumption"
        ),
        F.bit_count(F.bit_or(weekday_mask)).alias("days_covered"),
    )


def review_required_stock(weekly: DataFrame, policy: DataFrame) -> DataFrame:
    """Compare each required stock level with the exact median, 95th percentile and maximum of weekly usage."""
    usage = weekly.groupBy("ingredient").agg(
        F.sort_array(F.collect_list("consumption_for_average")).alias("uses")
    )
    required = F.col("required_stock")
    sorted_usage = F.col("uses")
    p95_usage = percentile_of_sorted(sorted_usage, 95)

    def size_or_zero(values: Column) -> Column:
        return zero_if_null(F.array_size(values)).cast("bigint")

    return policy.join(usage, "ingredient", "left").select(
        "ingredient",
        required,
        size_or_zero(sorted_usage).alias("weeks"),
        percentile_of_sorted(sorted_usage, 50).alias("median_use"),
        p95_usage.alias("p95_use"),
        F.array_max(sorted_usage).alias("max_use"),
        F.when(
            required.isNotNull(),
            size_or_zero(F.filter(sorted_usage, lambda x: x > required)),
        ).alias("weeks_above"),
        (required - p95_usage).cast(QUANTITY_TYPE).alias("headroom"),
    )


def find_consumption_outliers(
    weekly: DataFrame, threshold: int = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Find weeks more than ``threshold`` median absolute deviations (MAD) from the ingredient's median."""
    median = F.col("median_use")
    mad = F.col("median_deviation")
    weeks = (
        collect_weekly_series(weekly, "consumption_for_average")
        .withColumn("uses", F.sort_array("series.value"))
        .withColumn("median_use", median_of_sorted(F.col("uses")))
        .withColumn(
            "distances", F.sort_array(F.transform("uses", lambda x: F.abs(x - median)))
        )
        .withColumn("median_deviation", median_of_sorted(F.col("distances")))
        .select("ingredient", median, mad, F.inline(F.when(mad > 0, F.col("series"))))
    )
    deviation = F.col("value") - median
    return weeks.filter(F.abs(deviation) > mad * threshold).select(
        "period_start",
        "ingredient",
        F.col("value").alias("consumption_for_average"),
        median.cast("double"),
        mad.cast("double"),
        safe_divide(deviation, mad).alias("score"),
    )


def regress_consumption_on_sales(report: DataFrame) -> DataFrame:
    """Regress each ingredient's weekly consumption on the quantity sold, over the weeks with sales."""
    sales_col = "total_sold_qty"
    usage_col = "consumption_for_average"
    # Detect constant series by comparing exact decimals, not by testing for a near-zero variance.
    sales_vary = F.min(sales_col) < F.max(sales_col)
    usage_varies = F.min(usage_col) < F.max(usage_col)
    covariance = F.covar_pop(sales_col, usage_col)
    slope = F.when(
        usage_varies, safe_divide(covariance, F.var_pop(sales_col))
    ).otherwise(0.0)
    correlation = safe_divide(
        covariance, F.stddev_pop(sales_col) * F.stddev_pop(usage_col)
    )
    return (
        report.filter(F.col(sales_col) > 0)
        .groupBy("ingredient")
        .agg(
            F.count("*").alias("weeks"),
            safe_divide(F.sum(usage_col), F.sum(sales_col)).alias("use_per_unit_sold"),
            F.when(sales_vary, slope).alias("slope"),
            F.when(sales_vary & usage_varies, clamp(correlation, -1.0, 1.0)).alias(
                "correlation"
            ),
        )
    )


def smooth_consumption(weekly: DataFrame, alpha: float = SMOOTHING_WEIGHT) -> DataFrame:
    """Apply exponential smoothing to each ingredient's daily rate over its full history, skipping missing weeks."""

    def append_smoothed_rate(acc: Column, rate: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        return F.concat(
            acc, F.array(F.coalesce(alpha * rate + (1 - alpha) * previous, rate))
        )

    series = collect_weekly_series(weekly, "avg_daily_consumption")
    smoothed = series.withColumn(
        "rates",
        F.aggregate(
            "series.value", F.array().cast("array<double>"), append_smoothed_rate
        ),
    )
    return smoothed.select(
        "ingredient", "rates", F.posexplode("series").alias("index", "week")
    ).select(
        "week.period_start",
        "ingredient",
        F.col("week.value").alias("avg_daily_consumption"),
        F.get("rates", "index").alias("smoothed_rate"),
        F.get("rates", F.col("index") - 1).alias("expected_rate"),
    )


def estimate_consumption_quantiles(
    intervals: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of daily rates, with relative rank error ``1 / accuracy``."""
    percents = (50, 90, 99)
    rates = F.percentile_approx(
        "avg_daily_consumption_interval",
        [percent / 100 for percent in percents],
        accuracy,
    )
    return intervals.groupBy("ingredient").agg(
        F.count("*").alias("intervals"),
        *(
            rates[index].alias(f"p{percent}_rate")
            for index, percent in enumerate(percents)
        ),
    )
