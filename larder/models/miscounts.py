"""Detection of stock counts that are likely data entry or counting errors.

Each count is compared with two estimates: the previous count, rolled forward with receipts and typical
consumption, and the next count, rolled back. An erroneous count deviates from both in the same direction.
An unrecorded delivery, or an error in an adjacent count, affects only one residual, so the score is the smaller
of the two absolute z-scores. A first or last count uses the ingredient's median stock level as its second estimate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import QUANTITY_TYPE, zero_if_null
from larder.operators.consumption import (
    estimated_consumption,
    pair_consecutive_counts,
    receipts,
)
from larder.plans.skew import join_lookup
from larder.session import materialize

SUSPECT_SCORE_THRESHOLD = 5.0
# Measurement error assumed for valid counts, as a fraction of the median stock level, with an absolute floor.
COUNTING_ERROR = 0.05
COUNTING_ERROR_FLOOR = 0.05
DECIMAL_SHIFT_FACTORS = ("0.1", "0.01", "10")
_IQR_PER_STDDEV = 1.349


def suspect_counts(
    counts: DataFrame, purchases: DataFrame, threshold: float = SUSPECT_SCORE_THRESHOLD
) -> DataFrame:
    """Return every count with its ``expected_stock`` and an anomaly ``score`` in standard deviations.

    Above the threshold, ``likely_mistake`` is ``decimal_slip`` if shifting the decimal point brings the count
    within tolerance of the expected stock, and ``miscount`` otherwise. ``proposed_stock`` is the corrected value
    for suspect counts and the original value for all others.
    """
    seconds = (
        (F.col("date") - F.col("previous_date")).cast("interval second").cast("bigint")
    )
    paired_counts = materialize(
        pair_consecutive_counts(counts, receipts(purchases)).select(
            "row_id",
            "previous_row_id",
            "ingredient",
            "date",
            "stock",
            (seconds / 86400).alias("days"),
            estimated_consumption().cast("double").alias("used"),
        )
    )
    with_residuals = _add_neighbour_residuals(
        join_lookup(
            paired_counts,
            _compute_ingredient_baselines(paired_counts),
            ["ingredient"],
            ["row_id"],
        )
    )

    before = F.col("before")
    after = F.col("after")
    stock = F.col("stock")
    min_z_score = F.least(
        F.abs(before.excess) / before.spread, F.abs(after.excess) / after.spread
    )
    precisions = before.spread**-2, after.spread**-2
    weighted_residual = (
        before.excess * precisions[0] + after.excess * precisions[1]
    ) / sum(precisions)
    scored_counts = with_residuals.withColumns(
        {
            "score": F.when(before.excess * after.excess > 0, min_z_score).otherwise(
                0.0
            ),
            "expected_stock": F.greatest(stock - weighted_residual, F.lit(0.0)),
        }
    )

    expected = F.col("expected_stock")
    is_suspect = F.col("score") > threshold
    tolerance = threshold * F.least(before.spread, after.spread)
    shifted_values = (stock * F.expr(factor) for factor in DECIMAL_SHIFT_FACTORS)
    shift_candidates = (
        F.struct(
            F.abs(value - expected).alias("miss"),
            value.try_cast(QUANTITY_TYPE).alias("stock"),
        )
        for value in shifted_values
    )
    is_decimal_shift = (F.col("slip.miss") <= tolerance) & (stock != 0)
    corrected_stock = F.when(is_decimal_shift, F.col("slip.stock")).otherwise(
        F.round(expected, 2).try_cast(QUANTITY_TYPE)
    )
    return scored_counts.withColumn("slip", F.least(*shift_candidates)).select(
        "row_id",
        "ingredient",
        "date",
        stock,
        expected,
        "score",
        F.when(is_suspect & is_decimal_shift, "decimal_slip")
        .when(is_suspect, "miscount")
        .alias("likely_mistake"),
        F.when(is_suspect, corrected_stock).otherwise(stock).alias("proposed_stock"),
    )


def _compute_ingredient_baselines(paired_counts: DataFrame) -> DataFrame:
    """Compute each ingredient's typical daily ``rate`` and stock ``level`` from quartiles, which are robust to outliers."""

    def compute_robust_stats(values: Column) -> Column:
        quartiles = F.percentile_approx(values, [0.25, 0.5, 0.75], 1000)
        stddev = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        return F.struct(
            zero_if_null(quartiles[1]).alias("median"),
            zero_if_null(stddev).alias("spread"),
        )

    return paired_counts.groupBy("ingredient").agg(
        compute_robust_stats(F.try_divide("used", "days")).alias("rate"),
        compute_robust_stats(F.col("stock").cast("double")).alias("level"),
    )


def _add_neighbour_residuals(paired_counts: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``: the count's residual against each neighbour's estimate, with its standard deviation."""

    def make_residual(residual: Column, stddev: Column) -> Column:
        counting_error = F.greatest(
            F.abs("level.median") * COUNTING_ERROR, F.lit(COUNTING_ERROR_FLOOR)
        )
        return F.struct(
            residual.alias("excess"), F.hypot(stddev, counting_error).alias("spread")
        )

    days = F.col("days")
    excess_usage = F.col("used") - F.col("rate.median") * days
    stddev = F.col("rate.spread") * days
    level_residual = make_residual(
        F.col("stock") - F.col("level.median"), F.col("level.spread")
    )
    next_counts = paired_counts.filter(days.isNotNull()).select(
        F.col("previous_row_id").alias("row_id"),
        make_residual(excess_usage, stddev).alias("after"),
    )
    return paired_counts.join(next_counts, "row_id", "left").withColumns(
        {
            "before": F.when(
                days.isNotNull(), make_residual(-excess_usage, stddev)
            ).otherwise(level_residual),
            "after": F.coalesce("after", level_residual),
        }
    )
