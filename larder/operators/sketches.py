"""Approximate sales metrics from mergeable sketches, for when exact counts are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.times import period_start

# 2^14 registers: about 10 KB per sketch, and a standard error below 1%.
DISTINCT_LOG_REGISTERS = 14
DISTINCT_MEASURES = {"products": "product_name", "documents": "document_number"}
TRAILING_WEEKS = 4
BEST_SELLER_SHARE = 0.01


def weekly_sketches(sales: DataFrame) -> DataFrame:
    """Compute each week's sale count and HyperLogLog sketches of its ``products`` and ``documents``."""
    sketches = (
        # Hash first, because the sketch ignores empty strings.
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), DISTINCT_LOG_REGISTERS
        ).alias(name)
        for name, column in DISTINCT_MEASURES.items()
    )
    return sales.groupBy(period_start("date").alias("period_start")).agg(
        F.count("*").alias("sale_rows"), *sketches
    )


def estimate_distinct_counts(
    sketches: DataFrame, weeks: int = TRAILING_WEEKS
) -> DataFrame:
    """Estimate distinct products and documents per week and over the trailing ``weeks``, using only sketches."""
    week_offset = F.col("weeks_later")
    shifted = sketches.withColumn(
        "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    )
    current_week = {
        name: F.when(week_offset == 0, F.col(name))
        for name in ("sale_rows", *DISTINCT_MEASURES)
    }
    estimates = shifted.groupBy(
        F.date_add("period_start", week_offset * 7).alias("period_start")
    ).agg(
        F.sum(current_week["sale_rows"]).alias("sale_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(current_week[name])).alias(name)
            for name in DISTINCT_MEASURES
        ),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_{weeks}_weeks")
            for name in DISTINCT_MEASURES
        ),
    )
    return estimates.filter(F.isnotnull("sale_rows"))


def estimate_best_sellers(
    sales: DataFrame, share: float = BEST_SELLER_SHARE
) -> DataFrame:
    """Return, per month, every product with at least ``share`` of the named sale lines and none below ``share / 2``.

    A frequent-items sketch tracks ``20 / share`` names, so its count error is less than a fifth of
    the share and the long tail is never shuffled.
    """
    threshold = 0.75 * share
    top_k = F.expr(f"approx_top_k(product_name, {int(2 / share)}, {int(20 / share)})")
    named_sales = sales.filter(F.isnotnull("product_name"))
    monthly = named_sales.groupBy(
        period_start("date", "month").alias("month_start")
    ).agg(top_k.alias("top"), F.count("*").alias("month_rows"))
    products = monthly.select(
        "month_start",
        F.inline("top").alias("product_name", "estimated_rows"),
        "month_rows",
    )
    return products.filter(F.col("estimated_rows") >= F.col("month_rows") * threshold)
