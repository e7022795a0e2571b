"""Queries over the flat sales history."""

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.snapshots import write_weekly_sketches
from larder.operators import baskets, consumption, sales, sketches
from larder.session import new_scratch_path
from larder.sources.tables import Tables


def period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity sold and the number of distinct products per week."""
    return consumption.aggregate_period_sales(Tables(spark, data_dir).sales)


def top_products_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by quantity sold for each week."""
    return sales.get_top_products_per_week(Tables(spark, data_dir).sales)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return sales.product_abc_classes(Tables(spark, data_dir).sales)


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's average quantity sold by day of week."""
    return sales.compute_weekday_sales_profile(Tables(spark, data_dir).sales)


def product_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's weekly quantity sold with previous weeks and the prior year."""
    return sales.compute_product_weekly_trend(Tables(spark, data_dir).sales)


def product_price_and_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's realised price and refund rate by month."""
    return sales.compute_product_price_and_refunds(Tables(spark, data_dir).sales)


def products_sold_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that appear on the same sales documents."""
    return baskets.find_products_sold_together(Tables(spark, data_dir).sales)


def approx_period_distincts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate weekly and four-week distinct product and document counts from sketches written to ``store``."""
    path = store or new_scratch_path(spark, "weekly_sketches")
    return sketches.estimate_distinct_counts(
        write_weekly_sketches(Tables(spark, data_dir).sales, path)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 1% of a month's sales lines."""
    return sketches.estimate_best_sellers(Tables(spark, data_dir).sales)
