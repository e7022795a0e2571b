"""Ingredient consumption queries."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import consumption, usage
from larder.sources.tables import Tables

OTHER_GRAINS = ("day", "month", "quarter", "year")


def stock_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ingredient's consumption between consecutive stock counts."""
    tables = Tables(spark, data_dir)
    return consumption.compute_stock_consumption(tables.counts, tables.purchases)


def period_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption by week and ingredient, without sales totals."""
    return consumption.aggregate_period_consumption(stock_consumption(spark, data_dir))


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weekly consumption per ingredient with that week's total sales."""
    tables = Tables(spark, data_dir)
    return consumption.build_period_report(
        tables.sales, tables.counts, tables.purchases
    )


def sort_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly report in the replenishment job's output order."""
    return consumption.sort_period_report(period_report(spark, data_dir))


def period_report_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report at day, month, quarter and year grain."""
    sales = Tables(spark, data_dir).sales
    return consumption.build_period_report_by_grain(
        sales, stock_consumption(spark, data_dir), OTHER_GRAINS
    )


def recent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's four latest weeks, which are used to compute recent consumption."""
    return consumption.recent_periods(stock_consumption(spark, data_dir))


def recent_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ingredient's consumption over the report's four latest weeks."""
    return consumption.compute_recent_consumption(period_consumption(spark, data_dir))


def adjustment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which an ingredient's stock increased by more than the quantity received."""
    return consumption.find_adjustment_exceptions(period_consumption(spark, data_dir))


def prorated_weekly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each count interval's consumption across the weeks it spans."""
    return usage.prorate_weekly_consumption(stock_consumption(spark, data_dir))


def smoothed_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each ingredient's consumption rate by week."""
    return usage.smooth_consumption(period_consumption(spark, data_dir))


def consumption_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each ingredient's weekly consumption."""
    return usage.find_consumption_outliers(period_consumption(spark, data_dir))


def consumption_sales_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each ingredient's weekly consumption on the quantity sold."""
    return usage.regress_consumption_on_sales(period_report(spark, data_dir))


def required_stock_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each required stock level with observed weekly consumption."""
    policy = Tables(spark, data_dir).read("stock_policy")
    return usage.review_required_stock(period_consumption(spark, data_dir), policy)


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles for each ingredient's typical and high daily consumption rates."""
    return usage.estimate_consumption_quantiles(stock_consumption(spark, data_dir))
