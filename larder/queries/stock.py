"""Queries for stock levels and stock movements."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import ordering, stock
from larder.sources.tables import Tables


def latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid stock count for each ingredient."""
    return ordering.get_latest_stock(Tables(spark, data_dir).counts)


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which an ingredient was counted as out of stock."""
    return stock.find_stockout_periods(Tables(spark, data_dir).counts)


def ingredient_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ingredient's opening stock, receipts, net consumption and closing stock over its full history."""
    tables = Tables(spark, data_dir)
    return stock.compute_ingredient_balance(tables.counts, tables.purchases)


def adjustment_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each interval of negative consumption by whether an unrecorded receipt explains it."""
    tables = Tables(spark, data_dir)
    return stock.classify_adjustment_causes(tables.counts, tables.purchases)


def daily_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last counted stock, receipts since that count and quantity on order per ingredient and day."""
    tables = Tables(spark, data_dir)
    return stock.compute_daily_stock_position(tables.counts, tables.purchases)


def stock_age_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock on hand to deliveries, assuming FIFO, and compute the age of each lot."""
    tables = Tables(spark, data_dir)
    return stock.compute_stock_age_by_delivery(tables.counts, tables.purchases)
