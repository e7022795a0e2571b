"""Queries backed by models trained on the source tables."""

from pyspark.sql import DataFrame, SparkSession

from larder.models import (
    categories,
    clusters,
    deliveries,
    forecasts,
    losses,
    miscounts,
    recipes,
    repairs,
)
from larder.operators.catalogue import sold_headings
from larder.queries.consumption import period_consumption, stock_consumption
from larder.sources.tables import Tables


def learned_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the menu category of every labelled or sold product, training on staff labels."""
    tables = Tables(spark, data_dir)
    return categories.learned_product_category(
        tables.read("product_labels"), sold_headings(tables.exports)
    )


def forecast_ingredient_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ingredient's daily consumption for next week, evaluating on the last four weeks."""
    return forecasts.forecast_ingredient_consumption(
        period_consumption(spark, data_dir)
    )


def forecast_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's daily quantity sold for next week, evaluating on the last two weeks."""
    return forecasts.forecast_product_sales(Tables(spark, data_dir).sales)


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each recent or pending order arrives after its expected delivery date."""
    return deliveries.late_delivery_risk(Tables(spark, data_dir).purchases)


def product_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by their day-of-week sales distribution."""
    return clusters.product_demand_clusters(Tables(spark, data_dir).sales)


def infer_ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which ingredients each product uses and the quantity per unit sold."""
    return recipes.infer_ingredient_usage(
        Tables(spark, data_dir).sales, stock_consumption(spark, data_dir)
    )


def infer_kitchen_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer ingredient usage per product for each kitchen with typed tables, holding out the last four weeks."""
    return (
        _load_kitchens(spark, data_dir)
        .recipes()
        .withColumnRenamed("kitchen", "kitchen_id")
    )


def unexplained_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each kitchen's consumption in the last four weeks with the usage expected from its sales."""
    return (
        _load_kitchens(spark, data_dir)
        .unexplained_usage()
        .withColumnRenamed("kitchen", "kitchen_id")
    )


def suspect_count_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stock count as a potential miscount and estimate the true quantity."""
    tables = Tables(spark, data_dir)
    return miscounts.suspect_counts(tables.counts, tables.purchases)


def repaired_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumption intervals after correcting misspellings, duplicate orders and miscounts."""
    tables = Tables(spark, data_dir)
    return repairs.compute_repaired_consumption(
        tables.counts, tables.purchases, tables.read("stock_policy")
    )


def _load_kitchens(spark: SparkSession, data_dir: str) -> losses.Kitchens:
    tables = Tables(spark, data_dir)
    return losses.Kitchens(
        tables.kitchen_sales, tables.kitchen_counts, tables.kitchen_receipts
    )
