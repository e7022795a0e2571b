"""Loaders for user-supplied configuration: required stock levels, pack sizes and menu rules."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import QUANTITY_TYPE, parse_number
from larder.sources.columns import project_columns
from larder.sources.csv_files import scan_csv

QuantityByIngredient = Mapping[str, float | Decimal]


def lookup_order_multiple(
    required_stock: DataFrame, pack_sizes: DataFrame
) -> DataFrame:
    """Build the policy by joining each ingredient's ``required_stock`` to its ``order_multiple`` (default 1)."""
    return _with_default_multiple(required_stock.join(pack_sizes, "ingredient", "left"))


def create_policy_table(
    spark: SparkSession,
    required_stock: QuantityByIngredient,
    pack_sizes: QuantityByIngredient | None = None,
) -> DataFrame:
    """Build the policy from dictionaries, for stock levels that are defined in code."""

    def to_dataframe(quantities: QuantityByIngredient, column: str) -> DataFrame:
        rows = [
            (ingredient, Decimal(str(quantity)))
            for ingredient, quantity in quantities.items()
        ]
        return spark.createDataFrame(
            rows, f"ingredient string, {column} {QUANTITY_TYPE}"
        )

    return lookup_order_multiple(
        to_dataframe(required_stock, "required_stock"),
        to_dataframe(pack_sizes or {}, "order_multiple"),
    )


def read_policy(spark: SparkSession, path: str) -> DataFrame:
    """Read the policy from a CSV file with ``ingredient``, ``required_stock`` and optional ``order_multiple``."""
    raw_df = project_columns(
        scan_csv(spark, path),
        path,
        ["ingredient", "required_stock"],
        ["order_multiple"],
    )
    valid_df = raw_df.filter(F.isnotnull("ingredient"))
    if duplicate := valid_df.groupBy("ingredient").count().filter("count > 1").first():
        raise ValueError(f"{path} lists {duplicate.ingredient!r} more than once")
    parsed_df = valid_df.withColumns(
        {
            name: parse_number(F.col(name))
            for name in ("required_stock", "order_multiple")
        }
    )
    return _with_default_multiple(parsed_df)


def read_menu_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read menu rules from a CSV file with ``rule_no``, ``keyword``, ``category`` and optional boolean ``at_start``."""
    raw_df = project_columns(
        scan_csv(spark, path), path, ["rule_no", "keyword", "category"], ["at_start"]
    )
    return raw_df.withColumns(
        {
            "rule_no": F.col("rule_no").cast("bigint"),
            "keyword": F.coalesce("keyword", F.lit("")),
            "at_start": F.coalesce(F.col("at_start").cast("boolean"), F.lit(False)),
        }
    )


def _with_default_multiple(policy: DataFrame) -> DataFrame:
    order_multiple = (
        F.coalesce("order_multiple", F.lit(1))
        .cast(QUANTITY_TYPE)
        .alias("order_multiple")
    )
    return policy.select(
        "ingredient", F.col("required_stock").cast(QUANTITY_TYPE), order_multiple
    )
