"""Market basket analysis, treating each sales document as a basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import safe_divide
from larder.plans.pairs import count_cooccurrences
from larder.plans.skew import join_lookup
from larder.session import materialize

MAIN_CATEGORY = "Main"
ATTACHED_CATEGORIES = ("Topping", "Side", "Drink", "Dessert")
MIN_BASKETS = 3


def compute_main_dish_attach_rates(sale_lines: DataFrame) -> DataFrame:
    """Compute the share of each main dish's documents that also contain a topping, side, drink or dessert."""
    category = F.col("category")
    dish_name = F.when(category == MAIN_CATEGORY, F.lower("product_name")).alias(
        "product_name"
    )
    items = materialize(
        _filter_basket_lines(sale_lines)
        .select("document_number", category, dish_name)
        .distinct()
    )
    attach_flags = items.groupBy("document_number").agg(
        *(
            F.max((category == name).cast("int")).alias(name)
            for name in ATTACHED_CATEGORIES
        )
    )
    main_dishes = items.filter(category == MAIN_CATEGORY)
    joined = join_lookup(
        main_dishes,
        attach_flags,
        ["document_number"],
        ["document_number", "product_name"],
    )
    return joined.groupBy("product_name").agg(
        F.count("*").alias("documents"),
        *(F.avg(name).alias(f"{name.lower()}_rate") for name in ATTACHED_CATEGORIES),
    )


def find_products_sold_together(
    sales: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` documents, with their lift."""
    valid_lines = _filter_basket_lines(sales).filter(F.isnotnull("product_name"))
    items = materialize(
        valid_lines.select(
            F.col("document_number").alias("group"), F.col("product_name").alias("item")
        ).distinct()
    )
    # Prune the long tail early: a product below the minimum support cannot be part of a frequent pair.
    frequent = materialize(
        items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    pairs = count_cooccurrences(
        join_lookup(items, frequent, ["item"], ["group", "item"], "left_semi"),
        min_baskets,
    )
    total_baskets = items.agg(F.count_distinct("group")).scalar()
    for side in "ab":
        basket_counts = frequent.toDF(f"item_{side}", f"baskets_{side}")
        pairs = join_lookup(
            materialize(pairs), basket_counts, [f"item_{side}"], ["item_a", "item_b"]
        )
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        "baskets_a",
        "baskets_b",
        F.col("shared").alias("baskets_both"),
        (
            safe_divide("shared", "baskets_a") * safe_divide(total_baskets, "baskets_b")
        ).alias("lift"),
    )


def _filter_basket_lines(sales: DataFrame) -> DataFrame:
    """Keep lines with a document number and a positive quantity, which excludes refunds."""
    return sales.filter("document_number IS NOT NULL AND qty_sold > 0")
