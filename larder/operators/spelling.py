"""Fuzzy matching for misspelt ingredient names, which split an ingredient's history and fail to join to the policy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans.components import with_components
from larder.plans.edit_distance import build_one_edit_edges, match_within_two_edits
from larder.plans.skew import join_lookup
from larder.session import materialize


def count_ingredient_names(counts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each ingredient name with its combined ``row_count`` across stock counts and purchases."""
    all_names = counts.select("ingredient").union(purchases.select("ingredient"))
    return all_names.groupBy("ingredient").agg(F.count("*").alias("row_count"))


def match_ingredient_names(names: DataFrame, policy: DataFrame) -> DataFrame:
    """Match each name missing from the policy to the nearest policy key within edit distance 2, if any."""
    unmatched = materialize(names.join(policy, "ingredient", "left_anti"))
    matches = match_within_two_edits(
        unmatched.select(F.col("ingredient").alias("name")),
        policy.select(F.col("ingredient").alias("key")),
    )
    nearest = matches.groupBy(F.col("name").alias("ingredient")).agg(
        F.min(F.struct("distance", "key")).alias("best")
    )
    return unmatched.join(nearest, "ingredient", "left").select(
        "ingredient",
        "row_count",
        F.col("best.key").alias("policy_ingredient"),
        "best.distance",
    )


def group_ingredient_spellings(names: DataFrame) -> DataFrame:
    """Cluster names into connected components at edit distance 1, using the most frequent spelling as canonical."""
    names = materialize(names)
    grouped = with_components(
        names,
        "ingredient",
        build_one_edit_edges(names.select(F.col("ingredient").alias("name"))),
    )
    canonical_names = grouped.groupBy("component").agg(
        F.min_by("ingredient", F.struct(F.negative("row_count"), "ingredient")).alias(
            "canonical_name"
        ),
        F.count("*").alias("group_size"),
    )
    return join_lookup(grouped, canonical_names, ["component"], ["ingredient"]).drop(
        "component"
    )
