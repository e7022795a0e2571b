"""Consumption recomputed after correcting the errors that the data quality checks can detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import normalize_text
from larder.models.miscounts import suspect_counts
from larder.operators.consumption import compute_stock_consumption
from larder.operators.quality import find_duplicate_purchases
from larder.operators.spelling import count_ingredient_names
from larder.plans.edit_distance import match_within_two_edits
from larder.plans.skew import join_lookup
from larder.session import materialize

# The intended name must be at least this many times as frequent as its misspelling.
MIN_FREQUENCY_RATIO = 10


def compute_repaired_consumption(
    counts: DataFrame, purchases: DataFrame, policy: DataFrame
) -> DataFrame:
    """Run ``compute_stock_consumption`` after three cleaning steps, each of which makes the next more reliable.

    Misspelt names are mapped to their policy ingredient, order lines are deduplicated, and suspect counts are
    replaced with their proposed values. The corrections are heuristic, so audits should use the recorded figures.
    """
    corrections = materialize(
        find_misspellings(
            materialize(count_ingredient_names(counts, purchases)), policy
        )
    )

    def correct_spelling(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, corrections, ["ingredient"], ["row_id"], "left")
        corrected = joined.withColumn(
            "ingredient", F.coalesce("intended", "ingredient")
        )
        return materialize(corrected.drop("intended"))

    corrected_purchases = correct_spelling(purchases)
    deduplicated_purchases = materialize(
        corrected_purchases.join(
            find_duplicate_purchases(corrected_purchases), "row_id", "left_anti"
        )
    )
    scored_counts = suspect_counts(correct_spelling(counts), deduplicated_purchases)
    corrected_counts = materialize(
        scored_counts.selectExpr(
            "row_id", "ingredient", "proposed_stock AS stock", "date"
        )
    )
    return compute_stock_consumption(corrected_counts, deduplicated_purchases)


def find_misspellings(name_counts: DataFrame, policy: DataFrame) -> DataFrame:
    """Return the names from ``count_ingredient_names`` that are safe to correct, each with its ``intended`` name.

    Normalized policy keys are the canonical names. A misspelling is not a key itself, has a unique nearest key within
    two edits, is much less frequent than that key, and has the same digits, since numbers distinguish stores and sizes.
    """
    policy_keys = policy.select(
        normalize_text(F.col("ingredient")).alias("key")
    ).distinct()
    unmatched_names = name_counts.toDF("name", "own_rows").join(
        policy_keys.toDF("name"), "name", "left_anti"
    )
    nearest_matches = (
        match_within_two_edits(unmatched_names.select("name"), policy_keys)
        .groupBy("name")
        .agg(
            F.min(F.struct("distance", "key"))["key"].alias("intended"),
            F.max(F.struct(F.negative("distance"), "key"))["key"].alias("rival"),
        )
    )
    has_same_digits = F.regexp_replace("name", r"\D", "") == F.regexp_replace(
        "intended", r"\D", ""
    )
    unambiguous_matches = nearest_matches.filter(
        (F.col("intended") == F.col("rival")) & has_same_digits
    ).join(unmatched_names, "name")
    with_frequencies = unambiguous_matches.join(
        name_counts.toDF("intended", "intended_rows"), "intended"
    )
    misspellings = with_frequencies.filter(
        MIN_FREQUENCY_RATIO * F.col("own_rows") <= F.col("intended_rows")
    )
    return misspellings.selectExpr("name AS ingredient", "intended")
