"""Menu category classifier trained on staff-labelled product names.

Each unigram and bigram votes for the categories of the labelled names that contain it. Only terms with
consistent labels and high support get a strong vote, so a dish name outweighs any number of kitchen
names and adjectives. The model is a table of counts, which makes leave-one-out prediction exact: a
name's own labels are subtracted before it is scored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import array_sum, zero_if_null
from larder.functions.text import clean_text
from larder.plans.skew import join_lookup
from larder.session import materialize

# Total evidence per labelled name, split across its labels. Integer weights keep subtraction exact.
EVIDENCE_PER_NAME = 1000
# Smoothing added to a term's total evidence, to down-weight terms that appear in only one name.
UNCERTAINTY_EVIDENCE = EVIDENCE_PER_NAME // 2
SHARPNESS = 4
# Vote total at which a unanimous prediction has a confidence of 0.5.
UNDECIDED_VOTES = 0.1


def learned_product_category(labels: DataFrame, headings: DataFrame) -> DataFrame:
    """Predict a category and confidence for each labelled or sold product name; null if there is no training data.

    Labelled names get leave-one-out predictions, so they can be evaluated without label leakage.
    """
    valid_labels = labels.select(
        clean_text(F.col("product_name")).alias("product_name"), "category"
    ).dropna()
    label_share = F.col("count") / F.sum("count").over(
        Window.partitionBy("product_name")
    )
    sold_names = headings.select(
        clean_text(F.col("heading")).alias("product_name")
    ).dropna()
    names = materialize(
        valid_labels.groupBy("product_name", "category")
        .count()
        .withColumn("evidence", F.ceil(label_share * EVIDENCE_PER_NAME))
        .unionByName(sold_names, allowMissingColumns=True)
        .groupBy("product_name")
        .agg(_evidence_by_category().alias("own"))
    )
    terms = _explode_terms(names)
    best = F.max(F.struct("votes", "category"))
    predictions = (
        _compute_votes(terms, _aggregate_term_evidence(terms))
        .groupBy("product_name")
        .agg(
            best.category.alias("predicted_category"),
            (best.votes / (F.sum("votes") + UNDECIDED_VOTES)).alias("confidence"),
        )
    )
    return names.select("product_name", (F.size("own") > 0).alias("labelled")).join(
        predictions, "product_name", "left"
    )


def _evidence_by_category() -> Column:
    return F.map_from_entries(
        F.collect_list(
            F.when(F.isnotnull("category"), F.struct("category", "evidence"))
        )
    )


def _explode_terms(names: DataFrame) -> DataFrame:
    """Return one row per name and term. Every name includes the empty term, which acts as the category prior."""
    words = F.regexp_extract_all("product_name", F.lit(r"(\$|[\p{L}\p{M}\p{N}]+)"))
    bigrams = F.transform(
        "words",
        lambda word, index: F.concat_ws(
            " ", word, F.get("words", index + 1), F.lit("")
        ),
    )
    terms = F.array_distinct(F.concat(F.array(F.lit("")), "words", bigrams))
    return names.withColumn("words", words).select(
        "product_name", "own", F.explode(terms).alias("term")
    )


def _aggregate_term_evidence(terms: DataFrame) -> DataFrame:
    """Build the model: one row per term, with ``seen`` mapping each category to its total evidence."""
    return (
        terms.select("term", F.explode("own").alias("category", "evidence"))
        .groupBy("term", "category")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy("term")
        .agg(_evidence_by_category().alias("seen"), F.sum("evidence").alias("all_seen"))
    )


def _compute_votes(terms: DataFrame, model: DataFrame) -> DataFrame:
    total_own_evidence = array_sum(F.map_values("own"), "bigint")
    leave_one_out_evidence = F.col("evidence") - zero_if_null(
        F.try_element_at("own", "category")
    )
    vote = (
        leave_one_out_evidence / (F.col("all_others") + UNCERTAINTY_EVIDENCE)
    ) ** SHARPNESS
    return (
        join_lookup(terms, model, ["term"], ["product_name", "term"])
        .withColumn("all_others", F.col("all_seen") - total_own_evidence)
        .select(
            "product_name",
            "own",
            "all_others",
            F.explode("seen").alias("category", "evidence"),
        )
        .filter(leave_one_out_evidence > 0)
        .groupBy("product_name", "category")
        # Sum as decimals so that tie-breaking is deterministic regardless of row order.
        .agg(F.sum(vote.cast("decimal(13,12)")).cast("double").alias("votes"))
    )
