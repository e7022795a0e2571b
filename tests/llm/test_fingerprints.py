"""Tests for bottom-k sketches, compared with exact shingle sets."""

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from larder.llm.fingerprints import BottomK, sketch_from_hex, sketch_to_hex
from tests.llm.brute_force import shingles
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text

SKETCHER = BottomK()


def compare_sketches(spark, pairs):
    a, b = F.col("a"), F.col("b")
    texts_df = spark.createDataFrame(pairs, "a string, b string")
    sketches_df = texts_df.withColumns(
        {"a": SKETCHER.sketch(a), "b": SKETCHER.sketch(b)}
    )
    return sketches_df.select(
        SKETCHER.resemblance(a, b),
        SKETCHER.containment(a, b),
        SKETCHER.distinct_count(a),
    ).collect()


def test_estimates_are_exact_for_short_empty_and_null_texts(spark):
    pairs = [("a b c d e f", "A  b\nc d e f g h"), ("a b", "a b c"), ("ab c", "a bc")]
    pairs += [(None, " "), ("", "a"), ("a", "")]
    assert compare_sketches(spark, pairs) == [
        (0.5, 1, 2),
        (0, 0, 1),
        (0, 0, 1),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]
    assert compare_sketches(spark, []) == []


def test_estimates_are_accurate_and_unbiased_for_long_texts(spark):
    rng = random.Random(1)
    shared_passages = [generate_text(rng, rng.randrange(200, 3000)) for _ in range(60)]
    pairs = [
        (
            f"{generate_text(rng, 500)} {passage}",
            f"{passage} {generate_text(rng, 1500)}",
        )
        for passage in shared_passages
    ]
    errors = []
    for pair, (resemblance, containment, count) in zip(
        pairs, compare_sketches(spark, pairs)
    ):
        a, b = (shingles(text.lower().split(), 5) for text in pair)
        errors.append(
            (
                resemblance - len(a & b) / len(a | b),
                containment - len(a & b) / len(a),
                count / len(a) - 1,
            )
        )
    for metric_errors in zip(*errors):
        assert mean(metric_errors) == pytest.approx(0, abs=0.03)
        assert mean(map(abs, metric_errors)) < 0.1


def test_merged_partial_sketches_equal_full_text_sketch(spark):
    words = generate_text(random.Random(2), 3000).split()
    parts = [(1, " ".join(words[start : start + 104])) for start in range(0, 3000, 100)]
    rows = [*parts, (2, " ".join(words)), (3, None), (None, "a")]
    sketches_df = create_documents_df(spark, rows).withColumn(
        "hash", SKETCHER.sketch(F.col("text"))
    )
    merged = dict(SKETCHER.merge_groups(sketches_df, "doc_id", "hash").collect())
    assert merged[1] == merged[2]
    assert [len(merged[key]) for key in (2, 3, None)] == [SKETCHER.k, 0, 1]
    half_sketches = (
        SKETCHER.sketch(F.lit(" ".join(half))) for half in (words[:1504], words[1500:])
    )
    assert spark.range(1).select(SKETCHER.merge(*half_sketches)).first()[0] == merged[2]


def test_edge_case_sketches_round_trip_through_hex_without_python_udfs(spark, capsys):
    sketches_df = (
        create_documents_df(spark, make_edge_case_rows())
        .repartition(2)
        .withColumn("sketch", SKETCHER.sketch(F.col("text")))
    )
    round_trip_df = sketches_df.select(
        "sketch", sketch_from_hex(sketch_to_hex(F.col("sketch")))
    )
    assert [before == after for before, after in round_trip_df.collect()] == [
        True
    ] * len(make_edge_case_rows())
    round_trip_df.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Pandas", "Arrow")
    )
