"""Tests for byte-level deduplication and the underlying merge of front-coded runs."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from larder.llm import queries
from larder.llm.arrays import sizes_to_offsets
from larder.llm.loser_tree import common_prefix_lengths, front_encode, merge_runs
from larder.llm.suffix_array_dedup import remove_repeated_bytes
from tests.llm.brute_force import sha256, remove_duplicate_byte_spans
from tests.llm.corpora import (
    collect_sorted,
    create_documents_df,
    make_edge_case_rows,
    generate_overlapping_rows,
    generate_text,
    read_table_rows,
)


@given(
    st.lists(
        st.lists(st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4)).map(
            sorted
        ),
        min_size=1,
    )
)
def test_loser_tree_returns_sorted_keys_and_common_prefix_lengths(runs):
    keys = np.array([key for run in runs for key in run], np.uint8).reshape(-1, 4)
    offsets = sizes_to_offsets(list(map(len, runs)))
    prefix_lengths, suffixes = front_encode(keys, offsets)
    merged, order, merged_prefix_lengths = merge_runs(
        prefix_lengths, suffixes.tobytes(), offsets.tolist(), 4
    )
    assert merged.tolist() == keys[order].tolist() == sorted(keys.tolist())
    assert merged_prefix_lengths.tolist() == common_prefix_lengths(merged).tolist()


def test_front_coding_omits_common_prefix_within_run():
    keys = np.frombuffer(b"carecartcatscats", np.uint8).reshape(-1, 4)
    prefix_lengths, suffixes = front_encode(keys, np.array([0, 3, 4]))
    assert (prefix_lengths.tolist(), suffixes.tobytes()) == (
        [0, 3, 2, 0],
        b"carettscats",
    )


def test_matches_use_original_input_and_respect_document_boundaries(spark):
    rows = [
        (1, "abcde"),
        (2, "xbcdey"),
        (3, "cdeyz"),
        (4, "dexb e\nxb"),
        (5, "mnopmnop"),
    ]
    assert collect_sorted(
        remove_repeated_bytes(create_documents_df(spark, rows), 4)
    ) == [
        (1, 5, [], b"abcde"),
        (2, 6, [(1, 5)], b"xy"),
        (3, 5, [(0, 4)], b"z"),
        (4, 9, [], b"dexb e\nxb"),
        (5, 8, [], b"mnopmnop"),
    ]


@pytest.mark.parametrize("length", [50, 9])
def test_overlapping_documents_match_brute_force(spark, tiny_shards, length):
    rows = generate_overlapping_rows(length)
    assert collect_sorted(
        remove_repeated_bytes(create_documents_df(spark, rows), length)
    ) == remove_duplicate_byte_spans(rows, length)


def test_skewed_ngram_is_split_across_ranges_without_data_loss(spark, tiny_shards):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{generate_text(rng, 2, 3)} the same forty bytes in all the rows {generate_text(rng, 2, 3)}",
        )
        for n in range(900)
    ]
    assert collect_sorted(
        remove_repeated_bytes(create_documents_df(spark, rows))
    ) == remove_duplicate_byte_spans(rows)


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows(),
        [],
        [(1, None)],
        [(1, "a" * 300_000), (2, "b" + "a" * 300_000)],
    ],
    ids=len,
)
def test_edge_cases_match_brute_force(spark, rows):
    assert collect_sorted(
        remove_repeated_bytes(create_documents_df(spark, rows))
    ) == remove_duplicate_byte_spans(rows)


def test_texts_are_shuffled_once(spark):
    result = remove_repeated_bytes(
        create_documents_df(spark, generate_overlapping_rows(1))
    )
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (final_plan.count("MapInArrow"), final_plan.count("ReusedExchange")) == (
        1,
        2,
    )


def test_query_matches_brute_force(spark, medium_tables):
    expected = remove_duplicate_byte_spans(
        read_table_rows(medium_tables, "documents", "doc_id", "text")
    )
    assert collect_sorted(queries.suffix_array_dedup(spark, medium_tables)) == [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in expected
    ]
