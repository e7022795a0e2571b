"""Tests for passage deduplication and the underlying partitioned suffix tree."""

import random
from bisect import bisect_right
from collections import Counter

import pytest

from larder.llm import queries
from larder.llm.substring_dedup import remove_repeated_passages
from larder.llm.suffix_tree import (
    branching_depths,
    group_prefixes,
    internal_nodes,
    left_extensions,
)
from tests.llm.brute_force import sha256, remove_duplicate_passages
from tests.llm.corpora import (
    collect_sorted,
    create_documents_df,
    make_edge_case_rows,
    generate_overlapping_rows,
    generate_text,
    read_table_rows,
)


def test_extends_frequent_prefixes_until_groups_fit_size_limit():
    rng = random.Random(1)
    sample = sorted(
        (rng.choice(("", "of the same ")) + generate_text(rng, 3)).encode()
        for _ in range(2000)
    )
    prefixes = group_prefixes(sample, 50)
    assert prefixes == sorted(prefixes)
    assert (
        max(Counter(bisect_right(prefixes, suffix) for suffix in sample).values()) <= 50
    )
    assert min(map(len, prefixes)) < 4 < len("of the same ") < max(map(len, prefixes))
    assert len(prefixes) <= 2 * 2000 / 50


def test_internal_nodes_match_suffix_branch_points():
    depths = branching_depths([b"a b c ", b"a b d ", b"a bc ", b"x y ", b"x y "])
    assert depths == [0, 2, 1, 0, 2]
    assert list(internal_nodes(depths)) == [(2, 0, 2), (1, 0, 3), (2, 3, 5)]


def test_left_extensions_match_only_earlier_documents():
    assert dict(
        left_extensions([b"c b a ", b"c b a ", b"c x ", b"c b z "], [7, 7, 1, 9])
    ) == {0: 1, 1: 1, 3: 2}


def test_matches_windows_against_original_input_ignoring_whitespace_differences(spark):
    rows = [
        (1, "a b c"),
        (2, "a\tb\n c d"),
        (3, "b c d e"),
        (4, "A b c"),
        (5, "x y z x y z"),
    ]
    assert collect_sorted(
        remove_repeated_passages(create_documents_df(spark, rows), 3)
    ) == [
        (1, 3, [], "a b c"),
        (2, 4, [(0, 3)], "d"),
        (3, 4, [(0, 3)], "e"),
        (4, 3, [], "A b c"),
        (5, 6, [], "x y z x y z"),
    ]


@pytest.mark.parametrize("window", [50, 6])
def test_overlapping_documents_match_brute_force(spark, tiny_shards, window):
    rows = generate_overlapping_rows(window)
    assert collect_sorted(
        remove_repeated_passages(create_documents_df(spark, rows), window)
    ) == remove_duplicate_passages(rows, window)


def test_skewed_passage_split_across_groups_matches_brute_force(spark, tiny_shards):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{generate_text(rng, 4, 2)} the same five words here {generate_text(rng, 4, 2)}",
        )
        for n in range(900)
    ]
    assert collect_sorted(
        remove_repeated_passages(create_documents_df(spark, rows), 9)
    ) == remove_duplicate_passages(rows, 9)


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows(),
        [],
        [(1, None)],
        [(1, "a " * 90_000), (2, "b " + "a " * 90_000)],
    ],
    ids=len,
)
def test_edge_cases_match_brute_force(spark, rows):
    assert collect_sorted(
        remove_repeated_passages(create_documents_df(spark, rows))
    ) == remove_duplicate_passages(rows)


def test_query_matches_brute_force(spark, medium_tables):
    expected = remove_duplicate_passages(
        read_table_rows(medium_tables, "documents", "doc_id", "text")
    )
    assert collect_sorted(queries.substring_dedup(spark, medium_tables)) == [
        (
            doc_id,
            n_words,
            n_words - len(deduped_text.encode().split()),
            sha256(deduped_text),
        )
        for doc_id, n_words, _, deduped_text in expected
    ]
