"""Tests for the size-aware Jaccard similarity join."""

import random
from itertools import combinations

import pytest

from larder.llm import queries
from larder.llm.jaccard_join import SUBSET_COST, choose_size_boundary, jaccard_join
from tests.llm.brute_force import find_jaccard_components, shingles
from tests.llm.corpora import (
    collect_sorted,
    apply_random_edits,
    create_documents_df,
    make_edge_case_rows,
    generate_overlapping_rows,
    generate_text,
    read_table_rows,
)


def test_size_boundary_minimises_total_cost():
    assert choose_size_boundary([]) == 0
    costs = [
        (size, 10, n_subsets * SUBSET_COST)
        for size, n_subsets in ((40, 400), (3, 20), (5, 900))
    ]
    assert choose_size_boundary(costs[:2]) == 0
    assert choose_size_boundary(costs) == 5


@pytest.mark.parametrize("boundary", [0, 8, 1000])
def test_small_and_large_sets_match_brute_force_at_any_boundary(
    spark, tiny_shards, boundary
):
    # The last three rows have 4, 5 and 7 shingles: ids 1 and 2 are exactly at the 80% threshold, and id 3 is below it.
    rows = [
        *generate_overlapping_rows(3),
        (1, "a b c d e f g h"),
        (2, "A b c d e f g h i"),
        (3, "a b c d e f g h i j k"),
    ]
    expected = find_jaccard_components(rows)
    assert {(1, 4, 1), (2, 5, 1), (3, 7, 3)} < set(expected)
    assert (
        collect_sorted(
            jaccard_join(
                create_documents_df(spark, rows), boundary=boundary
            ).components()
        )
        == expected
    )


def test_large_near_duplicate_cluster_stays_connected_without_emitting_all_pairs(
    spark, tiny_groups
):
    rng = random.Random(1)
    texts = [generate_text(rng, 100)]
    texts += [
        apply_random_edits(rng, texts[0], rng.choice((1, 1, 1, 2, 4)))
        for _ in range(400)
    ]
    texts += [apply_random_edits(rng, rng.choice(texts), 1) for _ in range(100)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result = jaccard_join(create_documents_df(spark, rows))
    assert collect_sorted(result.components()) == find_jaccard_components(rows)
    sets = {doc_id: shingles(text.encode().lower().split(), 5) for doc_id, text in rows}
    links = result.links.collect()
    assert len(links) < 10 * len(rows)
    assert all(
        similarity == len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b, similarity in links
    )


def test_every_pair_option_returns_all_similar_pairs_of_distinct_sets(spark):
    rng = random.Random(3)
    original = generate_text(rng, 100)
    rows = [
        (0, original),
        (1, original.replace("w", "W")),
        *((n, apply_random_edits(rng, original, 1)) for n in range(2, 80)),
    ]
    result = jaccard_join(create_documents_df(spark, rows), every_pair=True)
    sets = {
        doc_id: shingles(text.encode().lower().split(), 5)
        for doc_id, text in rows
        if doc_id != 1
    }
    expected = [
        [a, b]
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert sorted(sorted(link[:2]) for link in result.links.collect()) == expected
    assert collect_sorted(result.copies) == [(0, 1)]


def test_small_vocabulary_matches_brute_force_at_custom_threshold(spark):
    rng = random.Random(2)
    rows = [(n, generate_text(rng, rng.randrange(1, 14), 12)) for n in range(500)]
    assert collect_sorted(
        jaccard_join(create_documents_df(spark, rows), 55, 1).components()
    ) == find_jaccard_components(rows, 55, 1)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=len)
def test_edge_cases_match_brute_force(spark, rows):
    assert collect_sorted(
        jaccard_join(create_documents_df(spark, rows)).components()
    ) == find_jaccard_components(rows)


def test_query_matches_brute_force(spark, small_tables):
    expected = find_jaccard_components(
        read_table_rows(small_tables, "documents", "doc_id", "text")
    )
    assert collect_sorted(queries.jaccard_components(spark, small_tables)) == expected
