"""Tests for benchmark decontamination and the underlying FM-index."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from larder.llm import queries
from larder.llm.decontamination import (
    build_indexes,
    find_contamination,
    remove_spans,
    search_indexes,
)
from larder.llm.fm_index import FMIndex, build_suffix_array
from larder.llm.tasks import SHARD_BYTES_CONF
from tests.llm.brute_force import contamination, sha256
from tests.llm.corpora import (
    collect_sorted,
    create_documents_df,
    make_edge_case_rows,
    generate_overlapping_rows,
    read_table_rows,
)

SYMBOLS = st.sampled_from([1, 2, 3, 70_000])


def benchmark(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(SYMBOLS, max_size=40),
    st.integers(1, 6),
    st.lists(SYMBOLS, min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(period, repeats, pattern):
    text = period * repeats
    assert build_suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(len(text) + 1), key=lambda pos: text[pos:]
    )
    index = FMIndex.from_bytes(len(text) + 1, *FMIndex.of(np.array(text)).to_bytes())
    encoded_pattern = np.array([symbol if symbol in text else -1 for symbol in pattern])
    (start,), (count,) = index.search(encoded_pattern, np.array([0, len(pattern)]))
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


def test_finds_and_removes_matches_ignoring_ascii_case_and_punctuation(spark):
    rows = [
        (1, "- So: ONE, two; three four! Done."),
        (2, "one two"),
        (3, "three é"),
        (4, "É"),
        (5, None),
    ]
    docs_df = create_documents_df(spark, rows)
    matches_df = find_contamination(
        docs_df, benchmark(spark, [(9, "one two three four"), (10, "é")]), 3
    )
    assert collect_sorted(matches_df) == [
        (1, 6, [(1, 5)], ["9"]),
        (2, 2, [], []),
        (3, 2, [(1, 2)], ["10"]),
        (4, 1, [], []),
        (5, 0, [], []),
    ]
    cleaned_df = remove_spans(docs_df, matches_df)
    assert cleaned_df.columns == docs_df.columns
    assert dict(collect_sorted(cleaned_df.select("doc_id", "text"))) == dict(rows) | {
        1: "- So: Done.",
        3: "three ",
    }


@pytest.mark.parametrize("size", [1 << 20, 2000])
def test_contamination_matches_brute_force_with_single_or_multiple_blocks(
    spark, set_conf, size
):
    set_conf(SHARD_BYTES_CONF, size)
    rng = random.Random(1)
    rows = generate_overlapping_rows(4) + make_edge_case_rows()
    items = [
        (n, text[rng.randrange(30) :][: rng.randrange(5, 200)])
        for n, (_, text) in enumerate(rows[:40])
    ]
    items += [
        (None, rows[50][1]),
        (41, None),
        (42, "?!"),
        (3, "one"),
        items[0],
        (43, "ab " * 12),
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = benchmark(spark, items)
    for matches_df in (
        find_contamination(docs_df, benchmark_df),
        search_indexes(build_indexes(docs_df), benchmark_df),
    ):
        assert collect_sorted(matches_df) == contamination(rows, items)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_tables_match_brute_force(spark, rows, items):
    docs_df = create_documents_df(spark, rows)
    benchmark_df = benchmark(spark, items)
    for matches_df in (
        find_contamination(docs_df, benchmark_df),
        search_indexes(build_indexes(docs_df), benchmark_df),
    ):
        assert collect_sorted(matches_df) == contamination(rows, items)


def test_query_matches_brute_force(spark, medium_tables):
    rows = read_table_rows(medium_tables, "documents", "doc_id", "text")
    expected = contamination(
        rows, read_table_rows(medium_tables, "benchmark", "item_id", "text")
    )
    assert any(spans for _, _, spans, _ in expected)
    assert collect_sorted(queries.benchmark_contamination(spark, medium_tables)) == [
        (
            doc_id,
            n_words,
            sum(end - start for start, end in spans),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(spans),
            len(spans),
        )
        for doc_id, n_words, spans, item_ids in expected
    ]
