"""Tests for line deduplication and the underlying patience diff."""

import random
from collections import Counter
from itertools import pairwise, takewhile

import pytest
from hypothesis import given
from hypothesis import strategies as st

from larder.llm import queries
from larder.llm.line_dedup import delete_blocks, find_common_blocks
from larder.llm.patience import align, common_blocks
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def count_non_whitespace_chars(lines):
    return len(b"".join("".join(lines).encode().split()).decode())


def find_shared_runs(source, lines, allowed):
    """Yield (start in ``lines``, length) for the longest shared run of ``allowed`` lines from each matching pair."""
    for start in (line_no for line_no, line in enumerate(lines) if line in allowed):
        for source_start in (
            line_no for line_no, line in enumerate(source) if line == lines[start]
        ):
            matches = takewhile(
                lambda pair: pair[0] == pair[1] and pair[0] in allowed,
                zip(source[source_start:], lines[start:]),
            )
            yield start, len(list(matches))


def deduplicate_brute_force(
    rows, max_rare_doc_freq=4, min_block_chars=20, min_frequent_chars=1
):
    """Remove aligned blocks and runs of frequent or blank lines shared with any earlier document."""
    docs = {
        (doc_id, tuple((text or "").split("\n")))
        for doc_id, text in rows
        if doc_id is not None
    }
    doc_freqs = Counter(line for _, lines in docs for line in set(lines))
    frequent_or_blank = {
        line
        for line, count in doc_freqs.items()
        if count > max_rare_doc_freq or not count_non_whitespace_chars([line])
    }
    results = []
    for doc_id, text in rows:
        lines, removed = (text or "").split("\n"), set()
        for source_id, source in docs if doc_id is not None else ():
            if source_id < doc_id and set(lines) & set(source):
                aligned_blocks = [
                    (*block[1:], min_block_chars)
                    for block in common_blocks(source, lines)
                ]
                runs = [
                    (*run, min_frequent_chars)
                    for run in find_shared_runs(source, lines, frequent_or_blank)
                ]
                for start, count, min_chars in aligned_blocks + runs:
                    if (
                        count_non_whitespace_chars(lines[start : start + count])
                        >= min_chars
                    ):
                        removed.update(range(start, start + count))
        deduped_text = (
            "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            )
            if removed
            else text
        )
        results.append((doc_id, len(lines), len(removed), deduped_text))
    return sorted(results, key=repr)


def run_line_dedup(spark, rows, **options):
    docs_df = create_documents_df(spark, rows)
    result_df = delete_blocks(docs_df, find_common_blocks(docs_df, **options))
    assert result_df.select("document.*").columns == docs_df.columns
    return sorted(
        map(
            tuple,
            result_df.select(
                "doc_id", "n_lines", "n_removed", "document.text"
            ).collect(),
        ),
        key=repr,
    )


def test_alignment_anchors_on_unique_lines_and_extends_to_repeated_lines():
    assert common_blocks("xA}B}y", "A}B}z") == [(1, 0, 4)]
    assert common_blocks("ABCD", "CDAB") == [(2, 0, 2)]
    assert common_blocks("A}}}", "}}}A") == [(0, 3, 1)]
    assert common_blocks("x}}y", "z}}w") == common_blocks("", "a") == []


@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_pairs_equal_elements_in_order(a, b):
    matches = align(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))
    assert len(align(a, a)) == len(a)


def test_removes_blocks_from_later_document_unless_short_or_out_of_order(spark):
    rows = [
        (1, "alpha\n\nbeta\ngamma\nok"),
        (2, "new\nalpha\n\nbeta\nmore\nok"),
        (3, "gamma\nx\nalpha\ny\nbeta"),
    ]
    assert run_line_dedup(spark, rows, min_block_chars=4) == [
        (1, 5, 0, rows[0][1]),
        (2, 6, 3, "new\nmore\nok"),
        (3, 5, 2, "gamma\nx\ny"),
    ]


def test_large_duplicate_group_needs_one_alignment_per_duplicate(spark, tiny_groups):
    text = "the first line of every copy\nand the second line"
    blocks_df = find_common_blocks(
        create_documents_df(spark, [(n, f"{text}\n{n}") for n in range(300)])
    )
    assert sorted(blocks_df.select("doc_id", "source_id", "n_lines").collect()) == [
        (n, 0, 2) for n in range(1, 300)
    ]


@pytest.mark.parametrize(
    ("first", "later"),
    [
        ("the header of very many pages\nthe footer of very many pages", "{1}\n{0}"),
        ("the header of very many pages\nbody\nthe header of very many pages", "{0}"),
        ("half a footer\nbody\nthe other half", "\n{0}\n \n{2}\n"),
    ],
    ids=["reversed", "twice", "apart"],
)
def test_removes_frequent_lines_regardless_of_layout_in_first_document(
    spark, first, later
):
    block = later.format(*first.split("\n"))
    rows = [(0, first), *((n, f"start {n}\n{block}\nend {n}") for n in range(1, 8))]
    result = run_line_dedup(spark, rows)
    assert result == deduplicate_brute_force(rows)
    assert result[0][3] == first
    assert [row[3] for row in result[2:]] == [
        f"start {n}\nend {n}" for n in range(2, 8)
    ]


def test_removes_short_lines_only_when_frequent(spark):
    rows = [
        (n, f"start {n}\n{'All rights reserved.' if n < 5 else 'Thank you.'}\nend {n}")
        for n in range(9)
    ]
    expected = [f"start {n}\nend {n}" if 0 < n < 5 else text for n, text in rows]
    assert [row[3] for row in run_line_dedup(spark, rows)] == expected


@pytest.mark.parametrize("long_id", [-1, 10**6], ids=["quoted", "quoting"])
def test_aligns_long_document_with_thousands_of_short_documents(
    spark, set_conf, long_id
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    paragraphs = [f"paragraph number {n} of a long compilation" for n in range(20_000)]
    rows = [
        (long_id, "\n\n".join(paragraphs)),
        *((n, f"{n}\n\n{text}\nend") for n, text in enumerate(paragraphs)),
    ]
    blocks_df = find_common_blocks(create_documents_df(spark, rows)).select(
        "doc_id", "source_id", "n_lines"
    )
    expected = [
        (max(n, long_id), min(n, long_id), 2 if n else 1)
        for n in range(len(paragraphs))
    ]
    last_line_blocks = [(n, 0, 1) for n in range(1, len(paragraphs))]
    assert sorted(blocks_df.collect()) == sorted(expected + last_line_blocks)


def test_shuffled_lines_match_brute_force(spark, tiny_groups):
    rng = random.Random(1)
    line_pool = [generate_text(rng, rng.randrange(7)) for _ in range(400)]
    weights = [1 / rank for rank in range(1, 401)]
    rows = [
        (n, "\n".join(rng.choices(line_pool, weights, k=rng.randrange(12))))
        for n in rng.sample(range(900), 150)
    ]
    assert run_line_dedup(spark, rows) == deduplicate_brute_force(rows)
    assert run_line_dedup(
        spark, rows, min_frequent_chars=20
    ) == deduplicate_brute_force(rows, min_frequent_chars=20)


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows(),
        [],
        [(n, "\n".join(map(str, range(n, 50_000)))) for n in (1, 2)],
    ],
    ids=len,
)
def test_edge_cases_match_brute_force(spark, rows):
    assert run_line_dedup(spark, rows) == deduplicate_brute_force(rows)


def test_query_matches_brute_force(spark, small_tables):
    result_df = queries.line_dedup(spark, small_tables).select(
        "doc_id", "n_lines", "n_removed", "text"
    )
    expected = deduplicate_brute_force(
        read_table_rows(small_tables, "documents", "doc_id", "text")
    )
    assert sorted(map(tuple, result_df.collect()), key=repr) == expected
