"""Tests for BPE encoding of deduplicated chunks, compared with whole-text encoding by the tokenizers library."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.llm import bpe, queries
from larder.llm.texts import Texts
from larder.llm.vocabulary import Vocabulary
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    collect_sorted,
    create_documents_df,
    make_edge_case_rows,
    generate_overlapping_rows,
    generate_text,
    read_table_rows,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    " ",
    "\u3000",
    "\x1c",
    "'",
    "s",
    "ll",
    "the",
    "é",
    "語",
    "😀",
    "12",
    "!",
]
FRAGMENTS += ["<|", "endoftext", "|>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def pieces(vocabulary) -> list[bytes]:
    return vocabulary.pieces.to_pylist()


def whole(vocabulary, text):
    return vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids


def split_into_chunks(text):
    data = np.frombuffer(f"{text}\n".encode(), np.uint8)
    return bpe.Chunks.of(
        Texts(np.array([1]), data, np.array([0, len(data)])), 128
    ).contents


def test_rolling_hashes_match_sequential_gear_hash():
    data = np.frombuffer(random.Random(1).randbytes(100), np.uint8)
    expected = [0]
    for byte in data:
        expected.append((2 * expected[-1] + int(bpe.GEAR_TABLE[byte])) % 2**32)
    assert bpe.rolling_hashes(data).tolist() == expected[1:]


def test_chunk_boundaries_are_shift_resistant():
    passage = generate_text(random.Random(1), 30_000)
    chunks = split_into_chunks(passage)
    shifted_chunks = split_into_chunks(f"Some other start. {passage}")
    assert "".join(chunk.decode() for chunk in chunks) == passage
    assert len(set(chunks) - set(shifted_chunks)) <= 3 < 1000 < len(chunks)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=12).map("".join),
        max_size=8,
    )
)
def test_repairs_arbitrary_chunk_boundaries(vocabulary, pieces, chunks):
    repaired = bpe.repair_chunk_boundaries(
        vocabulary, pieces, [vocabulary.encode(chunk.encode()) for chunk in chunks]
    )
    assert repaired.tolist() == whole(vocabulary, "".join(chunks))


def test_fast_encoder_matches_tokenizer_on_supported_characters(vocabulary):
    characters = [chr(code) for code in (*range(0xD800), *range(0xE000, 0x10000))]
    characters = [
        character
        for character in characters
        if not vocabulary.needs_tokenizer.search(character)
    ]
    assert vocabulary.fast is not None
    for start in range(0, len(characters), 2000):
        text = "".join(
            f"  {character}'s1{character}23"
            for character in characters[start : start + 2000]
        )
        assert vocabulary.encode(text.encode()).tolist() == whole(vocabulary, text)


@pytest.mark.parametrize(
    "rows",
    [
        generate_overlapping_rows(5),
        [*make_edge_case_rows(), (20, " " * 70_000), (21, "ab" * 40_000)],
        [],
    ],
    ids=len,
)
def test_chunked_encoding_matches_whole_text_and_round_trips(spark, vocabulary, rows):
    encoded_df = bpe.encode(
        create_documents_df(spark, rows), vocabulary, chunk_bytes=48
    )
    decoded_df = bpe.decode(
        encoded_df.withColumns({"tokens": F.col("ids"), "text": F.lit("stale")}),
        vocabulary,
    )
    expected = [
        (doc_id, whole(vocabulary, text), text or "")
        for doc_id, text in rows
        if doc_id is not None
    ]
    assert collect_sorted(decoded_df) == sorted(expected)


def test_decode_skips_unknown_tokens_and_replaces_invalid_utf8(spark, vocabulary):
    truncated_ids = whole(vocabulary, "a😀")[:-1]
    rows = [
        (1, None),
        (2, [None, -1, 10**6, *whole(vocabulary, "hi")]),
        (3, truncated_ids),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "n int, ids array<int>"), vocabulary
    )
    assert collect_sorted(decoded_df) == [
        (1, ""),
        (2, "hi"),
        (3, vocabulary.tokenizer.decode(truncated_ids)),
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_matches_tokenizers_library(spark, vocabulary, small_tables):
    expected = []
    for doc_id, text in read_table_rows(small_tables, "documents", "doc_id", "text"):
        ids = whole(vocabulary, text)
        decoded = vocabulary.tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    assert collect_sorted(queries.bpe_round_trip(spark, small_tables)) == sorted(
        expected
    )
