"""Find and remove benchmark passages using one FM-index per shard of the training corpus.

Indexes are built on the map side and are independent of the benchmark, so they can be saved and reused for new
benchmarks. Finding passages never shuffles the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import (
    run_length_encode,
    from_binary_array,
    from_list_array,
    merge_spans,
    find_segment_indices,
    expand_ranges,
    group_spans_by_segment,
)
from larder.llm.fm_index import FMIndex
from larder.llm.tasks import (
    SPANS_TYPE,
    Columns,
    map_texts,
    get_shard_bytes,
    stored,
    make_table_builder,
)
from larder.llm.texts import (
    ALPHANUMERIC_TABLE,
    Texts,
    lowercase_ascii,
    split_words,
    remove_positions,
)
from larder.plans.projection import union_all

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
INDEX_SCHEMA = "doc_ids array<long>, offsets array<long>, vocabulary binary, bits binary, samples binary"
END_OF_DOCUMENT, FIRST_WORD = 1, 2
SHARDS_PER_PHRASE_BLOCK = 4

_MATCHES_SCHEMA = f"shard long, row int, doc_id long, n_words long, spans {SPANS_TYPE}, item_ids array<string>"


def build_indexes(docs: DataFrame) -> DataFrame:
    """Build one row per shard with its document ids, vocabulary and word-level FM-index.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """
    return map_texts(docs, _index_shard, INDEX_SCHEMA)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Search the documents for every n-gram of ``window`` words in the benchmark items.

    ``benchmark`` has ``item_id`` and ``text``. Shorter items are matched in full, and items with no words are ignored.
    Returns each document's ``doc_id``, ``n_words``, the merged ``spans`` of matched words (half-open, zero-based)
    and the distinct matching ``item_ids`` as sorted strings. Items with a null id still produce spans. Null text has
    no words, rows with a null ``doc_id`` are dropped, duplicate rows each produce a result, and other columns are
    ignored.

    Phrases are measured first to bound the broadcast size. If the benchmark fits in one block, each index is searched
    by the task that builds it. Otherwise the indexes are materialized and searched once per block of phrases.
    """
    blocks = _build_phrase_blocks(benchmark, window)
    if len(blocks) > 1:
        return _search_blocks(build_indexes(docs), blocks)
    phrases_bc = _broadcast_phrases(blocks[0])
    build_table = make_table_builder(f"{INDEX_SCHEMA}, shard long")

    def index_and_search(texts: Texts) -> Columns:
        return _search_shard(
            _Phrases(**phrases_bc.value),
            build_table({**_index_shard(texts), "shard": [0]}),
        )

    return map_texts(docs, index_and_search, _MATCHES_SCHEMA).drop("shard", "row")


def search_indexes(
    indexes: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Like ``find_contamination``, but search the output of ``build_indexes`` without needing the source text."""
    return _search_blocks(indexes, _build_phrase_blocks(benchmark, window))


def remove_spans(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Remove the words in each document's contaminated spans, along with their trailing separators.

    All columns are preserved, and text without spans is unchanged. Rows sharing an id use the union of their spans.
    """
    positions = F.flatten(
        F.transform("spans", lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    matches = (
        contamination.filter(F.size("spans") > 0)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_set(positions)).alias("hit"))
    )
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        matches, "doc_id", "left"
    )
    words = F.regexp_extract_all(
        "row.text", F.lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0
    )
    joined = joined.withColumn("pieces", F.when(F.col("hit").isNotNull(), words))
    cleaned_text = F.array_join(remove_positions(F.col("pieces"), F.col("hit")), "")
    text = F.coalesce(
        F.concat(F.regexp_extract("row.text", f"^[{SEPARATORS}]*", 0), cleaned_text),
        "row.text",
    )
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _index_shard(texts: Texts) -> Columns:
    words = texts.words(ALPHANUMERIC_TABLE)
    encoded = pc.dictionary_encode(words.to_arrow())
    symbols = np.insert(
        encoded.indices.to_numpy() + FIRST_WORD, words.doc_offsets[1:], END_OF_DOCUMENT
    )
    bits, samples = FMIndex.of(symbols).to_bytes()
    return {
        "doc_ids": [texts.ids],
        "offsets": [words.doc_offsets + np.arange(len(words.doc_offsets))],
        "vocabulary": [
            encoded.dictionary.buffers()[2].to_pybytes() if len(encoded) else b""
        ],
        "bits": [bits],
        "samples": [samples],
    }


def _extract_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Extract each item's distinct n-grams of ``window`` words, with a space after every word."""
    words = F.regexp_extract_all(
        lowercase_ascii(F.col("text")), F.lit(f"[^{SEPARATORS}]+"), 0
    )
    items = benchmark.select(
        F.col("item_id").cast("string"), words.alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    phrases = F.transform(
        starts,
        lambda start: F.concat_ws(" ", F.slice("words", start, window), F.lit("")),
    )
    return items.select("item_id", F.explode(F.array_distinct(phrases)).alias("phrase"))


@dataclass(frozen=True)
class _Phrases:
    """Distinct phrases encoded as word indices into ``vocabulary``, with the ``items`` containing each phrase."""

    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    items: pa.Array

    @classmethod
    def of(cls, phrases: DataFrame) -> "_Phrases":
        table = (
            phrases.groupBy("phrase")
            .agg(F.collect_set("item_id").alias("items"))
            .toArrow()
        )
        words = split_words(*from_binary_array(table["phrase"]), ALPHANUMERIC_TABLE)
        encoded = pc.dictionary_encode(words.to_arrow())
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            words.doc_offsets,
            table["items"].combine_chunks(),
        )


def _build_phrase_blocks(benchmark: DataFrame, window: int) -> list[DataFrame]:
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    phrases = _extract_phrases(benchmark, window)
    total_bytes = (
        phrases.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "phrase", "item_id")))
        ).first()[0]
        or 1
    )
    num_blocks = math.ceil(
        total_bytes
        / (SHARDS_PER_PHRASE_BLOCK * get_shard_bytes(benchmark.sparkSession))
    )
    if num_blocks == 1:
        return [phrases]
    phrases = stored(
        phrases.withColumn(
            "block", F.pmod(F.xxhash64("phrase", "item_id"), F.lit(num_blocks))
        ),
        "phrases",
    )
    return [phrases.filter(F.col("block") == block) for block in range(num_blocks)]


def _broadcast_phrases(phrases: DataFrame) -> Broadcast:
    return phrases.sparkSession.sparkContext.broadcast(vars(_Phrases.of(phrases)))


def _search_blocks(indexes: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    if len(blocks) == 1:
        return _search(indexes.withColumn("shard", F.lit(0)), blocks[0]).drop(
            "shard", "row"
        )
    indexes = stored(
        indexes.withColumn("shard", F.monotonically_increasing_id()), "fm-indexes"
    )
    first, *rest = (_search(indexes, phrases) for phrases in blocks)
    matches = union_all(first, *(result.filter(F.size("spans") > 0) for result in rest))
    merged = matches.groupBy("shard", "row", "doc_id", "n_words").agg(
        F.sort_array(F.flatten(F.collect_list("spans.start"))).alias("starts"),
        F.sort_array(F.flatten(F.collect_list("spans.end"))).alias("ends"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
    return merged.select(
        "doc_id",
        "n_words",
        _merge_spans(F.col("starts"), F.col("ends")).alias("spans"),
        "item_ids",
    )


def _search(indexes: DataFrame, phrases: DataFrame) -> DataFrame:
    phrases_bc = _broadcast_phrases(phrases)
    build_table = make_table_builder(_MATCHES_SCHEMA)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from build_table(
                    _search_shard(_Phrases(**phrases_bc.value), batch[row : row + 1])
                ).to_batches()

    return indexes.mapInArrow(search_shards, _MATCHES_SCHEMA)


def _search_shard(phrases: _Phrases, shard: pa.RecordBatch | pa.Table) -> Columns:
    (doc_ids, _), (offsets, _) = from_list_array(shard["doc_ids"]), from_list_array(
        shard["offsets"]
    )
    index = FMIndex.from_bytes(
        int(offsets[-1]) + 1, shard["bits"][0].as_py(), shard["samples"][0].as_py()
    )
    vocabulary = split_words(
        *from_binary_array(shard["vocabulary"]), ALPHANUMERIC_TABLE
    ).to_arrow()
    phrase_word_ids = (
        pc.index_in(vocabulary, phrases.vocabulary).fill_null(-1).to_numpy()
    )
    symbols = np.full(len(phrases.vocabulary), -1)
    symbols[phrase_word_ids[phrase_word_ids >= 0]] = (
        np.flatnonzero(phrase_word_ids >= 0) + FIRST_WORD
    )

    first_rows, counts = index.search(symbols[phrases.words], phrases.offsets)
    starts = index.locate(expand_ranges(first_rows, counts))
    phrase_ids = np.arange(len(counts)).repeat(counts)
    order = np.argsort(starts)
    starts = starts[order]
    phrase_ids = phrase_ids[order]

    item_ids = [[] for _ in doc_ids]
    rows, match_offsets = run_length_encode(find_segment_indices(offsets, starts))
    for row, (start, end) in zip(rows, pairwise(match_offsets)):
        item_ids[row] = (
            phrases.items.take(np.unique(phrase_ids[start:end]))
            .flatten()
            .unique()
            .sort()
            .to_pylist()
        )
    return {
        "shard": np.full(len(doc_ids), shard["shard"][0].as_py()),
        "row": np.arange(len(doc_ids)),
        "doc_id": doc_ids,
        "n_words": np.diff(offsets) - 1,
        "spans": group_spans_by_segment(
            *merge_spans(starts, starts + np.diff(phrases.offsets)[phrase_ids]), offsets
        ),
        "item_ids": item_ids,
    }


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge spans given independently sorted starts and ends. A start after the previous end begins a new span."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)
