"""Lossless suffix sampling and span resolution, shared by the two suffix-based deduplicators.

Indexing every suffix would shuffle the corpus once per position in a window. Instead, each window selects an *anchor*
(its minimizer): the start of its n-gram with the smallest hash. Equal windows select the same n-gram at the same
offset, so the suffixes at anchors, plus a few preceding symbols, cover every duplicate window. Adjacent windows
usually share an anchor, and an anchor whose n-gram is unique in the corpus does not need to be indexed.
Hashes only determine what is indexed; window equality is always checked on the text itself.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.arrays import (
    run_length_encode,
    from_list_array,
    merge_spans,
    sizes_to_offsets,
    find_segment_indices,
    owners,
    expand_ranges,
    to_list_array,
)
from larder.llm.hashing import mix64
from larder.llm.shards import Shards
from larder.llm.tasks import Columns, map_texts
from larder.llm.texts import Texts

WINDOWS_PER_BLOCK = 1 << 15
MAX_RANGES = 2048
SAMPLED_KEYS_PER_RANGE = 32
SAMPLED_BYTES_PER_KEY = 4096
SAMPLED_KEY_BYTES = 1024

# Each key represents its occurrences in one document. ``starts`` and ``ends`` are spans a shard resolved locally.
OCCURRENCES_SCHEMA = (
    "part long, shard int, doc_ids array<long>, repeats array<int>, positions array<int>, "
    "starts array<int>, ends array<int>"
)
# Spans to remove. Rows with a ``window`` apply only if another partition has that window in an earlier document.
MATCHES_SCHEMA = (
    "shard int, window binary, doc_id long, starts array<int>, ends array<int>"
)


@dataclass(frozen=True)
class Anchors:
    """Anchors in text order. The windows of an anchor cover ``[position - before, position + after)``."""

    positions: np.ndarray
    before: np.ndarray
    after: np.ndarray
    hashes: np.ndarray
    doc_ids: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Anchors":
        return Anchors(*(values[index] for values in vars(self).values()))

    def __len__(self) -> int:
        return len(self.positions)

    def draw(self, count: int) -> "Anchors":
        return self[np.random.default_rng(0).permutation(len(self))[:count]]


def select_anchors(
    hash_ngrams: Callable[[int, int], np.ndarray],
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    window: int,
    ngram_size: int,
) -> Anchors:
    """Select the anchors of all windows in the documents delimited by ``starts`` and ``ends``.

    ``hash_ngrams`` returns the hashes of the n-grams fully contained between two positions.
    """
    ngrams_per_window = window - ngram_size + 1
    blocks = [(np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)]
    for block_start in range(0, ends[-1] - window + 1, WINDOWS_PER_BLOCK):
        hashes = hash_ngrams(block_start, block_start + WINDOWS_PER_BLOCK + window - 1)
        # Pack the position into the low bits so that ties on the minimum hash go to the leftmost n-gram.
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, ngrams_per_window - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        minimizers, window_offsets = run_length_encode(minima)
        minimizers = (minimizers & 0xFFFFFFFF).astype(np.int64)
        blocks.append(
            (
                block_start + minimizers,
                block_start + window_offsets[:-1],
                mix64(hashes[minimizers]),
            )
        )
    positions, first_windows, hashes = map(np.concatenate, zip(*blocks))
    positions, runs = run_length_encode(positions)
    first_windows = first_windows[runs[:-1]]
    hashes = hashes[runs[:-1]]
    rows = find_segment_indices(starts, positions)
    last_windows = np.minimum(
        np.append(first_windows, ends[-1])[1:] - 1, ends[rows] - window
    )
    first_windows = np.maximum(first_windows, starts[rows])
    return Anchors(
        positions,
        positions - first_windows,
        last_windows + window - positions,
        hashes,
        doc_ids[rows],
    )[first_windows <= last_windows]


def sample_keys(
    docs: DataFrame,
    shards: Shards,
    extract_keys: Callable[[Texts, int], Sequence[bytes]],
) -> list[bytes]:
    """Return a sorted, bounded sample with about ``SAMPLED_KEYS_PER_RANGE`` keys per planned range.

    ``extract_keys(texts, n)`` returns up to ``n`` keys. The sample only affects load balancing: the result is the
    same for any range boundaries.
    """
    num_keys = min(shards.count, MAX_RANGES) * SAMPLED_KEYS_PER_RANGE
    sampled_bytes = min(num_keys * SAMPLED_BYTES_PER_KEY, shards.total_bytes)
    keys_per_byte = num_keys / sampled_bytes

    def sample_batch(texts: Texts) -> Columns:
        return {
            "key": [
                key[:SAMPLED_KEY_BYTES]
                for key in extract_keys(
                    texts, math.ceil(len(texts.data) * keys_per_byte)
                )
            ]
        }

    keys = map_texts(
        docs.sample(sampled_bytes / shards.total_bytes, seed=0),
        sample_batch,
        "key binary",
    )
    return sorted(
        bytes(key) for (key,) in keys.orderBy(F.xxhash64("key")).take(2 * num_keys)
    )


@dataclass(frozen=True)
class Parts:
    """Range-partitions keys by ``boundaries``, sub-partitioning by anchor hash for very large corpora."""

    boundaries: Sequence[bytes]
    per_range: int

    @classmethod
    def sized_for(cls, shards: Shards, boundaries: Sequence[bytes]) -> "Parts":
        return cls(boundaries, math.ceil(shards.count / MAX_RANGES))

    def of(self, key_ranges: np.ndarray, anchors: Anchors) -> np.ndarray:
        """Return each anchor's partition id, given the number of boundaries up to its key."""
        return key_ranges * self.per_range + (anchors.hashes % self.per_range).astype(
            np.int64
        )


@dataclass(frozen=True)
class PartitionedAnchors:
    """A shard's shuffle output. Row ``i`` holds the keys of the anchors ``chosen[offsets[i]:offsets[i + 1]]``."""

    chosen: np.ndarray
    offsets: np.ndarray
    columns: Columns


def partition_anchors(
    shard: int, anchors: Anchors, key_ids: np.ndarray, partition_ids: np.ndarray
) -> PartitionedAnchors:
    """Combine a shard's anchors by key on the map side, so that a partition receives each key once per shard.

    Only the first document's occurrences are sent. The rest are duplicates and are resolved locally; their spans pass
    through the shuffle in a final row with no keys. Within a row, keys are ordered by ``key_ids``.
    """
    order = np.lexsort((key_ids, partition_ids))
    anchors, (_, key_offsets) = anchors[order], run_length_encode(key_ids[order])
    key_starts = key_offsets[:-1]
    key_indices = owners(key_offsets)
    in_first_doc = anchors.doc_ids == anchors.doc_ids[key_starts][key_indices]
    key_counts = np.bincount(key_indices[in_first_doc])
    duplicates = anchors[~in_first_doc]
    starts, ends = merge_spans(
        duplicates.positions - duplicates.before,
        duplicates.positions + duplicates.after,
    )
    target_partitions, offsets = run_length_encode(partition_ids[order[key_starts]])
    offsets, span_offsets = np.append(offsets, len(key_starts)), np.append(
        np.zeros_like(offsets), len(starts)
    )
    columns = {
        "part": np.append(target_partitions, shard),
        "shard": np.full(len(target_partitions) + 1, shard),
        "doc_ids": to_list_array(anchors.doc_ids[key_starts], offsets),
        "repeats": to_list_array(key_counts, offsets),
        "positions": to_list_array(
            anchors.positions[in_first_doc], sizes_to_offsets(key_counts)[offsets]
        ),
        "starts": to_list_array(starts, span_offsets),
        "ends": to_list_array(ends, span_offsets),
    }
    return PartitionedAnchors(order[key_starts], offsets, columns)


@dataclass(frozen=True)
class AnchorSpans:
    """Spans around the anchors of ``keys``, which are indexed in the order the partition received them."""

    keys: np.ndarray
    before: np.ndarray
    after: np.ndarray


def build_match_rows(
    partition: pa.Table,
    duplicates: AnchorSpans,
    candidates: AnchorSpans,
    windows: Sequence[bytes],
) -> Columns:
    """Build a partition's match rows for each shard: confirmed duplicates, and candidates with their ``windows``."""
    (key_counts, row_offsets), (positions, _) = from_list_array(
        partition["repeats"]
    ), from_list_array(partition["positions"])
    source_shards = partition["shard"].to_numpy()
    key_offsets = sizes_to_offsets(key_counts)
    key_shards = source_shards[owners(row_offsets)]

    def expand_spans(spans: AnchorSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = key_counts[spans.keys]
        pos = positions[expand_ranges(key_offsets[spans.keys], counts)]
        return (
            key_shards[spans.keys].repeat(counts),
            pos - spans.before.repeat(counts),
            pos + spans.after.repeat(counts),
        )

    (resolved_starts, resolved_offsets), (resolved_ends, _) = from_list_array(
        partition["starts"]
    ), from_list_array(partition["ends"])
    resolved_spans = (
        source_shards[owners(resolved_offsets)],
        resolved_starts,
        resolved_ends,
    )
    shards, starts, ends = map(
        np.concatenate, zip(expand_spans(duplicates), resolved_spans)
    )
    order = np.lexsort((starts, shards))
    target_shards, offsets = run_length_encode(shards[order])
    _, candidate_starts, candidate_ends = expand_spans(candidates)
    offsets = np.concatenate(
        (offsets[:-1], offsets[-1] + sizes_to_offsets(key_counts[candidates.keys]))
    )
    return {
        "shard": np.concatenate((target_shards, key_shards[candidates.keys])),
        "window": [None] * len(target_shards) + list(windows),
        "doc_id": [None] * len(target_shards)
        + from_list_array(partition["doc_ids"])[0][candidates.keys].tolist(),
        "starts": to_list_array(
            np.concatenate((starts[order], candidate_starts)), offsets
        ),
        "ends": to_list_array(np.concatenate((ends[order], candidate_ends)), offsets),
    }


def resolve_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Return the spans to remove, keyed by shard.

    The suffixes of a frequent n-gram are split across partitions. Each partition reports only its earliest document
    for such a window; the occurrence in the earliest of those documents is preserved.
    """
    window_spec = Window.partitionBy(
        "window", F.when(F.col("window").isNull(), F.xxhash64("shard", "starts"))
    )
    ranked = matches.withColumn("first_id", F.min("doc_id").over(window_spec))
    return ranked.filter("window IS NULL OR doc_id > first_id").select(
        "shard", "starts", "ends"
    )


def merge_received_spans(received: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge the overlapping or adjacent spans that a shard received from ``resolve_duplicate_spans``."""
    (starts, _), (ends, _) = from_list_array(received["starts"]), from_list_array(
        received["ends"]
    )
    return merge_spans(starts.astype(np.int64), ends.astype(np.int64))
