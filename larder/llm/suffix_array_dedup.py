"""Deduplicate byte strings using a suffix array built by a distributed merge sort.

1. Each shard selects the candidate suffixes for a repeat (see ``anchors``) and sorts them.
2. Global splitters range-partition the suffixes into sorted runs, which are front-coded and shuffled.
3. A loser tree merges each partition's runs without re-comparing known prefixes. This produces a range of the
   suffix array and its longest common prefix (LCP) lengths, which identify the repeats.
4. The repeats are shuffled back to the shards, which remove them.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from larder.llm.anchors import (
    MATCHES_SCHEMA,
    OCCURRENCES_SCHEMA,
    SAMPLED_KEYS_PER_RANGE,
    Anchors,
    Parts,
    AnchorSpans,
    partition_anchors,
    select_anchors,
    build_match_rows,
    merge_received_spans,
    sample_keys,
    resolve_duplicate_spans,
)
from larder.llm.arrays import (
    dense_ranks,
    from_list_array,
    sizes_to_offsets,
    outside_spans_mask,
    group_spans_by_segment,
    to_binary_array,
    to_list_array,
)
from larder.llm.hashing import window_hashes
from larder.llm.loser_tree import common_prefix_lengths, front_encode, merge_runs
from larder.llm.shards import HashCounter, Shards, compress_pieces, decompress_pieces
from larder.llm.tasks import SPANS_TYPE, Columns, map_groups
from larder.llm.texts import Texts

MAX_LENGTH = 255
SUFFIXES_PER_SORT = 1 << 18


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (half-open, zero-based) and the ``kept`` bytes,
    which may start or end inside a UTF-8 character. Substrings are matched against the original input and never cross
    document boundaries; repeats within a single document are retained. Nothing is removed from null or short texts,
    and rows with a null id are dropped. Rows with the same id each produce a result and are not deduplicated against
    each other. Other columns are ignored.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"length must be between 1 and {MAX_LENGTH}, not {length}")
    layout = _KeyLayout(length)
    shards = Shards.of(docs)
    sample = sample_keys(docs, shards, layout.some_keys)
    parts = Parts.sized_for(
        shards, sample[SAMPLED_KEYS_PER_RANGE::SAMPLED_KEYS_PER_RANGE]
    )
    counter = HashCounter.sized_for(shards)

    counts = counter.count(shards, lambda texts: layout.anchors(texts).hashes)
    runs = shards.map_with(
        counts,
        partial(_build_sorted_runs, layout, counter, parts),
        f"{OCCURRENCES_SCHEMA}, shared array<short>, tails binary",
    )
    matches = map_groups(
        runs, "part", partial(_merge_and_match, layout), MATCHES_SCHEMA
    )
    return shards.map_with(
        resolve_duplicate_spans(matches),
        _remove_shard_spans,
        f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary",
    )


@dataclass(frozen=True)
class _KeyLayout:
    """Sort key format: the suffix at an anchor and its reversed left context, both padded, then two length bytes."""

    length: int

    @property
    def gram(self) -> int:
        return max(1, (self.length - 1) // 2)

    @property
    def reach(self) -> int:
        """The maximum distance in bytes from the start of a window to its anchor."""
        return self.length - self.gram

    @property
    def width(self) -> int:
        return self.length + self.reach + 2

    def anchors(self, texts: Texts) -> Anchors:
        def hash_ngrams(start: int, end: int) -> np.ndarray:
            return window_hashes(texts.data[start:end], self.gram)

        return select_anchors(
            hash_ngrams, texts.ids, texts.starts, texts.ends, self.length, self.gram
        )

    def keys(self, texts: Texts, anchors: Anchors) -> np.ndarray:
        windows = sliding_window_view(
            np.pad(texts.data, (self.reach, self.length)), self.width - 2
        )[anchors.positions]
        suffixes = windows[:, self.reach :] * (
            np.arange(self.length) < anchors.after[:, None]
        )
        contexts = windows[:, : self.reach][:, ::-1] * (
            np.arange(self.reach) < anchors.before[:, None]
        )
        return np.column_stack(
            (
                suffixes,
                contexts,
                anchors.before.astype(np.uint8),
                anchors.after.astype(np.uint8),
            )
        )

    def some_keys(self, texts: Texts, sample_size: int) -> list[bytes]:
        return list(map(bytes, self.keys(texts, self.anchors(texts).draw(sample_size))))


def _as_strings(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()


def _build_sorted_runs(
    layout: _KeyLayout,
    counter: HashCounter,
    parts: Parts,
    shard: int,
    texts: Texts,
    counts: pa.Table,
) -> Columns:
    anchors = layout.anchors(texts)
    candidates = anchors[counter.read(anchors.hashes, counts) > 1]
    splitters = np.array(parts.boundaries, f"S{layout.width}")
    batches = []
    # Periodic text has an anchor at every byte, so build the keys in batches to limit memory use.
    for start in range(0, max(len(candidates), 1), SUFFIXES_PER_SORT):
        anchors = candidates[start : start + SUFFIXES_PER_SORT]
        keys = layout.keys(texts, anchors)
        distinct, ranks = np.unique(_as_strings(keys), return_inverse=True)
        runs = partition_anchors(
            shard,
            anchors,
            ranks,
            parts.of(np.searchsorted(splitters, distinct, "right")[ranks], anchors),
        )
        lcps, tails = front_encode(keys[runs.chosen], runs.offsets)
        tails = compress_pieces(
            tails, sizes_to_offsets(layout.width - lcps)[runs.offsets]
        )
        batches.append(
            pa.table(
                {
                    **runs.columns,
                    "shared": to_list_array(lcps, runs.offsets),
                    "tails": tails,
                }
            )
        )
    return pa.concat_tables(batches)


def _merge_and_match(layout: _KeyLayout, part: pa.Table) -> Columns:
    run_lcps, run_offsets = from_list_array(part["shared"])
    keys, order, lcps = merge_runs(
        run_lcps, decompress_pieces(part["tails"]), run_offsets.tolist(), layout.width
    )
    offsets = np.arange(layout.reach + 1)
    has_window = (offsets <= keys[:, -2:-1]) & (layout.length - offsets <= keys[:, -1:])
    is_repeat = _flag_repeated_windows(
        layout, keys, lcps, from_list_array(part["doc_ids"])[0][order], has_window
    )

    matched = np.flatnonzero(is_repeat.any(axis=1))
    min_offsets = is_repeat[matched].argmax(axis=1)
    max_offsets = layout.reach - is_repeat[matched, ::-1].argmax(axis=1)
    # Only a partition's first and last n-grams can continue in another partition.
    ngram_ids = np.cumsum(lcps < layout.gram)
    boundary_rows = np.flatnonzero((ngram_ids == 1) | (ngram_ids == ngram_ids[-1:]))
    rows, before = np.nonzero(has_window[boundary_rows] & ~is_repeat[boundary_rows])
    windows = [
        bytes(key[layout.length : layout.length + offset][::-1])
        + bytes(key[: layout.length - offset])
        for key, offset in zip(keys[boundary_rows[rows]], before)
    ]
    repeated = AnchorSpans(order[matched], max_offsets, layout.length - min_offsets)
    return build_match_rows(
        part,
        repeated,
        AnchorSpans(order[boundary_rows[rows]], before, layout.length - before),
        windows,
    )


def _flag_repeated_windows(
    layout: _KeyLayout,
    keys: np.ndarray,
    lcps: np.ndarray,
    doc_ids: np.ndarray,
    has_window: np.ndarray,
) -> np.ndarray:
    """Return a mask of windows found in an earlier document, indexed by sorted key and offset before the anchor."""
    is_duplicate_key = _has_earlier_doc_in_group(
        np.cumsum(lcps < layout.width), doc_ids
    )
    is_repeat = has_window & is_duplicate_key[:, None]

    # The remaining keys with the same n-gram match partially. Two share the window at an offset if they are in the
    # same suffix array interval at depth ``length - offset`` and match on the ``offset`` bytes before the anchor.
    ngram_ids = np.cumsum(lcps < layout.gram)
    candidates = np.flatnonzero(~is_duplicate_key)
    candidates = candidates[
        np.bincount(ngram_ids[candidates])[ngram_ids[candidates]] > 1
    ]
    if not len(candidates):
        return is_repeat
    suffix_lcps = np.append(
        0, np.minimum.reduceat(lcps[: candidates[-1] + 1], candidates[:-1] + 1)
    )
    contexts = keys[candidates, layout.length :]
    context_order = np.argsort(_as_strings(contexts))
    context_lcps = common_prefix_lengths(contexts[context_order])
    for offset in range(layout.reach + 1):
        intervals = np.cumsum(suffix_lcps < layout.length - offset)[context_order]
        window_ids = intervals * (len(candidates) + 1) + np.cumsum(
            context_lcps < offset
        )
        is_complete = has_window[candidates[context_order], offset]
        rows = candidates[context_order[is_complete]]
        is_repeat[rows, offset] = _has_earlier_doc_in_group(
            dense_ranks(window_ids[is_complete]), doc_ids[rows]
        )
    return is_repeat


def _has_earlier_doc_in_group(groups: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(groups) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, groups, doc_ids)
    return doc_ids > min_doc_ids[groups]


def _remove_shard_spans(_: int, texts: Texts, received: pa.Table) -> Columns:
    starts, ends = merge_received_spans(received)
    keep_mask = outside_spans_mask(starts, ends, len(texts.data))
    keep_mask[texts.ends] = False
    cumulative_removed = sizes_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ] + np.arange(len(texts.offsets))
    return {
        "doc_id": texts.ids,
        "n_bytes": texts.ends - texts.starts,
        "removed": group_spans_by_segment(starts, ends, texts.offsets),
        "kept": to_binary_array(
            texts.data[keep_mask], texts.offsets - cumulative_removed
        ),
    }
