"""Deduplicate passages using a distributed word-level suffix tree.

1. Variable-length prefixes partition the suffixes into groups small enough for one task.
2. Each shard selects the candidate suffixes for a repeat (see ``anchors``) and shuffles them to their groups.
3. Each group builds its subtrees. A deep internal node is a right-maximal repeat; extending its leaves to the left
   makes it maximal. A repeat longer than a leaf's text is found as overlapping spans.
4. The spans are shuffled back to the shards, which merge and remove them.
"""

from bisect import bisect_right
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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
    from_binary_array,
    from_list_array,
    sizes_to_offsets,
    outside_spans_mask,
    group_spans_by_segment,
    to_binary_array,
)
from larder.llm.hashing import ngram_hashes
from larder.llm.shards import HashCounter, Shards, compress_pieces, decompress_pieces
from larder.llm.suffix_tree import (
    branching_depths,
    group_prefixes,
    internal_nodes,
    left_extensions,
)
from larder.llm.tasks import SPANS_TYPE, Columns, map_groups
from larder.llm.texts import CASE_SENSITIVE_TABLE, Texts, Words


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every passage of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Returns ``doc_id``, ``n_words``, the maximal
    ``removed`` word spans (half-open, zero-based) and the ``kept`` words joined by single spaces. Windows are matched
    against the original input; repeats within a single document are retained. Nothing is removed from null or short
    texts, and rows with a null id are dropped. Rows with the same id each produce a result and are not deduplicated
    against each other. Other columns are ignored.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    layout = _LeafKeyLayout(window)
    shards = Shards.of(docs)
    sample = sample_keys(docs, shards, layout.some_keys)
    parts = Parts.sized_for(shards, group_prefixes(sample, SAMPLED_KEYS_PER_RANGE))
    counter = HashCounter.sized_for(shards)

    counts = counter.count(shards, lambda texts: layout.anchors(texts)[1].hashes)
    suffixes = shards.map_with(
        counts,
        partial(_partition_suffixes, layout, counter, parts),
        f"{OCCURRENCES_SCHEMA}, keys binary",
    )
    matches = map_groups(
        suffixes, "part", partial(_search_subtrees, layout), MATCHES_SCHEMA
    )
    deduplicated = shards.map_with(
        resolve_duplicate_spans(matches),
        _remove_shard_spans,
        f"doc_id long, n_words long, removed {SPANS_TYPE}, kept binary",
    )
    return deduplicated.withColumn("kept", F.col("kept").cast("string"))


@dataclass(frozen=True)
class _LeafKeyLayout:
    """Leaf key format: the suffix at an anchor, then its reversed left context, each terminated by a newline."""

    window: int

    @property
    def gram(self) -> int:
        """The anchor n-gram size in words, which is also the minimum node depth for a repeated window."""
        return max(1, self.window // 4)

    def anchors(self, texts: Texts) -> tuple[Words, Anchors]:
        words = texts.words(CASE_SENSITIVE_TABLE)
        hashes = words.hashes()
        starts = words.doc_offsets[:-1]
        ends = words.doc_offsets[1:]

        def hash_ngrams(start: int, end: int) -> np.ndarray:
            return ngram_hashes(hashes[start:end], self.gram)

        return words, select_anchors(
            hash_ngrams, texts.ids, starts, ends, self.window, self.gram
        )

    @staticmethod
    def keys(words: Words, anchors: Anchors) -> list[bytes]:
        # Prepend a space so that the words of the reversed left context are also space-terminated.
        text = b" " + words.data.tobytes()
        pos = anchors.positions
        bounds = (
            words.offsets[indices].tolist()
            for indices in (pos - anchors.before, pos, pos + anchors.after)
        )
        return [
            b"%b\n%b\n" % (text[mid + 1 : end + 1], text[start:mid][::-1])
            for start, mid, end in zip(*bounds)
        ]

    def some_keys(self, texts: Texts, sample_size: int) -> list[bytes]:
        words, anchors = self.anchors(texts)
        return self.keys(words, anchors.draw(sample_size))

    def windows(self, suffix: bytes, context: bytes) -> dict[int, bytes]:
        """Return a leaf's windows, keyed by how many words before the anchor they start."""
        before = context[::-1].split()
        after = suffix.split()
        return {
            offset: b" ".join(
                before[len(before) - offset :] + after[: self.window - offset]
            )
            for offset in range(self.window - len(after), len(before) + 1)
        }


def _partition_suffixes(
    leaves: _LeafKeyLayout,
    counter: HashCounter,
    parts: Parts,
    shard: int,
    texts: Texts,
    counts: pa.Table,
) -> Columns:
    words, anchors = leaves.anchors(texts)
    anchors = anchors[counter.read(anchors.hashes, counts) > 1]
    keys = pc.dictionary_encode(
        pa.array(leaves.keys(words, anchors), pa.large_binary())
    )
    key_indices = keys.indices.to_numpy()
    groups = np.array(
        [bisect_right(parts.boundaries, key) for key in keys.dictionary.to_pylist()],
        np.int64,
    )
    partitioned = partition_anchors(
        shard, anchors, key_indices, parts.of(groups[key_indices], anchors)
    )
    data, offsets = from_binary_array(
        keys.dictionary.take(key_indices[partitioned.chosen])
    )
    return {
        **partitioned.columns,
        "keys": compress_pieces(data, offsets[partitioned.offsets]),
    }


def _search_subtrees(leaves: _LeafKeyLayout, part: pa.Table) -> Columns:
    lines = decompress_pieces(part["keys"]).split(b"\n")[:-1]
    order = sorted(range(len(lines) // 2), key=lambda i: lines[2 * i])
    suffixes = [lines[2 * i] for i in order]
    contexts = [lines[2 * i + 1] for i in order]
    doc_ids = from_list_array(part["doc_ids"])[0][order].tolist()
    depths = branching_depths(suffixes)

    repeats: dict[int, list[tuple[int, int]]] = {}
    for depth, first, end in internal_nodes(depths):
        if depth >= leaves.gram:
            for leaf, before in left_extensions(
                contexts[first:end], doc_ids[first:end]
            ):
                if before + depth >= leaves.window:
                    repeats.setdefault(first + leaf, []).append((before, depth))

    # When a prefix is longer than an n-gram, a group's first and last n-grams can continue in another group.
    ngram_ids = np.cumsum(np.array(depths) < leaves.gram)
    unresolved_spans, windows = [], []
    for leaf in np.flatnonzero(
        (ngram_ids == 1) | (ngram_ids == ngram_ids[-1:])
    ).tolist():
        for offset, window in leaves.windows(suffixes[leaf], contexts[leaf]).items():
            if not any(
                leaves.window - after <= offset <= before
                for before, after in repeats.get(leaf, ())
            ):
                unresolved_spans.append((order[leaf], offset, leaves.window - offset))
                windows.append(window)
    maximal_spans = [
        (order[leaf], *map(max, zip(*extents))) for leaf, extents in repeats.items()
    ]
    return build_match_rows(
        part,
        _to_anchor_spans(maximal_spans),
        _to_anchor_spans(unresolved_spans),
        windows,
    )


def _to_anchor_spans(rows: list[tuple[int, int, int]]) -> AnchorSpans:
    return AnchorSpans(*np.array(rows, np.int64).reshape(-1, 3).T)


def _remove_shard_spans(_: int, texts: Texts, received: pa.Table) -> Columns:
    words = texts.words(CASE_SENSITIVE_TABLE)
    starts, ends = merge_received_spans(received)
    # Word positions are contiguous across documents, so split any spans that were merged across a document boundary.
    boundaries = np.unique(words.doc_offsets)
    boundaries = boundaries[
        np.searchsorted(starts, boundaries) > np.searchsorted(ends, boundaries, "right")
    ]
    starts = np.sort(np.append(starts, boundaries))
    ends = np.sort(np.append(ends, boundaries))

    byte_starts = words.offsets[starts]
    byte_ends = words.offsets[ends]
    cumulative_removed = sizes_to_offsets(byte_ends - byte_starts)[
        np.searchsorted(starts, words.doc_offsets)
    ]
    remaining = words.data[outside_spans_mask(byte_starts, byte_ends, len(words.data))]
    offsets = words.offsets[words.doc_offsets] - cumulative_removed
    has_words = np.diff(offsets) > 0
    return {
        "doc_id": texts.ids,
        "n_words": words.per_document,
        "removed": group_spans_by_segment(starts, ends, words.doc_offsets),
        "kept": to_binary_array(
            np.delete(remaining, offsets[1:][has_words] - 1),
            offsets - sizes_to_offsets(has_words),
        ),
    }
