"""Hash-partition a corpus into shards that fit in memory, and count hashes across all shards.

Documents are assigned to shards by id and sorted deterministically within each shard. A task retried after
executor loss therefore sees the same buffer, so messages can refer to positions in it. The texts are compressed
and shuffled once; every step that reads the shards within the same plan reuses that shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import (
    dense_ranks,
    run_length_encode,
    from_list_array,
    sizes_to_offsets,
    to_list_array,
)
from larder.llm.hashing import GOLDEN_GAMMA, mix64
from larder.llm.tasks import (
    Columns,
    documents,
    map_groups,
    map_texts,
    get_shard_bytes,
    make_table_builder,
)
from larder.llm.texts import Texts

ROW_OVERHEAD_BYTES = 16
SHARDS_PER_BUCKET = 2
MAX_COUNT = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Shards:
    """A corpus of ``total_bytes`` split into ``count`` shards, each stored as compressed chunks in ``parcels``."""

    parcels: DataFrame
    count: int
    total_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Shards":
        """Eagerly compute the corpus size, then build the lazy sharding plan."""
        spark = docs.sparkSession
        total_bytes = (
            documents(docs)
            .agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES))
            .first()[0]
            or 1
        )
        count = max(
            math.ceil(total_bytes / get_shard_bytes(spark)),
            spark.sparkContext.defaultParallelism,
        )
        schema = "shard int, ids array<long>, sizes array<int>, data binary"
        return cls(
            map_texts(docs, partial(_pack_shards, count), schema), count, total_bytes
        )

    def map(self, func: Callable[[int, Texts], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each shard's id and texts."""
        return map_groups(
            self.parcels, "shard", lambda chunks: func(*_unpack_shard(chunks)), schema
        )

    def map_with(
        self,
        messages: DataFrame,
        func: Callable[[int, Texts, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Like ``map``, but cogroup with ``messages`` on ``shard`` and also pass the matching rows to ``func``."""
        build_table = make_table_builder(schema)
        cogrouped = self.parcels.groupBy("shard").cogroup(messages.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda chunks, rows: build_table(func(*_unpack_shard(chunks), rows)), schema
        )


@dataclass(frozen=True)
class HashCounter:
    """Counts hashes across all shards, shuffling about four bytes per hash.

    Each hash is reduced to a bucket and a 32-bit fingerprint. The bucket count scales with the corpus, so the
    collision rate stays low at any size. Counts may be overestimated but never underestimated, and equal hashes
    get equal counts. Each shard pre-aggregates its counts and sends each fingerprint only once.
    """

    buckets: int

    @classmethod
    def sized_for(cls, shards: Shards) -> "HashCounter":
        return cls(math.ceil(shards.count / SHARDS_PER_BUCKET))

    def count(
        self, shards: Shards, hash_func: Callable[[Texts], np.ndarray]
    ) -> DataFrame:
        """Return global hash counts as messages for ``Shards.map_with``. Decode them with ``read``."""
        partial_counts = shards.map(
            lambda shard, texts: self._send(shard, hash_func(texts)),
            "shard int, bucket int, fingerprints array<int>, counts array<int>",
        )
        return map_groups(
            partial_counts,
            "bucket",
            _sum_bucket_counts,
            "shard int, bucket int, counts array<int>",
        )

    def read(self, hashes: np.ndarray, received: pa.Table) -> np.ndarray:
        """Return the global count of each hash. ``hashes`` must be the same hashes that the shard sent."""
        counts, _ = from_list_array(received.sort_by("bucket")["counts"])
        return counts[dense_ranks(self._keys(hashes))]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * np.uint64(
            self.buckets
        ) >> 32 << 32 | hashes & 0xFFFFFFFF

    def _send(self, shard: int, hashes: np.ndarray) -> Columns:
        keys, key_offsets = run_length_encode(np.sort(self._keys(hashes)))
        buckets, bucket_offsets = run_length_encode(keys >> 32)
        return {
            "shard": np.full(len(buckets), shard),
            "bucket": buckets,
            "fingerprints": to_list_array(keys.astype(np.int32), bucket_offsets),
            "counts": to_list_array(np.diff(key_offsets), bucket_offsets),
        }


def compress_pieces(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Split ``data`` at ``offsets`` and compress each chunk independently."""
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(data[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


def decompress_pieces(chunks: pa.ChunkedArray) -> bytes:
    """Decompress the chunks and concatenate them in order."""
    return b"".join(map(zstandard.ZstdDecompressor().decompress, chunks.to_pylist()))


def _pack_shards(count: int, texts: Texts) -> Columns:
    shard_ids = mix64(texts.ids.view(np.uint64) + GOLDEN_GAMMA) % count
    order = np.argsort(shard_ids)
    sorted_texts = Texts.from_arrow(texts.to_arrow().take(order))
    shards, offsets = run_length_encode(shard_ids[order])
    return {
        "shard": shards,
        "ids": to_list_array(sorted_texts.ids, offsets),
        "sizes": to_list_array(np.diff(sorted_texts.offsets), offsets),
        "data": compress_pieces(sorted_texts.data, sorted_texts.offsets[offsets]),
    }


def _unpack_shard(chunks: pa.Table) -> tuple[int, Texts]:
    (ids, _), (sizes, _) = from_list_array(chunks["ids"]), from_list_array(
        chunks["sizes"]
    )
    texts = Texts(
        ids,
        np.frombuffer(decompress_pieces(chunks["data"]), np.uint8),
        sizes_to_offsets(sizes),
    )
    sorted_table = texts.to_arrow().sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
    return chunks["shard"][0].as_py(), Texts.from_arrow(sorted_table)


def _sum_bucket_counts(bucket: pa.Table) -> Columns:
    (fingerprints, offsets), (counts, _) = from_list_array(
        bucket["fingerprints"]
    ), from_list_array(bucket["counts"])
    ranks = dense_ranks(fingerprints.view(np.uint32))
    totals = np.minimum(np.bincount(ranks, counts), MAX_COUNT).astype(np.int32)
    return {
        "shard": bucket["shard"],
        "bucket": bucket["bucket"],
        "counts": to_list_array(totals[ranks], offsets),
    }
