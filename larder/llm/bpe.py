"""Byte-level BPE tokenization of a corpus, encoding duplicate chunks only once.

1. Content-defined chunking with a rolling hash splits a shared passage the same way wherever it appears.
2. A chunk that occurs in several shards is encoded by one of them, and its tokens are joined back to all of them.
3. Each shard encodes its remaining distinct chunks and concatenates the tokens of each document.
4. Chunk boundaries can fall inside words, so the text around each is re-encoded in a window that expands until both
   margins match the existing tokens. The result is identical to encoding the whole text.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import (
    bounded_slices,
    from_list_array,
    list_offsets,
    sizes_to_offsets,
    to_list_array,
)
from larder.llm.hashing import GOLDEN_GAMMA, mix64
from larder.llm.shards import Shards
from larder.llm.tasks import (
    Columns,
    get_shard_bytes,
    make_table_builder,
    sanitize_documents,
)
from larder.llm.texts import Texts
from larder.llm.vocabulary import Vocabulary

ROLLING_BYTES = 32
BYTES_PER_BLOCK = 1 << 16
GEAR_TABLE = mix64(np.arange(256, dtype=np.uint64) + GOLDEN_GAMMA).astype(np.uint32)

_NO_TOKENS = np.empty(0, np.int32)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int = 1024
) -> DataFrame:
    """Tokenize each document in chunks of about ``chunk_bytes``, returning ``doc_id`` and the full token ``ids``.

    Null or empty text yields no tokens, and invalid UTF-8 is treated as U+FFFD. Rows with a null id are dropped,
    duplicate rows each produce a result, and other columns are ignored.
    """
    if chunk_bytes < 4:
        raise ValueError(f"chunk_bytes must be at least 4, not {chunk_bytes}")
    shards = Shards.of(sanitize_documents(docs))
    vocabulary_bc = _broadcast_vocabulary(docs, vocabulary)

    shard_chunks = shards.map(
        partial(_list_chunks, chunk_bytes), "shard int, digest binary"
    )
    # Any shard containing a chunk can encode it; choosing by hash balances the load.
    encoder_shard = F.min_by("shard", F.xxhash64("shard", "digest"))
    duplicates = (
        shard_chunks.groupBy("digest")
        .agg(encoder_shard.alias("shard"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    tokens = shards.map_with(
        duplicates,
        partial(_encode_listed_chunks, vocabulary_bc, chunk_bytes),
        "digest binary, ids array<int>",
    )
    shard_tokens = shard_chunks.join(tokens, "digest")
    return shards.map_with(
        shard_tokens,
        partial(_encode_shard, vocabulary_bc, chunk_bytes),
        "doc_id long, ids array<int>",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    Null and unknown tokens are skipped, null lists are treated as empty, and invalid UTF-8 becomes U+FFFD. Other
    columns are preserved, except for an existing ``text`` column.
    """
    df = encoded.drop("text")
    vocabulary_bc = _broadcast_vocabulary(encoded, vocabulary)
    schema = (
        df.drop("ids")
        .withColumn("text", F.lit(None).cast("string"))
        .schema.toNullable()
        .toDDL()
    )
    batch_size = get_shard_bytes(df.sparkSession) // 4 + 1
    build_table = make_table_builder(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(list_offsets(batch["ids"]), batch_size):
                texts = _decode_tokens(
                    Vocabulary(**vocabulary_bc.value), batch["ids"][row_slice]
                )
                yield from build_table(
                    dict(zip(batch.column_names, batch[row_slice].columns), text=texts)
                ).to_batches()

    return df.mapInArrow(decode_batches, schema)


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return the 32-bit gear hash at each byte, ``2 * hash + GEAR_TABLE[byte]``. Only the last 32 bytes affect it."""
    hashes, width = GEAR_TABLE.take(data), 1
    while width < ROLLING_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


@dataclass(frozen=True)
class Chunks:
    """The ordered chunks of a batch of documents, with each document's offset into the chunk list."""

    contents: list[bytes]
    doc_offsets: list[int]

    @classmethod
    def of(cls, texts: Texts, chunk_bytes: int) -> "Chunks":
        """Split before each character whose hash is below a threshold, at least ``chunk_bytes // 4`` bytes apart."""
        min_size, boundaries = chunk_bytes // 4, []
        for start in range(ROLLING_BYTES, len(texts.data), BYTES_PER_BLOCK):
            hashes = rolling_hashes(
                texts.data[start - ROLLING_BYTES : start + BYTES_PER_BLOCK]
            )[ROLLING_BYTES:]
            candidates = start + np.flatnonzero(
                hashes < 2**32 // (chunk_bytes - min_size)
            )
            boundaries += candidates[texts.data[candidates] & 0xC0 != 0x80].tolist()
        data = texts.data.tobytes()
        contents = []
        doc_offsets = [0]
        boundaries.append(len(data) + min_size)
        for start, end in zip(texts.starts.tolist(), texts.ends.tolist()):
            while start < end:
                chunk_end = min(
                    boundaries[bisect_left(boundaries, start + min_size)], end
                )
                contents.append(data[start:chunk_end])
                start = chunk_end
            doc_offsets.append(len(contents))
        return cls(contents, doc_offsets)

    def by_digest(self) -> dict[bytes, bytes]:
        return {xxhash.xxh3_128_digest(content): content for content in self.contents}


def repair_chunk_boundaries(
    vocabulary: Vocabulary, pieces: Sequence[bytes], chunks: Sequence[np.ndarray]
) -> np.ndarray:
    """Concatenate chunk tokens, re-encoding around each boundary. ``pieces`` is ``vocabulary.pieces`` as a list.

    Windows end only at safe split points, so each can be re-encoded exactly without its surrounding context.
    """
    if len(chunks) < 2:
        return chunks[0] if chunks else _NO_TOKENS
    tokens = np.concatenate(chunks)
    is_safe = vocabulary.closes.take(tokens[:-1]) & vocabulary.opens.take(tokens[1:])
    safe_splits = [0, *(np.flatnonzero(is_safe) + 1).tolist(), len(tokens)]
    repaired, cursor, boundary = [], 0, 0
    for chunk in chunks[:-1]:
        if (boundary := boundary + len(chunk)) <= cursor:
            continue
        next_split = bisect_left(safe_splits, boundary)
        margin = 1
        while True:
            first = max(next_split - 1 - margin, 0)
            last = min(next_split + margin, len(safe_splits) - 1)
            start = max(safe_splits[first], cursor)
            end = safe_splits[last]
            old = tokens[start:end].tolist()
            window = vocabulary.encode(b"".join([pieces[token] for token in old]))
            new = window.tolist()
            head = safe_splits[first + 1] - start
            tail = safe_splits[last - 1] - end
            if (start == cursor or new[:head] == old[:head]) and (
                end == len(tokens) or new[tail:] == old[tail:]
            ):
                break
            margin *= 2
        repaired += [tokens[cursor:start], window]
        cursor = end
    return np.concatenate([*repaired, tokens[cursor:]])


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(vars(vocabulary))


def _to_token_list_array(token_lists: Sequence[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate([_NO_TOKENS, *token_lists]),
        sizes_to_offsets(list(map(len, token_lists))),
    )


def _list_chunks(chunk_bytes: int, shard: int, texts: Texts) -> Columns:
    digests = list(Chunks.of(texts, chunk_bytes).by_digest())
    return {"shard": [shard] * len(digests), "digest": digests}


def _encode_listed_chunks(
    shared: Broadcast, chunk_bytes: int, _: int, texts: Texts, listed: pa.Table
) -> Columns:
    vocabulary = Vocabulary(**shared.value)
    contents = Chunks.of(texts, chunk_bytes).by_digest()
    digests = listed["digest"].to_pylist()
    return {
        "digest": digests,
        "ids": _to_token_list_array(
            [vocabulary.encode(contents[digest]) for digest in digests]
        ),
    }


def _encode_shard(
    shared: Broadcast, chunk_bytes: int, _: int, texts: Texts, delivered: pa.Table
) -> Columns:
    vocabulary = Vocabulary(**shared.value)
    chunks = Chunks.of(texts, chunk_bytes)
    values, offsets = from_list_array(delivered["ids"])
    precomputed = dict(
        zip(delivered["digest"].to_pylist(), np.split(values, offsets[1:-1]))
    )
    tokens = {
        content: (
            precomputed[digest] if digest in precomputed else vocabulary.encode(content)
        )
        for digest, content in chunks.by_digest().items()
    }
    chunk_tokens = [tokens[content] for content in chunks.contents]
    pieces = vocabulary.pieces.to_numpy(False).tolist()
    ids = [
        repair_chunk_boundaries(vocabulary, pieces, chunk_tokens[start:end])
        for start, end in pairwise(chunks.doc_offsets)
    ]
    return {"doc_id": texts.ids, "ids": _to_token_list_array(ids)}


def _decode_tokens(vocabulary: Vocabulary, token_lists: pa.Array) -> list[str]:
    tokens = token_lists.flatten().fill_null(-1).to_numpy()
    offsets = list_offsets(token_lists)
    unknown_indices = np.flatnonzero((tokens < 0) | (tokens >= len(vocabulary.pieces)))
    data, token_offsets = vocabulary.spell(np.delete(tokens, unknown_indices))
    byte_offsets = token_offsets[
        offsets - np.searchsorted(unknown_indices, offsets)
    ].tolist()
    return [
        str(data[start:end], "utf-8", "replace")
        for start, end in pairwise(byte_offsets)
    ]
