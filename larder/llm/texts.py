"""Task-level document batches: a few megabytes of text or tokenized words in one contiguous buffer."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.arrays import from_binary_array, to_binary_array
from larder.llm.hashing import string_hashes

SPACE = ord(" ")

# Byte translation tables that define word boundaries: each maps its separator bytes to a space.
CASE_SENSITIVE_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """A batch of tokenized documents. ``data`` holds the words, each followed by a single space."""

    data: np.ndarray
    offsets: np.ndarray
    doc_offsets: np.ndarray

    @property
    def per_document(self) -> np.ndarray:
        return np.diff(self.doc_offsets)

    def hashes(self) -> np.ndarray:
        return string_hashes(self.data, self.offsets)

    def to_arrow(self) -> pa.Array:
        return to_binary_array(self.data, self.offsets)


@dataclass(frozen=True)
class Texts:
    """A batch of documents. ``data`` holds their UTF-8 bytes, with an extra line feed terminating each document."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.Table | pa.RecordBatch) -> "Texts":
        """Build from ``doc_id`` and ``text`` columns. Each text must already end with the extra line feed."""
        return cls(batch["doc_id"].to_numpy(), *from_binary_array(batch["text"]))

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:] - 1

    def to_arrow(self) -> pa.Table:
        return pa.table(
            {"doc_id": self.ids, "text": to_binary_array(self.data, self.offsets)}
        )

    def words(self, translation_table: bytes) -> Words:
        """Split each document into words using one of this module's translation tables."""
        return split_words(self.data, self.offsets, translation_table)


def split_words(
    data: np.ndarray, offsets: np.ndarray, translation_table: bytes
) -> Words:
    """Split contiguous text segments into words. Each segment must end with a separator."""
    translated = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_extra_space = translated == SPACE
    is_extra_space[1:] &= is_extra_space[:-1].copy()
    extra_spaces = np.flatnonzero(is_extra_space)
    normalized = translated[~is_extra_space]
    word_offsets = np.concatenate(([0], np.flatnonzero(normalized == SPACE) + 1))
    return Words(
        normalized,
        word_offsets,
        np.searchsorted(word_offsets, offsets - np.searchsorted(extra_spaces, offsets)),
    )


def lowercase_utf8(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply Unicode lowercasing to valid UTF-8 segments and return the new buffer and offsets."""
    return from_binary_array(
        pc.utf8_lower(to_binary_array(data, offsets).view(pa.large_string()))
    )


def lowercase_ascii(text: Column) -> Column:
    """Lowercase only the ASCII letters A-Z, matching the behavior of the translation tables."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def remove_positions(elements: Column, positions: Column) -> Column:
    """Remove the given zero-based positions from a materialized array of lines or words, in linear time."""
    remaining = F.array_except(
        F.transform(elements, lambda _, position: position),
        positions.cast("array<int>"),
    )
    return F.transform(remaining, lambda position: elements[position])
