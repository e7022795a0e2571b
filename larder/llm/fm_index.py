"""FM-index over a sequence of integer symbols, storing the Burrows-Wheeler transform in a wavelet tree.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The tree is stored level by
level, as in Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015). All query methods are vectorised.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from larder.llm.arrays import (
    run_length_encode,
    sizes_to_offsets,
    owners,
    sort_with_indices,
)

SAMPLE_STEP = 16


@dataclass(frozen=True)
class BitVector:
    """Bit vector packed into 64-bit words, with constant-time rank queries."""

    words: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        padded = np.concatenate((bits, np.zeros(64 - len(bits) % 64, bool)))
        return cls(np.packbits(padded, bitorder="little").view("<u8"))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self.words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    @cached_property
    def ones_before_word(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        lower_bits = (
            self.words[positions >> 6] & (1 << (positions & 63).view(np.uint64)) - 1
        )
        return self.ones_before_word[positions >> 6] + np.bitwise_count(lower_bits)


@dataclass(frozen=True)
class FMIndex:
    """FM-index of ``size`` symbols. ``sampled`` marks rows whose suffix starts at a multiple of ``SAMPLE_STEP``."""

    size: int
    levels: tuple[BitVector, ...]
    sampled: BitVector
    samples: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "FMIndex":
        """Build an index over positive symbols, appending 0 as the end-of-text sentinel."""
        text = np.append(symbols.astype(np.int32), np.int32(0))
        suffixes = build_suffix_array(text)
        bwt, levels = text[suffixes - 1], []
        for level in range(int(text.max()).bit_length()):
            bits = bwt & 1 << level != 0
            levels.append(BitVector.of(bits))
            bwt = np.concatenate((bwt.compress(~bits), bwt.compress(bits)))
        is_sampled = suffixes % SAMPLE_STEP == 0
        return cls(
            len(text),
            tuple(levels),
            BitVector.of(is_sampled),
            suffixes[is_sampled].astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, size: int, bits: bytes, samples: bytes) -> "FMIndex":
        sampled, *levels = map(
            BitVector, np.frombuffer(bits, "<u8").reshape(-1, size // 64 + 1)
        )
        return cls(size, tuple(levels), sampled, np.frombuffer(samples, "<u4"))

    def to_bytes(self) -> tuple[bytes, bytes]:
        return (
            b"".join(vector.words.tobytes() for vector in (self.sampled, *self.levels)),
            self.samples.tobytes(),
        )

    def search(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each pattern, using backward search.

        Negative values represent symbols that do not occur in the text.
        """
        low = np.zeros(len(offsets) - 1, np.int64)
        high = np.full(len(offsets) - 1, self.size)
        cursors = offsets[1:].copy()
        active = np.flatnonzero(np.diff(offsets))
        while len(active):
            cursors[active] -= 1
            current_symbols = symbols[cursors[active]]
            bounds = np.stack(
                (low[active], np.where(current_symbols < 0, low[active], high[active]))
            )
            for level_idx, level in enumerate(self.levels):
                bounds = self._descend(
                    level, bounds, current_symbols >> level_idx & 1 == 1
                )
            low[active], high[active] = bounds
            active = active[
                (bounds[0] < bounds[1]) & (cursors[active] > offsets[active])
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self.sampled[rows]
            positions[active[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            active = active[~is_sampled]
            if not len(rows):
                break
            for level in self.levels:
                rows = self._descend(level, rows, level[rows])
        return positions

    def _descend(
        self, level: BitVector, rows: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        """Map rows to the next level. The levels sort by symbol, so descending through all of them is one LF step."""
        ones = level.rank(rows)
        return np.where(
            bits, self.size - level.ones_before_word[-1] + ones, rows - ones
        )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. ``text`` must end with a unique 0 sentinel."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = max((63 - size.bit_length()) // symbol_bits, 1)
    padded = np.append(text, np.zeros(prefix_len, text.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << symbol_bits | padded[offset : offset + size]
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        keys, order = sort_with_indices(keys)
        reordered = suffixes[tied] = suffixes[tied][order]
        _, group_offsets = run_length_encode(keys)
        group_sizes = np.diff(group_offsets)
        ranks[reordered] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = (
            owners(sizes_to_offsets(group_sizes[group_sizes > 1])) * size
            + ranks[suffixes[tied] + prefix_len]
        )
        prefix_len *= 2
    return suffixes
