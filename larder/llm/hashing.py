"""Fast, vectorised, non-cryptographic 64-bit hashes of byte windows, strings and word n-grams."""

import numpy as np

from larder.llm.arrays import sizes_to_offsets, expand_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded past the end of the data."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` bytes."""
    windows = uint64_windows(data).copy()
    count = max(len(data) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, width, 8):
        hashes ^= hashes >> 32
        hashes ^= (
            windows[offset : offset + count] & LOW_BYTE_MASKS[min(width - offset, 8)]
        )
        hashes *= GOLDEN_GAMMA
    return hashes


def string_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each string in a contiguous buffer delimited by ``offsets``. Strings must be non-empty."""
    windows = uint64_windows(data)
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    hashes = mix64(
        (windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * GOLDEN_GAMMA
    )
    long_indices = np.flatnonzero(sizes > 8)
    if len(long_indices):
        chunk_counts = (sizes[long_indices] - 1) // 8
        chunk_offsets = 8 * expand_ranges(np.ones_like(chunk_counts), chunk_counts)
        remaining = np.repeat(sizes[long_indices], chunk_counts) - chunk_offsets
        chunks = (
            windows[np.repeat(starts[long_indices], chunk_counts) + chunk_offsets]
            & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_offsets(chunk_counts)[:-1],
        )
    return hashes


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into one n-gram hash."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)
