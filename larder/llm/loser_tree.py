"""Front coding of sorted fixed-width keys, and k-way merging with an LCP-aware (longest common prefix) loser tree.

Based on Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from collections.abc import Sequence

import numpy as np

from larder.llm.arrays import sizes_to_offsets

EXHAUSTED = -1


def common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes that each matrix row shares with the previous row."""
    mismatches = np.ones((len(keys), keys.shape[1] + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_encode(
    keys: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Front-code sorted runs, returning each key's LCP length with the previous key, and the suffix bytes."""
    lcps = common_prefix_lengths(keys)
    lcps[run_offsets[run_offsets < len(keys)]] = 0
    return lcps, keys[np.arange(keys.shape[1]) >= lcps[:, None]]


def merge_runs(
    lcps: np.ndarray, suffixes: bytes, run_offsets: Sequence[int], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge front-coded runs, returning the sorted keys, their input indices and their LCP lengths.

    Each run's head stores its LCP length with the key it last lost to. All heads on the path of the most recently
    emitted key lost to that key, so of any two, the one with the longer LCP is smaller. Key bytes are compared only
    on a tie, starting after the known common prefix.
    """
    suffix_offsets = sizes_to_offsets(width - lcps.astype(np.int64)).tolist()
    lcps = lcps.tolist()
    cursors = list(run_offsets[:-1])
    ends = run_offsets[1:]
    num_runs = len(run_offsets) - 1
    heads = [
        suffixes[suffix_offsets[pos] : suffix_offsets[pos] + width] for pos in cursors
    ]
    head_lcps = [0 if pos < end else EXHAUSTED for pos, end in zip(cursors, ends)]
    losers: list[int | None] = [None] * num_runs

    def replay_path(run: int) -> int | None:
        """Replay comparisons from a run's leaf to the root. While building the tree, stop at the first empty node."""
        node, lcp = (run + num_runs) >> 1, head_lcps[run]
        while node:
            other_run = losers[node]
            if other_run is None:
                losers[node] = run
                return None
            other_lcp = head_lcps[other_run]
            if other_lcp > lcp:
                losers[node], run, lcp = run, other_run, other_lcp
            elif other_lcp == lcp != EXHAUSTED:
                key = heads[run]
                other_key = heads[other_run]
                pos = lcp
                if key[pos:] == other_key[pos:]:
                    pos = width
                else:
                    while key[pos] == other_key[pos]:
                        pos += 1
                    if other_key[pos] < key[pos]:
                        losers[node], run = run, other_run
                head_lcps[losers[node]] = pos
            node >>= 1
        return run

    for leaf in range(num_runs):
        winner = replay_path(leaf)
    keys, order, merged_lcps = bytearray(), [], []
    for _ in lcps:
        keys += heads[winner]
        order.append(cursors[winner])
        merged_lcps.append(head_lcps[winner])
        pos = cursors[winner] = cursors[winner] + 1
        if pos < ends[winner]:
            head_lcps[winner] = lcps[pos]
            heads[winner] = (
                heads[winner][: lcps[pos]]
                + suffixes[suffix_offsets[pos] : suffix_offsets[pos + 1]]
            )
        else:
            head_lcps[winner] = EXHAUSTED
        winner = replay_path(winner)
    return (
        np.frombuffer(keys, np.uint8).reshape(-1, width),
        np.array(order, np.int64),
        np.array(merged_lcps, np.int64),
    )
