"""Partition planning and subtree traversal for a prefix-partitioned, word-level suffix tree.

Word sequences are encoded as bytes, with a single space after every word.
Based on Mansour, Allam, Skiadopoulos and Kalnis, "ERA: Efficient Serial and Parallel Suffix Tree Construction" (2011).
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

NO_MATCH = -1


class Node(NamedTuple):
    """An internal node, ``depth`` words below the root, that covers the sorted leaves in ``[first, end)``."""

    depth: int
    first: int
    end: int


def group_prefixes(sample: Sequence[bytes], capacity: int) -> list[bytes]:
    """Return the starting prefix of each subtree group, targeting ``capacity`` keys of the sorted sample per group.

    A prefix with too many suffixes is extended until they fit or are all equal. Adjacent subtrees are then
    coalesced to avoid a separate task for each rare prefix.
    """
    boundaries = []
    group_size = capacity
    stack = [(b"", sample)]
    while stack:
        prefix, suffixes = stack.pop()
        if len(suffixes) > capacity and suffixes[0] != suffixes[-1]:
            prefix_len = _common_prefix_length(suffixes[0], suffixes[-1]) + 1
            children = [
                (key, list(group))
                for key, group in groupby(suffixes, lambda suffix: suffix[:prefix_len])
            ]
            stack.extend(reversed(children))
        elif group_size + len(suffixes) > capacity:
            boundaries.append(prefix)
            group_size = len(suffixes)
        else:
            group_size += len(suffixes)
    return boundaries


def branching_depths(strings: Sequence[bytes]) -> list[int]:
    """Return the longest common prefix (LCP) length, in words, of each sorted string and its predecessor."""
    return [
        0,
        *(a.count(b" ", 0, _common_prefix_length(a, b)) for a, b in pairwise(strings)),
    ][: len(strings)]


def internal_nodes(depths: Sequence[int]) -> Iterator[Node]:
    """Yield the non-root internal nodes in post-order, given the branching ``depths`` of the leaves."""
    stack = [(0, 0)]
    for leaf, depth in enumerate([*depths[1:], 0], 1):
        first = leaf - 1
        while stack[-1][0] > depth:
            node_depth, first = stack.pop()
            yield Node(node_depth, first, leaf)
        if stack[-1][0] < depth:
            stack.append((depth, first))


def left_extensions(
    contexts: Sequence[bytes], doc_ids: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """For each leaf of a node, find the longest left-context match with a leaf from an earlier document.

    ``contexts`` are the reversed left contexts of the suffixes. Yields (leaf index, match length in words), skipping
    leaves with no earlier document. In sorted context order, the longest match is the nearest such leaf on either side.
    """
    order = sorted(range(len(contexts)), key=contexts.__getitem__)
    ids = [doc_ids[leaf] for leaf in order]
    depths = branching_depths([contexts[leaf] for leaf in order])
    forward = _match_nearest_earlier_doc(ids, depths)
    backward = _match_nearest_earlier_doc(ids[::-1], [0, *depths[:0:-1]])
    for leaf, match_length in zip(order, map(max, forward, reversed(backward))):
        if match_length != NO_MATCH:
            yield leaf, match_length


def _match_nearest_earlier_doc(
    doc_ids: Sequence[int], depths: Sequence[int]
) -> list[int]:
    match_lengths, monotonic_stack = [], []
    for doc_id, depth in zip(doc_ids, depths):
        while monotonic_stack and monotonic_stack[-1][0] >= doc_id:
            depth = min(depth, monotonic_stack.pop()[1])
        match_lengths.append(depth if monotonic_stack else NO_MATCH)
        monotonic_stack.append((doc_id, depth))
    return match_lengths


def _common_prefix_length(a: bytes, b: bytes) -> int:
    if a == b:
        return len(a)
    size = min(len(a), len(b))
    return (
        size
        - (
            (
                int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
            ).bit_length()
            + 7
        )
        // 8
    )
