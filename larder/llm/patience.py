"""Patience diff: align two sequences on the elements that are unique in both."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from functools import cached_property

Match = tuple[int, int]


class IndexedSequence(tuple):
    """A sequence with a cached position index, so alignment cost scales with the shorter sequence's length."""

    @cached_property
    def _positions(self) -> dict[Hashable, list[int]]:
        positions: dict[Hashable, list[int]] = {}
        for index, value in enumerate(self):
            positions.setdefault(value, []).append(index)
        return positions

    def only_position(self, value: Hashable, start: int, end: int) -> int | None:
        """Return the index of ``value`` if it occurs exactly once in ``[start, end)``, otherwise None."""
        positions = self._positions.get(value, ())
        first = bisect_left(positions, start)
        return (
            positions[first]
            if bisect_left(positions, end, first) == first + 1
            else None
        )


def common_blocks(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the maximal matching blocks in order, as (start in ``a``, start in ``b``, length) tuples."""
    blocks: list[tuple[int, int, int]] = []
    for i, j in align(a, b):
        if blocks and i - blocks[-1][0] == j - blocks[-1][1] == blocks[-1][2]:
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching elements, increasing in both sequences.

    Matches the common prefix and suffix first, then the longest increasing subsequence of elements that occur once
    on each side. The gaps between those matches are aligned in the same way.
    """
    a, b = (
        seq if isinstance(seq, IndexedSequence) else IndexedSequence(seq)
        for seq in (a, b)
    )
    matches, stack = [], [(0, len(a), 0, len(b))]
    while stack:
        i, a_end, j, b_end = stack.pop()
        while i < a_end and j < b_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < a_end and j < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if i < a_end and j < b_end:
            shorter = a[i:a_end] if a_end - i < b_end - j else b[j:b_end]
            candidates = (
                (a.only_position(value, i, a_end), b.only_position(value, j, b_end))
                for value in shorter
            )
            subsequence = _longest_increasing_subsequence(
                sorted(match for match in candidates if None not in match)
            )
            matches += subsequence
            for next_i, next_j in [*subsequence, (a_end, b_end)] if subsequence else []:
                stack.append((i, next_i, j, next_j))
                i, j = next_i + 1, next_j + 1
    return sorted(matches)


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find the longest subsequence of sorted matches whose second index also increases, using patience sorting."""
    pile_tops: list[int] = []
    pile_indices = []
    for _, j in matches:
        pile_indices.append(bisect_left(pile_tops, j))
        pile_tops[pile_indices[-1] : pile_indices[-1] + 1] = [j]
    subsequence: list[Match] = []
    for match, pile_index in zip(reversed(matches), reversed(pile_indices)):
        if pile_index == len(pile_tops) - len(subsequence) - 1:
            subsequence.append(match)
    return subsequence[::-1]
