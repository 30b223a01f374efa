"""Patience diff: align two sequences using the items that occur exactly once in each as anchors."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise
from typing import NamedTuple


class MatchingBlock(NamedTuple):
    """A run of ``length`` matching items, starting at index ``left`` in one sequence and ``right`` in the other."""

    left: int
    right: int
    length: int


def find_matching_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[MatchingBlock]:
    """Return the aligned blocks of matching items, ordered by position in both sequences."""
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        for end, remainder in (0, slice(1, None)), (-1, slice(-1)):
            while (
                left_range
                and right_range
                and left[left_range[end]] == right[right_range[end]]
            ):
                matches.append((left_range[end], right_range[end]))
                left_range = left_range[remainder]
                right_range = right_range[remainder]
        if (
            left_range
            and right_range
            and (
                anchors := _longest_increasing_subsequence(
                    _find_anchor_pairs(left, left_range, right, right_range)
                )
            )
        ):
            matches += anchors
            bounds = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            gaps += [
                (range(a + 1, next_a), range(b + 1, next_b))
                for (a, b), (next_a, next_b) in pairwise(bounds)
            ]

    blocks: list[MatchingBlock] = []
    for a, b in sorted(matches):
        if blocks and a - blocks[-1].left == b - blocks[-1].right == blocks[-1].length:
            blocks[-1] = blocks[-1]._replace(length=blocks[-1].length + 1)
        else:
            blocks.append(MatchingBlock(a, b, 1))
    return blocks


def _find_anchor_pairs(
    left: Sequence, left_range: range, right: Sequence, right_range: range
) -> list[tuple[int, int]]:
    """Return index pairs of items unique in both ranges, falling back to each shared item's first occurrence."""
    first_left = {left[a]: a for a in reversed(left_range)}
    first_right = {right[b]: b for b in reversed(right_range)}
    shared_pairs = sorted(
        (a, first_right[item]) for item, a in first_left.items() if item in first_right
    )
    counts = Counter(
        [
            *left[left_range.start : left_range.stop],
            *right[right_range.start : right_range.stop],
        ]
    )
    return [(a, b) for a, b in shared_pairs if counts[left[a]] == 2] or shared_pairs


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    pile_tops: list[tuple[int, int]] = []
    predecessors = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
