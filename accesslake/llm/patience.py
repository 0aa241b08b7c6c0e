"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import accumulate, compress

Match = tuple[int, int]
Block = tuple[int, int, int]

_MATCHED = object()


def find_shared_blocks(
    old: Sequence[Hashable],
    new: Sequence[Hashable],
    sizes: Sequence[int],
    min_size: int,
) -> list[Block]:
    """Find disjoint blocks of `new` that occur in `old` and whose `sizes` total `min_size` or more.

    A single alignment preserves order, so it misses blocks that moved or are repeated in `new`.
    Each shared item left unmatched is therefore used to anchor another block, rarest items first.
    """
    prefix_sums = [0, *accumulate(sizes)]
    remaining = list(new)
    blocks = []

    def try_add_block(left: int, right: int, length: int) -> None:
        if prefix_sums[right + length] - prefix_sums[right] >= max(min_size, 1):
            blocks.append((left, right, length))
            remaining[right : right + length] = [_MATCHED] * length

    for block in find_common_blocks(old, new):
        try_add_block(*block)
    if unmatched := set(old).intersection(compress(remaining, sizes)):
        positions = _index_positions(old, 0, len(old))
        anchors = [right for right, item in enumerate(remaining) if item in unmatched]
        for right in sorted(anchors, key=lambda right: len(positions[new[right]])):
            if remaining[right] is not _MATCHED:
                try_add_block(
                    *_extend_match(old, remaining, positions[new[right]][0], right)
                )
    return blocks


def find_common_blocks(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[Block]:
    """Return the aligned blocks in order, as (start in `old`, start in `new`, length) tuples."""
    blocks = []
    for left, right in sorted(_align(old, new)):
        if (
            blocks
            and (left - blocks[-1][0]) == (right - blocks[-1][1]) == blocks[-1][2]
        ):
            blocks[-1][2] += 1
        else:
            blocks.append([left, right, 1])
    return [tuple(block) for block in blocks]


def _align(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[Match]:
    """Match the common prefix and suffix, then the anchors, and repeat on the gaps between them."""
    matches, gaps = [], [(0, 0, len(old), len(new))]
    while gaps:
        left, right, left_end, right_end = gaps.pop()
        while left < left_end and right < right_end and old[left] == new[right]:
            matches.append((left, right))
            left, right = left + 1, right + 1
        while (
            left < left_end
            and right < right_end
            and old[left_end - 1] == new[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if left == left_end or right == right_end:
            continue
        anchors = _find_anchors(
            _index_positions(old, left, left_end),
            _index_positions(new, right, right_end),
        )
        matches += anchors
        if anchors:
            starts = [(left, right), *((a + 1, b + 1) for a, b in anchors)]
            ends = [*anchors, (left_end, right_end)]
            gaps += [(*start, *end) for start, end in zip(starts, ends)]
    return matches


def _extend_match(
    old: Sequence[Hashable], new: Sequence[Hashable], left: int, right: int
) -> Block:
    while left and right and old[left - 1] == new[right - 1]:
        left, right = left - 1, right - 1
    length = 0
    max_length = min(len(old) - left, len(new) - right)
    while length < max_length and old[left + length] == new[right + length]:
        length += 1
    return left, right, length


def _index_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for i in range(start, end):
        positions[items[i]].append(i)
    return positions


def _find_anchors(
    old: dict[Hashable, list[int]], new: dict[Hashable, list[int]]
) -> list[Match]:
    """Anchor on items unique in both sequences, falling back to pairing occurrences in order."""
    shared = [(old[item], positions) for item, positions in new.items() if item in old]
    unique = [pair for pair in shared if len(pair[0]) == len(pair[1]) == 1]
    return _longest_increasing_subsequence(
        sorted(match for pair in unique or shared for match in zip(*pair))
    )


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find the longest subsequence of matches increasing on both sides, using patience sorting."""
    pile_tops, chains = [], [None]
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile + 1 : pile + 2] = [(match, chains[pile])]
    chain, subsequence = chains[-1], []
    while chain:
        match, chain = chain
        subsequence.append(match)
    return subsequence[::-1]
