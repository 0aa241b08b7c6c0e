"""Recompression (Jeż, 2016): parse texts so that equal passages get equal interior symbols.

Each round first replaces every run of a repeated symbol with a run symbol. It then partitions the
alphabet into left and right symbols and replaces each adjacent left-right pair with a pair symbol.
These pairs cannot overlap, so a round depends only on a symbol's immediate neighbours: two copies
of a passage are parsed identically except for a few symbols at each end.

A symbol is identified by a hash of its parts, and its side is derived from that hash and the round
number. Hashes are therefore consistent across tasks, with no dictionary to build or join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

from accesslake.llm.arrays import mix64, run_offsets
from accesslake.llm.words import Words

_RUN_TAG, _PAIR_TAG = 1, 2


@dataclass(frozen=True)
class Symbols:
    """Symbol occurrences: occurrence i has hash `names[i]` and spans words `starts[i]:ends[i]`."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __getitem__(self, mask: np.ndarray) -> "Symbols":
        return Symbols(self.names[mask], self.starts[mask], self.ends[mask])


def hash_words(words: Words) -> np.ndarray:
    """Hash each word to produce the input symbols for the first round."""
    encoded = words.column().dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)[
        encoded.indices.to_numpy()
    ]


def hash_pair(left: np.ndarray, right: np.ndarray, tag: int = _PAIR_TAG) -> np.ndarray:
    return mix64(mix64(left + tag) + right)


def recompress(
    hashes: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[Symbols, Symbols]]:
    """Yield each round's new run symbols and pair symbols until every text is a single symbol."""
    is_text_start = np.zeros(len(hashes) + 1, bool)
    is_text_start[offsets] = True
    bounds = np.arange(len(hashes) + 1)
    for round_number in count(1):
        can_merge = ~is_text_start[bounds[1:-1]]
        if not can_merge.any():
            return
        repeats = np.flatnonzero(can_merge & (hashes[:-1] == hashes[1:]))
        run_bounds = run_offsets(repeats - np.arange(len(repeats)))
        starts = repeats[run_bounds[:-1]]
        lengths = np.diff(run_bounds) + 1
        run_hashes = hash_pair(hashes[starts], lengths.astype(np.uint64), _RUN_TAG)
        runs = Symbols(run_hashes, bounds[starts], bounds[starts + lengths])
        hashes, bounds = _replace_symbols(
            hashes, bounds, starts, run_hashes, repeats + 1
        )

        is_left = mix64(hashes + round_number).view(np.int64) < 0
        starts = np.flatnonzero(
            is_left[:-1] & ~is_left[1:] & ~is_text_start[bounds[1:-1]]
        )
        pairs = Symbols(
            hash_pair(hashes[starts], hashes[starts + 1]),
            bounds[starts],
            bounds[starts + 2],
        )
        hashes, bounds = _replace_symbols(
            hashes, bounds, starts, pairs.names, starts + 1
        )
        yield runs, pairs


def _replace_symbols(
    hashes: np.ndarray,
    bounds: np.ndarray,
    starts: np.ndarray,
    new_hashes: np.ndarray,
    drop_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    hashes = hashes.copy()
    hashes[starts] = new_hashes
    return np.delete(hashes, drop_indices), np.delete(bounds, drop_indices)


def find_window_anchors(
    words: Words, word_hashes: np.ndarray, pairs: Symbols, window: int
) -> np.ndarray:
    """Return an anchor hash for the window starting at each word, shared by all its duplicates.

    A first-round pair always forms wherever its words occur with the same context word on each
    side. Among the pairs that fit in the window with both context words, the longest in bytes is
    chosen because it is least likely to recur by chance. Adjacent windows usually share an anchor.
    The few windows with no such pair get 0.
    """
    pairs = pairs[(pairs.starts > 0) & (pairs.ends < len(words))]
    first, last = pairs.starts - 1, pairs.ends
    context_hashes = hash_pair(
        hash_pair(word_hashes[first], pairs.names), word_hashes[last]
    )
    cumulative_bytes = np.cumsum(words.ends - words.starts)
    byte_lengths = (
        cumulative_bytes[last]
        - cumulative_bytes[first]
        + words.ends[first]
        - words.starts[first]
    )
    rank_keys = (
        np.minimum(byte_lengths, 255).astype(np.uint64) << 56 | context_hashes >> 8
    )

    anchors = np.zeros(len(words), np.uint64)
    max_offsets = np.minimum(window - (last + 1 - first), first)
    for offset in range(window):
        fits = max_offsets >= offset
        starts = first[fits] - offset
        anchors[starts] = np.maximum(anchors[starts], rank_keys[fits])
    return anchors
