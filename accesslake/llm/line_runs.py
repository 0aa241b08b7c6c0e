"""Find and hash the shortest runs of consecutive lines that meet the minimum block size.

Each line starts at most one such run and ends at most one. The runs inside a block cover it fully
and are independent of the surrounding lines, so documents share a block only if they share all its
runs.
"""

import numpy as np

from accesslake.llm.arrays import mix64, lengths_to_offsets, offsets_to_row_indices


def find_shortest_runs(
    sizes: np.ndarray, offsets: np.ndarray, min_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the distinct runs within document boundaries (`offsets`)."""
    prefix_sums = lengths_to_offsets(sizes)
    line_indices = np.arange(len(sizes))
    doc_indices = offsets_to_row_indices(offsets)
    ends = np.searchsorted(prefix_sums, prefix_sums[:-1] + max(min_size, 1))
    starts = (
        np.searchsorted(prefix_sums, prefix_sums[1:] - max(min_size, 1), "right") - 1
    )
    forward_mask = ends <= offsets[doc_indices + 1]
    backward_mask = (starts >= offsets[doc_indices]) & (
        ends[starts] != line_indices + 1
    )
    starts = np.concatenate([line_indices[forward_mask], starts[backward_mask]])
    return (
        starts,
        np.concatenate([ends[forward_mask], line_indices[backward_mask] + 1]) - starts,
    )


def hash_runs(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each run from its length and the two power-of-two windows that cover it."""
    window_hashes = hashes.view(np.uint64)
    run_hashes = lengths.astype(np.uint64)
    for level in range(int(lengths.max(initial=0)).bit_length()):
        width = 1 << level
        runs = np.flatnonzero(lengths >> level == 1)
        head = window_hashes[starts[runs]]
        tail = window_hashes[starts[runs] + lengths[runs] - width]
        run_hashes[runs] = mix64(mix64(mix64(run_hashes[runs]) + head) + tail)
        window_hashes = mix64(mix64(window_hashes[:-width]) + window_hashes[width:])
    return run_hashes.view(np.int64)
