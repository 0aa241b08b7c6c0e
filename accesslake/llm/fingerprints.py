"""Fixed-size fingerprints for recovering paragraph-level changes between two document versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests. A paragraph
is a non-blank line. Long lines are split at the first sentence boundary after every 200 characters,
so a small edit affects few digests. Duplicate paragraphs count separately, and order is ignored.

`fingerprint`, `compare_fingerprints` and `compare_versions` return column expressions that need no
shuffle and read only their inputs. Null text is treated as empty, and text is never truncated.
"""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from accesslake.llm.arrays import (
    CHUNK_BYTES,
    binary_column,
    flat_bytes,
    list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_by_size,
)
from accesslake.llm.documents import sanitize_text
from accesslake.llm.lookup_sketch import (
    CELL_DTYPE,
    NUM_SUBTABLES,
    peel,
    get_set_sizes,
    build_sketches,
    subtract_sketches,
)
from accesslake.sources.shipping import distribute_package

DEFAULT_CELLS = 32

_PARAGRAPH = re.compile(r"\S.{199}.*?[.!?](?=\s)|\S.*")
_CHANGES_SCHEMA = "similarity double, removed array<long>, added array<long>, cells int"


def paragraph_digests(text: str) -> list[int]:
    """Return one digest per paragraph, in order. The n-th duplicate is hashed with seed n."""
    occurrences, digests = Counter(), []
    for paragraph in map(str.rstrip, _PARAGRAPH.findall(text)):
        digests.append(xxh3_64_intdigest(paragraph.encode(), occurrences[paragraph]))
        occurrences[paragraph] += 1
    return digests


def fingerprint(text: Column | str, cells: int = DEFAULT_CELLS) -> Column:
    """Compute a text's fingerprint (16 bytes per cell, about two cells per recoverable change)."""
    _prepare_workers(cells)

    @arrow_udf("binary")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sketches = build_sketches(*_hash_paragraphs(texts), len(texts), cells)
        offsets = np.arange(len(texts) + 1) * cells * CELL_DTYPE.itemsize
        return binary_column(sketches.view(np.uint8).ravel(), offsets).cast(pa.binary())

    return sketch_texts(sanitize_text(text))


def compare_fingerprints(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two stored fingerprints without reading the original texts.

    Returns a struct of `similarity` (the paragraphs' Jaccard index; 1 for two empty texts), the
    sorted `removed` and `added` digests, and `cells`. The result is null if the diff is too large
    to decode with that many cells, or if either fingerprint is null or has the wrong size.
    """
    _prepare_workers(cells)
    expected_bytes = cells * CELL_DTYPE.itemsize

    @arrow_udf(_CHANGES_SCHEMA)
    def compare(before: pa.Array, after: pa.Array) -> pa.Array:
        lengths = [np.diff(flat_bytes(side)[1]) for side in (before, after)]
        valid_rows = np.flatnonzero(
            (lengths[0] == expected_bytes) & (lengths[1] == expected_bytes)
        )
        sketches = [
            flat_bytes(side.take(valid_rows))[0].view(CELL_DTYPE)
            for side in (before, after)
        ]
        changes = _ChangeBatch(len(before))
        changes.recover(valid_rows, *(sketch.reshape(-1, cells) for sketch in sketches))
        return changes.column()

    return compare(old, new)


def compare_versions(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two texts, returning the same struct as `compare_fingerprints` but never null.

    If IBLT decoding fails, both sketches are rebuilt with twice as many cells until it succeeds.
    """
    _prepare_workers(cells)

    @arrow_udf(_CHANGES_SCHEMA)
    def compare(before: pa.Array, after: pa.Array) -> pa.Array:
        sizes = np.diff(flat_bytes(before)[1]) + np.diff(flat_bytes(after)[1])
        chunks = slice_by_size(sizes, CHUNK_BYTES)
        return pa.concat_arrays(
            [_compare_texts(before[c], after[c], cells) for c in chunks]
        )

    return compare(sanitize_text(old), sanitize_text(new))


def _prepare_workers(cells: int) -> None:
    if cells < NUM_SUBTABLES or cells % NUM_SUBTABLES:
        raise ValueError(f"the cells must be a positive multiple of {NUM_SUBTABLES}")
    distribute_package(SparkSession.active())


def _hash_paragraphs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and digest of every paragraph."""
    row_digests = [
        np.array(paragraph_digests(text.as_py()), np.uint64) for text in texts
    ]
    return offsets_to_row_indices(
        lengths_to_offsets(list(map(len, row_digests)))
    ), np.concatenate(row_digests)


def _compare_texts(before: pa.Array, after: pa.Array, cells: int) -> pa.Array:
    hashed_versions = [_hash_paragraphs(before), _hash_paragraphs(after)]
    changes = _ChangeBatch(len(before))
    while len(pending := np.flatnonzero(changes.cells == 0)):
        sketches = []
        for rows, digests in hashed_versions:
            is_pending = changes.cells[rows] == 0
            sketch_indices = np.searchsorted(pending, rows[is_pending])
            sketches.append(
                build_sketches(sketch_indices, digests[is_pending], len(pending), cells)
            )
        changes.recover(pending, *sketches)
        cells *= 2
    return changes.column()


class _ChangeBatch:
    """Accumulator for a batch's decoded changes. `cells` is 0 for rows not yet decoded."""

    def __init__(self, size: int) -> None:
        self.cells = np.zeros(size, np.int32)
        self._old_sizes = np.zeros(size, np.int64)
        self._found = []

    def recover(self, rows: np.ndarray, old: np.ndarray, new: np.ndarray) -> None:
        peeled = peel(subtract_sketches(old, new))
        self._old_sizes[rows] = get_set_sizes(old)
        self.cells[rows[peeled.is_complete]] = old.shape[1]
        is_decoded = peeled.is_complete[peeled.rows]
        digests = peeled.digests[is_decoded].view(np.int64)
        self._found.append(
            (rows[peeled.rows[is_decoded]], digests, peeled.signs[is_decoded])
        )

    def column(self) -> pa.Array:
        rows, digests, signs = map(np.concatenate, zip(*self._found))
        order = np.lexsort((digests, rows))
        indices_by_sign = [order[signs[order] == sign] for sign in (1, -1)]
        num_removed, num_added = (
            np.bincount(rows[idx], minlength=len(self.cells)) for idx in indices_by_sign
        )
        union_sizes = self._old_sizes + num_added
        similarity = np.where(
            union_sizes > 0,
            (self._old_sizes - num_removed) / np.maximum(union_sizes, 1),
            1.0,
        )
        digest_lists = [
            list_column(digests[idx], lengths_to_offsets(n))
            for idx, n in zip(indices_by_sign, (num_removed, num_added))
        ]
        return pa.StructArray.from_arrays(
            [similarity, *digest_lists, self.cells],
            ["similarity", "removed", "added", "cells"],
            mask=pa.array(self.cells == 0),
        )
