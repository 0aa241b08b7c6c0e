"""Batched invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

A table is a sketch of a set of 64-bit digests. Each digest is added to one cell in each of four
subtables. Subtracting two tables cancels their common digests, regardless of set size. Peeling
decodes the difference: it recovers the digest from a pure cell (one with a single digest) and
removes it from the table, which can make other cells pure.
"""

from dataclasses import dataclass

import numpy as np

from accesslake.llm.arrays import mix64, run_offsets

CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
NUM_SUBTABLES = 4


@dataclass(frozen=True)
class PeelResult:
    """Recovered digests with their table index and sign, and whether each table fully decoded."""

    rows: np.ndarray
    digests: np.ndarray
    signs: np.ndarray
    is_complete: np.ndarray


def build_sketches(
    rows: np.ndarray, digests: np.ndarray, num_tables: int, num_cells: int
) -> np.ndarray:
    """Build `num_tables` tables of `num_cells` cells, adding `digests[i]` to table `rows[i]`."""
    result = np.zeros((num_tables, num_cells), CELL_DTYPE)
    _add_digests(result, rows, digests, np.int32(1))
    return result


def subtract_sketches(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    result = np.empty_like(old)
    result["count"] = old["count"] - new["count"]
    result["digests"] = old["digests"] ^ new["digests"]
    result["checks"] = old["checks"] ^ new["checks"]
    return result


def get_set_sizes(tables: np.ndarray) -> np.ndarray:
    return tables["count"].sum(axis=1, dtype=np.int64) // NUM_SUBTABLES


def peel(tables: np.ndarray) -> PeelResult:
    """Recover and remove all decodable digests in place. Sign 1 means only in the old set."""
    recovered = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int32))]
    active_rows = np.arange(len(tables))
    # Each iteration permanently clears a cell, so only a corrupt table could exceed this bound.
    for _ in range(tables.shape[1]):
        rows, cell_indices = np.nonzero(np.abs(tables["count"][active_rows]) == 1)
        rows = active_rows[rows]
        cells = tables[rows, cell_indices]
        pure = np.flatnonzero(cells["checks"] == _checksum(cells["digests"]))
        if not len(pure):
            break
        pure = pure[np.lexsort((cells["digests"][pure], rows[pure]))]
        pure = pure[run_offsets(rows[pure], cells["digests"][pure])[:-1]]
        rows = rows[pure]
        digests = cells["digests"][pure]
        signs = cells["count"][pure]
        _add_digests(tables, rows, digests, -signs)
        recovered.append((rows, digests, signs))
        active_rows = np.unique(rows)
    is_complete = ~tables.view(np.uint64).any(axis=1)
    return PeelResult(*map(np.concatenate, zip(*recovered)), is_complete)


def _checksum(digests: np.ndarray) -> np.ndarray:
    return mix64(digests + NUM_SUBTABLES).astype(np.uint32)


def _add_digests(
    tables: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    width = tables.shape[1] // NUM_SUBTABLES
    cells = tables.reshape(-1)
    checksums = _checksum(digests)
    for subtable in range(NUM_SUBTABLES):
        indices = (rows * NUM_SUBTABLES + subtable) * width + (
            mix64(digests + subtable) % width
        ).astype(int)
        np.add.at(cells["count"], indices, signs)
        np.bitwise_xor.at(cells["digests"], indices, digests)
        np.bitwise_xor.at(cells["checks"], indices, checksums)
