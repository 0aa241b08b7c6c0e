"""Match 64-bit codes by Hamming distance with the general pigeonhole principle (Qin et al., 2018).

The bits are split into m partitions. If thresholds t_1..t_m, each at least -1, sum to
`distance` - m + 1, two codes within `distance` differ in at most t_i bits of some partition i.
This holds for any such thresholds, so they are chosen per code: partitions in which it has many
candidates are skipped, and the others are probed with a larger radius. Statistics only affect the
cost; every match is found regardless of their accuracy.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from accesslake.llm.components import EDGE_SCHEMA, build_star_edges
from accesslake.llm.tiles import partition_tiles, read_tiles
from accesslake.sources.shipping import distribute_package

BITS = 64

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 128
# Histograms cover groups of at most this many bits of a partition, which bounds their size.
_HISTOGRAM_BITS = 13
_CODES_PER_STEP = 2048
_PROBES_PER_STEP = 500_000


def find_hamming_edges(
    codes: DataFrame, distance: int, tile_side: int = 1024
) -> DataFrame:
    """Return edges that span the connected components of distinct `code`s linked within `distance`.

    `codes` is read several times. Each tile yields a spanning forest instead of all matching pairs.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    distribute_package(codes.sparkSession)
    index = codes.sparkSession.sparkContext.broadcast(Partitioning.fit(codes, distance))

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CODES_PER_STEP):
                yield from index.value.entries(
                    _get_codes(batch[start : start + _CODES_PER_STEP])
                )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tiles in read_tiles(batches):
            nodes, forests = batch["node"].to_numpy(), []
            for member_rows, probe_rows in tiles:
                members = nodes[member_rows]
                probes = nodes[probe_rows]
                distances = np.bitwise_count(
                    (members[:, None] ^ probes).view(np.uint64)
                )
                member_indices, probe_indices = np.nonzero(
                    (distances <= distance) & (distances > 0)
                )
                if len(member_indices):
                    forests.append(
                        build_star_edges(members[member_indices], probes[probe_indices])
                    )
            if forests:
                yield pa.record_batch(list(np.hstack(forests)), ["node", "parent"])

    entries = codes.select("code").mapInArrow(
        generate_entries, "bucket long, node long, is_probe boolean"
    )
    return partition_tiles(entries, tile_side).mapInArrow(
        verify_candidates, EDGE_SCHEMA
    )


@dataclass(frozen=True)
class Partitioning:
    """The bit positions of each partition and the distribution of their values in the corpus.

    `shares[p][g][v, d]` is the fraction of all codes that differ from value v in exactly d bits of
    group g of partition p.
    """

    distance: int
    count: int
    partitions: list[np.ndarray]
    shares: list[list[np.ndarray]]

    @classmethod
    def fit(cls, codes: DataFrame, distance: int) -> "Partitioning":
        """Fit the partitioning in two passes over the codes, each producing a fixed-size table."""

        def count_co_occurrences(chunk: np.ndarray) -> np.ndarray:
            bits = np.column_stack([_bit_matrix(chunk), np.ones(len(chunk))])
            return (bits.T @ bits).ravel()

        co_occurrences = _sum_counts(
            codes, count_co_occurrences, (BITS + 1) ** 2
        ).reshape(BITS + 1, BITS + 1)
        count = max(1, int(co_occurrences[BITS, BITS]))
        widths = partition_widths(count, distance)
        partitions = group_correlated_bits(co_occurrences[:BITS, :BITS] / count, widths)
        groups = [group for bits in partitions for group in _split_partition(bits)]

        def build_histograms(chunk: np.ndarray) -> np.ndarray:
            bits = _bit_matrix(chunk)
            size = 2**_HISTOGRAM_BITS
            return np.hstack(
                [
                    np.bincount(_bits_to_int(bits, group), minlength=size)
                    for group in groups
                ]
            )

        frequencies = (
            _sum_counts(codes, build_histograms, len(groups) << _HISTOGRAM_BITS) / count
        )
        histograms = iter(frequencies.reshape(len(groups), -1))
        shares = [
            [
                _count_by_distance(next(histograms), len(group), distance)
                for group in _split_partition(bits)
            ]
            for bits in partitions
        ]
        return cls(distance, count, partitions, shares)

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return the thresholds, per partition and code, that minimize the estimated cost."""
        bits, costs = _bit_matrix(codes), []
        for partition, tables in zip(self.partitions, self.shares):
            distribution = np.eye(1, self.distance + 1).repeat(len(codes), axis=0)
            for group, table in zip(_split_partition(partition), tables):
                distribution = _convolve(distribution, table[_bits_to_int(bits, group)])
            probe_counts = [
                float(comb(len(partition), flips)) for flips in range(self.distance + 1)
            ]
            cost = np.cumsum(
                distribution * self.count + _PROBE_COST * np.array(probe_counts), axis=1
            )
            costs.append(np.column_stack([np.zeros(len(codes)), cost]))
        return allocate_thresholds(np.array(costs)) - 1

    def entries(self, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield, per code and partition, a member row for its bucket and probes for nearby ones."""
        bits = _bit_matrix(codes)

        def make_batch(
            buckets: np.ndarray, nodes: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            flags = np.full(len(nodes), is_probe)
            return pa.record_batch(
                {"bucket": buckets, "node": nodes, "is_probe": flags}
            )

        for partition_id, (partition, thresholds) in enumerate(
            zip(self.partitions, self.thresholds(codes))
        ):
            member_buckets = partition_id << (BITS // 2) | _bits_to_int(bits, partition)
            yield make_batch(member_buckets, codes, False)
            for flips in range(thresholds.max() + 1):
                masks = _flip_masks(len(partition), flips)
                probe_rows = np.flatnonzero(thresholds >= flips)
                num_batches = len(probe_rows) * len(masks) // _PROBES_PER_STEP + 1
                for rows in np.array_split(probe_rows, num_batches):
                    probe_buckets = (member_buckets[rows, None] ^ masks).ravel()
                    yield make_batch(
                        probe_buckets, codes[rows].repeat(len(masks)), True
                    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Allocate all threshold units to partitions at minimum total cost, using dynamic programming.

    `costs[p, c, u]` is the cost of u units in partition p for code c. Returns units as `[p, c]`.
    """
    num_partitions, num_codes, num_options = costs.shape
    min_costs = np.where(np.arange(num_options) == 0, 0, np.inf)[None].repeat(
        num_codes, axis=0
    )
    choices = np.zeros(costs.shape, int)
    for partition in range(num_partitions):
        for total in reversed(range(num_options)):
            sums = min_costs[:, total::-1] + costs[partition, :, : total + 1]
            choices[partition, :, total], min_costs[:, total] = sums.argmin(
                axis=1
            ), sums.min(axis=1)
    units = np.zeros((num_partitions, num_codes), int)
    remaining = np.full(num_codes, num_options - 1)
    for partition in reversed(range(num_partitions)):
        units[partition] = choices[partition, np.arange(num_codes), remaining]
        remaining -= units[partition]
    return units


def partition_widths(count: int, distance: int) -> list[int]:
    """Choose the partition widths with the lowest estimated cost.

    Fewer, wider partitions need more probes, but keep the buckets of a large corpus small.
    """

    def split_evenly(total: int, num_parts: int) -> list[int]:
        return [(total + part) // num_parts for part in range(num_parts)]

    def estimate_cost(widths: list[int]) -> float:
        return sum(
            sum(comb(width, flips) for flips in range(units))
            * (_PROBE_COST + count / 2**width)
            for width, units in zip(widths, split_evenly(distance + 1, len(widths)))
        )

    return min(
        (
            split_evenly(BITS, num_parts)
            for num_parts in range(2, max(2, distance + 1) + 1)
        ),
        key=estimate_cost,
    )


def group_correlated_bits(
    co_occurrences: np.ndarray, widths: list[int]
) -> list[np.ndarray]:
    """Group correlated bits into partitions, given the fraction of codes with each bit pair set.

    This confines skew to a few partitions, which can be skipped for the affected codes.
    """
    bit_rates = np.diag(co_occurrences)
    affinity = np.abs(
        1 - 2 * bit_rates[:, None] - 2 * bit_rates + 4 * co_occurrences
    ) - np.eye(BITS)
    unassigned, partitions = list(range(BITS)), []
    for width in widths:
        selected = []
        while len(selected) < width:
            scores = affinity[np.ix_(unassigned, selected or unassigned)].sum(axis=1)
            selected.append(unassigned.pop(int(scores.argmax())))
        partitions.append(np.array(selected))
    return partitions


def _get_codes(batch: pa.RecordBatch) -> np.ndarray:
    return batch["code"].to_numpy()


def _bit_matrix(codes: np.ndarray) -> np.ndarray:
    return codes[:, None] >> np.arange(BITS) & 1


def _bits_to_int(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _split_partition(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, -(-len(partition) // _HISTOGRAM_BITS))


@cache
def _flip_masks(width: int, flips: int) -> np.ndarray:
    bit_combinations = combinations(range(width), flips)
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def _count_by_distance(histogram: np.ndarray, width: int, distance: int) -> np.ndarray:
    table = np.zeros((2**width, distance + 1))
    table[:, 0] = histogram[: 2**width]
    for bit in range(width):
        table[:, 1:] += table[np.arange(2**width) ^ 1 << bit, :-1]
    return table


def _convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise distribution of the sum of two independent distances."""
    sums = [
        (left[:, : d + 1] * right[:, d::-1]).sum(axis=1) for d in range(left.shape[1])
    ]
    return np.column_stack(sums)


def _sum_counts(
    codes: DataFrame, counts: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply `counts` to each batch of codes and sum the resulting vectors of length `size`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((counts(_get_codes(batch)) for batch in batches), np.zeros(size))
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "count": total[total != 0]}
        )

    partial_sums = codes.select("code").mapInArrow(
        sum_partition, "cell long, count double"
    )
    cells, sums = partial_sums.groupBy("cell").sum("count").toArrow().columns
    total = np.zeros(size)
    total[cells.to_numpy()] = sums.to_numpy()
    return total
