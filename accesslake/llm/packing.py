"""Pack pieces into sequences using best-fit bin packing in bulk-synchronous rounds.

Each round range-sorts the pending pieces and the gaps (remaining capacity) of the open sequences by
descending size. In that order, each gap is pushed onto a stack and each piece pops the top one: the
smallest gap that fits and that no higher-ranked piece took. This is equivalent to bracket matching,
so it needs no sequential pass. A row's stack height is derived from its position, and a piece's gap
is the preceding row at the same height. The largest unmatched pieces open new sequences, the gaps
are updated, and the next round starts.

Rows of equal size are spread across range partitions by id, and each height has at most two rows
per size, which avoids skewed tasks. Only counts per size and per partition are collected.
"""

import json
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    from_json,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    when,
)

from accesslake.llm.arrays import lengths_to_offsets
from accesslake.llm.sizing import choose_num_partitions
from accesslake.sources.storage import checkpoint_dataframe

# Number of low bits in which `monotonically_increasing_id` stores the per-partition row number.
_ROW_BITS = 33


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` (dense from 0) and an `offset` (contiguous from 0).

    Requires `doc_id` and `length` columns. Other columns pass through, but existing `sequence_id`
    and `offset` columns are replaced. Every row is packed, including duplicates, and length ties
    are broken by doc_id, nulls first. A row whose length is null or outside 1 to `capacity` can't
    be packed, and gets null in both output columns.
    """
    pieces = checkpoint_dataframe(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"), monotonically_increasing_id().alias("key")
        )
    )
    null_long = lit(None).cast("long")
    state = pieces.filter(col("row.length").between(1, capacity)).select(
        "key",
        "row.doc_id",
        col("row.length").cast("long").alias("size"),
        *(null_long.alias(name) for name in ("sequence_id", "offset", "gap")),
    )
    round_states, num_sequences = [state.limit(0)], 0
    while (plan := _RoundPlan.of(state, capacity)) is not None:
        matched = _assign_sequences(
            _rank_by_size(state, plan), plan, num_sequences
        ).coalesce(plan.tasks)
        state = checkpoint_dataframe(
            _update_gaps(matched, capacity).coalesce(plan.tasks)
        )
        round_states.append(state)
        num_sequences += plan.new_sequences
    assignments = reduce(DataFrame.unionByName, round_states).filter(
        col("offset").isNotNull()
    )
    assignments = assignments.select("key", "sequence_id", "offset").hint("merge")
    return pieces.join(assignments, "key", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's `ids` and collect the `doc_ids` and `offsets` of its pieces."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


@dataclass(frozen=True)
class _RoundPlan:
    """Plan for one packing round, derived from the counts per size. Arrays are indexed by size.

    A gap with room for several copies of its largest fitting piece is split into several slots, so
    that short pieces don't each need a separate round.
    """

    capacity: int
    largest_fit: np.ndarray
    slots_per_gap: np.ndarray
    larger_pieces: np.ndarray
    fitting_slots: np.ndarray
    new_sequences: int
    pieces_per_new_sequence: int

    @property
    def tasks(self) -> int:
        """Maximum number of tasks for the round, based on its piece and slot counts."""
        return choose_num_partitions(int(self.larger_pieces[0] + self.fitting_slots[0]))

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> "_RoundPlan | None":
        """Plan the next round, or return None if no pieces are pending."""
        piece_counts, gap_counts = counts = np.zeros((2, capacity + 1), np.int64)
        is_gap = col("sequence_id").isNotNull()
        size_col = when(is_gap, col("gap")).otherwise(col("size"))
        by_size = state.groupBy(is_gap.cast("int"), size_col)
        for kind, size, count in by_size.count().dropna().collect():
            counts[kind, size] = count
        if not piece_counts.any():
            return None

        sizes = np.arange(capacity + 1)
        largest_fit = np.maximum.accumulate(np.where(piece_counts > 0, sizes, 0))
        # Smaller gaps fill first, so a gap needs no more slots than its share of the pieces.
        competing_gaps = (
            np.cumsum(gap_counts) - lengths_to_offsets(gap_counts)[largest_fit]
        )
        pieces_per_gap = -(-np.cumsum(piece_counts) // np.maximum(competing_gaps, 1))
        slots_per_gap = np.minimum(sizes // np.maximum(largest_fit, 1), pieces_per_gap)
        slot_counts = np.zeros_like(gap_counts)
        usable = slots_per_gap > 0
        np.add.at(
            slot_counts, largest_fit[usable], (gap_counts * (slots_per_gap - 1))[usable]
        )
        np.add.at(
            slot_counts,
            (sizes - (slots_per_gap - 1) * largest_fit)[usable],
            gap_counts[usable],
        )

        pieces_per_sequence = int(capacity // largest_fit[-1])
        num_unmatched = max(0, int(_reverse_cumsum(piece_counts - slot_counts).max()))
        if pieces_per_sequence == 1:
            # Defer shorter pieces so they can fill the gaps left by pieces over half the capacity.
            num_unmatched = int(piece_counts[capacity // 2 + 1 :].sum())
        new_sequences = min(
            _min_sequences_needed(piece_counts, gap_counts),
            -(-num_unmatched // pieces_per_sequence),
        )
        larger_pieces = _reverse_cumsum(piece_counts) - piece_counts
        return cls(
            capacity,
            largest_fit,
            slots_per_gap,
            larger_pieces,
            _reverse_cumsum(slot_counts),
            new_sequences,
            pieces_per_sequence,
        )


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts[::-1])[::-1]


def _min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, based on total piece size and count."""
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    bounds = [
        0,
        -(-_reverse_cumsum((piece_counts - gap_counts) * sizes).max() // capacity),
    ]
    piece_suffix_sums = _reverse_cumsum(piece_counts)
    gap_suffix_sums = _reverse_cumsum(gap_counts)
    for size in np.flatnonzero(piece_counts):
        num_unmatched = piece_suffix_sums[size] - gap_suffix_sums[size::size].sum()
        bounds.append(-(-num_unmatched // (capacity // size)))
    return int(max(bounds))


def _look_up(values: np.ndarray, index: Column) -> Column:
    return from_json(lit(json.dumps(values.tolist())), "array<long>")[index.cast("int")]


def _rank_by_size(state: DataFrame, plan: _RoundPlan) -> DataFrame:
    """Assign slots and pending pieces a `position` by descending size, with slots first on ties."""
    gap, slot, num_slots, largest_fit = map(col, ("gap", "slot", "slots", "fit"))
    available_slots = (
        state.select(
            "sequence_id",
            "gap",
            _look_up(plan.slots_per_gap, gap).alias("slots"),
            _look_up(plan.largest_fit, gap).alias("fit"),
        )
        .filter(num_slots > 0)
        .withColumn("slot", explode(sequence(lit(1), num_slots)))
        .withColumn(
            "size",
            when(slot == 1, gap - (num_slots - 1) * largest_fit).otherwise(largest_fit),
        )
        .drop("slots", "fit")
    )
    pending_pieces = state.filter(col("sequence_id").isNull()).select(
        "key", "doc_id", "size"
    )
    sort_keys = [desc("size"), asc_nulls_last("sequence_id"), "slot", "doc_id", "key"]
    sorted_rows = checkpoint_dataframe(
        available_slots.unionByName(pending_pieces, allowMissingColumns=True)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("place", monotonically_increasing_id())
        .coalesce(plan.tasks)
    )
    partition_id = shiftright("place", _ROW_BITS)
    row_counts = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = lengths_to_offsets(
        [row_counts.get(i, 0) for i in range(max(row_counts) + 1)]
    )
    return sorted_rows.withColumn(
        "position", _look_up(offsets, partition_id) + col("place") % 2**_ROW_BITS
    )


def _assign_sequences(
    ranked: DataFrame, plan: _RoundPlan, num_sequences: int
) -> DataFrame:
    """Assign each piece that fits a sequence_id and that sequence's gap before the round."""
    is_slot = col("key").isNull()
    position = col("position")
    size = col("size")
    height = when(
        is_slot, position + 1 - 2 * _look_up(plan.larger_pieces, size)
    ).otherwise(2 * _look_up(plan.fitting_slots, size) - position)
    window = Window.partitionBy("height").orderBy("position")
    # Pieces that find the stack empty get heights 0, -1, -2 and so on, largest first.
    new_sequence_index = expr(f"-height div {plan.pieces_per_new_sequence}")
    is_new_sequence = new_sequence_index < plan.new_sequences

    def fill_from_slot(name: str, default: Column) -> Column:
        return coalesce(
            name, lag(name).over(window), when(is_new_sequence, default)
        ).alias(name)

    return ranked.withColumn("height", height).select(
        "key",
        "doc_id",
        "position",
        when(is_slot, 0).otherwise(size).alias("size"),
        fill_from_slot("sequence_id", num_sequences + new_sequence_index),
        fill_from_slot("gap", lit(plan.capacity)),
    )


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Set each assigned piece's offset and store the updated gap on each sequence's last row."""
    is_pending = col("sequence_id").isNull()
    window = Window.partitionBy("sequence_id", when(is_pending, col("key"))).orderBy(
        "position"
    )
    remaining = col("gap") - F.sum("size").over(window)
    offset = capacity - remaining - col("size")
    return matched.select(
        "key",
        "doc_id",
        "size",
        "sequence_id",
        when(col("key").isNotNull(), offset).alias("offset"),
        when(lead("position").over(window).isNull(), remaining).alias("gap"),
    )
