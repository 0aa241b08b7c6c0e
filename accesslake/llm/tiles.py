"""Co-locate the probes and members of each hash bucket in tiles of bounded size.

Each entry has a `bucket`, a `node` id and an `is_probe` flag. The members and probes of a skewed
bucket are each split into blocks, and every pair of a member block and a probe block forms a tile.
Each probe is thus paired with each member of its bucket exactly once, and no task holds more than
one tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from accesslake.llm.arrays import lengths_to_offsets, run_offsets
from accesslake.operators.joins import lookup_join
from accesslake.sources.storage import checkpoint_dataframe

Tile = tuple[slice, slice]


def partition_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Shuffle and sort `entries` for `read_tiles`, with up to about `block_size` rows per block."""
    is_probe = col("is_probe")
    skewed_buckets = checkpoint_dataframe(
        entries.groupBy("bucket")
        .agg(
            ceil(count_if(~is_probe) / block_size).alias("member_shares"),
            ceil(count_if(is_probe) / block_size).alias("probe_shares"),
        )
        .filter(greatest("member_shares", "probe_shares") > 1)
    )
    grid_rows, grid_cols = (
        greatest(name, lit(1)) for name in ("member_shares", "probe_shares")
    )
    row, column = (
        pmod(xxhash64("node"), num_blocks) for num_blocks in (grid_rows, grid_cols)
    )
    tile_ids = when(
        is_probe, sequence(column, grid_rows * grid_cols - 1, grid_cols)
    ).otherwise(sequence(row * grid_cols, (row + 1) * grid_cols - 1))
    return (
        lookup_join(entries, skewed_buckets, ["bucket"], "left")
        .select(*entries.columns, explode(tile_ids).alias("tile"))
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "is_probe")
    )


def read_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[Tile]]]:
    """Yield batches of complete tiles, with member and probe slices for each tile that has both."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        if len(batch):
            last_tile_start = _tile_offsets(batch)[-2]
            pending = batch[last_tile_start:]
            yield batch[:last_tile_start], _extract_tiles(batch[:last_tile_start])
    if pending is not None:
        yield pending, _extract_tiles(pending)


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(batch["bucket"].to_numpy(), batch["tile"].to_numpy())


def _extract_tiles(batch: pa.RecordBatch) -> list[Tile]:
    offsets = _tile_offsets(batch)
    probe_counts = np.diff(
        lengths_to_offsets(batch["is_probe"].to_numpy(zero_copy_only=False))[offsets]
    )
    bounds = np.column_stack([offsets[:-1], offsets[1:] - probe_counts, offsets[1:]])
    bounds = bounds[(np.diff(bounds) > 0).all(axis=1)]
    return [
        (slice(start, middle), slice(middle, end))
        for start, middle, end in bounds.tolist()
    ]
