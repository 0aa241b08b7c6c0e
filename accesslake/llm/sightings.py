"""Detect which key occurrences, out of billions, duplicate a key in an earlier document.

Occurrences are shuffled as packed binary, one row per shard and bucket. Each shard resolves local
duplicates first and sends only the occurrences from a key's earliest document to that key's bucket.
Each bucket merges rows incrementally and retains only the earliest occurrences seen so far. A hot
key shared by a third of all documents therefore costs one occurrence per shard, and no more memory
than any other key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from accesslake.llm.arrays import (
    binary_column,
    flat_bytes,
    offsets_to_row_indices,
    slice_by_size,
    run_offsets,
)

# A span covers `count` consecutive positions in a shard, beginning at `start`.
SPAN_DTYPE = np.dtype([("start", "<i4"), ("count", "<i4"), ("flags", "u1")])
OCCURRENCE_DTYPE = np.dtype([("key", "<u8"), *SPAN_DTYPE.descr, ("doc_id", "<i8")])
OCCURRENCES_SCHEMA = "bucket int, shard int, sightings binary"

# Bit flags. The caller sets WANTS_FIRST to also receive the first occurrence of a shared key.
LATER, SHARED, WANTS_FIRST = 1, 2, 4

_MERGE_BUFFER_BYTES = 8 * 1024 * 1024


def build_occurrences(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    flags: int = 0,
) -> np.ndarray:
    occurrences = np.empty(len(starts), OCCURRENCE_DTYPE)
    for name, values in zip(
        OCCURRENCE_DTYPE.names, (keys, starts, counts, flags, doc_ids)
    ):
        occurrences[name] = values
    return occurrences


def pack_by_bucket(
    occurrences: np.ndarray, bucket_hashes: np.ndarray, shard_id: int, num_buckets: int
) -> pa.Table:
    """Pack a shard's occurrences by bucket. `bucket_hashes` is a second hash of each key's content."""
    _flag_duplicates(occurrences)
    is_resolved = occurrences["flags"] & LATER > 0
    occurrences["key"][is_resolved] = 0
    targets = np.where(
        is_resolved,
        shard_id % num_buckets,
        (bucket_hashes % num_buckets).astype(np.int32),
    )
    targets, packed = _pack_by_target(occurrences, targets)
    shard_ids = np.full(len(targets), shard_id, np.int32)
    return pa.table({"bucket": targets, "shard": shard_ids, "sightings": packed})


def resolve_duplicate_spans(occurrences: DataFrame) -> DataFrame:
    """Return packed `spans` per shard for occurrences flagged LATER, or SHARED and WANTS_FIRST."""
    return occurrences.groupBy("bucket").applyInArrow(
        _resolve_bucket, "shard int, spans binary"
    )


def read_spans(resolved: pa.Table) -> np.ndarray:
    return (
        flat_bytes(resolved["spans"])[0].view(SPAN_DTYPE)
        if len(resolved)
        else np.empty(0, SPAN_DTYPE)
    )


def _flag_duplicates(occurrences: np.ndarray) -> None:
    """Set the LATER and SHARED flags in place by comparing doc ids within each key."""
    order = np.argsort(occurrences["key"])
    doc_ids = occurrences["doc_id"][order]
    flags = occurrences["flags"][order]
    offsets = run_offsets(occurrences["key"][order])
    key_indices = offsets_to_row_indices(offsets)
    is_later = doc_ids > np.minimum.reduceat(doc_ids, offsets[:-1])[key_indices]
    flags[is_later] |= LATER
    flags[np.logical_or.reduceat(is_later, offsets[:-1])[key_indices]] |= SHARED
    occurrences["flags"][order] = flags


def _pack_by_target(
    records: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    order = np.argsort(targets, kind="stable")
    offsets = run_offsets(targets[order])
    packed = binary_column(
        records.take(order).view(np.uint8), offsets * records.itemsize
    )
    return targets[order[offsets[:-1]]], packed.cast(pa.binary())


def _resolve_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    earliest, shard_ids = np.empty(0, OCCURRENCE_DTYPE), np.empty(0, np.int32)

    def pack_spans(mask: np.ndarray) -> pa.RecordBatch:
        spans = earliest[list(SPAN_DTYPE.names)].astype(SPAN_DTYPE).compress(mask)
        targets, packed = _pack_by_target(spans, shard_ids[mask])
        return pa.record_batch({"shard": targets, "spans": packed})

    for batch in batches:
        for rows in slice_by_size(
            np.diff(flat_bytes(batch["sightings"])[1]), _MERGE_BUFFER_BYTES
        ):
            data, offsets = flat_bytes(batch["sightings"][rows])
            source_shards = batch["shard"][rows].to_numpy()[
                offsets_to_row_indices(offsets // OCCURRENCE_DTYPE.itemsize)
            ]
            earliest = np.concatenate([earliest.view(np.uint8), data]).view(
                OCCURRENCE_DTYPE
            )
            shard_ids = np.concatenate([shard_ids, source_shards])
            _flag_duplicates(earliest)
            is_later = earliest["flags"] & LATER > 0
            yield pack_spans(is_later)
            earliest, shard_ids = earliest.compress(~is_later), shard_ids[~is_later]
    yield pack_spans(earliest["flags"] == SHARED | WANTS_FIRST)
