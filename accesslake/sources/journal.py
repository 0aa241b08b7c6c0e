"""Exactly-once updates of a partitioned table.

Adding a batch to stored counts is not idempotent, and Spark replaces partitions one at a time. New
partitions are therefore staged first and marked as ready. Publishing them is then an idempotent
copy, which can be retried until it succeeds and a commit marker is written.

    <table>/_journal/staged/rows-<id>/         staged partitions
    <table>/_journal/staged/rows-<id>/_ready   marks staging as complete; contains the batch ID
    <table>/_journal/applied/batch-<name>      commit marker for a named batch
    <table>/_journal/applied/stream-<id>.<0|1> last committed even and odd micro-batch numbers
"""

import json
import logging
from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame

from accesslake.sources.storage import Location
from accesslake.sources.table import Table

_log = logging.getLogger(__name__)

# Table readers ignore names that begin with an underscore.
_JOURNAL_DIR = "_journal"
_READY_MARKER = "_ready"


class MicroBatch(NamedTuple):
    """Identifier of a streaming micro-batch. Only a replay has the same stream and number."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number}"


Batch = str | MicroBatch


def apply_once(
    table: Table, batch: Batch, build_partitions: Callable[[], DataFrame]
) -> None:
    """Overwrite partitions with rows derived from the table itself, exactly once per batch.

    Any interrupted update from an earlier run is recovered before `build_partitions` is called,
    so it always reads a consistent table.
    """
    table.ensure_exists().require_own_layout()
    staging_root = table.location / f"{_JOURNAL_DIR}/staged"
    for name in staging_root.names():
        _publish_staged_partitions(table, staging_root / name)
    if _is_applied(table, batch):
        _log.info("%s already holds batch %s", table.path, batch)
        return
    staging_dir = staging_root.new_folder("rows")
    replace(table, path=staging_dir.path).overwrite(
        table.rebalanced(build_partitions())
    )
    (staging_dir / _READY_MARKER).create_text(json.dumps({"batch": batch}))
    _publish_staged_partitions(table, staging_dir)
    staging_dir.discard()


def _publish_staged_partitions(table: Table, staging_dir: Location) -> None:
    """Copy staged partitions into the table, unless they are incomplete or already committed."""
    ready_marker = staging_dir / _READY_MARKER
    if not ready_marker.exists():
        return
    batch = json.loads(ready_marker.read_text())["batch"]
    batch = batch if isinstance(batch, str) else MicroBatch(*batch)
    if _is_applied(table, batch):
        return
    table.overwrite_partitions(replace(table, path=staging_dir.path).read())
    if isinstance(batch, str):
        _commit_marker(table, f"batch-{batch}").create_text("")
    else:
        # Alternate between two markers so a partial write leaves the previous batch's intact.
        _stream_commit_markers(table, batch)[batch.number % 2].overwrite_text(
            str(batch.number)
        )


def _is_applied(table: Table, batch: Batch) -> bool:
    if isinstance(batch, str):
        return _commit_marker(table, f"batch-{batch}").exists()
    batch_numbers = (
        marker.read_text()
        for marker in _stream_commit_markers(table, batch)
        if marker.exists()
    )
    return any(number and int(number) >= batch.number for number in batch_numbers)


def _stream_commit_markers(table: Table, batch: MicroBatch) -> list[Location]:
    return [
        _commit_marker(table, f"stream-{batch.stream}.{parity}") for parity in (0, 1)
    ]


def _commit_marker(table: Table, name: str) -> Location:
    return Location(
        table.spark, f"{table.path}/{_JOURNAL_DIR}/applied/{quote(name, safe='')}"
    )
