"""Delete expired requests from the logs table, preserving their aggregates in a metrics table."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from accesslake.functions.times import DEFAULT_HOURS, LookBack, time_literal, utc_now
from accesslake.jobs.metrics import upsert_metrics
from accesslake.sources.catalog import merged_logs_table
from accesslake.sources.journal import apply_once
from accesslake.sources.storage import require_disjoint_paths
from accesslake.sources.table import Table

_log = logging.getLogger(__name__)

_CUTOFF_FORMAT = "%Y%m%dT%H%M%S.%f"


def expire_logs(
    spark: SparkSession,
    logs_path: str,
    metrics_path: str,
    run_time: datetime | None = None,
    retention_hours: float = DEFAULT_HOURS,
) -> None:
    """Aggregate requests older than the retention period into a metrics table, then delete them.

    The metrics table should cover expired requests only. Requests with a null timestamp are kept.
    Only the cutoff date's partition is rewritten; earlier ones are emptied, and later ones aren't
    read.

    Each run records its cutoff before changing any data, and every step is idempotent, so the next
    run completes an interrupted one first. Let it recover before other jobs write to the table.
    """
    require_disjoint_paths(spark, logs_path, metrics_path)
    logs = merged_logs_table(spark, logs_path).ensure_exists()
    logs.require_own_layout()
    started_dir = logs.location / "_expiry/begun"
    done_dir = logs.location / "_expiry/done"
    marker = started_dir / LookBack(
        run_time or utc_now(), retention_hours
    ).start.strftime(_CUTOFF_FORMAT)
    if not marker.exists():
        marker.create_text("")
    for name in sorted(set(started_dir.names()) - set(done_dir.names())):
        if not name.startswith("."):
            _expire(
                logs,
                metrics_path,
                datetime.strptime(name, _CUTOFF_FORMAT),
                f"expiry-{name}",
            )
            (done_dir / name).create_text("")


def _expire(logs: Table, metrics_path: str, cutoff: datetime, batch_id: str) -> None:
    is_expired = col("timestamp") < time_literal(cutoff)

    def read_expired() -> DataFrame:
        return logs.read_dates(date.min, cutoff.date()).filter(is_expired)

    upsert_metrics(read_expired(), metrics_path, batch_id)
    cutoff_date = cutoff.date()
    apply_once(
        logs,
        batch_id,
        lambda: logs.read_dates(cutoff_date, cutoff_date).filter(~is_expired),
    )
    # Any partition that still has expired requests now contains only expired requests.
    for partition_values in logs.folders_of(read_expired()):
        logs.empty_folder(partition_values)
    _log.info("%s now holds no request before %s", logs.path, cutoff)
