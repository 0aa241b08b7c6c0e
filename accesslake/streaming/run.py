"""Configure, start and monitor streaming queries."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from accesslake.functions.times import from_instant, format_interval
from accesslake.operators.parsing import parse_timestamped_events
from accesslake.schema import LOG_FIELDS, LOG_SCHEMA
from accesslake.sources.journal import MicroBatch
from accesslake.sources.table import Table
from accesslake.sources.topics import EARLIEST, LATEST, Topic

_log = logging.getLogger(__name__)

_POLL_SECONDS = 5
_FUTURE_DATED_METRIC = "too_early"


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    Attributes:
        checkpoint: Job-specific directory for offsets and state. A restart resumes from it.
        start: Starting position in the topic on the first run, 'latest' or 'earliest'.
        drain: Process the available data and stop, instead of running indefinitely.
        interval: Trigger interval. If unset, micro-batches run back to back.
        max_clock_lead: Skip events whose timestamp exceeds their arrival time by more than this.
            A single far-future event would advance the watermark and make all valid events late.
            Skipped events are counted in `RunReport` and quarantined by `clock_guard`. Jobs that
            ingest every message ignore this setting.
    """

    checkpoint: str
    start: str = LATEST
    drain: bool = False
    interval: timedelta | None = None
    max_clock_lead: timedelta | None = None

    def __post_init__(self) -> None:
        if self.start not in (LATEST, EARLIEST):
            raise ValueError(
                f"start must be {LATEST!r} or {EARLIEST!r}, not {self.start!r}"
            )

    def part(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint directory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def messages(self, spark: SparkSession, topic: Topic) -> DataFrame:
        """Stream the topic from this run's starting position."""
        return topic.stream(spark, self.start, self.checkpoint)

    def events(
        self, spark: SparkSession, topic: Topic, fields: Sequence[str] = LOG_FIELDS
    ) -> DataFrame:
        """Stream the topic as log rows, dropping messages without a parseable timestamp."""
        return self._credible(
            parse_timestamped_events(
                self.messages(spark, topic), ["broker_time"], fields
            )
        )

    def logs(self, spark: SparkSession, logs_path: str) -> DataFrame:
        """Stream a logs table from the beginning, using file modification time as arrival time."""
        logs_df = Table(spark, logs_path, LOG_SCHEMA).read_stream(
            recursiveFileLookup="true"
        )
        arrival_time = from_instant(col("_metadata.file_modification_time"))
        return self._credible(
            logs_df.select(*LOG_FIELDS, arrival_time.alias("broker_time"))
        )

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this run's trigger and checkpoint."""
        if self.drain:
            writer = writer.trigger(availableNow=True)
        elif self.interval:
            writer = writer.trigger(processingTime=format_interval(self.interval))
        return writer.option("checkpointLocation", self.checkpoint).start()

    def launch_batches(
        self, df: DataFrame, handler: Callable[[DataFrame, MicroBatch], object]
    ) -> StreamingQuery:
        """Pass each micro-batch to `handler` with a unique ID that is stable across replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, MicroBatch(query_id, batch_id))

        return self.launch(df.writeStream.foreachBatch(process_batch))

    def is_too_early(self, arrival_time: Column) -> Column:
        return col("timestamp") > arrival_time + lit(self.max_clock_lead)

    def _credible(self, events: DataFrame) -> DataFrame:
        if self.max_clock_lead is not None:
            is_future = self.is_too_early(col("broker_time"))
            observed_df = events.observe(
                _FUTURE_DATED_METRIC, count_if(is_future).alias("rows")
            )
            events = observed_df.filter(~is_future.eqNullSafe(True))
        return events.drop("broker_time")


@dataclass
class RunReport:
    """Progress metrics for one run of a query.

    Spark aggregates rows by window and key before applying the watermark, so `late_groups_dropped`
    counts groups and is a lower bound on the number of dropped events.
    """

    last_batch: int = -1
    input_rows: int = 0
    late_groups_dropped: int = 0
    too_early_rows: int = 0

    def catch_up_with(self, query: StreamingQuery) -> None:
        """Accumulate metrics from the micro-batches completed since the last call."""
        for progress in query.recentProgress:
            if (
                progress.batchId <= self.last_batch
                or "addBatch" not in progress.durationMs
            ):
                continue
            dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if dropped:
                _log.warning(
                    "batch %d dropped late input of %d groups",
                    progress.batchId,
                    dropped,
                )
            future_count = progress.observedMetrics.get(
                _FUTURE_DATED_METRIC, {"rows": 0}
            )["rows"]
            if future_count:
                _log.warning(
                    "batch %d skipped %d events from fast clocks",
                    progress.batchId,
                    future_count,
                )
            self.too_early_rows += future_count
            self.last_batch = progress.batchId
            self.input_rows += progress.numInputRows
            self.late_groups_dropped += dropped


def await_queries(*queries: StreamingQuery) -> list[RunReport]:
    """Wait for all queries to terminate, logging a warning whenever one drops late data.

    If one fails, the others are stopped and its error is raised.
    """
    reports = [RunReport() for _ in queries]
    running = True
    try:
        while running:
            running = False
            for query, report in zip(queries, reports):
                running |= not query.awaitTermination(_POLL_SECONDS)
                report.catch_up_with(query)
    finally:
        for query, report in zip(queries, reports):
            query.stop()
            _log.info("query %s ended: %s", query.id, report)
    return reports


def await_query(query: StreamingQuery) -> RunReport:
    """Wait for a single query to terminate and return its report. See `await_queries`."""
    return await_queries(query)[0]
