"""Log message sources backed by Kafka, a Parquet archive or JSON Lines files.

All sources return the `MESSAGE_SCHEMA` columns, so jobs can use them interchangeably.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyspark
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ltrim, substring_index
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType

from accesslake.functions.times import from_instant
from accesslake.operators.joins import lookup_join
from accesslake.schema import MESSAGE_SCHEMA, columns
from accesslake.sources.storage import Location
from accesslake.sources.table import Table, resolve_stream_path

# Stream starting positions: LATEST skips existing messages, EARLIEST includes them.
LATEST = "latest"
EARLIEST = "earliest"

DEFAULT_TOPIC = "web-logs"
KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

# By default, Spark ignores files over a week older than the newest, which can skip copied files.
_MAX_FILE_AGE = "36500d"


class Topic(ABC):
    """A source of log messages."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    @abstractmethod
    def stream(self, spark: SparkSession, start: str, checkpoint: str) -> DataFrame:
        """Read the topic as a stream. `start` only applies to a new checkpoint."""


class WritableTopic(Topic):
    """A topic that is also a sink. Input must have a single string column named `value`."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""

    @abstractmethod
    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes messages to the topic."""


@dataclass(frozen=True)
class KafkaTopic(WritableTopic):
    """A Kafka topic. Requires the `KAFKA_CONNECTOR` package in the Spark session.

    `options` are passed to the connector. Set `minPartitions` to split a hot topic partition across
    tasks, and `maxOffsetsPerTrigger` to limit the micro-batch size. As with any Kafka sink, writes
    are at-least-once: a retried task resends its messages.
    """

    brokers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.read.load(format="kafka", **self.source_options(EARLIEST))
        )

    def stream(self, spark: SparkSession, start: str, checkpoint: str) -> DataFrame:
        return self.as_messages(
            spark.readStream.load(format="kafka", **self.source_options(start))
        )

    def publish(self, messages: DataFrame) -> None:
        messages.write.save(format="kafka", mode="append", **self.sink_options())

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format("kafka").options(**self.sink_options())

    def source_options(self, start: str) -> dict[str, str]:
        connection = {"kafka.bootstrap.servers": self.brokers, "subscribe": self.name}
        return {**connection, "startingOffsets": start, **self.options}

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to `MESSAGE_SCHEMA`."""
        return records.select(
            col("partition").cast("long").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            from_instant(col("timestamp")).alias("broker_time"),
            "value",
        )


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by a directory of files. `options` are passed to the file stream source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    @abstractmethod
    def _watch(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        """Read all messages in the directory as a stream."""

    def stream(self, spark: SparkSession, start: str, checkpoint: str) -> DataFrame:
        messages = self._watch(spark, {"maxFileAge": _MAX_FILE_AGE, **self.options})
        backlog = self._backlog(spark, start, checkpoint)
        if backlog is None:
            return messages
        messages_with_file = messages.withColumn("file", _source_file())
        return lookup_join(messages_with_file, backlog, ["file"], "left_anti").drop(
            "file"
        )

    def _backlog(
        self, spark: SparkSession, start: str, checkpoint: str
    ) -> DataFrame | None:
        """Return the pre-existing files to skip if the first run started at 'latest', else None.

        File sources have no latest offset, and timestamps are no substitute because messages can
        arrive out of order. The file paths are therefore persisted with the checkpoint.
        """
        start_file = Location(spark, f"{checkpoint}/start-position.json")
        backlog = Table(spark, f"{checkpoint}/backlog", columns(file=StringType()))
        if not start_file.exists():
            if start == LATEST:
                files = spark.read.options(**self.options).load(self.path, "binaryFile")
                backlog.overwrite(
                    backlog.rebalanced(files.select(_source_file().alias("file")))
                )
            start_file.create_text(json.dumps({"start": start}))
        return (
            backlog.read()
            if json.loads(start_file.read_text()).get("start") == LATEST
            else None
        )


def _source_file() -> Column:
    """Return the source file path without its URI scheme, as batch and stream reads may differ."""
    return ltrim(substring_index("_metadata.file_path", ":/", -1), lit("/"))


class ArchivedTopic(FolderTopic):
    """A Parquet archive of messages with their partitions, offsets and arrival times."""

    def read(self, spark: SparkSession) -> DataFrame:
        return Table(spark, self.path, MESSAGE_SCHEMA).read()

    def _watch(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        return Table(spark, self.path, MESSAGE_SCHEMA).read_stream(**options)


class JsonLinesTopic(FolderTopic, WritableTopic):
    """Text files with one message per line.

    Partition and offset are null, and the arrival time is the file's modification time.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(spark.read.text(self.path))

    def publish(self, messages: DataFrame) -> None:
        messages.write.mode("append").text(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format("text").option("path", self.path)

    def _watch(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        lines = spark.readStream.options(**options).text(
            resolve_stream_path(spark, self.path)
        )
        return self._as_messages(lines)

    @staticmethod
    def _as_messages(lines: DataFrame) -> DataFrame:
        return lines.select(
            lit(None).cast("long").alias("msg_partition"),
            lit(None).cast("long").alias("msg_offset"),
            from_instant(col("_metadata.file_modification_time")).alias("broker_time"),
            col("value").cast("binary"),
        )
