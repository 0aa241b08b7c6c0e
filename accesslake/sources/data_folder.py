"""Access to a site's data directory, where each table is stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from accesslake.functions.times import LookBack
from accesslake.sources.catalog import (
    raw_table,
    read_allowed_values,
    read_calls,
    read_logs,
    read_metrics,
)
from accesslake.sources.topics import ArchivedTopic


@dataclass(frozen=True)
class DataFolder:
    """Paths and readers for a site's tables. Each table may be a single file or a directory."""

    spark: SparkSession
    path: str

    @property
    def logs_path(self) -> str:
        return f"{self.path}/access_logs.parquet"

    @property
    def raw_path(self) -> str:
        return f"{self.path}/raw_logs.parquet"

    @property
    def metrics_path(self) -> str:
        return f"{self.path}/endpoint_windows.parquet"

    @property
    def topic(self) -> ArchivedTopic:
        return ArchivedTopic(f"{self.path}/log_messages.parquet")

    @property
    def edge_topic(self) -> ArchivedTopic:
        """The topic for edge servers, whose clocks and message formats are less reliable."""
        return ArchivedTopic(f"{self.path}/edge_messages.parquet")

    def logs(self, look_back: LookBack | None = None) -> DataFrame:
        return read_logs(self.spark, self.logs_path, look_back)

    def raw(self) -> DataFrame:
        return raw_table(self.spark, self.raw_path).read()

    def metrics(self) -> DataFrame:
        return read_metrics(self.spark, self.metrics_path)

    def messages(self) -> DataFrame:
        return self.topic.read(self.spark)

    def calls(self) -> DataFrame:
        return read_calls(self.spark, f"{self.path}/metric_requests.parquet")

    def allowed_values(self) -> DataFrame:
        return read_allowed_values(self.spark, f"{self.path}/allowed_values.parquet")
