"""Tables stored as plain directories of Parquet or JSON files that any Spark job can read."""

import random
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_set, lit, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from accesslake.functions.measures import floor_div
from accesslake.functions.times import HOUR, epoch_micros, to_micros
from accesslake.sources.storage import Location

# Spark's names for a streaming sink's commit log directory and for a null partition value.
_SINK_METADATA_DIR = "_spark_metadata"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

HOUR_COLUMN = "hour_of_day"

_GLOB_METACHARACTERS = re.compile(r"[*?\[\]{},\\]")


@dataclass(frozen=True)
class Table:
    """A file-based table with a fixed schema and partitioning. Assumes one writer at a time.

    If `hour_of` names a timestamp column, each date is subpartitioned by that column's hour, so a
    stream only has to read or rewrite the hours a micro-batch affects rather than whole days.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitions: tuple[str, ...] = ()
    file_format: str = "parquet"
    hour_of: str | None = None

    @property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    @property
    def folder_columns(self) -> tuple[str, ...]:
        return (*self.partitions, HOUR_COLUMN) if self.hour_of else self.partitions

    def as_stored(self, time_column: str, hourly: bool) -> "Table":
        """Subpartition by the hour of `time_column` if stored that way, or if new and `hourly`."""
        root = self.location
        date_dirs = [
            name for name in root.names() if name.startswith(f"{self.partitions[0]}=")
        ]
        if date_dirs:
            hourly = any(
                name.startswith(HOUR_COLUMN) for name in (root / date_dirs[0]).names()
            )
        return replace(self, hour_of=time_column if hourly else None)

    def with_hour(self, df: DataFrame) -> DataFrame:
        """Add the hour partition column to `df` if the table uses it and it is missing."""
        if not self.hour_of or HOUR_COLUMN in df.columns:
            return df
        epoch_hours = floor_div(epoch_micros(col(self.hour_of)), to_micros(HOUR))
        return df.withColumn(HOUR_COLUMN, pmod(epoch_hours, lit(24)))

    def ensure_exists(self) -> "Table":
        """Create the directory if missing, so that the table reads as empty before any write."""
        self.location.make_folder()
        return self

    def read(self) -> DataFrame:
        return self._without_hour(
            self.spark.read.load(self.path, self.file_format, self.schema)
        )

    def folders_of(self, df: DataFrame) -> list[tuple[str | None, ...]]:
        """Collect the distinct partition values in `df` as tuples in `folder_columns` order."""
        partition_columns = (
            col(column).cast("string") for column in self.folder_columns
        )
        return list(
            map(
                tuple,
                self.with_hour(df).select(*partition_columns).distinct().collect(),
            )
        )

    def read_partitions(
        self, partition_values: Iterable[Sequence[str | None]]
    ) -> DataFrame:
        """Read the given partitions of a batch-written table, as returned by `folders_of`.

        Only those directories are listed. A filter would first list every file in the table, which
        is too expensive for a job that runs in every micro-batch.
        """
        paths = [
            folder.path
            for folder in map(self._folder, partition_values)
            if folder.exists()
        ]
        return self._read_folders(paths) if paths else self._no_rows()

    def read_dates(self, start: date, end: date = date.max) -> DataFrame:
        """Read an inclusive date range. The table's first partition column must be a date."""
        date_column = self.partitions[0]
        df = self._read_folders(
            resolve_date_partition_paths(self.location, date_column, start, end)
        )
        return df.filter(col(date_column).between(start.isoformat(), end.isoformat()))

    def read_stream(self, **options: str) -> DataFrame:
        """Read the table as a stream, passing `options` to Spark's file stream source."""
        path = resolve_stream_path(self.spark, self.path)
        return self.spark.readStream.load(
            path, self.file_format, self.schema, **options
        )

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` to write few files per partition, splitting large ones across tasks."""
        return self.with_hour(df).hint("rebalance", *self.folder_columns)

    def overwrite(self, df: DataFrame) -> "Table":
        """Overwrite the entire table with `df`."""
        self._writer(df).option("partitionOverwriteMode", "static").mode(
            "overwrite"
        ).save()
        return self

    def overwrite_partitions(self, df: DataFrame) -> "Table":
        """Dynamically overwrite only the partitions in `df`, once all of them are written."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).save()
        return self

    def overwrite_partition(self, value: str, df: DataFrame) -> "Table":
        """Overwrite a single partition with `df`, clearing it if `df` is empty."""
        (name,) = self.partitions
        observation = Observation()
        df = self.with_hour(
            df.withColumn(name, lit(value).cast(self.schema[name].dataType))
        )
        partition_key = array(
            *(col(column).cast("string") for column in self.folder_columns)
        )
        self.overwrite_partitions(
            df.observe(observation, collect_set(partition_key).alias("folders"))
        )
        entries = self._folder([value]).names()
        hour_partitions = [
            [value, name.partition("=")[2]]
            for name in entries
            if name.startswith(HOUR_COLUMN)
        ]
        for partition_values in hour_partitions if self.hour_of else [[value]]:
            if partition_values not in observation.get["folders"]:
                self.empty_folder(partition_values)
        return self

    def empty_folder(self, partition_values: Sequence[str | None]) -> None:
        """Truncate the partition identified by `partition_values`, in `folder_columns` order."""
        data_schema = StructType(
            [field for field in self.schema if field.name not in self.partitions]
        )
        partition = Table(
            self.spark,
            self._folder(partition_values).path,
            data_schema,
            (),
            self.file_format,
        )
        partition.overwrite(self._no_rows())

    def append(self, df: DataFrame) -> "Table":
        """Append `df` to the table as new files."""
        # Appends share a staging directory by default, so this write would also commit files left
        # behind by a killed job. A unique attempt ID isolates each append.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").save()
        return self

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends each row exactly once."""
        writer = self._as_written(df).writeStream.format(self.file_format)
        writer = writer.outputMode("append").option("path", self.path)
        return writer.partitionBy(*self.folder_columns) if self.partitions else writer

    def require_own_layout(self) -> None:
        """Reject a streaming sink or a directory with unrelated files: the path is likely wrong."""
        names = self.location.names()
        if _SINK_METADATA_DIR in names:
            raise ValueError(
                f"{self.path} belongs to a streaming sink; a batch must not change it"
            )
        expected_prefix = f"{self.partitions[0]}=" if self.partitions else "part-"
        for name in names:
            if not name.startswith((expected_prefix, "_", ".")):
                raise ValueError(
                    f"{self.path} holds {name}, which is no part of this table"
                )

    def _read_folders(self, paths: list[str]) -> DataFrame:
        df = self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.path
        )
        return self._without_hour(df)

    def _without_hour(self, df: DataFrame) -> DataFrame:
        return df.drop(HOUR_COLUMN) if self.hour_of else df

    def _folder(self, partition_values: Sequence[str | None]) -> Location:
        partition_spec = zip(self.folder_columns, partition_values)
        segments = (
            f"{column}={value or _NULL_PARTITION}" for column, value in partition_spec
        )
        return Location(self.spark, "/".join([self.path, *segments]))

    def _no_rows(self) -> DataFrame:
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_columns).limit(0)

    def _as_written(self, df: DataFrame) -> DataFrame:
        columns = dict.fromkeys([*self.schema.fieldNames(), *self.folder_columns])
        return self.with_hour(df).select(
            ["`" + name.replace("`", "``") + "`" for name in columns]
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self.require_own_layout()
        writer = self._as_written(df).write.format(self.file_format)
        return writer.option("path", self.path).partitionBy(*self.folder_columns)


def write_table(
    df: DataFrame, path: str, *partition_columns: str, laid_out: bool = False
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df`, rebalanced for file size, and read it back.

    Set `laid_out` to skip the shuffle when `df` is already distributed by the partition columns.
    """
    table = Table(df.sparkSession, path, df.schema, partition_columns)
    return (
        table.overwrite(df if laid_out else table.rebalanced(df))
        .read()
        .select(df.columns)
    )


def resolve_date_partition_paths(
    location: Location, column: str, start: date, end: date
) -> list[str]:
    """Return the partition paths to scan for an inclusive date range.

    Falls back to the table root if no partitions match. A streaming sink is always read from the
    root, since only its metadata log distinguishes committed files from orphaned ones.
    """
    names = location.names()
    matching_dirs = [
        name for name in names if f"{column}={start}" <= name <= f"{column}={end}"
    ]
    if _SINK_METADATA_DIR in names or not matching_dirs:
        return [location.path]
    return [f"{location.path}/{name}" for name in matching_dirs]


def resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Return `path` for a file stream source, which only accepts a single file as a glob."""
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    is_file = Location(spark, path).is_file()
    return f"{parent_dir}{separator}{{{escape_glob(name)}}}" if is_file else path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return _GLOB_METACHARACTERS.sub(r"\\\g<0>", path)
