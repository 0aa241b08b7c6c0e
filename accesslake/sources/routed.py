"""Route rows to a clean table or a quarantine table in a single write."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BinaryType, DataType, LongType, StringType, StructType

from accesslake.schema import DATED_LOG_SCHEMA, with_columns
from accesslake.sources.table import Table

CLEAN = "clean"
QUARANTINE = "quarantine"


class RoutedTables:
    """Date-partitioned tables stored under `destination=clean` and `destination=quarantine`.

    A single write populates both, so the input is read and validated once, and one commit routes
    each row to exactly one table. `quarantine_columns` are populated for quarantined rows only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        **quarantine_columns: DataType
    ) -> None:
        schema = with_columns(schema, **quarantine_columns, destination=StringType())
        self._table = Table(spark, path, schema, ("destination", "log_date"))
        self._evidence = tuple(quarantine_columns)

    def overwrite(self, df: DataFrame, is_clean: Column) -> "RoutedTables":
        """Overwrite both tables with `df`, routing each row by `is_clean`."""
        self._table.overwrite(self._routed(df, is_clean))
        return self

    def stream_writer(self, df: DataFrame, is_clean: Column) -> DataStreamWriter:
        """Return a streaming writer that appends each row to one of the tables, exactly once."""
        return self._table.stream_writer(self._routed(df, is_clean))

    def both(self) -> DataFrame:
        """Read both tables, with `destination` identifying each row's table."""
        return self._table.read()

    def clean(self) -> DataFrame:
        return self._side(CLEAN).drop(*self._evidence)

    def quarantine(self) -> DataFrame:
        return self._side(QUARANTINE)

    def _side(self, destination: str) -> DataFrame:
        return self.both().filter(col("destination") == destination).drop("destination")

    def _routed(self, df: DataFrame, is_clean: Column) -> DataFrame:
        quarantine_columns = {
            name: when(~is_clean, col(name)) for name in self._evidence
        }
        destination = when(is_clean, CLEAN).otherwise(QUARANTINE)
        return df.withColumns({"destination": destination, **quarantine_columns})


def validated_logs_tables(spark: SparkSession, path: str) -> RoutedTables:
    """Return the tables for valid log rows and for invalid rows with their rule violations."""
    return RoutedTables(spark, path, DATED_LOG_SCHEMA, violations=StringType())


def validated_messages_tables(spark: SparkSession, path: str) -> RoutedTables:
    """Like `validated_logs_tables`, plus partition, offset and quarantined rows' raw payloads."""
    schema = with_columns(
        DATED_LOG_SCHEMA, msg_partition=LongType(), msg_offset=LongType()
    )
    return RoutedTables(
        spark, path, schema, violations=StringType(), value=BinaryType()
    )


def replayed_logs_tables(spark: SparkSession, path: str) -> RoutedTables:
    """Return the tables for a replayed topic's log rows and its unparseable raw payloads."""
    return RoutedTables(spark, path, DATED_LOG_SCHEMA, value=BinaryType())
