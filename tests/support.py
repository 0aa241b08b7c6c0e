"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accesslake.schema import LOG_SCHEMA, MESSAGE_SCHEMA
from accesslake.session import temporary_settings
from accesslake.sources.topics import ArchivedTopic

DEFAULT_FIELDS = {
    "ip": "192.0.2.1",
    "endpoint": "/",
    "user_agent": "agent/1",
    "status_code": 200,
    "response_time": 1.0,
    "bytes_sent": 1000,
}


def parse_test_time(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2025-03-05 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2025-03-05 {text}")


def request(time: str | datetime | None, **fields) -> dict:
    return {
        "timestamp": parse_test_time(time) if isinstance(time, str) else time,
        **DEFAULT_FIELDS,
        **fields,
    }


def make_raw_request(time: str, **fields) -> dict:
    return request(time, **fields) | {
        "timestamp": parse_test_time(time).isoformat() + "Z"
    }


def message(time: str, **fields) -> bytes:
    return json.dumps(make_raw_request(time, **fields)).encode()


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def create_logs_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, rows, LOG_SCHEMA)


def create_messages_df(
    spark: SparkSession, payloads: Iterable[bytes | None]
) -> DataFrame:
    rows = (
        {"msg_offset": offset, "value": payload}
        for offset, payload in enumerate(payloads)
    )
    return frame(spark, rows, MESSAGE_SCHEMA)


def append_parquet_file(folder: Path, rows: Iterable[dict], schema: StructType) -> str:
    """Write the rows to a new Parquet file in `folder` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_file = folder / f".{uuid4().hex}"
    pq.write_table(arrow_table(rows, schema), temp_file)
    temp_file.rename(folder / f"part-{uuid4().hex}.parquet")
    return str(folder)


class Broker:
    """Publish test messages to a file-backed topic with increasing offsets and broker times."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir(parents=True)
        self._folder, self._offset = folder, 0
        self.topic = ArchivedTopic(str(folder))

    def deliver(self, *payloads: bytes | None) -> None:
        rows = [
            {
                "msg_partition": 0,
                "msg_offset": offset,
                "broker_time": datetime(2025, 3, 6, microsecond=offset),
                "value": payload,
            }
            for offset, payload in enumerate(payloads, self._offset)
        ]
        self._offset += len(rows)
        append_parquet_file(self._folder, rows, MESSAGE_SCHEMA)


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest commit to simulate a crash after a micro-batch's output was written."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df: DataFrame) -> str:
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [0.0 if isinstance(value, float) else value for value in row]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
