"""Tests for a landing folder with valid, corrupt and non-data files. Corrupt files are synthetic."""

import io
import os
from datetime import timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from accesslake.landing.compaction import compact
from accesslake.landing.folder import CASE_SENSITIVE_CONF, LandingFolder
from accesslake.landing.inspection import (
    column_drift,
    inspect_files,
    preview_files,
    union_files,
)
from accesslake.landing.peek import FolderReader, StorageError
from accesslake.schema import LOG_FIELDS, RAW_SCHEMA
from accesslake.session import temporary_settings
from tests.support import (
    arrow_table,
    parse_test_time,
    make_raw_request,
    collect_sorted_rows,
)

SPECIAL_CHARS_FILENAME = "part-4 a+b%20é.parquet"
UNREADABLE_FILES = [
    "part-5.parquet",
    "part-6.parquet",
    "part-7.parquet",
    "part-8.parquet",
]
NON_DATA_FILES = [
    "Part-9.parquet",
    "part-9.parquet.tmp",
    "held/part-2.parquet",
    "a=1/part-9.parquet",
    "part-folder.parquet/part-9.parquet",
]


def requests(*sizes: int) -> pa.Table:
    return arrow_table(
        (make_raw_request("10:00", bytes_sent=size) for size in sizes), RAW_SCHEMA
    )


def parquet_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, row_group_size=3)
    return sink.getvalue().to_pybytes()


def write_landing_file(
    folder: Path, name: str, content: bytes | pa.Table, mtime: str = "10:30"
) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else parquet_bytes(content))
    os.utime(
        path, (parse_test_time(mtime).replace(tzinfo=timezone.utc).timestamp(),) * 2
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> LandingFolder:
    path = tmp_path_factory.mktemp("landing") / "raw logs, [all]"
    valid_bytes = parquet_bytes(requests(1))
    write_landing_file(path, "part-0.parquet", requests().drop_columns("ip"))
    write_landing_file(path, "part-1.parquet", arrow_table([{}, {}], RAW_SCHEMA))
    write_landing_file(
        path, "part-2.parquet", requests(*range(20, 27)).select(LOG_FIELDS[::-1])
    )
    write_landing_file(
        path, "part-3.parquet", requests(30).append_column("referrer", [["r"]]), "11:00"
    )
    write_landing_file(
        path,
        SPECIAL_CHARS_FILENAME,
        requests(40).drop_columns(["user_agent", "bytes_sent"]),
        "12:59:59",
    )
    corrupt_footer = valid_bytes[:-200] + b"\xff" * 192 + valid_bytes[-8:]
    for name, content in zip(
        UNREADABLE_FILES, [b"", valid_bytes[:-9], b"upload failed", corrupt_footer]
    ):
        write_landing_file(path, name, content)
    for name in NON_DATA_FILES:
        write_landing_file(path, name, valid_bytes)
    write_landing_file(path, "_spark_metadata/0", b"v1")
    return LandingFolder(spark, str(path))


def test_inspection_lists_exactly_the_data_files(folder):
    files_df = inspect_files(folder)
    assert collect_sorted_rows(files_df, "file_path", "file_state", "row_count") == [
        ("part-0.parquet", "empty", 0),
        ("part-1.parquet", "ok", 2),
        ("part-2.parquet", "ok", 7),
        ("part-3.parquet", "ok", 1),
        (SPECIAL_CHARS_FILENAME, "ok", 1),
        *((name, "unreadable", None) for name in UNREADABLE_FILES),
    ]
    for name, size in collect_sorted_rows(files_df, "file_path", "size_bytes"):
        assert size == Path(folder.path, name).stat().st_size


def test_column_drift_reports_missing_extra_and_reordered_columns(folder):
    drift_df = column_drift(folder)
    assert collect_sorted_rows(
        drift_df, "file_path", "missing_columns", "extra_columns"
    ) == [
        ("part-0.parquet", "ip", ""),
        ("part-2.parquet", "", ""),
        ("part-3.parquet", "", "referrer"),
        (SPECIAL_CHARS_FILENAME, "bytes_sent,user_agent", ""),
    ]
    assert collect_sorted_rows(drift_df, "file_path", "column_names")[1][1] == ",".join(
        LOG_FIELDS[::-1]
    )


def test_preview_preserves_row_order_across_row_groups(folder):
    columns = ("file_path", "row_position", "bytes_sent", "in_folder_head")
    assert collect_sorted_rows(preview_files(folder), *columns) == [
        ("part-1.parquet", 1, None, True),
        ("part-1.parquet", 2, None, True),
        *(
            ("part-2.parquet", position, 19 + position, position <= 3)
            for position in range(1, 6)
        ),
        ("part-3.parquet", 1, 30, False),
        (SPECIAL_CHARS_FILENAME, 1, None, False),
    ]


def test_union_matches_columns_by_name(folder):
    union_df = union_files(folder)
    assert union_df.columns == ["file_path", *LOG_FIELDS, "referrer"]
    assert collect_sorted_rows(union_df, "file_path", "bytes_sent", "referrer") == [
        *[("part-1.parquet", None, None)] * 2,
        *(("part-2.parquet", size, None) for size in range(20, 27)),
        ("part-3.parquet", 30, "r"),
        (SPECIAL_CHARS_FILENAME, None, None),
    ]


def test_compaction_preserves_all_rows_and_is_idempotent(folder, tmp_path):
    def get_source_mtimes() -> dict:
        return {path: path.stat().st_mtime for path in Path(folder.path).rglob("*")}

    original_mtimes = get_source_mtimes()
    compact(folder, str(tmp_path))
    result = compact(folder, str(tmp_path))
    assert get_source_mtimes() == original_mtimes
    assert collect_sorted_rows(result.summary) == [
        (parse_test_time("10:00"), 2, 9, sum(range(20, 27)), 1),
        (parse_test_time("11:00"), 1, 1, 30, 1),
        (parse_test_time("12:00"), 1, 1, None, 1),
    ]
    columns = (*LOG_FIELDS, "referrer")
    assert collect_sorted_rows(result.table.read(), *columns) == collect_sorted_rows(
        union_files(folder), *columns
    )
    assert collect_sorted_rows(result.skipped, "file_path") == [
        (name,) for name in UNREADABLE_FILES
    ]


def test_large_hourly_partition_is_written_by_multiple_tasks(
    spark, tmp_path, as_if_large
):
    write_landing_file(tmp_path / "in", "part-0.parquet", requests(*range(90)))
    write_landing_file(tmp_path / "in", "part-1.parquet", requests(1, 2, 3), "11:00")
    result = compact(LandingFolder(spark, f"{tmp_path}/in"), f"{tmp_path}/out", 10_000)
    large, small = result.summary.orderBy("landed_hour").collect()
    assert (large.row_count, small.row_count, small.output_files) == (90, 3, 1)
    assert large.output_files > 1


def test_compaction_raises_on_row_loss_from_corrupt_page(spark, tmp_path):
    valid_bytes = parquet_bytes(requests(1, 2))
    write_landing_file(
        tmp_path / "in",
        "part-0.parquet",
        valid_bytes[:4] + b"\xff" * 40 + valid_bytes[44:],
    )
    with pytest.raises(RuntimeError, match="only 0 of 2"):
        compact(LandingFolder(spark, f"{tmp_path}/in"), f"{tmp_path}/out")


def test_preserves_unsigned_and_case_conflicting_extra_columns(spark, tmp_path):
    port = pa.array([65_000], pa.uint16())
    write_landing_file(
        tmp_path / "in", "part-0.parquet", requests(1).append_column("port", port)
    )
    write_landing_file(
        tmp_path / "in", "part-1.parquet", requests(2).append_column("IP", [["other"]])
    )
    folder = LandingFolder(spark, f"{tmp_path}/in")
    assert (
        collect_sorted_rows(inspect_files(folder), "file_state", "row_count")
        == [("ok", 1)] * 2
    )
    assert collect_sorted_rows(column_drift(folder), "extra_columns") == [
        ("IP",),
        ("port",),
    ]
    assert (
        collect_sorted_rows(union_files(folder, RAW_SCHEMA), "ip")
        == [("192.0.2.1",)] * 2
    )
    assert collect_sorted_rows(preview_files(folder), "ip") == [("192.0.2.1",)] * 2
    union_df = union_files(folder)
    compacted = compact(folder, f"{tmp_path}/out")
    assert collect_sorted_rows(compacted.summary, "row_count", "total_bytes_sent") == [
        (2, 3)
    ]
    expected = [("192.0.2.1", None, 65_000), ("192.0.2.1", "other", None)]
    with temporary_settings(spark, CASE_SENSITIVE_CONF):
        for df in (union_df, compacted.table.read()):
            assert collect_sorted_rows(df, "ip", "IP", "port") == expected


def test_corrupt_page_is_skipped_and_lost_rows_are_reported(spark, tmp_path, caplog):
    valid_bytes = parquet_bytes(requests(1, 2, 3, 4))
    write_landing_file(
        tmp_path / "in",
        "part-0.parquet",
        valid_bytes[:4] + b"\xff" * 40 + valid_bytes[44:],
    )
    write_landing_file(tmp_path / "in", "part-1.parquet", requests(5))
    folder = LandingFolder(spark, f"{tmp_path}/in")
    assert collect_sorted_rows(preview_files(folder), "bytes_sent") == [(5,)]
    union_df = union_files(folder, report_path=f"{tmp_path}/report")
    assert collect_sorted_rows(union_df, "bytes_sent") == [(4,), (5,)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report")) == [
        ("part-0.parquet", 3)
    ]
    assert "part-0.parquet" in caplog.text


def test_storage_failure_is_not_treated_as_corrupt_file(folder):
    class UnreachableFile(io.BytesIO):
        def read(self, size):
            raise ConnectionError

    reader = FolderReader(folder.uri)
    reader.file_system = SimpleNamespace(
        open_input_file=lambda path: UnreachableFile(bytes(99))
    )
    with pytest.raises(StorageError):
        reader.footer("part-1.parquet")


def test_compaction_rejects_overwriting_source_folder(folder):
    with pytest.raises(ValueError):
        compact(folder, folder.path)


def test_folder_without_data_files_returns_no_rows(spark, tmp_path):
    write_landing_file(tmp_path / "in", "notes.txt", b"nothing yet")
    folder = LandingFolder(spark, f"{tmp_path}/in")
    for build_view in (inspect_files, column_drift, preview_files, union_files):
        assert build_view(folder).collect() == []
    assert compact(folder, f"{tmp_path}/out").summary.collect() == []
