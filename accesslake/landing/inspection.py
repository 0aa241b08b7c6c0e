"""Inspect the contents of a landing folder. All checks tolerate unreadable files."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from accesslake.landing.folder import LandingFolder
from accesslake.schema import LOG_FIELDS
from accesslake.sources.storage import checkpoint_dataframe, require_disjoint_paths
from accesslake.sources.table import write_table

_log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

_FILES_PER_WARNING = 100


def inspect_files(folder: LandingFolder) -> DataFrame:
    """Report each data file's size, row count and state: 'ok', 'empty' or 'unreadable'.

    Only footers are read, so the cost scales with file count rather than file size. Corruption
    inside a complete file is detected when `union_files` reads it.
    """
    row_count = col("row_count")
    state = (
        when(row_count > 0, "ok").when(row_count == 0, "empty").otherwise("unreadable")
    )
    return folder.footers().select(
        "file_path", "size_bytes", state.alias("file_state"), row_count
    )


def column_drift(
    folder: LandingFolder, expected: Sequence[str] = LOG_FIELDS
) -> DataFrame:
    """Find the readable files whose column names, or their order, differ from `expected`."""
    actual_names = col("columns.name")
    expected_names = lit(list(expected))

    def format_difference(left: Column, right: Column) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    drifted = folder.footers().filter(actual_names != expected_names)
    return drifted.select(
        "file_path",
        array_join(actual_names, ",").alias("column_names"),
        format_difference(expected_names, actual_names).alias("missing_columns"),
        format_difference(actual_names, expected_names).alias("extra_columns"),
    )


def preview_files(folder: LandingFolder, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `rows` rows of each readable file.

    `in_folder_head` flags the first `rows` rows across the folder, ordered by file and position.
    """
    heads = checkpoint_dataframe(folder.heads(rows))
    sort_key = struct("file_path", "row_position")
    cutoff_key = (
        heads.orderBy("file_path", "row_position").limit(rows).agg(F.max(sort_key))
    )
    return heads.withColumn("in_folder_head", sort_key <= cutoff_key.scalar())


def union_files(
    folder: LandingFolder,
    schema: StructType | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Union all readable data files, tagging each row with its `file_path`.

    Columns are matched by exact name, and missing columns are filled with nulls. `schema` defaults
    to the merged schema of all files. Files that yield fewer rows than their footers report are
    logged in a warning and, if `report_path` is set, listed in a table with their `lost_rows`.
    """
    schema = schema or folder.merged_schema(folder.footers())
    records = checkpoint_dataframe(
        folder.read(schema).select("file_path", "row", "lost_rows")
    )
    read_failures = records.dropna(subset="lost_rows")
    bad_files = read_failures.groupBy("file_path").agg(
        F.sum("lost_rows").alias("lost_rows")
    )
    if report_path:
        require_disjoint_paths(folder.spark, folder.path, report_path)
        bad_files = write_table(bad_files, report_path)
    if sample := dict(bad_files.orderBy("file_path").take(_FILES_PER_WARNING)):
        _log.warning(
            "%d files have rows that can't be read, such as %s",
            bad_files.count(),
            sample,
        )
    return records.filter(col("lost_rows").isNull()).select("file_path", "row.*")
