"""Small-file compaction for a landing folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, pmod, zeroifnull
from pyspark.sql.types import TimestampNTZType

from accesslake.functions.times import HOUR, floor_time
from accesslake.landing.folder import CASE_SENSITIVE_CONF, LandingFolder, split_files
from accesslake.operators.joins import lookup_join
from accesslake.schema import with_columns
from accesslake.session import temporary_settings
from accesslake.sources.storage import checkpoint_dataframe, require_disjoint_paths
from accesslake.sources.table import Table, write_table

TARGET_FILE_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class CompactionResult:
    """The compacted table, the skipped files, and an hourly summary of inputs and outputs."""

    table: Table
    skipped: DataFrame
    summary: DataFrame


def compact(
    folder: LandingFolder, output_path: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact a folder's small files into a few large ones, partitioned by `landed_hour`.

    Each hour gets one output file per `target_file_bytes` of input. Each write task reads its own
    source files, so no data rows are shuffled. The source folder isn't modified, and unreadable
    files are listed in the table's `_skipped/files` subfolder. A rerun overwrites the table. The
    job fails if it writes fewer rows than the Parquet footers report.

    All column names are preserved exactly. If two differ only in case, readers of the table must
    enable `spark.sql.caseSensitive`.
    """
    require_disjoint_paths(folder.spark, folder.path, output_path)
    landed_hour = floor_time(col("modified_at"), HOUR)
    footers = checkpoint_dataframe(
        folder.footers().withColumn("landed_hour", landed_hour)
    )
    schema = folder.merged_schema(footers)
    if "landed_hour" in schema.names:
        raise ValueError(
            "some files have a column landed_hour, which the new table needs itself"
        )
    table_schema = with_columns(schema, landed_hour=TimestampNTZType())
    table = Table(folder.spark, output_path, table_schema, ("landed_hour",))

    sources = footers.filter(col("row_count") > 0)
    source_stats = sources.groupBy("landed_hour").agg(
        count("*").alias("source_files"),
        F.sum("row_count").alias("source_rows"),
        ceil(F.sum("size_bytes") / target_file_bytes).alias("shards"),
    )
    expected_rows, num_shards = source_stats.agg(
        zeroifnull(F.sum("source_rows")), F.sum("shards")
    ).first()
    splits = split_files(
        lookup_join(sources, source_stats, ["landed_hour"]), target_file_bytes
    )
    shard = pmod(F.hash("file_path") + col("part"), "shards")
    splits = splits.repartition(num_shards or 1, "landed_hour", shard)
    rows = folder.read(
        schema, splits.select("file_path", "part", "parts", "landed_hour")
    )

    write_metrics = Observation()
    with temporary_settings(folder.spark, CASE_SENSITIVE_CONF):
        rows = rows.filter(col("lost_rows").isNull()).select("row.*", "landed_hour")
        table.overwrite(rows.observe(write_metrics, count("*").alias("rows")))
        summary = checkpoint_dataframe(_summarize_compaction(table, source_stats))
    if write_metrics.get["rows"] != expected_rows:
        raise RuntimeError(
            f"could read only {write_metrics.get['rows']} of {expected_rows} landed rows"
        )

    unreadable = footers.filter(col("row_count").isNull()).select(
        "file_path", "size_bytes"
    )
    return CompactionResult(
        table, write_table(unreadable, f"{output_path}/_skipped/files"), summary
    )


def _summarize_compaction(table: Table, source_stats: DataFrame) -> DataFrame:
    """Join hourly source file counts with statistics read back from the compacted table."""
    outputs = table.read().select("landed_hour", "bytes_sent", "_metadata.file_name")
    output_stats = outputs.groupBy("landed_hour").agg(
        count("*").alias("row_count"),
        F.sum("bytes_sent").alias("total_bytes_sent"),
        count_distinct("file_name").alias("output_files"),
    )
    return source_stats.select("landed_hour", "source_files").join(
        output_stats, "landed_hour"
    )
