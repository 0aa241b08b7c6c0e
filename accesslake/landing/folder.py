"""Read a landing folder's file metadata and rows as DataFrames."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from accesslake.functions.times import from_epoch_micros
from accesslake.landing.peek import FolderReader, read_row_group
from accesslake.schema import RAW_SCHEMA, columns, with_columns
from accesslake.session import temporary_settings
from accesslake.sources.shipping import distribute_package
from accesslake.sources.storage import Location, checkpoint_dataframe
from accesslake.sources.table import escape_glob

DATA_FILE_PATTERN = "part-*.parquet"
CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}

_TASK_BYTES = 128 * 1024 * 1024
# Estimated cost of opening a file, as the equivalent number of bytes read.
_OPEN_COST_BYTES = 512 * 1024
_BATCH_ROWS = 10_000
_FOOTER_SCHEMA = columns(
    row_count=LongType(),
    columns=ArrayType(columns(name=StringType(), type=StringType())),
)


class LandingFolder:
    """The top-level data files in a folder whose names match `pattern`.

    Listing runs in one task because storage returns names sequentially. Files are read in parallel.
    """

    def __init__(
        self, spark: SparkSession, path: str, pattern: str = DATA_FILE_PATTERN
    ) -> None:
        distribute_package(spark)
        self.spark = spark
        self.path = path
        self.pattern = pattern
        self.uri = Location(spark, path).uri()

    def files(self) -> DataFrame:
        """List each file's `file_path`, `size_bytes` and `modified_at`.

        Unlike Spark's built-in listing, this includes empty files.
        """
        uri, pattern = self.uri, self.pattern
        listing = self.spark.range(1, numPartitions=1).mapInArrow(
            lambda _: iter([FolderReader(uri).listing(pattern)]),
            "file_path string, size_bytes long, modified_at long",
        )
        modified_at = from_epoch_micros(col("modified_at"))
        return checkpoint_dataframe(listing.withColumn("modified_at", modified_at))

    def footers(self) -> DataFrame:
        """Return `files` with `row_count` and `columns` added, both null for unreadable files."""
        uri = self.uri
        arrow_type = to_arrow_type(_FOOTER_SCHEMA)

        @arrow_udf(_FOOTER_SCHEMA)
        def read_footer(names: pa.Array) -> pa.Array:
            return pa.array(
                map(FolderReader(uri).footer, names.to_pylist()), arrow_type
            )

        # Mark the UDF nondeterministic so it runs once and isn't inlined into downstream filters.
        files = _repartition_files(self.files()).withColumn(
            "footer", read_footer.asNondeterministic()("file_path")
        )
        return files.select("*", "footer.*").drop("footer")

    def heads(self, num_rows: int) -> DataFrame:
        """Read each file's first `num_rows` rows with their `row_position`; stop at corruption."""
        uri = self.uri
        schema = to_arrow_schema(RAW_SCHEMA)

        def iter_rows(reader: FolderReader, name: str) -> Iterator[dict]:
            with reader.open(name) as file:
                for group in range(file.num_row_groups if file else 0):
                    unread_rows = file.metadata.row_group(group).num_rows
                    for batch in read_row_group(file, group, schema, num_rows):
                        unread_rows -= len(batch)
                        yield from batch.to_pylist()
                    if unread_rows:
                        return

        @arrow_udf(ArrayType(RAW_SCHEMA))
        def read_head(names: pa.Array) -> pa.Array:
            reader = FolderReader(uri)
            heads = [
                list(islice(iter_rows(reader, name), num_rows))
                for name in names.to_pylist()
            ]
            return pa.array(heads, pa.list_(pa.struct(schema)))

        exploded = _repartition_files(self.files()).select(
            "file_path", posexplode(read_head("file_path"))
        )
        return exploded.select(
            "file_path", (col("pos") + 1).alias("row_position"), "col.*"
        )

    def read(self, schema: StructType, splits: DataFrame | None = None) -> DataFrame:
        """Read `splits` (default: all files), returning each split's columns plus a `row` struct.

        Rows that are unreadable or incompatible with `schema` are replaced by a placeholder row
        with their count in `lost_rows`. Each task reads the splits in its own partition; see
        `split_files`.
        """
        splits = (
            _repartition_files(split_files(self.files()), "part_bytes")
            if splits is None
            else splits
        )
        result_type = with_columns(splits.schema, row=schema, lost_rows=LongType())
        uri = self.uri
        row_schema = to_arrow_schema(schema)
        result_schema = to_arrow_schema(result_type)

        def build_batch(
            split: dict, rows: pa.Array, lost_rows: int | None = None
        ) -> pa.RecordBatch:
            metadata_columns = {
                name: pa.repeat(
                    pa.scalar(value, result_schema.field(name).type), len(rows)
                )
                for name, value in (split | {"lost_rows": lost_rows}).items()
            }
            return pa.record_batch(
                metadata_columns | {"row": rows}, schema=result_schema
            )

        def read_split(reader: FolderReader, split: dict) -> Iterator[pa.RecordBatch]:
            with reader.open(split["file_path"]) as file:
                for group in range(
                    split["part"], file.num_row_groups if file else 0, split["parts"]
                ):
                    unread_rows = file.metadata.row_group(group).num_rows
                    for batch in read_row_group(file, group, row_schema, _BATCH_ROWS):
                        unread_rows -= len(batch)
                        yield build_batch(split, batch.to_struct_array())
                    if unread_rows:
                        yield build_batch(
                            split, pa.nulls(1, pa.struct(row_schema)), unread_rows
                        )

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = FolderReader(uri)
            for batch in batches:
                for split in batch.to_pylist():
                    yield from read_split(reader, split)

        return splits.mapInArrow(read_splits, result_type)

    def merged_schema(self, footers: DataFrame) -> StructType:
        """Return the ingest schema followed by any additional columns found in the files.

        Each column's type is inferred by Spark's Parquet reader from a sample file.
        """
        by_column = footers.select("file_path", inline("columns")).groupBy(
            "name", "type"
        )
        samples = sorted(by_column.agg(F.min("file_path")).collect())
        with temporary_settings(self.spark, CASE_SENSITIVE_CONF):
            schemas = {
                file: self.spark.read.parquet(escape_glob(f"{self.path}/{file}")).schema
                for file in {file for _, _, file in samples}
            }
        fields = [(name, schemas[file][name].dataType) for name, _, file in samples]
        types = dict(fields)
        conflicts = {name for name, data_type in fields if data_type != types[name]}
        if conflicts:
            raise ValueError(
                f"the files disagree on the type of {', '.join(sorted(conflicts))}"
            )
        return with_columns(RAW_SCHEMA, **types)


def split_files(files: DataFrame, split_bytes: int = _TASK_BYTES) -> DataFrame:
    """Divide each file into splits of about `split_bytes`, with row groups assigned round-robin."""
    num_splits = greatest(ceil(col("size_bytes") / split_bytes), lit(1))
    return files.select(
        "*",
        explode(sequence(lit(0), num_splits - 1)).alias("part"),
        num_splits.alias("parts"),
        (col("size_bytes") / num_splits).alias("part_bytes"),
    ).drop("size_bytes", "modified_at")


def _repartition_files(files: DataFrame, read_bytes: str = "0") -> DataFrame:
    """Repartition files based on the total cost of opening each one and reading `read_bytes`."""
    cost_bytes = files.agg(F.sum(expr(read_bytes) + _OPEN_COST_BYTES)).first()[0] or 0
    return files.repartition(int(cost_bytes // _TASK_BYTES) + 1)
