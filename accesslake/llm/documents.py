"""Shared input and output helpers for document operators.

A document table has an integer `doc_id` and a string `text`. Other columns may have any name:
operators never read them, and an output column replaces an input column of the same name.
"""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accesslake.llm.arrays import chunk_texts
from accesslake.sources.shipping import distribute_package


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, nesting non-text columns in a `row` struct to avoid name clashes."""
    passthrough_cols = [
        _quoted_col(name) for name in docs.columns if name.lower() != "text"
    ]
    return docs.select(
        col("doc_id").cast("long"), "text", struct(*passthrough_cols).alias("row")
    )


def unwrap_rows(wrapped: DataFrame, docs: DataFrame, *output_cols: str) -> DataFrame:
    """Undo `wrap_rows`: select the columns of `docs` with the current text, then `output_cols`."""
    restored_cols = [
        (col("text") if name.lower() == "text" else col("row")[name]).alias(name)
        for name in docs.columns
        if name.lower() not in output_cols
    ]
    return wrapped.select(*restored_cols, *output_cols)


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def map_texts(
    df: DataFrame,
    compute: Callable[[pa.Array], Mapping[str, object]],
    added_ddl: str,
    keep_text: bool = False,
) -> DataFrame:
    """Apply `compute` to each chunk of texts and append the columns declared in `added_ddl`."""
    distribute_package(df.sparkSession)
    passthrough_fields = [
        field for field in df.schema if keep_text or field.name != "text"
    ]
    added_schema = StructType.fromDDL(added_ddl)
    added_arrow_schema = to_arrow_schema(added_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                columns = compute(batch["text"][chunk])
                result = batch[chunk].select(
                    [field.name for field in passthrough_fields]
                )
                for field in added_arrow_schema:
                    result = result.append_column(
                        field, pa.array(columns[field.name], field.type)
                    )
                yield result
            # Python workers are reused across tasks and share executor memory with later stages.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        process_partition, StructType([*passthrough_fields, *added_schema])
    )
