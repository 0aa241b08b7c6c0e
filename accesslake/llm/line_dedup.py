"""Deduplicate blocks of lines across documents, keeping the copy in the earliest document.

Candidate pairs link each document to the first document that contains the same rare line, or the
same minimal run of lines that qualifies as a block, regardless of the run's frequency. A group of n
duplicates thus yields n - 1 pairs, and a document has at most three candidates per line. Pairs are
aligned on line hashes only; the text is only read again to apply the result.

Documents are paired and aligned per page, and most have a single page. This bounds the size of an
alignment, even when a book quotes a million documents or is quoted by them.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from accesslake.llm.arrays import flat_values, offsets_to_row_indices, row_lists
from accesslake.llm.documents import wrap_rows, unwrap_rows
from accesslake.llm.line_runs import hash_runs, find_shortest_runs
from accesslake.llm.patience import find_shared_blocks
from accesslake.llm.sizing import checkpoint_and_coalesce
from accesslake.llm.words import WHITE_SPACE
from accesslake.operators.joins import null_safe_join, salted_join
from accesslake.sources.shipping import distribute_package

_MIN_TASK_PAGES = 5000
_DOC_KEYS = ["doc_id", "text_hash"]
_PAGE_KEYS = [*_DOC_KEYS, "page"]
_SOURCE_PAGE_KEYS = ["source_id", "source_hash", "source_page"]
_LINE_KEYS = [*_DOC_KEYS, "start"]
_SOURCE_LINE_KEYS = ["source_id", "source_hash", "source_start"]
_BLOCKS_TYPE = (
    "array<struct<start: int, length: int, source_id: long, source_start: int>>"
)


def remove_shared_lines(
    docs: DataFrame, min_block_chars: int = 40, rare: int = 50, page_lines: int = 128
) -> DataFrame:
    """Remove blocks of at least `min_block_chars` that also occur under a smaller doc_id.

    Returns each row with its `text` deduplicated, plus `n_lines`, `n_removed` and `blocks`. The
    blocks record the source of the removed lines and may overlap. Lines are split on line feeds,
    and are compared and measured after trimming whitespace.

    A line is removed if and only if it is in a block that also occurs in an earlier document,
    regardless of position or frequency in either. Short lines, such as a closing brace or a blank
    line, are therefore only removed as part of a block. `rare` and `page_lines` don't affect what
    is removed, only which sources `blocks` reports: a page of `page_lines` lines is aligned with
    the first pages to contain its shared runs, and its lines that occur on at most `rare` pages.

    A null text stays null and has no lines; an empty text has one. Duplicates within one text, or
    between rows with the same id, are ignored, and duplicate rows get the same result. A row with a
    null id is never matched against any other.
    """
    if page_lines < 1:
        raise ValueError("a page needs at least one line")
    distribute_package(docs.sparkSession)
    wrapped_docs = wrap_rows(docs).withColumn("text_hash", xxhash64("text"))
    signatures = checkpoint_and_coalesce(
        _build_line_signatures(wrapped_docs), _MIN_TASK_PAGES
    )
    pages = checkpoint_and_coalesce(
        _paginate_signatures(signatures, page_lines), _MIN_TASK_PAGES
    )
    runs = checkpoint_and_coalesce(
        _find_shared_runs(_runs(signatures, min_block_chars))
    )
    rare_line_pairs = _pair_pages_by_rare_lines(
        _drop_page_overlap(pages, page_lines), min_block_chars, rare
    )
    pairs = checkpoint_and_coalesce(
        _pair_pages_by_runs(runs, page_lines).union(rare_line_pairs).distinct()
    )
    # Include the runs, since alignment can miss one that has repeated lines or exceeds its pages.
    blocks = _merge_blocks(
        _find_aligned_blocks(pairs, pages, min_block_chars).unionByName(runs)
    )

    lines = col("lines")
    kept_indices = col("kept")
    block_ranges = transform(
        "blocks", lambda b: sequence(b.start, b.start + b.length - 1)
    )
    removed_indices = flatten(block_ranges)
    deduped_text = array_join(transform(kept_indices, lambda i: lines[i]), "\n")
    result = (
        null_safe_join(wrapped_docs, blocks.hint("merge"), _DOC_KEYS, "left")
        .withColumn("lines", _split_lines())
        .withColumn(
            "kept", array_except(transform(lines, lambda _, i: i), removed_indices)
        )
        .select(
            "row",
            coalesce(deduped_text, "text").alias("text"),
            zeroifnull(array_size(lines)).cast("long").alias("n_lines"),
            zeroifnull(array_size(lines) - array_size(kept_indices))
            .cast("long")
            .alias("n_removed"),
            coalesce("blocks", array().cast(_BLOCKS_TYPE)).alias("blocks"),
        )
    )
    return unwrap_rows(result, docs, "n_lines", "n_removed", "blocks")


def _split_lines() -> Column:
    return split("text", "\n")


def _build_line_signatures(docs: DataFrame) -> DataFrame:
    """Compute the `hashes` and `sizes` of the trimmed lines of each distinct document."""
    trimmed = transform(_split_lines(), lambda line: btrim(line, lit(WHITE_SPACE)))
    return (
        docs.dropna(subset=["doc_id", "text"])
        .select(*_DOC_KEYS, trimmed.alias("lines"))
        .select(
            *_DOC_KEYS,
            transform("lines", lambda line: xxhash64(line)).alias("hashes"),
            transform("lines", F.length).alias("sizes"),
        )
        .distinct()
    )


def _paginate_signatures(signatures: DataFrame, page_lines: int) -> DataFrame:
    """Return one signature per `page`, covering it and its adjacent pages from line `first`."""
    page, first_line = col("page"), col("first")
    last_page = ((size("hashes") - 1) / page_lines).cast("int")
    return (
        signatures.withColumn("page", explode(sequence(lit(0), last_page)))
        .withColumn("first", greatest(page - 1, lit(0)) * page_lines)
        .select(
            *_PAGE_KEYS,
            "first",
            *_slice_signatures(first_line, (page + 2) * page_lines - first_line),
        )
    )


def _drop_page_overlap(pages: DataFrame, page_lines: int) -> DataFrame:
    """Drop the lines of adjacent pages from each page's signature."""
    page_offset = col("page") * page_lines - col("first")
    return pages.select(*_PAGE_KEYS, *_slice_signatures(page_offset, lit(page_lines)))


def _slice_signatures(start: Column, length: Column) -> list[Column]:
    return [
        F.slice(name, start + 1, length).alias(name) for name in ("hashes", "sizes")
    ]


def _runs(signatures: DataFrame, min_block_chars: int) -> DataFrame:
    """Return the `start`, `length` and hash (`run`) of each minimal run that forms a block."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, offsets = flat_values(batch["sizes"])
            starts, lengths = find_shortest_runs(sizes, offsets, min_block_chars)
            row_indices = offsets_to_row_indices(offsets)[starts]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_indices) for name in _DOC_KEYS},
                    "start": pa.array(starts - offsets[row_indices], pa.int32()),
                    "length": pa.array(lengths, pa.int32()),
                    "run": hash_runs(flat_values(batch["hashes"])[0], starts, lengths),
                }
            )

    key_schema = signatures.select(_DOC_KEYS).schema.toDDL()
    return signatures.mapInArrow(
        extract_runs, f"{key_schema}, start int, length int, run long"
    )


def _find_shared_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that also occur in an earlier document, each with its first occurrence."""
    location = struct(
        *(col(key).alias(alias) for key, alias in zip(_LINE_KEYS, _SOURCE_LINE_KEYS))
    )
    first_occurrences = (
        runs.groupBy("run")
        .agg(F.min(location).alias("first_place"), F.max("doc_id").alias("last_id"))
        .where(col("first_place.source_id") < col("last_id"))
        .select("run", "first_place.*")
    )
    matched_runs = salted_join(runs, first_occurrences, ["run"])
    return matched_runs.where(col("source_id") < col("doc_id")).drop("run")


def _pair_pages_by_runs(runs: DataFrame, page_lines: int) -> DataFrame:
    """Pair the page where each shared run starts with the page where its source starts."""
    page, source_page = (
        (col(name) / page_lines).cast("int") for name in ("start", "source_start")
    )
    paged_runs = runs.withColumns({"page": page, "source_page": source_page})
    return paged_runs.select(*_PAGE_KEYS, *_SOURCE_PAGE_KEYS)


def _pair_pages_by_rare_lines(
    pages: DataFrame, min_block_chars: int, rare: int
) -> DataFrame:
    """Pair pages with the first page containing each rare short line. Runs cover longer lines."""
    signature = arrays_zip("hashes", "sizes")
    short_lines = F.filter(
        signature, lambda line: line.sizes.between(1, min_block_chars - 1)
    )
    lines = pages.select(
        *_PAGE_KEYS, explode(array_distinct(short_lines.hashes)).alias("line")
    )
    page_key = struct(
        *(col(key).alias(alias) for key, alias in zip(_PAGE_KEYS, _SOURCE_PAGE_KEYS))
    )
    first_occurrences = (
        lines.groupBy("line")
        .agg(count("*").alias("holders"), F.min(page_key).alias("first_holder"))
        .where(col("holders").between(2, rare))
        .select("line", "first_holder.*")
    )
    return (
        salted_join(lines, first_occurrences, ["line"])
        .where(col("source_id") < col("doc_id"))
        .select(*_PAGE_KEYS, *_SOURCE_PAGE_KEYS)
    )


def _find_aligned_blocks(
    pairs: DataFrame, pages: DataFrame, min_block_chars: int
) -> DataFrame:
    """Align each pair of pages and return one row per shared block."""
    blocks_ddl = "array<struct<source_start: int, start: int, length: int>>"
    arrow_type = to_arrow_type(DataType.fromDDL(blocks_ddl))
    location_cols = [*_DOC_KEYS, "first", "source_id", "source_hash", "source_first"]

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = zip(
                *map(row_lists, batch.select(["source", "hashes", "sizes"]).columns)
            )
            blocks = [find_shared_blocks(*row, min_block_chars) for row in signatures]
            yield batch.select(location_cols).append_column(
                "found", pa.array(blocks, arrow_type)
            )

    sources = pages.select(*_PAGE_KEYS, "first", "hashes").toDF(
        *_SOURCE_PAGE_KEYS, "source_first", "source"
    )
    joined = salted_join(pairs, sources, _SOURCE_PAGE_KEYS).join(
        pages.hint("merge"), _PAGE_KEYS
    )
    return (
        joined.mapInArrow(
            align_pages,
            f"{joined.select(location_cols).schema.toDDL()}, found {blocks_ddl}",
        )
        .select(*location_cols, inline("found"))
        .withColumn("start", col("first") + col("start"))
        .withColumn("source_start", col("source_first") + col("source_start"))
        .select(*_LINE_KEYS, "length", *_SOURCE_LINE_KEYS)
    )


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    """Collect `blocks` per document, merging those contiguous in both document and source."""
    start = col("start")
    end = col("end")
    shift = col("shift")
    alignment_keys = [*_DOC_KEYS, "source_id", "source_hash", "shift"]
    window = Window.partitionBy(*alignment_keys).orderBy("start")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    block = struct(
        start,
        (end - start).alias("length"),
        "source_id",
        (start + shift).alias("source_start"),
    )
    return (
        blocks.repartition(*_DOC_KEYS)
        .withColumns(
            {"end": start + col("length"), "shift": col("source_start") - start}
        )
        .withColumn("follows_gap", start > prev_max_end)
        .withColumn("block", count_if("follows_gap").over(window))
        .groupBy(*alignment_keys, "block")
        .agg(F.min(start).alias("start"), F.max(end).alias("end"))
        .groupBy(*_DOC_KEYS)
        .agg(sort_array(collect_set(block)).alias("blocks"))
    )
