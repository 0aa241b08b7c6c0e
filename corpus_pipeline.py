"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns. `sf_dir` contains `documents.parquet` and `labels.parquet`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from accesslake.llm import plans
from accesslake.llm.documents import wrap_rows, unwrap_rows
from accesslake.llm.line_dedup import remove_shared_lines
from accesslake.llm.simhash import drop_near_duplicates
from accesslake.llm.substring_dedup import remove_duplicate_substrings
from accesslake.session import create_session
from accesslake.sources.storage import Location, require_disjoint_paths, new_work_folder
from accesslake.sources.table import Table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts score low and are kept."""
    scored_df = plans.with_toxicity(
        wrap_rows(docs), plans.read_table(spark, sf_dir, "labels")
    )
    return unwrap_rows(scored_df.filter(col("score") < plans.TOXIC_SCORE), docs)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that align with an earlier document."""
    return _drop_empty_and_update_lengths(remove_shared_lines(wrap_rows(docs)), docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that also occur in an earlier document."""
    return _drop_empty_and_update_lengths(
        remove_duplicate_substrings(wrap_rows(docs), plans.REPEAT_WORDS), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return plans.build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_shared_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the sequence packing layout.

    Each stage's output is written to a directory named after the stage and read back. These
    directories are under `output_dir`, which defaults to a new path in the shared work directory.
    A rerun with the same `output_dir` resumes from the first incomplete stage.
    """
    output_root = Location(spark, output_dir or new_work_folder(spark, "corpus"))
    require_disjoint_paths(
        spark, sf_dir, *((output_root / name).path for name, _ in STAGES)
    )
    docs = plans.read_table(spark, sf_dir, "documents")
    is_resuming = True
    for name, stage in STAGES:
        stage_dir = output_root / name
        is_resuming = is_resuming and (stage_dir / "_SUCCESS").exists()
        if not is_resuming:
            result = stage(spark, docs, sf_dir)
            Table(spark, stage_dir.path, result.schema).overwrite(result)
        docs = spark.read.parquet(stage_dir.path)
    return docs


def _drop_empty_and_update_lengths(deduped_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Drop documents left blank by deduplication and recompute `n_chars`."""
    is_modified = col("n_removed") > 0
    retained_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_modified, length).otherwise(col("row.n_chars"))
        retained_df = retained_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return unwrap_rows(retained_df, docs)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="the folder for the stages' tables")
    args = parser.parse_args()
    run(create_session("accesslake corpus"), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
