"""Small test corpora and brute-force reference helpers. All test text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "shard",
    "code",
    "lines",
    "key",
    "size",
    "text_hash",
    "node",
    "odd.name",
)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def find_connected_components(
    nodes: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
