"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from accesslake.llm.sizing import choose_num_partitions
from accesslake.operators.joins import salted_join
from accesslake.sources.shipping import distribute_package
from accesslake.sources.storage import Location, checkpoint_dataframe, new_work_folder

EDGE_SCHEMA = "node long, parent long"

_MAX_ROUNDS = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node ID in its component.

    `edges` holds undirected (`node`, `parent`) pairs; duplicates and self-loops are ignored. The
    number of iterations is roughly logarithmic in the size of the largest component. Each
    iteration is written to shared storage.
    """
    spark = edges.sparkSession
    distribute_package(spark)
    edges = checkpoint_dataframe(edges.select("node", "parent").dropna())
    num_partitions = choose_num_partitions(edges.count())
    edges = edges.coalesce(num_partitions)
    work_folder = Location(spark, new_work_folder(spark, "components"))
    previous_folder = None
    for _ in range(_MAX_ROUNDS):
        folder = work_folder.new_folder("round")
        contracted = (
            edges.distinct()
            .coalesce(num_partitions)
            .mapInArrow(_contract_partition_edges, EDGE_SCHEMA)
        )
        contracted.write.parquet(folder.path)
        if previous_folder is not None:
            previous_folder.discard()
        edges = spark.read.schema(EDGE_SCHEMA).parquet(folder.path)
        previous_folder = folder
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        edges = _small_star(
            checkpoint_dataframe(_large_star(edges).coalesce(num_partitions))
        ).coalesce(num_partitions)
    raise RuntimeError(f"the components did not settle in {_MAX_ROUNDS} rounds")


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set linking each node to the minimum node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars. Independent of row order, so safe to retry."""
    edges = [
        np.array([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if edges:
        yield pa.record_batch(
            list(build_star_edges(*np.hstack(edges))), ["node", "parent"]
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either the centre of a star or a leaf of exactly one."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("as_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("as_child").alias("parents"), count("*").alias("links")
    )
    return not degrees.filter((col("parents") > 0) & (col("links") > 1)).count()


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    min_parents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, min_parents, ["parent"], "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other parents to its minimum parent."""
    joined = salted_join(edges, _find_min_parents(edges), ["node"])
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent"))
