"""Cluster near-duplicate vectors into cliques that similarity search can treat as single points.

By the triangle inequality, all vectors within half the angular threshold of a centre link to each
other. Centres are estimated from a small sample of each dense hash bucket. This is only an
optimization: unassigned vectors are searched individually, and assigned vectors lose no links.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrow_udf,
    col,
    count,
    lit,
    pmod,
    when,
    xxhash64,
)

from accesslake.llm.arrays import flat_values, list_column
from accesslake.llm.cross_polytope import CrossPolytopes, normalize_rows
from accesslake.operators.joins import lookup_join
from accesslake.sources.storage import checkpoint_dataframe

# Safety margin for angle bounds, since `arccos` can be off by 1e-8 for angles near zero.
ANGLE_MARGIN = 1e-6

_CROWD = 128
_MIN_SAMPLED_MEMBERS = 8


def to_matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return flat_values(column)[0].astype(np.float64).reshape(-1, dimensions)


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def find_cliques(
    vectors: DataFrame, hashes: CrossPolytopes, angle: float
) -> tuple[DataFrame, DataFrame]:
    """Return members (vec_id, embedding, node, size) and nodes (node, size, centre, radius).

    A node is a clique or a single vector, identified by its minimum vec_id.
    """
    dimensions = hashes.dimensions
    radius = angle / 2 - ANGLE_MARGIN
    single_table = replace(hashes, tables=1, probes=1)

    @arrow_udf("long")
    def hash_to_bucket(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            single_table.buckets(
                normalize_rows(to_matrix(embeddings, dimensions))
            ).ravel()
        )

    def find_centres(sample: pa.Table) -> pa.Table:
        points = to_matrix(
            sample.sort_by("vec_id")["embedding"].combine_chunks(), dimensions
        )
        centres = _find_dense_centres(normalize_rows(points), radius)
        result = pa.table({"home": sample["home"][:1], "centres": [np.ravel(centres)]})
        return result[: len(centres)]

    def compute_centre_angles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = normalize_rows(to_matrix(batch["embedding"], dimensions))
            centres, offsets = flat_values(batch["centres"])
            centres = centres.reshape(-1, dimensions)
            offsets = offsets // dimensions
            angles = cosines_to_angles(
                (centres * points.repeat(np.diff(offsets), axis=0)).sum(axis=1)
            )
            yield batch.drop_columns("centres").append_column(
                "apart", list_column(angles, offsets)
            )

    bucketed = checkpoint_dataframe(
        vectors.withColumn("home", hash_to_bucket("embedding"))
    )
    dense_buckets = checkpoint_dataframe(
        bucketed.groupBy("home").count().filter(col("count") >= _CROWD)
    )
    centres = checkpoint_dataframe(
        lookup_join(bucketed, dense_buckets, ["home"])
        .filter(pmod(xxhash64("vec_id"), "count") < _CROWD)
        .groupBy("home")
        .applyInArrow(find_centres, "home long, centres array<double>")
    )
    min_angle = array_min("apart")
    assignments = checkpoint_dataframe(
        lookup_join(bucketed, centres, ["home"], "left")
        .mapInArrow(
            compute_centre_angles, f"{bucketed.schema.toDDL()}, apart array<double>"
        )
        .select(
            *bucketed.columns,
            when(min_angle <= radius, array_position("apart", min_angle)).alias(
                "clique"
            ),
            min_angle.alias("apart"),
        )
    )
    clustered = assignments.filter(col("clique").isNotNull())
    centre = F.slice(
        "centres", ((col("clique") - 1) * dimensions + 1).cast("int"), dimensions
    )
    cliques = checkpoint_dataframe(
        clustered.groupBy("home", "clique")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("size"),
            F.max("apart").alias("radius"),
        )
        .join(centres.hint("merge"), "home")
        .select("home", "clique", "node", "size", centre.alias("centre"), "radius")
    )
    singletons = assignments.filter(col("clique").isNull()).withColumns(
        {
            "node": col("vec_id"),
            "size": lit(1),
            "centre": col("embedding"),
            "radius": lit(0.0),
        }
    )
    members = lookup_join(clustered, cliques.drop("centre"), ["home", "clique"])
    member_columns = ("vec_id", "embedding", "node", "size")
    node_columns = ("node", "size", "centre", "radius")
    return (
        members.select(*member_columns).union(singletons.select(*member_columns)),
        cliques.select(*node_columns).union(singletons.select(*node_columns)),
    )


def _find_dense_centres(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Select centres greedily, each the centroid of the densest remaining neighbourhood."""
    centres = []
    while len(points) >= _MIN_SAMPLED_MEMBERS:
        is_neighbour = cosines_to_angles(points @ points.T) <= 1.5 * radius
        in_cluster = is_neighbour[is_neighbour.sum(axis=1).argmax()]
        if in_cluster.sum() < _MIN_SAMPLED_MEMBERS:
            break
        centres.append(
            normalize_rows(points[in_cluster].mean(axis=0, keepdims=True))[0]
        )
        points = points[~in_cluster]
    return centres
