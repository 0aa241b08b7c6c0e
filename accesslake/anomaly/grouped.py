"""Distributed k-means for many groups at once, such as endpoints or days. Used to fit all models.

Every group uses the same code path, regardless of size. Its points are binned into a grid and the
initial centres are chosen from the cell means, so no task holds more than `_GRID_SIDE` squared
rows per group. Distributed Lloyd iterations then run on all points until convergence.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asinh,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    width_bucket,
)

from accesslake.anomaly.lloyd import update_centres, assign_clusters
from accesslake.anomaly.seeding import init_centres
from accesslake.functions.centres import CENTRES_TYPE
from accesslake.operators.joins import lookup_join, null_safe_join, estimate_total_bytes
from accesslake.sources.shipping import distribute_package
from accesslake.sources.storage import checkpoint_dataframe

DEFAULT_CLUSTERS = 3
DEFAULT_SEED = 42
MAX_ITERATIONS = 100

_GRID_SIDE = 64


class ConvergenceError(RuntimeError):
    """Raised when any model fails to converge within `MAX_ITERATIONS` iterations."""


def fit_per_group(
    points: DataFrame,
    keys: Sequence[str],
    counts: Sequence[int] = (DEFAULT_CLUSTERS,),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means for each group and each `k` in `counts`, and return the sorted `centres`.

    `points` is the output of `to_weighted_points`. With no keys, all points form one group. A
    group with fewer than `k` distinct points gets one centre per distinct point. All models share
    each pass over the points, and converged models are excluded from later iterations.
    """
    model_keys, converged_models = [*keys, "k"], []
    active = checkpoint_dataframe(_init_group_centres(points, keys, counts, seed))
    size_bytes = estimate_total_bytes(active) if keys else None
    for _ in range(MAX_ITERATIONS):
        joined = _join_group_rows(points, active, keys, size_bytes)
        models = checkpoint_dataframe(
            update_centres(joined, max(counts), model_keys, wanted=col("k"))
        )
        converged_models.append(models.filter("settled").drop("settled"))
        active = models.filter("NOT settled").drop("settled")
        if not (size_bytes := estimate_total_bytes(active)):
            return reduce(DataFrame.unionByName, converged_models)
    raise ConvergenceError(
        f"{active.count()} models still move after {MAX_ITERATIONS} iterations"
    )


def _join_group_rows(
    points: DataFrame, lookup: DataFrame, keys: Sequence[str], size: int | None = None
) -> DataFrame:
    """Join points to `lookup`, which has few rows per group. With no keys, this is a cross join."""
    if keys:
        return lookup_join(points, lookup, keys, max_bytes=size)
    return points.select("*", inline(lookup.agg(collect_list(struct("*"))).scalar()))


def _init_group_centres(
    points: DataFrame, keys: Sequence[str], counts: Sequence[int], seed: int
) -> DataFrame:
    distribute_package(points.sparkSession)
    # The asinh scale gives a fine grid where most points lie while still covering extreme outliers.
    axes = {name: asinh(name) for name in ("x", "y")}
    bounds = points.groupBy(*keys).agg(
        *(F.min(axis).alias(f"low_{name}") for name, axis in axes.items()),
        *(F.max(axis).alias(f"high_{name}") for name, axis in axes.items()),
    )
    weight = col("weight")

    def bucketize(name: str) -> Column:
        return width_bucket(axes[name], f"low_{name}", f"high_{name}", _GRID_SIDE - 1)

    def weighted_mean(name: str) -> Column:
        mean = F.sum(weight * col(name)) / F.sum(weight)
        return when(F.min(name) == F.max(name), F.max(name)).otherwise(mean).alias(name)

    @arrow_udf(CENTRES_TYPE)
    def init_centres_udf(cells: pa.Array, k_values: pa.Array) -> pa.Array:
        grids = (group.values.flatten().to_numpy().reshape(-1, 3) for group in cells)
        grid_k_pairs = zip(grids, k_values.to_pylist())
        centres = [
            init_centres(grid[:, :2], grid[:, 2], k, seed) for grid, k in grid_k_pairs
        ]
        return pa.array(centres, pa.list_(pa.list_(pa.float64())))

    return (
        _join_group_rows(points, bounds, keys)
        .groupBy(*keys, bucketize("x"), bucketize("y"))
        .agg(weighted_mean("x"), weighted_mean("y"), F.sum(weight).alias("weight"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(array("x", "y", "weight"))).alias("cells"))
        .filter(F.size("cells") > 0)
        .withColumn("k", explode(lit(sorted(set(counts)))))
        .select(*keys, "k", init_centres_udf("cells", "k").alias("centres"))
    )


def evaluate_per_group(
    points: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    k: int,
    threshold: float,
    *more: Column,
) -> DataFrame:
    """Return fit metrics for each group's model, with its `centres` as a JSON string.

    `more` holds extra aggregate expressions, which may reference each point's `squared` distance.
    """
    weight = col("weight")
    distance = sqrt("squared")
    fit_metrics = (
        assign_clusters(lookup_join(points, models, keys), k)
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("point_count"),
            F.sum(weight * col("squared")).alias("cost"),
            (F.sum(weight * distance) / F.sum(weight)).alias("mean_distance"),
            F.sum(when(distance > threshold, weight).otherwise(0)).alias(
                "anomaly_count"
            ),
            *more,
        )
    )
    serialized_models = models.select(*keys, to_json("centres").alias("centres"))
    return null_safe_join(fit_metrics, serialized_models.hint("merge"), keys, "inner")
