"""One iteration of Lloyd's k-means algorithm as an aggregation, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    col,
    collect_list,
    lit,
    max_by,
    size,
    sort_array,
    when,
)

from accesslake.anomaly.model import FEATURES, scale_features
from accesslake.functions.centres import nearest, squared_distances
from accesslake.sources.storage import checkpoint_dataframe

# A model has converged when another iteration would reduce its cost by at most this fraction.
CONVERGENCE_TOLERANCE = 0.001

# Shifts below this fraction of a centre's coordinates are lost to floating-point rounding.
_ROUNDING_TOLERANCE = 1e-15


def materialize_points(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Checkpoint the window features so that every pass reads identical values.

    A mean recomputed after executor loss can differ in its last digit. Rows whose mean response
    time is null, or infinite due to double overflow, can't be clustered and are dropped.
    """
    is_finite = F.abs("avg_response_time") < float("inf")
    return checkpoint_dataframe(points.filter(is_finite).select(*keys, *FEATURES))


def to_weighted_points(
    points: DataFrame, keys: Sequence[str] = (), axes: Sequence[Column] | None = None
) -> DataFrame:
    """Project materialized `points` to `x` and `y` (raw features by default) with `weight` 1."""
    x, y = axes or scale_features()
    return points.select(
        *keys, x.alias("x"), y.alias("y"), lit(1).cast("long").alias("weight")
    )


def assign_clusters(points: DataFrame, k: int) -> DataFrame:
    """Add the nearest `cluster` and `squared` distance to points with a `centres` column."""
    distances = squared_distances(col("x"), col("y"), col("centres"), k)
    return points.withColumns(
        {"cluster": nearest(distances), "squared": array_min(distances)}
    )


def aggregate_clusters(
    points: DataFrame, k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate weighted points with a `centres` column into one row per non-empty cluster.

    `shift_x` and `shift_y` are the offset from the centre to the cluster mean. `reach` is the
    squared distance to the farthest point, whose coordinates are `far_x` and `far_y`.
    """
    aggregates = {
        "point_count": "sum(weight)",
        "cost": "sum(weight * squared)",
        "centre_x": "max(centres[cluster][0])",
        "centre_y": "max(centres[cluster][1])",
        "shift_x": "sum(weight * (x - centres[cluster][0])) / sum(weight)",
        "shift_y": "sum(weight * (y - centres[cluster][1])) / sum(weight)",
        "reach": "max(squared)",
        "far_x": "max_by(x, squared)",
        "far_y": "max_by(y, squared)",
    }
    clusters = assign_clusters(points, k).groupBy(*keys, "cluster")
    return clusters.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def update_centres(
    points: DataFrame, k: int, keys: Sequence[str] = (), wanted: Column | None = None
) -> DataFrame:
    """Return each group's updated, sorted `centres` and a `settled` convergence flag.

    Empty clusters are dropped. If a group has fewer than `k` centres (or `wanted`, if that is
    lower) and a nonzero cost, its farthest point is added as a new centre.
    """
    centre_x = col("centre_x")
    centre_y = col("centre_y")
    shift_x = _zero_negligible_shift(col("shift_x"), centre_x)
    shift_y = _zero_negligible_shift(col("shift_y"), centre_y)
    groups = (
        aggregate_clusters(points, k, keys)
        .groupBy(*keys)
        .agg(
            collect_list(array(centre_x, centre_y)).alias("kept"),
            collect_list(array(centre_x + shift_x, centre_y + shift_y)).alias("moved"),
            max_by(array("far_x", "far_y"), "reach").alias("farthest"),
            F.sum("cost").alias("cost"),
            F.sum(col("point_count") * (shift_x * shift_x + shift_y * shift_y)).alias(
                "gain"
            ),
        )
    )
    needs_centre = (size("kept") < (k if wanted is None else wanted)) & (
        col("cost") > 0
    )
    converged = ~needs_centre & (col("gain") <= col("cost") * CONVERGENCE_TOLERANCE)
    centres = (
        when(converged, col("kept"))
        .when(needs_centre, array_append("kept", col("farthest")))
        .otherwise(col("moved"))
    )
    return groups.select(
        *keys, sort_array(centres).alias("centres"), converged.alias("settled")
    )


def _zero_negligible_shift(shift: Column, centre: Column) -> Column:
    """Return `shift`, or 0 if it would be lost to rounding and overstate the cost reduction."""
    return when(F.abs(shift) > F.abs(centre) * _ROUNDING_TOLERANCE, shift).otherwise(
        0.0
    )
