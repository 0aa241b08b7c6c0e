"""Train a single k-means model on per-IP window features."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import hypot

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from accesslake.anomaly.grouped import DEFAULT_CLUSTERS, DEFAULT_SEED, fit_per_group
from accesslake.anomaly.lloyd import (
    aggregate_clusters,
    materialize_points,
    to_weighted_points,
)
from accesslake.anomaly.model import FEATURES, AnomalyModel, Scale, scale_features
from accesslake.functions.centres import Point, centres_literal
from accesslake.sources.storage import cached


class NoTrainingPointsError(ValueError):
    """Raised when no window in the training period has a response time."""


def fit_scaling(points: DataFrame) -> tuple[Scale, Scale]:
    """Compute each feature's mean and sample standard deviation (exactly 0 if it is constant)."""
    stats = (
        struct(avg(name), when(F.min(name) < F.max(name), stddev_samp(name)))
        for name in FEATURES
    )
    return tuple(
        Scale(mean or 0.0, stddev or 0.0) for mean, stddev in points.agg(*stats).first()
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training points checkpointed to shared storage so that iterations don't rescan the logs."""

    points: DataFrame
    scaling: tuple[Scale, Scale] | None = None

    @classmethod
    def of(
        cls, points: DataFrame, scaling: tuple[Scale, Scale] | None = None
    ) -> "TrainingSet":
        """Build a training set from `points`, optionally applying a precomputed `scaling`."""
        return cls(
            to_weighted_points(
                materialize_points(points), axes=scale_features(scaling)
            ),
            scaling,
        )

    @classmethod
    def standardised(cls, points: DataFrame) -> "TrainingSet":
        """Build a training set from `points`, standardising each feature to z-scores."""
        points = materialize_points(points)
        scaling = fit_scaling(points)
        return cls(to_weighted_points(points, axes=scale_features(scaling)), scaling)

    def with_centres(self, centres: Sequence[Point]) -> DataFrame:
        """Return the points with the `centres` column that the Lloyd iteration steps require."""
        return self.points.withColumn("centres", centres_literal(centres))

    def fit(self, k: int = DEFAULT_CLUSTERS, seed: int = DEFAULT_SEED) -> AnomalyModel:
        """Fit k-means with `k` sorted centres, or fewer if there are too few distinct points."""
        return self.fit_each([k], seed)[k]

    def fit_each(
        self, counts: Sequence[int], seed: int = DEFAULT_SEED
    ) -> dict[int, AnomalyModel]:
        """Fit one model per cluster count, sharing each pass over the points."""
        models = fit_per_group(self.points, (), counts, seed).collect()
        if not models:
            raise NoTrainingPointsError("there are no timed requests to train on")
        return {
            k: AnomalyModel(tuple(map(tuple, centres)), self.scaling)
            for k, centres in models
        }

    def refine(
        self,
        centres: Sequence[Point],
        tolerance: float = 1e-4,
        max_iterations: int = 20,
    ) -> tuple[AnomalyModel, int]:
        """Run Lloyd iterations from `centres` until no centre moves more than `tolerance`.

        Cluster indices are preserved, and an empty cluster keeps its centre. Returns the model
        and the number of iterations run, which is at most `max_iterations`.
        """
        centres = list(centres)
        iterations = 0
        # Most windows have only a few requests, timed to the millisecond, so duplicates are common.
        deduped = TrainingSet(
            self.points.groupBy("x", "y").agg(F.sum("weight").alias("weight"))
        )
        with cached(deduped.points):
            while iterations < max_iterations:
                iterations += 1
                clusters = aggregate_clusters(
                    deduped.with_centres(centres), len(centres)
                )
                shifts = clusters.select("cluster", "shift_x", "shift_y").collect()
                for cluster, shift_x, shift_y in shifts:
                    x, y = centres[cluster]
                    centres[cluster] = (x + shift_x, y + shift_y)
                if all(
                    hypot(shift.shift_x, shift.shift_y) <= tolerance for shift in shifts
                ):
                    break
        return AnomalyModel(tuple(centres), self.scaling), iterations

    def describe(self, model: AnomalyModel) -> DataFrame:
        """Return one row per cluster with its centre, point count and sum of squared distances."""

        def sum_for_cluster(name: str, cluster: int) -> Column:
            return zeroifnull(F.sum(when(col("cluster") == cluster, col(name)))).alias(
                name
            )

        rows = [
            struct(
                lit(cluster).alias("cluster"),
                lit(float(x)).alias("centre_request_count"),
                lit(float(y)).alias("centre_response_time"),
                sum_for_cluster("point_count", cluster),
                sum_for_cluster("cost", cluster),
            )
            for cluster, (x, y) in enumerate(model.centres)
        ]
        clusters = aggregate_clusters(
            self.with_centres(model.centres), len(model.centres)
        )
        return clusters.agg(array(*rows).alias("rows")).select(inline("rows"))
