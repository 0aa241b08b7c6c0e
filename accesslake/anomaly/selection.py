"""Model selection: choose the number of clusters by silhouette score."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from accesslake.anomaly.grouped import DEFAULT_SEED
from accesslake.anomaly.lloyd import aggregate_clusters
from accesslake.anomaly.model import AnomalyModel
from accesslake.anomaly.training import TrainingSet
from accesslake.functions.centres import (
    centres_literal,
    nearest,
    squared_distance,
    squared_distances,
)

CLUSTER_COUNTS = (2, 3, 4, 5, 6, 7, 8)


def compare_cluster_counts(
    training: TrainingSet,
    counts: Sequence[int] = CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare models with different cluster counts by cost and mean silhouette score.

    `is_best` marks the highest score, with ties going to the smaller `k`. All models share each
    pass over the points: the training passes, plus two more to compute the silhouette scores.
    """
    models_by_k = training.fit_each(counts, seed)
    model_structs = (
        struct(lit(k).alias("k"), centres_literal(model.centres).alias("centres"))
        for k, model in models_by_k.items()
    )
    points_with_centres = training.points.select("*", inline(array(*model_structs)))
    clusters = aggregate_clusters(points_with_centres, max(counts), ["k"]).collect()
    candidates = [
        _Candidate(
            k, models_by_k[k], [cluster for cluster in clusters if cluster.k == k]
        )
        for k in sorted(models_by_k)
    ]

    assigned = training.points.withColumns({c.column: c.cluster() for c in candidates})
    summaries = assigned.agg(array(*(c.summary() for c in candidates)).alias("models"))
    sort_keys = transform(
        "models", lambda model: array(model["silhouette"], -model["k"])
    )
    ranked = summaries.select(
        inline("models"), (-array_max(sort_keys)[1]).alias("best_k")
    )
    is_best = col("silhouette").isNotNull() & (col("k") == col("best_k"))
    return ranked.withColumn("is_best", is_best).drop("best_k")


@dataclass(frozen=True)
class _Candidate:
    """A model fitted for a requested `k`, with its statistics from `aggregate_clusters`."""

    k: int
    model: AnomalyModel
    clusters: list[Row]

    @property
    def column(self) -> str:
        """Name of the cluster assignment column that `summary` reads."""
        return f"cluster_{self.k}"

    def cluster(self) -> Column:
        centres = centres_literal(self.model.centres)
        return nearest(squared_distances(col("x"), col("y"), centres, self.k))

    def summary(self) -> Column:
        """Build an expression that aggregates weighted points into this model's comparison row."""
        weight = col("weight")
        return struct(
            lit(self.k).alias("k"),
            lit(self.model.centres_text()).alias("centres"),
            lit(sum(cluster.cost for cluster in self.clusters)).alias("cost"),
            (F.sum(weight * self._silhouette()) / F.sum(weight)).alias("silhouette"),
        )

    def _silhouette(self) -> Column:
        """Return each point's silhouette coefficient, using squared Euclidean distance.

        The result is 0 for a singleton cluster and null if there is only one cluster. The mean
        squared distance to a cluster's points equals the squared distance to their mean plus
        their variance, which avoids computing pairwise distances.
        """
        if len(self.clusters) < 2:
            return lit(None).cast("double")
        intra_distances, inter_distances = [], []
        for cluster in self.clusters:
            size = cluster.point_count
            variance = max(
                cluster.cost / size - cluster.shift_x**2 - cluster.shift_y**2, 0.0
            )
            mean = (
                cluster.centre_x + cluster.shift_x,
                cluster.centre_y + cluster.shift_y,
            )
            distance = squared_distance(col("x"), col("y"), *mean) + variance
            is_member = col(self.column) == cluster.cluster
            intra_distances.append(
                when(is_member, try_divide(distance * size, lit(size - 1)))
            )
            inter_distances.append(when(~is_member, distance))
        intra = coalesce(*intra_distances)
        inter = least(*inter_distances)
        return coalesce(try_divide(inter - intra, greatest(intra, inter)), lit(0.0))
