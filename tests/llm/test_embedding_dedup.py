from math import acos

import numpy as np
import pytest

from accesslake.llm import cliques, plans
from accesslake.llm.cliques import find_cliques
from accesslake.llm.cross_polytope import (
    CrossPolytopes,
    hadamard_transform,
    normalize_rows,
)
from accesslake.llm.embedding_dedup import group_embeddings
from tests.llm.support import find_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [(n, int(adjacency[n].sum()), root, n == root) for n, root in roots.items()]


def generate_cluster(
    rng: np.random.Generator, centroid: np.ndarray, count: int, noise: float
) -> np.ndarray:
    return centroid + noise * rng.normal(size=(count, len(centroid)))


def test_tight_and_loose_clusters_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(10)
    centroids = rng.normal(size=(700, 48))
    vectors = np.vstack(
        [
            centroids,
            generate_cluster(rng, centroids[0], 700, 0.1),
            generate_cluster(rng, centroids[0] + 0.45 * centroids[1], 300, 0.1),
            generate_cluster(rng, centroids[0], 30, 0.45),
            generate_cluster(rng, centroids[2], 300, 0),
            generate_cluster(rng, centroids[3], 1500, 0.3),
        ]
    )
    vectors = rng.permutation(vectors) * rng.uniform(0.1, 10, (len(vectors), 1))
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    assert sorted(group_embeddings(df, recall=1 - 1e-9).collect()) == brute_force_dedup(
        vectors
    )


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(11)
    base = normalize_rows(rng.normal(size=(12_000, 64)))
    orthogonal = rng.normal(size=(12_000, 64))
    orthogonal = normalize_rows(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(12_000) % 2, 0.9001, 0.8999)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    rows = group_embeddings(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    ).collect()
    assert sum(row.n_links for row in rows if row.vec_id % 2 == 0) == 0
    assert 0.99 * 12_000 <= sum(row.n_links for row in rows if row.vec_id % 2) <= 12_000


def test_cliques_preserve_links_of_boundary_members(spark, monkeypatch):
    rng = np.random.default_rng(13)
    clusters = []
    outliers = []
    for centroid in normalize_rows(rng.normal(size=(40, 64))):
        orthogonal = rng.normal(size=(60, 64))
        orthogonal = normalize_rows(
            orthogonal - np.outer(orthogonal @ centroid, centroid)
        )
        boundary, exterior = (
            np.cos(angle) * centroid + np.sin(angle) * orthogonal
            for angle in np.radians([12, 37.5])
        )
        clusters += [generate_cluster(rng, centroid, 140, 0.001), boundary]
        outliers.append(exterior)
    vectors = np.vstack(outliers + clusters)
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    actual = sorted(group_embeddings(df).collect())
    assert sum(row.n_links > 0 for row in actual[:2400]) >= 0.999 * 2400
    monkeypatch.setattr(cliques, "_CROWD", len(actual) + 1)
    without_cliques = sorted(group_embeddings(df).collect())
    points = normalize_rows(vectors)
    for row, baseline, point in zip(actual, without_cliques, points, strict=True):
        assert baseline.n_links <= row.n_links <= (points @ point >= 0.9).sum() - 1


def test_dense_cluster_collapses_to_few_nodes(spark):
    rng = np.random.default_rng(12)
    vectors = generate_cluster(rng, rng.normal(size=64), 4000, 0.08)
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    lsh = CrossPolytopes.tuned(64, 4000, acos(0.9), recall=0.999, probes=4, seed=42)
    members, nodes = find_cliques(df, lsh, acos(0.9))
    assert members.count() == 4000 and nodes.count() < 400


def test_handles_edge_case_rows(spark):
    inf, nan = float("inf"), float("nan")
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, -inf],
    ]
    rows = [
        *enumerate(invalid),
        (None, [1.0, 1.0]),
        (13, [-1.0, -1.0]),
        (14, [1.0, 1.0, 0.0]),
    ]
    rows += [(10, [1.0, 1.0]), (10, [1.0, 1.0]), (10, None)]
    rows += [(11, [1e300, 1e300]), (12, [1e-300, 1e-300])]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA), "home", "kept")
    expected = [(n, 0, n, True) for n in (*range(len(invalid)), 13, 14)]
    expected += [(n, 2, 10, n == 10) for n in (10, 11, 12)]
    assert sorted(group_embeddings(df).collect()) == sorted(expected)
    assert group_embeddings(df.limit(0)).collect() == []


def test_similarity_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(1, [3.0, 1.0, 0.0]), (2, [3.0, 0.0, 1.0])], SCHEMA)
    assert sorted(group_embeddings(df).collect()) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_sample_matches_brute_force(spark, sample_dir):
    rows = plans.read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    ids = [row.vec_id for row in rows]
    expected = brute_force_dedup(np.array([row.embedding for row in rows]))
    actual = sorted(plans.embedding_near_dedup(spark, sample_dir).collect())
    assert actual == [
        (ids[n], n_links, ids[root], is_kept) for n, n_links, root, is_kept in expected
    ]


def test_hadamard_transform_matches_dense_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix / 4)
