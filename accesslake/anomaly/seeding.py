"""K-means initialisation from the few thousand weighted grid cells that summarise a group."""

import numpy as np

_NUM_INITS = 4
_MAX_ITERATIONS = 50


def init_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[list[float]]:
    """Return the lowest-cost centres from several k-means++ runs, each refined on the cells.

    Good initial centres reduce the number of passes over the full dataset, but convergence is
    still checked against the full dataset.
    """
    if len(cells) <= k:
        return sorted(cells.tolist())
    rng = np.random.default_rng(seed)
    samples = (_sample_centres(cells, weights, k, rng) for _ in range(_NUM_INITS))
    candidates = (_refine_centres(cells, weights, centres) for centres in samples)
    best = min(
        candidates, key=lambda c: _squared_distances(cells, c).min(axis=0) @ weights
    )
    return sorted(best.tolist())


def _sample_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centres, sampling_weights = cells[:0], weights
    while len(centres) < k:
        cumulative = np.cumsum(sampling_weights)
        index = min(
            np.searchsorted(cumulative, rng.random() * cumulative[-1], "right"),
            len(sampling_weights) - 1,
        )
        centres = np.vstack([centres, cells[index]])
        sampling_weights = weights * _squared_distances(cells, centres).min(axis=0)
    return centres


def _refine_centres(
    cells: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        labels = _squared_distances(cells, centres).argmin(axis=0)
        membership = (labels == np.unique(labels)[:, None]) * weights
        centres, previous = (
            membership / membership.sum(axis=1, keepdims=True)
        ) @ cells, centres
        if np.array_equal(centres, previous):
            break
    return centres


def _squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (cells[:, 0] - centres[:, :1]) ** 2 + (cells[:, 1] - centres[:, 1:]) ** 2
