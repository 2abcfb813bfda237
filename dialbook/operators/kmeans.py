"""Deterministic k-means for low-dimensional data.

Spark's k-means initializes by sampling partitions, so its clusters depend on the input
partitioning. Here the initial centroids come from a coarse grid histogram of all points, which
doesn't. The grid is small enough for many restarts, after which few full passes are needed.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells are 0.25 standard deviations wide and clamped at 6, giving at most 49 per dimension.
_CELLS_PER_UNIT = 4
_OUTERMOST_CELL = 24
_MAX_DIMENSIONS = 3
_STARTS, _MAX_PASSES, _TOLERANCE = 8, 50, 0.01


def k_means(points: DataFrame, columns: Sequence[str], k: int) -> Column:
    """Return a cluster ID expression, with clusters numbered from 0 by the last column's mean.

    :param points: a materialized DataFrame whose ``columns`` are standardized doubles.
    :raises RuntimeError: if the centroids do not converge.
    """
    if len(columns) > _MAX_DIMENSIONS:
        raise ValueError(f"The grid has room for {_MAX_DIMENSIONS} dimensions")
    max_cell = F.lit(_OUTERMOST_CELL)
    cell_exprs = [
        F.greatest(F.least(F.floor(F.col(c) * _CELLS_PER_UNIT), max_cell), -max_cell)
        for c in columns
    ]
    _, weights, means = _group_means(points, cell_exprs, columns)
    if not len(weights):
        return F.lit(0)
    centroids = _fit_with_restarts(means, weights, min(k, len(weights)))

    for _ in range(_MAX_PASSES):
        cluster_ids, _, means = _group_means(
            points, [_nearest_centroid(columns, centroids)], columns
        )
        previous = centroids[cluster_ids[:, 0].astype(int)]
        centroids = means
        if np.abs(centroids - previous).max() < _TOLERANCE:
            return _nearest_centroid(
                columns, previous[np.argsort(centroids[:, -1], kind="stable")]
            )
    raise RuntimeError(f"The clusters did not settle in {_MAX_PASSES} passes")


def _group_means(
    points: DataFrame, group_cols: Sequence[Column], columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted group keys, row counts, and means rounded to remove floating-point noise.

    The groups are clusters or grid cells, so the collected result doesn't grow with the input.
    """
    rows = (
        points.groupBy(*group_cols)
        .agg(F.count("*"), *[F.avg(name) for name in columns])
        .collect()
    )
    stats = np.array(sorted(rows), dtype=float).reshape(
        -1, len(group_cols) + 1 + len(columns)
    )
    return (
        stats[:, : len(group_cols)],
        stats[:, len(group_cols)],
        stats[:, len(group_cols) + 1 :].round(9),
    )


def _nearest_centroid(columns: Sequence[str], centroids: np.ndarray) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({name} - double({coord!r}), 2)"
            for name, coord in zip(columns, centroid)
        )
        for centroid in centroids.tolist()
    ]
    distances = F.array([F.expr(distance) for distance in distance_exprs])
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def _fit_with_restarts(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Fit weighted k-means on the grid with k-means++ seeding (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells.T[:, None, :] - centroids.T[:, :, None]) ** 2).sum(axis=0)

    def fit_once() -> np.ndarray:
        centroids, sampling_weights = cells[:0], weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=0)
        for _ in range(_MAX_PASSES):
            labels = squared_distances(centroids).argmin(axis=0)
            member_weights = weights * (labels == np.unique(labels)[:, None])
            centroids = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    solutions = [fit_once() for _ in range(_STARTS)]
    return min(
        solutions,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=0),
    )
