"""Deterministic k-means initialisation that depends only on the customer data and a seed.

K-means converges to a local optimum, and a few outliers make most local optima poor. Many
initialisations are therefore tried on a small weighted sample, and only the best are run on the
full table. The sample favours customers far from the mean and always includes extreme outliers
(Bachem, Lucic and Krause, "Scalable k-Means Clustering via Lightweight Coresets").
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.schema import CUSTOMER

Point = Sequence[float]

SAMPLE_SIZE = 4096
NUM_INITIALISATIONS = 24

# Keep up to this many distinct initialisations whose sample cost is within this ratio of the best.
_MAX_RETAINED_INITIALISATIONS = 3
_MAX_COST_RATIO = 1.05
_MAX_ITERATIONS = 100


def select_initial_centres(
    customers: DataFrame,
    columns: Sequence[str],
    num_rows: int,
    k_values: Sequence[int],
    seed: int,
) -> list[list[Point]]:
    """Select a few sets of initial centres for each k. ``columns`` must be standardised."""
    points, weights = _weighted_sample(customers, columns, num_rows, seed)
    selected = []
    for k in k_values:
        rng = np.random.default_rng([abs(seed), k])
        runs = (
            _fit_weighted_kmeans(points, weights, k, rng)
            for _ in range(NUM_INITIALISATIONS)
        )
        by_cost = {round(cost / num_rows, 9): centres for cost, centres in runs}
        costs = sorted(by_cost)[:_MAX_RETAINED_INITIALISATIONS]
        selected += [
            by_cost[cost].tolist()
            for cost in costs
            if cost <= _MAX_COST_RATIO * costs[0]
        ]
    return selected


def _weighted_sample(
    customers: DataFrame, columns: Sequence[str], num_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to roughly ``SAMPLE_SIZE`` points, with their inverse-probability weights."""
    mean_square = sum(F.col(name) * F.col(name) for name in columns) / len(columns)
    probability = F.least(SAMPLE_SIZE * (1 + mean_square) / (2 * num_rows), F.lit(1.0))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), CUSTOMER), 11) / 2.0**53
    sample = (
        customers.filter(uniform < probability)
        .select(uniform, 1 / probability, *columns)
        .toArrow()
    )
    matrix = np.column_stack(sample.columns)
    # Round off the floating-point noise that summation order introduces during standardisation.
    matrix = matrix[np.argsort(matrix[:, 0])].round(6)
    return matrix[:, 2:], matrix[:, 1]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from one k-means++ initialisation and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum(np.square(x[:, None] - c) for x, c in zip(points.T, centres.T))

    centres, scores = points[:0], weights
    for _ in range(k):
        scores = scores if scores.any() else weights
        centres = np.vstack([centres, rng.choice(points, p=scores / scores.sum())])
        scores = weights * squared_distances(centres).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        membership = weights * (
            squared_distances(centres).argmin(axis=1) == np.arange(k)[:, None]
        )
        totals = membership.sum(axis=1, keepdims=True)
        means = np.divide(
            membership @ points, totals, out=centres.copy(), where=totals > 0
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return weights @ squared_distances(centres).min(axis=1), centres
