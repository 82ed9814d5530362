"""Exact Shapley values for tree ensembles, vectorised over blocks of rows.

This uses the path-dependent TreeSHAP value function of Lundberg, Erion and Lee (2018,
arXiv:1802.03888): a split on a known input follows the row's branch, and a split on an unknown
input weights both branches by their fraction of training rows. By Owen's multilinear extension
(1972), an input's Shapley value is the integral over t from 0 to 1 of its marginal contribution
when every other input is known with probability t. The integrand is a polynomial in t, so
Gauss-Legendre quadrature is exact with only a few points.

At each quadrature point, one tree traversal covers all inputs. The downward pass computes the
probability of reaching each split, and the upward pass computes the expected value of both
branches. A split's contribution to its input is the product of its reach probability, the
difference between the branch values, and the shift in branch probability from knowing the input.
The cost per row is therefore linear in the number of splits, regardless of path length.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a block's scratch buffers fit in the CPU cache.
_BLOCK_ROWS = 2048
_STATES_PER_BATCH = 32_768

# A node array stores complete trees in preorder (node, left subtree, right subtree). Rows whose
# input is at most the threshold go left. ``left`` and ``right`` are array indices, or -1 in a leaf.
# ``share`` is the fraction of the parent's training rows that reached the node.
NODE_DTYPE = np.dtype(
    [(name, "i4") for name in ("input_no", "left", "right")]
    + [(name, "f8") for name in ("threshold", "share", "value")]
)

# A packed split. Ancestor splits on the same input restrict it to (``above``, ``up_to``] and retain
# ``earlier_share`` of the training rows. Each child is a split index, or 0 with a leaf value.
_PACKED_SPLIT_DTYPE = np.dtype(
    [(name, "i4") for name in ("input_no", "left", "right")]
    + [
        (name, "f8")
        for name in ("left_value", "right_value", "left_share", "earlier_share")
    ]
    + [(name, "f8") for name in ("above", "threshold", "up_to")]
)


def tree_contributions(
    spark: SparkSession, packed_trees: Sequence[tuple[np.ndarray, int]], weight: float
) -> Callable[[Column], Column]:
    """Return a UDF mapping dense inputs to Shapley values of the tree sum scaled by ``weight``."""
    trees = spark.sparkContext.broadcast(packed_trees)

    def contributions(inputs: pa.Array) -> pa.Array:
        rows = inputs.flatten().to_numpy().reshape(len(inputs), -1)
        offsets = np.arange(len(inputs) + 1, dtype=np.int32) * rows.shape[1]
        return pa.ListArray.from_arrays(
            offsets, weight * shapley_values(rows, trees.value).ravel()
        )

    return F.arrow_udf(contributions, "array<double>")


def expected_sum(nodes: np.ndarray) -> float:
    """Return the mean of the summed tree outputs over the training rows."""
    parents = _parent_indices(nodes)
    reach_probs = np.ones(len(nodes))
    for level in _iter_levels(nodes, np.flatnonzero(parents < 0)):
        reach_probs[level] = reach_probs[parents[level]] * nodes["share"][level]
    return float((reach_probs * nodes["value"])[nodes["left"] < 0].sum())


def pack_trees(nodes: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return each tree's preorder splits and quadrature point count, skipping single-leaf trees."""
    is_split = nodes["left"] >= 0
    parents = _parent_indices(nodes)
    node_ids = np.flatnonzero(is_split)
    roots = np.flatnonzero(parents < 0)
    splits = _with_ancestor_splits(nodes, parents, node_ids)
    split_indices = np.cumsum(is_split) - is_split
    local_indices = split_indices - split_indices[roots][np.cumsum(parents < 0) - 1]
    for side in ("left", "right"):
        child = nodes[side][node_ids]
        splits[side] = np.where(is_split[child], local_indices[child], 0)
        splits[f"{side}_value"] = np.where(is_split[child], 0, nodes["value"][child])
    splits["left_share"] = nodes["share"][nodes["left"][node_ids]]

    path_input_counts = np.zeros(len(nodes), np.int32)
    path_input_counts[node_ids] = np.isinf(splits["above"]) & np.isinf(splits["up_to"])
    for level in _iter_levels(nodes, roots):
        path_input_counts[level] += path_input_counts[parents[level]]
    point_counts = (np.maximum.reduceat(path_input_counts, roots) + 1) // 2
    trees = zip(np.split(splits, split_indices[roots[1:]]), point_counts.tolist())
    return [(tree, n_points) for tree, n_points in trees if len(tree)]


def _parent_indices(nodes: np.ndarray) -> np.ndarray:
    parents = np.full(len(nodes), -1, np.int32)
    node_ids = np.flatnonzero(nodes["left"] >= 0)
    parents[nodes["left"][node_ids]] = parents[nodes["right"][node_ids]] = node_ids
    return parents


def _iter_levels(nodes: np.ndarray, roots: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the node indices of each level below ``roots``, in breadth-first order."""
    level = roots
    while len(level := level[nodes["left"][level] >= 0]):
        level = np.column_stack([nodes["left"][level], nodes["right"][level]]).ravel()
        yield level


def _iter_ancestors(
    parents: np.ndarray, node_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (active indices into ``node_ids``, children, parents) for each step towards the root."""
    idx, child = np.arange(len(node_ids)), node_ids
    while len(idx):
        ancestor = parents[child]
        has_parent = ancestor >= 0
        idx = idx[has_parent]
        ancestor = ancestor[has_parent]
        yield idx, child[has_parent], ancestor
        child = ancestor


def _with_ancestor_splits(
    nodes: np.ndarray, parents: np.ndarray, node_ids: np.ndarray
) -> np.ndarray:
    """Pack the splits at ``node_ids`` with same-input ancestor constraints but no child fields."""
    splits = np.zeros(len(node_ids), _PACKED_SPLIT_DTYPE)
    inputs = splits["input_no"] = nodes["input_no"][node_ids]
    lower = splits["above"]
    upper = splits["up_to"]
    share = splits["earlier_share"]
    lower[:], upper[:], share[:] = -np.inf, np.inf, 1
    for idx, child, ancestor in _iter_ancestors(parents, node_ids):
        same_input = nodes["input_no"][ancestor] == inputs[idx]
        idx = idx[same_input]
        child = child[same_input]
        ancestor_nodes = nodes[ancestor[same_input]]
        is_left = ancestor_nodes["left"] == child
        lower[idx] = np.maximum(
            lower[idx], np.where(is_left, -np.inf, ancestor_nodes["threshold"])
        )
        upper[idx] = np.minimum(
            upper[idx], np.where(is_left, ancestor_nodes["threshold"], np.inf)
        )
        share[idx] *= nodes["share"][child]
    splits["threshold"] = nodes["threshold"][node_ids]
    return splits


def shapley_values(
    rows: np.ndarray, packed_trees: Sequence[tuple[np.ndarray, int]]
) -> np.ndarray:
    """Return the Shapley values of the summed tree outputs, in the same shape as ``rows``."""
    results = []
    for chunk in np.array_split(rows, math.ceil(len(rows) / _BLOCK_ROWS)):
        block = _RowBlock(
            chunk, max((n_points for _, n_points in packed_trees), default=0)
        )
        for splits, n_points in packed_trees:
            block.credit(splits, n_points)
        results.append(block.totals.T)
    return np.vstack(results)


class _RowBlock:
    """A block of rows evaluated together, with Shapley ``totals`` of shape (inputs, rows)."""

    def __init__(self, rows: np.ndarray, max_points: int):
        self._columns = np.ascontiguousarray(rows.T)
        self.totals = np.zeros_like(self._columns)
        # Reuse scratch buffers per depth; allocating them per split would dominate the runtime.
        self._space = cache(lambda depth: np.empty((3, max_points, len(rows))))

    def credit(self, splits: np.ndarray, n_points: int) -> None:
        """Add one tree's Shapley values to the totals."""
        t, weights = np.polynomial.legendre.leggauss(n_points)
        t = (t + 1) / 2
        ancestor_share = splits["earlier_share"][:, None]
        # For a row that satisfies the ancestor splits on the input: the probability that the input
        # is known given that the row reaches this split, and its quadrature-weighted derivative.
        known_probs = t / (t + (1 - t) * ancestor_share)
        slopes = weights / 2 * ancestor_share * np.square(known_probs / t)
        # Per row state: the shift from knowing the input, and the probability of going left.
        left_share = splits["left_share"][:, None]
        shifts = np.hstack([np.zeros_like(left_share), -left_share, 1 - left_share])
        branch_probs = left_share[:, None] + shifts[:, :, None] * known_probs[:, None]
        # The value difference between two leaves is the same for all rows, so premultiply it.
        has_two_leaves = splits["left"] == splits["right"]
        diffs = np.where(
            has_two_leaves, splits["left_value"] - splits["right_value"], 1
        )
        slopes = slopes * diffs[:, None]
        branch_probs = branch_probs * diffs[:, None, None]
        branch_probs[has_two_leaves] += splits["right_value"][
            has_two_leaves, None, None
        ]

        fields = splits[
            ["input_no", "left", "right", "left_value", "right_value"]
        ].tolist()
        split_iter = zip(fields, self._states(splits), shifts, branch_probs, slopes)
        totals = list(self.totals)
        n_rows = self.totals.shape[1]
        get_buffers = cache(
            lambda depth: [
                a[:n_points].reshape(n_rows, n_points) for a in self._space(depth)
            ]
        )
        _accumulate_contributions(
            split_iter, totals, get_buffers, np.ones((n_rows, n_points)), 0
        )

    def _states(self, splits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield row states per split: 0 if excluded by a same-input ancestor, 1 right, 2 left."""
        batch_size = max(_STATES_PER_BATCH // self.totals.shape[1], 1)
        for start in range(0, len(splits), batch_size):
            batch = splits[start : start + batch_size, None]
            values = self._columns[batch["input_no"][:, 0]]
            in_bounds = (values > batch["above"]) & (values <= batch["up_to"])
            goes_left = in_bounds & (values <= batch["threshold"])
            yield from (in_bounds.view(np.int8) + goes_left.view(np.int8)).astype(
                np.intp
            )


def _accumulate_contributions(
    splits: Iterator[tuple],
    totals: list[np.ndarray],
    get_buffers: Callable,
    reach: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Add the contributions of the next subtree in ``splits`` to ``totals``.

    ``reach`` holds the subtree's reach probabilities and is overwritten with its expected values.

    A recursive closure would create a reference cycle, keeping every block's arrays alive until a
    full garbage collection, which rarely runs on a busy worker.
    """
    (
        (input_idx, left, right, left_value, right_value),
        state,
        shift,
        branch_prob,
        slope,
    ) = next(splits)
    if left == right:
        totals[input_idx] += shift[state] * reach.dot(slope)
        return branch_prob.take(state, 0, reach, "clip")
    left_prob, left_reach, right_reach = get_buffers(depth)
    np.multiply(reach, branch_prob.take(state, 0, left_prob, "clip"), left_reach)
    if right:
        np.subtract(reach, left_reach, right_reach)
    if left:
        left_value = _accumulate_contributions(
            splits, totals, get_buffers, left_reach, depth + 1
        )
    if right:
        right_value = _accumulate_contributions(
            splits, totals, get_buffers, right_reach, depth + 1
        )
    diff = np.subtract(left_value, right_value, left_reach)
    totals[input_idx] += shift[state] * np.multiply(reach, diff, reach).dot(slope)
    return np.add(np.multiply(left_prob, diff, reach), right_value, reach)
