"""Train a large random forest with one task per tree.

MLlib builds all trees on the driver, at hundreds of bytes per node. Here the rows are binned within
their partitions, each tree's bootstrap sample is shuffled to a task, and that task grows the tree
and writes it. A task's memory use depends on the size of one sample, regardless of the total number
of rows and trees.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.inputs import InputExpressions
from creditloom.models.shapley import NODE_DTYPE
from creditloom.models.stored_forest import TREE_SCHEMA
from creditloom.operators.splits import DatasetShape
from creditloom.schema import CUSTOMER, LABEL

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, bin edges are quantiles of a sample of about this many rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000

# Nodes are split in batches whose working arrays have at most this many cells.
_CELLS_PER_BATCH = 1 << 19


class _BootstrapSample(NamedTuple):
    """Each sampled row's draw count, label, and sparse input indices with their bins."""

    copies: np.ndarray
    labels: np.ndarray
    inputs: np.ndarray
    bins: np.ndarray


def grow_trees(
    examples: DataFrame,
    shape: DatasetShape,
    trees: int,
    max_depth: int,
    rate: float,
    num_bins: int,
    seed: int,
) -> DataFrame:
    """Grow Gini trees as ``TREE_SCHEMA`` rows. Each samples every example ``rate`` times on average.

    Sampling uses seeded hashes of customer ids, so it is independent of row order and partitioning.
    """
    row_seed = F.xxhash64(F.lit("bootstrap"), F.lit(seed), CUSTOMER).alias("ticket")
    sparse_df = examples.select(row_seed, LABEL, *InputExpressions(examples).listed)
    edge_sample = sparse_df.filter(
        F.pmod("ticket", F.lit(shape.rows))
        < max(_BIN_EDGE_SAMPLE_ROWS, num_bins * num_bins)
    )
    edges = examples.sparkSession.sparkContext.broadcast(
        _compute_bin_edges(edge_sample.toArrow(), shape.width, num_bins)
    )

    def fit_tree(blocks: pa.Table) -> pa.Table:
        tree_no = blocks["tree_no"][:1]
        rng = np.random.default_rng([seed % 2**64, tree_no[0].as_py()])
        nodes = _grow_tree(
            _unpack_sample(blocks, edges.value), edges.value, max_depth, rng
        )
        return pa.table(
            {"tree_no": tree_no, "size": [len(nodes)], "nodes": [nodes.tobytes()]}
        )

    sample_partition = partial(_bootstrap_blocks, edges, trees, rate)
    samples = sparse_df.mapInArrow(
        sample_partition, "tree_no int, width int, block binary"
    )
    return (
        samples.repartition(trees, "tree_no")
        .groupBy("tree_no")
        .applyInArrow(fit_tree, TREE_SCHEMA)
    )


def _compute_bin_edges(sample: pa.Table, width: int, num_bins: int) -> np.ndarray:
    """Return each input's inclusive upper bin edges. Inputs that are all 0 in the sample split at 0."""
    edges = np.full((width, num_bins), np.inf)
    edges[:, 0] = 0
    inputs, values = (
        sample[c].combine_chunks().flatten().to_numpy() for c in ("indices", "values")
    )
    order = np.argsort(inputs)
    unique_inputs, starts = np.unique(inputs[order], return_index=True)
    for input_no, sparse_values in zip(
        unique_inputs, np.split(values[order], starts[1:])
    ):
        column = np.pad(sparse_values, (0, len(sample) - len(sparse_values)))
        distinct, counts = np.unique(column, return_counts=True)
        cut_indices = np.arange(len(distinct) - 1)
        if len(distinct) > num_bins:
            quantiles = np.searchsorted(
                counts.cumsum(), np.arange(1, num_bins) * len(sample) / num_bins
            )
            cut_indices = np.unique(np.minimum(quantiles, cut_indices[-1]))
        edges[input_no, : len(cut_indices)] = (
            distinct[cut_indices] + distinct[cut_indices + 1]
        ) / 2
    return edges


def _cell_dtype(edges: np.ndarray) -> np.dtype:
    """Return the smallest dtype for a cell: a flat index into ``edges``, or its size for padding."""
    return np.min_scalar_type(edges.size)


def _bootstrap_blocks(
    shared_edges: Broadcast, trees: int, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one block per batch and tree, packing each sampled row's draw count, label and cells."""
    edges = shared_edges.value
    poisson_cdf = np.cumsum(
        [math.exp(-rate) * rate**n / math.factorial(n) for n in range(20)]
    )
    for batch in batches:
        lengths = batch["indices"].value_lengths().to_numpy()
        inputs, values = (
            batch[name].flatten().to_numpy() for name in ("indices", "values")
        )
        cells = inputs.astype(np.intp) * edges.shape[1]
        for _ in range(edges.shape[1] - 1):
            cells += values > edges.take(cells)
        rows = np.full((len(batch), 2 + lengths.max()), edges.size, _cell_dtype(edges))
        rows[:, 1] = batch[LABEL].to_numpy()
        rows[:, 2:][np.arange(lengths.max()) < lengths[:, None]] = cells

        row_seeds = batch["ticket"].to_numpy().view(np.uint64)
        blocks = []
        for tree_no in range(trees):
            rows[:, 0] = np.searchsorted(poisson_cdf, _draw_uniform(row_seeds, tree_no))
            blocks.append(rows[rows[:, 0] > 0].tobytes())
        tree_numbers = np.arange(trees, dtype=np.int32)
        widths = np.full(trees, rows.shape[1], np.int32)
        yield pa.record_batch(
            {"tree_no": tree_numbers, "width": widths, "block": blocks}
        )


def _draw_uniform(seeds: np.ndarray, index: int) -> np.ndarray:
    """Return the value at ``index`` in each seed's SplitMix64 sequence, scaled to [0, 1]."""
    state = seeds + np.uint64((index + 1) * 0x9E3779B97F4A7C15 % 2**64)
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return (state ^ state >> 31) / 2.0**64


def _unpack_sample(blocks: pa.Table, edges: np.ndarray) -> _BootstrapSample:
    widths, parts = blocks["width"].to_numpy(), []
    for block, width in zip(blocks["block"], widths):
        part = np.frombuffer(block.as_buffer(), _cell_dtype(edges)).reshape(-1, width)
        parts.append(
            np.pad(
                part, ((0, 0), (0, widths.max() - width)), constant_values=edges.size
            )
        )
    rows = np.concatenate(parts).astype(np.int32)
    return _BootstrapSample(
        rows[:, 0].copy(), rows[:, 1].copy(), *np.divmod(rows[:, 2:], edges.shape[1])
    )


def _grow_tree(
    sample: _BootstrapSample,
    edges: np.ndarray,
    max_depth: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Grow one tree breadth first, allocating siblings adjacently, and return it in preorder."""
    (width, num_bins), capacity = edges.shape, 2 * len(sample.copies)
    num_candidates = math.ceil(math.sqrt(width))
    batch_size = max(1, _CELLS_PER_BATCH // max(width, num_candidates * num_bins))
    nodes = np.zeros(capacity, NODE_DTYPE)
    depths = np.zeros(capacity, int)
    class_counts = np.zeros((2, capacity))
    nodes[:] = (-1, -1, -1, 0, 1, 0)
    class_counts[:, 0] = np.bincount(sample.labels, sample.copies, 2)
    row_to_node = np.zeros(len(sample.copies), int)
    batches = []
    num_processed = 0
    num_nodes = 1
    while num_processed < num_nodes:
        pending = np.arange(num_processed, min(num_nodes, num_processed + batch_size))
        num_processed += len(pending)
        splittable = pending[
            class_counts[:, pending].all(axis=0) & (depths[pending] < max_depth)
        ]
        if not len(splittable):
            continue
        node_to_local = np.full(num_nodes, -1)
        node_to_local[splittable] = np.arange(len(splittable))
        active_rows = np.flatnonzero(node_to_local[row_to_node] >= 0)
        rows = _BootstrapSample(*(field.take(active_rows, 0) for field in sample))
        local_nodes = node_to_local[row_to_node[active_rows]]
        candidates = rng.random((len(splittable), width)).argsort(axis=1)[
            :, :num_candidates
        ]
        histograms = _build_histograms(
            rows, local_nodes, candidates, class_counts[:, splittable], edges
        )
        is_split, input_no, split_bin, left_counts = _find_best_splits(
            histograms, candidates
        )

        parents = splittable[is_split]
        left_children = num_nodes + 2 * np.arange(is_split.sum())
        nodes["input_no"][parents] = input_no[is_split]
        nodes["threshold"][parents] = edges[input_no, split_bin][is_split]
        for offset, (side, child_counts) in enumerate(
            (
                ("left", left_counts),
                ("right", class_counts[:, splittable] - left_counts),
            )
        ):
            nodes[side][parents] = children = left_children + offset
            class_counts[:, children], depths[children] = (
                child_counts[:, is_split],
                depths[parents] + 1,
            )
            nodes["share"][children] = class_counts[:, children].sum(0) / class_counts[
                :, parents
            ].sum(0)
        batches.append(parents)
        num_nodes += 2 * len(parents)

        goes_right = (edges[input_no, split_bin] < 0)[local_nodes]
        row, cell = _nonzero_indices(rows.inputs == input_no[local_nodes, None])
        goes_right[row] = rows.bins.take(cell) > split_bin[local_nodes[row]]
        split_rows = active_rows[is_split[local_nodes]]
        row_to_node[split_rows] = (
            nodes["left"][row_to_node[split_rows]] + goes_right[is_split[local_nodes]]
        )
    nodes["value"][:num_nodes] = class_counts[1, :num_nodes] / class_counts[
        :, :num_nodes
    ].sum(axis=0)
    return _to_preorder(nodes[:num_nodes], batches)


def _nonzero_indices(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and flat index of each non-zero element."""
    flat_indices = np.flatnonzero(matrix)
    return flat_indices // max(matrix.shape[1], 1), flat_indices


def _build_histograms(
    rows: _BootstrapSample,
    local_nodes: np.ndarray,
    candidates: np.ndarray,
    class_counts: np.ndarray,
    edges: np.ndarray,
) -> np.ndarray:
    """Sum draw counts by label, node, candidate input and bin. Omitted sparse inputs count as 0."""
    (width, num_bins), slots = edges.shape, np.arange(candidates.size)
    slot_lookup = np.full((len(candidates), width + 1), -1, np.int32)
    np.put_along_axis(slot_lookup, candidates, slots.reshape(candidates.shape), 1)
    slot = slot_lookup.take(local_nodes[:, None] * (width + 1) + rows.inputs)
    row, cell = _nonzero_indices(slot >= 0)
    flat_indices = (
        rows.labels[row] * candidates.size + slot.take(cell)
    ) * num_bins + rows.bins.take(cell)
    counts = np.bincount(
        flat_indices, rows.copies[row], 2 * candidates.size * num_bins
    ).astype(float, copy=False)
    counts = counts.reshape(2, candidates.size, num_bins)
    zero_bins = (edges[candidates.ravel()] < 0).sum(axis=1)
    counts[:, slots, zero_bins] += class_counts.repeat(
        candidates.shape[1], axis=1
    ) - counts.sum(axis=2)
    return counts.reshape(2, *candidates.shape, num_bins)


def _find_best_splits(
    histograms: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's best split: positive-gain flag, input, last left bin, left class counts."""
    left = histograms.cumsum(axis=3).reshape(2, len(candidates), -1)
    right = left[:, :, -1:] - left
    # With two classes, this is the decrease in Gini impurity times a per-node constant.
    gains = (left[0] * right[1] - left[1] * right[0]) ** 2
    gains /= np.maximum(left.sum(axis=0) * right.sum(axis=0), 1)
    node = np.arange(len(candidates))
    best = gains.argmax(axis=1)
    slot, split_bin = np.divmod(best, histograms.shape[3])
    return gains[node, best] > 0, candidates[node, slot], split_bin, left[:, node, best]


def _to_preorder(nodes: np.ndarray, batches: list[np.ndarray]) -> np.ndarray:
    """Return ``nodes`` in preorder. ``batches`` holds the indices of the nodes split in each batch."""
    left, right = nodes["left"], nodes["right"]
    subtree_sizes = np.ones(len(nodes), int)
    positions = np.zeros(len(nodes), int)
    for parents in reversed(batches):
        subtree_sizes[parents] += (
            subtree_sizes[left[parents]] + subtree_sizes[right[parents]]
        )
    for parents in batches:
        positions[left[parents]] = positions[parents] + 1
        positions[right[parents]] = (
            positions[parents] + 1 + subtree_sizes[left[parents]]
        )
    for side in (left, right):
        side[side >= 0] = positions[side[side >= 0]]
    return nodes[np.argsort(positions)]
