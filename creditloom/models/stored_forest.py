"""A large random forest, stored as a table with one row per tree."""

import sys
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import new_scratch_dir, with_expensive_columns
from creditloom.functions.inputs import InputExpressions
from creditloom.models.shapley import NODE_DTYPE
from creditloom.models.trees import (
    check_model_size,
    explained,
    repartition_across_cores,
)
from creditloom.schema import PROBABILITY
from creditloom.sources.locations import current

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``nodes`` is the tree's serialised node array, and ``size`` is its node count.
TREE_SCHEMA = "tree_no int, size long, nodes binary"

# The node fields needed for scoring: the feature index, the offset to the right child (0 for a
# leaf), and the threshold or leaf value. These records are repetitive, so they compress well.
_COMPACT_NODE_DTYPE = np.dtype([("input_no", "i4"), ("skip", "i4"), ("number", "f8")])

# Maximum size (rows x features) of a batch in vectorised tree traversal.
_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class StoredForest:
    """A forest that averages its ``trees``, holding in memory only what each operation needs."""

    trees: DataFrame
    kind: ClassVar[str] = "forest"
    intercept: ClassVar[float] = 0.0

    @classmethod
    def of(cls, trees: DataFrame) -> "StoredForest":
        """Create a forest by materialising ``trees`` in the shared scratch directory."""
        path = new_scratch_dir(trees.sparkSession, "forest")
        cls(trees).save(path)
        return cls.load(trees.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoredForest":
        """Load a saved forest. Raise ``ValueError`` if it has more than ``MAX_NODES`` nodes."""
        trees = spark.read.schema(TREE_SCHEMA).parquet(
            current(spark, path, "saved model")
        )
        (num_nodes,) = trees.agg(F.sum("size")).first()
        if not num_nodes:
            raise FileNotFoundError(f"No trees found at {path}")
        check_model_size(num_nodes)
        return cls(trees)

    def save(self, path: str) -> None:
        """Write the model to a new directory, with one file per tree."""
        self.trees.write.option("maxRecordsPerFile", 1).parquet(path)

    def predict(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the probability of default."""
        broadcast_trees = self._packed_routes

        def predict_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            trees = [_decompress_tree(tree) for tree in broadcast_trees.value]
            for indices, values in batches:
                yield pa.array(_mean_leaf_values(indices, values, trees))

        probability = F.arrow_udf(predict_batches, "double")(
            *InputExpressions(df).listed
        )
        return with_expensive_columns(df, **{output_col: probability})

    def explain(self, df: DataFrame) -> DataFrame:
        """Add exact Shapley values on the probability scale."""
        return explained(
            repartition_across_cores(df), self, self.node_tables(), self.trees.count()
        )

    def node_tables(self) -> Iterator[np.ndarray]:
        """Yield each tree's node array in order, fetching roughly one tree at a time."""
        partitioned = self.trees.repartitionByRange(self.trees.count(), "tree_no")
        for tree in partitioned.sortWithinPartitions("tree_no").toLocalIterator(
            prefetchPartitions=True
        ):
            yield np.frombuffer(tree.nodes, NODE_DTYPE)

    @cached_property
    def _packed_routes(self) -> Broadcast:
        """Broadcast the compressed trees in order. Only executors hold them uncompressed."""
        compressed = F.udf(_compress_tree, "binary", useArrow=False)("nodes")
        trees = [
            tree
            for _, tree in sorted(self.trees.select("tree_no", compressed).collect())
        ]
        return self.trees.sparkSession.sparkContext.broadcast(trees)


def _compress_tree(table: bytes) -> bytes:
    """Convert a serialised node array to the compact scoring format and compress it."""
    nodes = np.frombuffer(table, NODE_DTYPE)
    compact = np.empty(len(nodes), _COMPACT_NODE_DTYPE)
    is_leaf = nodes["right"] < 0
    compact["input_no"] = nodes["input_no"]
    compact["skip"] = np.where(is_leaf, 0, nodes["right"] - np.arange(len(nodes)))
    compact["number"] = np.where(is_leaf, nodes["value"], nodes["threshold"])
    return zlib.compress(compact.tobytes())


def _decompress_tree(compressed: bytes) -> tuple[np.ndarray, ...]:
    """Return per-node arrays of feature index, right child index, and threshold or leaf value."""
    nodes = np.frombuffer(zlib.decompress(compressed), _COMPACT_NODE_DTYPE)
    right = np.where(
        nodes["skip"], nodes["skip"] + np.arange(len(nodes), dtype=np.int32), -1
    )
    return nodes["input_no"].copy(), right, nodes["number"].copy()


def _mean_leaf_values(
    indices: pa.Array, values: pa.Array, trees: Sequence[tuple]
) -> np.ndarray:
    """Return the mean leaf value across ``trees`` for each sparse feature row."""
    width = 1 + max(0, *(int(split_features.max()) for split_features, _, _ in trees))
    batch_size = max(1, _CELLS_PER_BATCH // width)
    totals = np.zeros(len(indices))
    for start in range(0, len(indices), batch_size):
        batch = slice(start, start + batch_size)
        lengths = indices[batch].value_lengths().to_numpy()
        row_idx = np.arange(len(lengths)).repeat(lengths)
        col_idx, flat_values = (
            column[batch].flatten().to_numpy() for column in (indices, values)
        )
        features = np.zeros((len(lengths), width))
        is_used = col_idx < width
        features[row_idx[is_used], col_idx[is_used]] = flat_values[is_used]
        for tree in trees:
            totals[batch] += _predict_leaf_values(features, *tree)
    return totals / len(trees)


def _predict_leaf_values(
    features: np.ndarray,
    split_features: np.ndarray,
    right: np.ndarray,
    node_values: np.ndarray,
) -> np.ndarray:
    """Return the leaf value for each row. A left child is stored directly after its parent."""
    (num_rows, width), leaf_values = features.shape, np.empty(len(features))
    offsets = np.arange(num_rows) * width
    node = np.zeros(num_rows, np.intp)
    while len(node):
        right_child = right.take(node)
        if (is_leaf := right_child < 0).any():
            finished = np.flatnonzero(is_leaf)
            active = np.flatnonzero(~is_leaf)
            leaf_values[offsets[finished] // width] = node_values[node[finished]]
            offsets = offsets[active]
            node = node[active]
            right_child = right_child[active]
        goes_left = features.take(
            offsets + split_features.take(node)
        ) <= node_values.take(node)
        node = right_child + goes_left * (node + 1 - right_child)
    return leaf_values
