"""Tree ensembles, either rebuilt from a table of leaves or fitted by MLlib."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import new_scratch_dir, with_expensive_columns
from creditloom.functions import sql_text
from creditloom.functions.inputs import InputExpressions
from creditloom.functions.numbers import sigmoid
from creditloom.models.base import RiskModel
from creditloom.models.shapley import (
    NODE_DTYPE,
    expected_sum,
    pack_trees,
    tree_contributions,
)
from creditloom.schema import PROBABILITY
from creditloom.sources.locations import join_path, current

_MLLIB_MODELS = {
    "forest": RandomForestClassificationModel,
    "boosted": GBTClassificationModel,
}

# The model is shipped to every task, where explaining this many nodes takes about 250 MB.
MAX_NODES = 8_000_000


class Split(NamedTuple):
    """An internal node. Rows whose feature value is at most the threshold go left."""

    input_no: int
    threshold: float
    left_share: float
    right_share: float
    left: "Node"
    right: "Node"


# A leaf is represented by its value.
Node = Split | float


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees averaged to a probability (forest) or added to the intercept as log-odds (boosted)."""

    kind: str
    intercept: float
    trees: tuple[Node, ...]

    @classmethod
    def from_leaves(
        cls,
        kind: str,
        intercept: float,
        leaves: Iterable[Row],
        input_names: Sequence[str],
    ) -> "TreeEnsemble":
        """Rebuild the trees from rows of ``tree_no``, ``leaf_value`` and ``path``."""
        index_by_name = {name: i for i, name in enumerate(input_names)}

        def build_subtree(group: list[Row], depth: int) -> Node:
            if len(group[0].path) == depth:
                return group[0].leaf_value
            left = [leaf for leaf in group if leaf.path[depth].is_left]
            right = [leaf for leaf in group if not leaf.path[depth].is_left]
            left_step = left[0].path[depth]
            right_step = right[0].path[depth]
            children = build_subtree(left, depth + 1), build_subtree(right, depth + 1)
            feature_idx = index_by_name[left_step.input_name]
            return Split(
                feature_idx,
                left_step.threshold,
                left_step.share,
                right_step.share,
                *children,
            )

        by_tree = defaultdict(list)
        for leaf in leaves:
            by_tree[leaf.tree_no].append(leaf)
        return cls(
            kind,
            intercept,
            tuple(build_subtree(by_tree[i], 0) for i in sorted(by_tree)),
        )

    def predict(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the probability of default by compiling the trees to nested SQL conditionals."""
        used_indices = {
            i for tree in self.trees for i in _split_input_indices(tree)
        } or {0}
        inputs = InputExpressions(df)
        feature_cols = {f"_input_{i}": inputs.at(i) for i in sorted(used_indices)}
        total = F.expr(sql_text.isolate_codegen(_tree_sum_sql(self.trees)))
        is_forest = self.kind == "forest"
        probability = (
            total / len(self.trees) if is_forest else sigmoid(self.intercept + total)
        )
        features_df = with_expensive_columns(df, **feature_cols)
        return with_expensive_columns(features_df, **{output_col: probability}).drop(
            *feature_cols
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add exact Shapley values, on the probability scale for a forest, otherwise log-odds."""
        return explained(df, self, [_build_node_array(self.trees)], len(self.trees))


@dataclass(frozen=True)
class FittedEnsemble:
    """An MLlib forest or boosted model. ``folder`` is the source path of a loaded model."""

    kind: str
    model: RandomForestClassificationModel | GBTClassificationModel
    folder: str | None = None
    intercept: ClassVar[float] = 0.0

    @classmethod
    def load(cls, spark: SparkSession, kind: str, path: str) -> "FittedEnsemble":
        """Load a saved model. Raise ``ValueError`` if it has more than ``MAX_NODES`` nodes."""
        path = current(spark, path, "saved model")
        check_model_size(
            spark.read.schema("treeID int").parquet(join_path(path, "data")).count()
        )
        return cls(kind, _MLLIB_MODELS[kind].load(path), path)

    def save(self, path: str) -> None:
        """Write the model to a new directory in MLlib's format."""
        self.model.save(path)

    def predict(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the probability of default."""
        features_df = df.withColumn(
            self.model.getFeaturesCol(), InputExpressions(df).vector
        )
        probability = vector_to_array(F.col(self.model.getProbabilityCol()))[1]
        predicted = with_expensive_columns(
            self.model.transform(features_df), **{output_col: probability}
        )
        return predicted.select(*df.columns, output_col)

    def explain(self, df: DataFrame) -> DataFrame:
        """Add exact Shapley values, on the probability scale for a forest, otherwise log-odds."""
        nodes = self._nodes(df.sparkSession)
        return explained(
            repartition_across_cores(df), self, [nodes], self.model.getNumTrees
        )

    def as_trees(self, spark: SparkSession) -> TreeEnsemble:
        """Convert the model to an equivalent ``TreeEnsemble``."""
        nodes = self._nodes(spark)

        def build_subtree(index: int) -> Node:
            feature_idx, left, right, threshold, _, value = nodes[index].item()
            if left < 0:
                return value
            shares = nodes["share"][[left, right]].tolist()
            return Split(
                feature_idx,
                threshold,
                *shares,
                build_subtree(left),
                build_subtree(right),
            )

        roots = np.setdiff1d(np.arange(len(nodes)), [nodes["left"], nodes["right"]])
        return TreeEnsemble(self.kind, self.intercept, tuple(map(build_subtree, roots)))

    def _nodes(self, spark: SparkSession) -> np.ndarray:
        """Read the node array from the saved model, the only place MLlib exposes it.

        This collects only the model itself, which is already in driver memory.
        """
        check_model_size(self.model.totalNumNodes)
        path = self.folder
        if path is None:
            path = new_scratch_dir(spark, "model")
            self.save(path)
        class_weights = F.col("nodeData.impurityStats")
        if self.kind == "forest":
            value = class_weights[1] / (class_weights[0] + class_weights[1])
        else:
            # MLlib's boosted trees predict half the log-odds.
            value = F.col("nodeData.prediction") * 2
        nodes_df = spark.read.parquet(join_path(path, "data")).select(
            F.col("treeID").alias("tree"),
            "nodeData.id",
            "nodeData.leftChild",
            "nodeData.rightChild",
            "nodeData.split.featureIndex",
            F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
            "nodeData.rawCount",
            value.alias("value"),
        )
        sorted_nodes = nodes_df.toArrow().sort_by(
            [("tree", "ascending"), ("id", "ascending")]
        )
        tree, node_id, left, right, feature_idx, threshold, counts, values = map(
            np.array, sorted_nodes
        )
        nodes = np.ones(len(tree), NODE_DTYPE)
        is_split = left >= 0
        nodes["input_no"], nodes["threshold"] = feature_idx, threshold
        nodes["value"] = values * np.take(self.model.treeWeights, tree)
        for side, child_id in (("left", left), ("right", right)):
            nodes[side] = np.where(
                is_split, np.arange(len(nodes)) - node_id + child_id, -1
            )
            child_idx = nodes[side][is_split]
            nodes["share"][child_idx] = counts[child_idx] / counts[is_split]
        return nodes


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition even small inputs across all cores: a large forest takes milliseconds per row."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def explained(
    df: DataFrame, model: RiskModel, node_tables: Iterable[np.ndarray], num_trees: int
) -> DataFrame:
    """Add Shapley values for a model whose ``num_trees`` trees are given by ``node_tables``."""
    weight, intercept = (
        (1 / num_trees, 0) if model.kind == "forest" else (1, model.intercept)
    )
    packed, expected = [], 0.0
    for nodes in node_tables:
        packed += pack_trees(nodes)
        expected += expected_sum(nodes)
    contributions = tree_contributions(df.sparkSession, packed, weight)(
        InputExpressions(df).dense
    )
    base_value = F.lit(float(intercept + weight * expected))
    return df.withColumns({"contributions": contributions, "base_value": base_value})


def _build_node_array(trees: Sequence[Node]) -> np.ndarray:
    nodes = []

    def add_node(node: Node, share: float) -> int:
        index = len(nodes)
        nodes.append(None)
        if isinstance(node, Split):
            children = add_node(node.left, node.left_share), add_node(
                node.right, node.right_share
            )
            nodes[index] = (node.input_no, *children, node.threshold, share, 0)
        else:
            nodes[index] = (-1, -1, -1, 0, share, node)
        return index

    for tree in trees:
        add_node(tree, 1)
    return np.array(nodes, NODE_DTYPE)


def check_model_size(num_nodes: int) -> None:
    """Raise ``ValueError`` if the model has too many nodes to ship to every task."""
    if num_nodes > MAX_NODES:
        raise ValueError(
            f"Expected at most {MAX_NODES:,} tree nodes, not {num_nodes:,}"
        )


def _split_input_indices(node: Node) -> Iterator[int]:
    if isinstance(node, Split):
        yield node.input_no
        yield from _split_input_indices(node.left)
        yield from _split_input_indices(node.right)


def _tree_sum_sql(trees: Sequence[Node]) -> str:
    """Build SQL that sums the trees' predictions pairwise, to keep the expression shallow."""
    if len(trees) == 1:
        return _leaf_value_sql(trees[0])
    mid = len(trees) // 2
    return f"({_tree_sum_sql(trees[:mid])} + {_tree_sum_sql(trees[mid:])})"


def _leaf_value_sql(node: Node) -> str:
    if not isinstance(node, Split):
        return sql_text.number(node)
    condition = f"_input_{node.input_no} <= {sql_text.number(node.threshold)}"
    return (
        f"IF({condition}, {_leaf_value_sql(node.left)}, {_leaf_value_sql(node.right)})"
    )
