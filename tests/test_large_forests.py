"""Tests for random forests trained with one Spark task per tree. All customer data is synthetic."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.functions.inputs import build_sparse_inputs
from creditloom.models import classifiers
from creditloom.models.classifiers import Boosted, Forest
from creditloom.models.registry import (
    Registry,
    select_best_model,
    judge_release,
    load_scorer,
)
from creditloom.models.stored_forest import StoredForest
from creditloom.operators.preprocessing import Preprocessor
from creditloom.plans.train import fit_release
from tests.support import to_pandas, pairwise_auc
from tests.test_trees import examples


@pytest.fixture
def grown_in_tasks(monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_MLLIB_LEAVES", 0)


def predict_risk_probabilities(model, df) -> np.ndarray:
    return to_pandas(model.predict(df), "customer_id").risk_probability.to_numpy()


def test_large_forest_is_trained_without_mllib(spark, monkeypatch):
    monkeypatch.delattr(classifiers, "RandomForestClassifier")
    rng = np.random.default_rng(0)
    df = examples(spark, rng.normal(size=(3000, 4)), rng.random(3000) < 0.2)
    trees = list(Forest().fit(df).node_tables())
    assert len({nodes.tobytes() for nodes in trees}) == 100
    assert min(map(len, trees)) > 500


def test_forest_matches_mllib_auc_round_trips_and_explains_predictions(
    spark, tmp_path, request
):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 5))
    y = np.abs(x[:, 0]) + x[:, 1] + rng.normal(size=2000) > 1.5
    train_df = examples(spark, x[:1500], y[:1500])
    test_df = examples(spark, x[1500:], y[1500:])
    mllib_probabilities = predict_risk_probabilities(
        Forest(trees=20).fit(train_df), test_df
    )
    request.getfixturevalue("grown_in_tasks")
    model = Forest(trees=20).fit(train_df)
    probabilities = predict_risk_probabilities(model, test_df)
    assert pairwise_auc(y[:1500], predict_risk_probabilities(model, train_df)) > 0.999
    assert (
        pairwise_auc(y[1500:], probabilities)
        > pairwise_auc(y[1500:], mllib_probabilities) - 0.02
    )

    model.save(str(tmp_path / "model"))
    reloaded = StoredForest.load(spark, str(tmp_path / "model"))
    explanations = to_pandas(reloaded.explain(reloaded.predict(test_df)), "customer_id")
    np.testing.assert_array_equal(explanations.risk_probability, probabilities)
    np.testing.assert_allclose(
        explanations.contributions.map(sum) + explanations.base_value,
        probabilities,
        atol=1e-9,
    )
    assert explanations.base_value.iloc[0] == pytest.approx(y[:1500].mean(), abs=0.01)


def get_leaf_value(nodes: np.ndarray, row: np.ndarray) -> float:
    node = nodes[0]
    while node["left"] >= 0:
        node = nodes[
            node["left" if row[node["input_no"]] <= node["threshold"] else "right"]
        ]
    return node["value"]


def test_predict_collects_packed_trees_in_single_job(spark, grown_in_tasks):
    rng = np.random.default_rng(0)
    sc = spark.sparkContext
    x = rng.normal(size=(10_000, 4))
    forest = Forest(trees=40).fit(examples(spark, x, rng.random(10_000) < 0.5))
    trees = list(forest.node_tables())
    df = examples(spark, x[:20], [0] * 20)
    expected = [
        sum(get_leaf_value(nodes, row) for nodes in trees) / 40 for row in x[:20]
    ]
    np.testing.assert_array_equal(predict_risk_probabilities(forest, df), expected)

    sc.setLocalProperty("spark.jobGroup.id", "fetching trees")
    tracemalloc.start()
    try:
        StoredForest(forest.trees).predict(df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert peak_bytes < 6 * sum(map(len, trees))
    assert len(sc.statusTracker().getJobIdsForGroup("fetching trees")) <= 1


def test_stump_selects_split_with_largest_impurity_decrease(spark, grown_in_tasks):
    x = np.tile(np.arange(-4.0, 4.0), 100)
    df = examples(spark, x[:, None], (x > -1) & (x != 2))
    (nodes,) = Forest(trees=1, max_depth=1).fit(df).node_tables()
    assert len(nodes) == 3 and nodes["threshold"][0] == -0.5
    assert nodes["value"][1:] == pytest.approx([0, 0.75], abs=0.06)
    assert nodes["share"] == pytest.approx([1, 0.5, 0.5], abs=0.06)


def test_predictions_are_independent_of_row_order_and_sparse_encoding(
    spark, grown_in_tasks
):
    rng = np.random.default_rng(0)
    x = np.c_[rng.integers(-2, 3, (600, 2)), np.eye(8)[rng.integers(0, 8, 600), :6]]
    dense_df = examples(spark, x, x[:, 0] + 3 * x[:, 4] + rng.normal(size=600) > 0)
    one_hot_indices = F.expr("filter(sequence(2, 7), no -> inputs[no] = 1)")
    sparse_df = dense_df.withColumn(
        "inputs", build_sparse_inputs(8, F.slice("inputs", 1, 2), one_hot_indices)
    )
    dense_scores, sparse_scores = (
        predict_risk_probabilities(Forest(trees=3).fit(df), df)
        for df in (dense_df, sparse_df.repartition(5))
    )
    np.testing.assert_array_equal(dense_scores, sparse_scores)


def test_all_zero_inputs_predict_base_rate(spark, grown_in_tasks):
    df = examples(spark, np.zeros((400, 2)), np.arange(400) % 4 == 0)
    np.testing.assert_allclose(
        predict_risk_probabilities(Forest(trees=3).fit(df), df), 0.25, atol=0.05
    )


def test_promoted_large_forest_reproduces_evaluation_auc(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(classifiers, "RandomForestClassifier")
    x = np.random.default_rng(0).normal(size=(3000, 2))
    y = x[:, 0] * x[:, 1] > 0.2
    features_df = (
        examples(spark, x, y)
        .selectExpr("*", "inputs[0] a", "inputs[1] b")
        .drop("inputs")
    )
    preprocessor = Preprocessor.fit(features_df, ["a", "b"], [])
    inputs_df = preprocessor.transform(features_df)
    registry = Registry(spark, str(tmp_path))
    candidates = {"stump": Boosted(trees=1, max_depth=1), "forest": Forest()}
    release = fit_release(inputs_df, preprocessor, candidates, registry.releases)
    metrics = judge_release(release, inputs_df)
    (best_run,) = (
        registry.record(release, metrics, select_best_model(metrics))
        .where("is_best")
        .collect()
    )
    predictions = to_pandas(
        load_scorer(spark, str(tmp_path)).score(features_df), "customer_id"
    )
    assert best_run.model_name == "forest" and best_run.roc_auc > 0.99
    assert pairwise_auc(y, predictions.risk_probability) == pytest.approx(
        best_run.roc_auc, abs=1e-12
    )
