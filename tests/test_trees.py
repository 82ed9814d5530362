"""Test tree model training, persistence and Shapley values."""

import gc
import math
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Row

from creditloom.frames import map_concurrently, create_local_df
from creditloom.models import classifiers, shapley
from creditloom.models.classifiers import Boosted, Forest
from creditloom.models.release import Release
from creditloom.models.trees import FittedEnsemble, TreeEnsemble
from creditloom.models.tuning import cross_validate, grid
from creditloom.queries import explanations, features, scoring, training
from creditloom.sources.tables import load
from tests.support import to_pandas, pairwise_auc, records


def examples(spark, x, y):
    rows = [
        (f"c{i:04d}", list(row), int(label)) for i, (row, label) in enumerate(zip(x, y))
    ]
    return create_local_df(
        spark, rows, "customer_id string, inputs array<double>, label int"
    )


def shapley_by_enumeration(leaves, inputs: dict[str, float]) -> dict[str, float]:
    """Compute exact Shapley values by enumerating all subsets of each leaf's path features."""
    values = dict.fromkeys(inputs, 0.0)
    for leaf in leaves:

        def compute_coalition_value(coalition, leaf=leaf):
            return leaf.leaf_value * math.prod(
                (
                    (inputs[split.input_name] <= split.threshold) == split.is_left
                    if split.input_name in coalition
                    else split.share
                )
                for split in leaf.path
            )

        path_features = {split.input_name for split in leaf.path}
        for feature in path_features:
            for size in range(len(path_features)):
                weight = 1 / (
                    len(path_features) * math.comb(len(path_features) - 1, size)
                )
                for subset in combinations(path_features - {feature}, size):
                    values[feature] += weight * (
                        compute_coalition_value({feature, *subset})
                        - compute_coalition_value(subset)
                    )
    return values


@pytest.mark.parametrize(
    "classifier",
    [Forest(trees=10), Boosted(trees=10, learning_rate=0.3)],
    ids=["forest", "boosted"],
)
def test_trees_learn_interaction_reload_unchanged_and_have_additive_contributions(
    spark, tmp_path, classifier
):
    x = np.random.default_rng(0).normal(size=(900, 3))
    y = (np.abs(x[:, 0]) > 0.6) & (x[:, 1] > -0.5)
    fitted = classifier.fit(examples(spark, x[:700], y[:700]))
    test_df = examples(spark, x[700:], y[700:])
    expected = to_pandas(fitted.predict(test_df), "customer_id").risk_probability
    assert pairwise_auc(y[700:], expected) > 0.97

    fitted.save(str(tmp_path / "model"))
    reloaded = FittedEnsemble.load(spark, fitted.kind, str(tmp_path / "model"))
    for model in (reloaded, fitted.as_trees(spark)):
        actual = to_pandas(model.explain(model.predict(test_df)), "customer_id")
        total = actual.contributions.map(sum) + actual.base_value
        reconstructed = total if fitted.kind == "forest" else 1 / (1 + np.exp(-total))
        np.testing.assert_allclose(actual.risk_probability, expected, atol=1e-12)
        np.testing.assert_allclose(reconstructed, expected, atol=1e-9)


def test_seeded_forest_is_independent_of_row_order(spark):
    rng = np.random.default_rng(0)
    train_df = examples(spark, rng.normal(size=(300, 3)), rng.integers(0, 2, 300))
    forests = (
        Forest(trees=3, max_depth=4).fit(df)
        for df in (train_df, train_df.repartition(3, "label"))
    )
    first, second = (
        records(forest.predict(train_df), "customer_id") for forest in forests
    )
    assert first == second


def test_forest_grows_single_row_leaves_on_large_dataset(spark, tmp_path):
    rng = np.random.default_rng(0)
    train_df = examples(spark, rng.normal(size=(12_000, 4)), rng.random(12_000) < 0.02)
    Forest(trees=1).fit(train_df).save(str(tmp_path / "forest"))
    nodes_df = spark.read.parquet(str(tmp_path / "forest" / "data"))
    assert nodes_df.selectExpr("min(nodeData.rawCount)").first()[0] == 1


def test_load_and_explain_raise_when_node_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    train_df = examples(spark, [[0.0], [1.0]], [0, 1])
    fitted = Boosted(trees=1).fit(train_df)
    fitted.save(str(tmp_path / "model"))
    monkeypatch.setattr("creditloom.models.trees.MAX_NODES", 2)
    with pytest.raises(ValueError, match="tree nodes"):
        FittedEnsemble.load(spark, "boosted", str(tmp_path / "model"))
    with pytest.raises(ValueError, match="tree nodes"):
        fitted.explain(train_df)


def test_cross_validation_partitions_each_fold_once_and_reuses_boosting_rounds(
    spark, monkeypatch
):
    x = np.random.default_rng(0).normal(size=(200, 3))
    train_df = examples(spark, x, x.sum(axis=1) > 0)
    layout_calls = []
    two_rounds, four_rounds = grid(Boosted, trees=[2, 4], max_depth=[2])
    (baseline,) = cross_validate(train_df, [two_rounds], folds=2)
    layout_fn = classifiers.repeatable_layout
    monkeypatch.setattr(
        classifiers,
        "repeatable_layout",
        lambda *args: layout_calls.append(args) or layout_fn(*args),
    )
    actual, *_ = cross_validate(
        train_df, [two_rounds, four_rounds, Forest(trees=2, max_depth=2)], folds=2
    )
    assert len(layout_calls) == 2 and actual.mean_auc == pytest.approx(
        baseline.mean_auc
    )


@pytest.fixture(scope="module")
def predictions(spark, small_dir) -> dict:
    """Fit the four full-size models concurrently and return their predictions by model name."""
    queries = {
        "logistic": training.train_logistic,
        "forest": training.train_random_forest,
        "boosted": training.train_boosted,
        "boosted_deep": training.train_boosted_deep,
    }
    prediction_dfs = map_concurrently(
        spark, lambda query: query(spark, small_dir), queries.values()
    )
    return {
        name: to_pandas(df, "customer_id") for name, df in zip(queries, prediction_dfs)
    }


@pytest.mark.parametrize(
    ("model", "allowed_loss"),
    [("forest", 0.04), ("boosted", 0.04), ("boosted_deep", 0.09)],
)
def test_full_size_tree_auc_is_comparable_to_logistic_baseline(
    predictions, model, allowed_loss
):
    tree_predictions = predictions[model]
    logistic_predictions = predictions["logistic"]
    assert tree_predictions.is_test.equals(logistic_predictions.is_test)

    def compute_auc_gain(mask) -> float:
        tree_pdf = tree_predictions[mask]
        logistic_pdf = logistic_predictions[mask]
        aucs = [
            pairwise_auc(pdf.defaulted, pdf.risk_probability)
            for pdf in (tree_pdf, logistic_pdf)
        ]
        return aucs[0] - aucs[1]

    train_pdf = tree_predictions[~tree_predictions.is_test]
    assert train_pdf.risk_probability.mean() == pytest.approx(
        train_pdf.defaulted.mean(), abs=0.05
    )
    assert compute_auc_gain(~tree_predictions.is_test) >= -0.02
    assert compute_auc_gain(tree_predictions.is_test) >= -allowed_loss - 2 / math.sqrt(
        tree_predictions.is_test.sum()
    )


def test_tree_grid_search_flags_best_candidate(spark, small_dir):
    candidates = [
        *grid(Forest, trees=[1, 15], max_depth=[4]),
        Boosted(trees=3, max_depth=2),
    ]
    rows = records(
        training.grid_search_trees(spark, small_dir, candidates), "candidate_no"
    )
    assert [row["model_name"] for row in rows] == ["forest", "forest", "boosted"]
    assert rows[1]["mean_auc"] > max(0.6, rows[0]["mean_auc"])
    assert all(row["min_auc"] <= row["mean_auc"] <= row["max_auc"] for row in rows)
    assert [row for row in rows if row["is_best"]] == [
        max(rows, key=lambda row: row["mean_auc"])
    ]


def test_shapley_values_for_deep_tree_with_repeated_features_and_single_leaf_tree(
    spark,
):
    rng = np.random.default_rng(0)
    names = [f"x{i}" for i in range(11)]
    leaves = [Row(tree_no=2, leaf_value=0.75, path=[])]
    path = []
    for name in [*names[:10], "x0", "x3"]:
        threshold = rng.normal()
        left_fraction = rng.uniform(0.05, 0.95)
        left = Row(
            input_name=name, threshold=threshold, is_left=True, share=left_fraction
        )
        right = Row(
            input_name=name, threshold=threshold, is_left=False, share=1 - left_fraction
        )
        leaf_branch, subtree_branch = (left, right) if threshold < 0 else (right, left)
        leaves.append(
            Row(tree_no=1, leaf_value=rng.normal(), path=[*path, leaf_branch])
        )
        path.append(subtree_branch)
    leaves.append(Row(tree_no=1, leaf_value=1.0, path=path))

    x = np.vstack([rng.normal(size=(3, 11)), [split.threshold for split in path[:11]]])
    model = TreeEnsemble.from_leaves("boosted", -1.0, leaves, names)
    for row in records(model.explain(model.predict(examples(spark, x, [0] * 4)))):
        expected = shapley_by_enumeration(leaves, dict(zip(names, row["inputs"])))
        assert row["contributions"] == pytest.approx(list(expected.values()), abs=1e-12)
        log_odds = math.log(row["risk_probability"] / (1 - row["risk_probability"]))
        assert row["base_value"] + sum(row["contributions"]) == pytest.approx(log_odds)


def make_random_leaves(rng, tree_no: int, path: list, names: list[str]) -> list[Row]:
    """Generate the leaves of a random tree whose splits may be redundant or contradictory."""
    if len(path) == 6 or rng.random() < 0.2:
        return [Row(tree_no=tree_no, leaf_value=rng.normal(), path=path)]
    name = str(rng.choice(names))
    threshold = rng.integers(-2, 3) / 2
    left_fraction = rng.random()
    leaves = []
    for is_left, fraction in ((True, left_fraction), (False, 1 - left_fraction)):
        split = Row(
            input_name=name, threshold=threshold, is_left=is_left, share=fraction
        )
        leaves += make_random_leaves(rng, tree_no, [*path, split], names)
    return leaves


def test_shapley_values_for_random_trees_across_multiple_row_blocks(spark):
    rng = np.random.default_rng(3)
    names = ["a", "b", "c", "d"]
    leaves = [
        leaf
        for tree_no in range(8)
        for leaf in make_random_leaves(rng, tree_no, [], names)
    ]
    samples = rng.integers(-3, 4, (6, 4)) / 2
    df = examples(spark, np.tile(samples, (500, 1)), [0] * 3000).coalesce(1)
    model = TreeEnsemble.from_leaves("boosted", 0.0, leaves, names)
    actual = np.stack(to_pandas(model.explain(df), "customer_id").contributions)
    expected = [
        list(shapley_by_enumeration(leaves, dict(zip(names, x))).values())
        for x in samples
    ]
    np.testing.assert_allclose(actual, np.tile(expected, (500, 1)), atol=1e-12)


def test_shapley_values_release_block_memory_with_gc_disabled():
    leaves = [(-1, -1, -1, 0, 0.5, value) for value in (1, 2, 3)]
    nodes = np.array(
        [(0, 1, 4, 0, 1, 0), (1, 2, 3, 0, 0.5, 0), *leaves], shapley.NODE_DTYPE
    )
    trees = shapley.pack_trees(nodes) * 5
    rows = np.random.default_rng(0).normal(size=(50_000, 2))
    shapley.shapley_values(rows[:1], trees)
    gc.disable()
    tracemalloc.start()
    try:
        shapley.shapley_values(rows, trees)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert retained_bytes < rows.nbytes / 4 and peak_bytes < 4 * rows.nbytes


def test_trees_without_splits_have_zero_contributions(spark):
    model = TreeEnsemble("forest", 0.0, (0.25, 0.75))
    (row,) = records(model.explain(examples(spark, [[1.0, 2.0]], [0])))
    assert (row["contributions"], row["base_value"]) == ([0, 0], 0.5)


def test_saved_forest_has_exact_shapley_values_and_feature_importance(
    spark, awkward_dir
):
    actual = to_pandas(
        explanations.explain_forest(spark, awkward_dir), "customer_id", "input_name"
    )
    scorer = Release(spark, awkward_dir).scorer("forest")
    leaves = (
        load(spark, awkward_dir, "saved_leaves")
        .where("model_name = 'forest'")
        .collect()
    )
    num_trees = len({leaf.tree_no for leaf in leaves})
    rows = records(
        scorer.score(features.customer_features(spark, awkward_dir)), "frequency"
    )
    for row in rows:
        explanation = actual.loc[row["customer_id"]]
        total = explanation.contribution.sum() + explanation.base_value.iloc[0]
        assert total == pytest.approx(row["risk_probability"])
    for row in (rows[0], rows[-1]):
        expected_sums = shapley_by_enumeration(
            leaves, dict(zip(scorer.preprocessor.names, row["inputs"]))
        )
        contributions = actual.loc[row["customer_id"]].contribution
        assert (contributions * num_trees).to_dict() == pytest.approx(
            expected_sums, abs=1e-10
        )

    importance_df = explanations.tree_input_importance(spark, awkward_dir)
    ranked = to_pandas(importance_df, "model_name", "place")
    assert ranked.groupby("model_name").size().tolist() == [28, 28, 28]
    forest_importance = ranked.loc["forest"]
    contributions_by_input = actual.contribution.unstack()
    assert forest_importance.mean_abs_contribution.is_monotonic_decreasing
    ranked_contributions = contributions_by_input[forest_importance.input_name]
    np.testing.assert_allclose(
        forest_importance.mean_contribution, ranked_contributions.mean()
    )
    np.testing.assert_allclose(
        forest_importance.mean_abs_contribution, ranked_contributions.abs().mean()
    )


def test_request_contributions_sum_to_decision_log_odds(spark, awkward_dir):
    keys = ["request_id", "customer_id"]
    by_decision = to_pandas(
        explanations.explain_request_decisions(spark, awkward_dir)
    ).groupby(keys)
    p = to_pandas(scoring.score_requests(spark, awkward_dir), *keys).risk_probability
    assert by_decision.size().to_dict() == dict.fromkeys(p.index, 28)
    total = by_decision.contribution.sum() + by_decision.base_value.max()
    np.testing.assert_allclose(total, np.log(p / (1 - p)))
