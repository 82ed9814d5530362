"""Test logistic regression, tuning and feature selection against in-memory reference models."""

import math

import numpy as np
import pandas as pd
import pytest

from creditloom.frames import create_local_df
from creditloom.models import newton, scorecards
from creditloom.models.classifiers import Logistic
from creditloom.queries import features, preprocessing, training
from creditloom.queries.scorecards import (
    bic_selection,
    compare_scorecards,
    scorecard_coefficients,
)
from creditloom.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from creditloom.sources.tables import load
from tests.support import (
    to_pandas,
    logistic_probability,
    pairwise_auc,
    fit_reference_logistic,
    records,
)


def examples(spark, x, y):
    rows = [
        (f"c{i}", list(inputs), int(label))
        for i, (inputs, label) in enumerate(zip(x, y))
    ]
    return create_local_df(
        spark, rows, "customer_id string, inputs array<double>, label int"
    )


def make_logistic_data(num_rows=400):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(num_rows, 3))
    return x, rng.random(num_rows) < logistic_probability(np.array([-1, 2, -1, 0]), x)


@pytest.fixture(scope="module")
def outcomes(spark, small_dir):
    return to_pandas(
        load(spark, small_dir, "default_labels"), "customer_id"
    ).defaulted.dropna()


def build_labelled_matrix(feature_values, outcomes):
    matrix = feature_values.unstack()
    matrix = matrix[matrix.index.isin(outcomes.index)]
    return matrix, outcomes[matrix.index].astype(bool)


@pytest.fixture(scope="module")
def design(spark, small_dir, outcomes):
    long_pdf = to_pandas(
        preprocessing.design_matrix(spark, small_dir), "customer_id", "input_name"
    )
    return build_labelled_matrix(long_pdf.input_value, outcomes)


@pytest.fixture(scope="module")
def scorecard(spark, small_dir, outcomes):
    long_pdf = to_pandas(
        features.scorecard_matrix(spark, small_dir), "customer_id", "variable_name"
    )
    return build_labelled_matrix(long_pdf.model_value, outcomes)


def reference_forward_selection(x, y) -> list[tuple]:
    def compute_bic(names):
        return 2 * fit_reference_logistic(x[names], y, 0)[1] + (
            len(names) + 1
        ) * math.log(len(y))

    steps = [(None, compute_bic([]))]
    while True:
        selected = [name for name, _ in steps[1:]]
        best_bic, name = min(
            (compute_bic([*selected, name]), name) for name in x if name not in selected
        )
        if best_bic >= steps[-1][1]:
            return steps
        steps.append((name, best_bic))


@pytest.mark.parametrize(
    "setting",
    [{}, {"_DIRECT_PARTITIONS": 0}, {"MAX_WIDTH": 0}],
    ids=["few partitions", "many partitions", "too wide for a Hessian"],
)
def test_all_solver_paths_converge_to_optimum(spark, monkeypatch, setting):
    for name, value in setting.items():
        monkeypatch.setattr(newton, name, value)
    x, y = make_logistic_data()
    x = np.c_[x, x[:, 0], np.zeros(len(y))]
    x[0, 1] = 300.0
    model = Logistic(c=0.5).fit(examples(spark, x, y))
    assert [model.intercept, *model.weights] == pytest.approx(
        fit_reference_logistic(x, y, 2)[0], abs=1e-3
    )


@pytest.mark.parametrize("max_width", [256, 0], ids=["narrow", "wide"])
def test_fit_warns_and_returns_model_at_max_iterations(
    spark, monkeypatch, caplog, max_width
):
    monkeypatch.setattr(newton, "MAX_WIDTH", max_width)
    model = Logistic(max_iterations=2).fit(examples(spark, *make_logistic_data()))
    assert model.weights[0] > 0 > model.weights[1]
    assert "did not converge in 2 iterations" in caplog.text


def test_fit_raises_on_single_class(spark):
    with pytest.raises(ValueError, match="both classes"):
        Logistic().fit(examples(spark, [[1.0], [2.0]], [1, 1]))


def test_train_logistic_fits_on_training_set_only(spark, small_dir, design):
    x, y = design
    actual = to_pandas(training.train_logistic(spark, small_dir), "customer_id")
    assert actual.is_test.sum() == math.ceil(len(y) / 5) and actual.defaulted.equals(y)
    beta, _ = fit_reference_logistic(x[~actual.is_test], y[~actual.is_test], 1)
    np.testing.assert_allclose(
        actual.risk_probability, logistic_probability(beta, x), atol=1e-4
    )
    assert (actual.prediction == (actual.risk_probability > 0.5)).all()


def test_train_without_leakage_fits_preprocessor_on_training_set(spark, small_dir):
    actual = to_pandas(training.train_without_leakage(spark, small_dir), "customer_id")
    features_pdf = to_pandas(
        features.customer_features(spark, small_dir), "customer_id"
    )
    is_train = ~actual.is_test
    x = features_pdf[list(NUMERIC_FEATURES[3:])]
    x = x.fillna(x[is_train].median())
    x = (x - x[is_train].mean()) / x[is_train].std(ddof=0)
    for name in CATEGORICAL_FEATURES:
        for category in set(features_pdf[name][is_train]):
            x[f"{name}={category}"] = (features_pdf[name] == category).astype(float)
    beta, _ = fit_reference_logistic(x[is_train], actual.is_high_risk[is_train], 1)
    np.testing.assert_allclose(
        actual.risk_probability, logistic_probability(beta, x), atol=1e-4
    )


def test_grid_search_matches_reference_cross_validation(spark, small_dir, design):
    x, y = design
    folds = y.groupby(y).cumcount() % 5
    rows = records(training.grid_search_logistic(spark, small_dir), "candidate_no")
    assert [row["c"] for row in rows] == [0.001, 0.01, 0.1, 1.0]
    for row in rows:
        aucs = []
        for held_out in (folds == fold for fold in range(5)):
            beta, _ = fit_reference_logistic(x[~held_out], y[~held_out], 1 / row["c"])
            aucs.append(
                pairwise_auc(y[held_out], logistic_probability(beta, x[held_out]))
            )
        actual = [row["mean_auc"], row["min_auc"], row["max_auc"]]
        assert actual == pytest.approx([np.mean(aucs), min(aucs), max(aucs)], abs=3e-4)
        assert row["is_best"] == (
            row is max(rows, key=lambda candidate: candidate["mean_auc"])
        )


def test_scorecard_coefficients_match_reference_fit(spark, small_dir, scorecard):
    x, y = scorecard
    actual = to_pandas(scorecard_coefficients(spark, small_dir), "variable_name")
    actual = actual.loc[["intercept", *x.columns]]
    np.testing.assert_allclose(
        actual.coefficient, fit_reference_logistic(x, y, 1)[0], atol=1e-4
    )
    np.testing.assert_allclose(actual.odds_ratio, np.exp(actual.coefficient))
    assert ((actual.direction == "raises") == (actual.coefficient > 0)).all()


def test_bic_selection_matches_reference_forward_selection(spark, small_dir, scorecard):
    steps = records(bic_selection(spark, small_dir), "step_no")
    expected = [
        (name, pytest.approx(bic, abs=1e-6))
        for name, bic in reference_forward_selection(*scorecard)
    ]
    assert [(step["variable_name"], step["bic"]) for step in steps] == expected


def test_bic_selection_prunes_candidates_without_changing_result(spark, monkeypatch):
    rng = np.random.default_rng(1)
    x = np.c_[rng.normal(size=(4000, 20)), rng.standard_t(3, size=(4000, 4))]
    x[:, 19] = x[:, 0] + rng.normal(size=4000) / 20
    weights = np.r_[-1, 0.5, 0.4, -0.35, 0.3, -0.25, 0.2, np.zeros(17), 0.15]
    y = rng.random(4000) < logistic_probability(weights, x)
    names = [f"x{i:02d}" for i in range(24)]
    original_advance = newton.FitState.advance
    fitted_subsets = set()

    def spy_advance(state, sums):
        if math.isfinite(state.loss):
            fitted_subsets.add(state.regression.columns)
        original_advance(state, sums)

    monkeypatch.setattr(newton.FitState, "advance", spy_advance)
    steps = scorecards.select_by_bic(examples(spark, x, y), names)
    reference_steps = reference_forward_selection(pd.DataFrame(x, columns=names), y)
    expected = [(name, pytest.approx(bic, abs=1e-6)) for name, bic in reference_steps]
    assert [(step.variable_name, step.bic) for step in steps] == expected
    assert len(fitted_subsets) < sum(24 - step.step_no for step in steps) / 2


def test_bic_selection_handles_duplicate_constant_and_separating_variables(spark):
    x, y = make_logistic_data()
    redundant_df = examples(spark, np.c_[x[:, 0], np.zeros(len(y)), x[:, 0]], y)
    steps = scorecards.select_by_bic(redundant_df, ["twin_b", "constant", "twin_a"])
    assert [step.variable_name for step in steps] == [None, "twin_a"]

    steps = scorecards.select_by_bic(
        examples(spark, x, x[:, 2] > 0), ["a", "b", "separating"]
    )
    assert [step.variable_name for step in steps] == [None, "separating"]
    assert steps[-1].deviance == pytest.approx(0, abs=1e-6)


def test_compare_scorecards_selects_and_fits_on_training_set(
    spark, small_dir, scorecard
):
    x, y = scorecard
    actual = to_pandas(
        compare_scorecards(spark, small_dir), "model_name", "customer_id"
    )
    is_train = ~x.index.isin(actual.loc["a"].index)
    selected = sorted(
        name for name, _ in reference_forward_selection(x[is_train], y[is_train])[1:]
    )
    for model, names in {
        "a": ["basic_score"],
        "b": list(x.columns),
        "c": selected,
    }.items():
        rows = actual.loc[model]
        beta, _ = fit_reference_logistic(x[is_train][names], y[is_train], 1)
        expected = logistic_probability(beta, x[~is_train][names])
        assert set(rows.variables) == {",".join(names)}
        np.testing.assert_allclose(rows.default_probability, expected, atol=1e-4)
        np.testing.assert_allclose(
            rows.roc_auc, pairwise_auc(y[~is_train], rows.default_probability)
        )
        np.testing.assert_allclose(
            rows.lift, rows.roc_auc / actual.loc["a"].roc_auc - 1
        )


def test_scorecard_is_intercept_only_without_predictive_variables(spark):
    x, y = make_logistic_data()
    comparison = scorecards.compare_scorecards(
        examples(spark, x[:, 2:], y), ["noise"], ["noise"]
    )
    selected = records(comparison.report, "model_name")[-1]
    assert (selected["variables"], selected["roc_auc"]) == ("", 0.5)


def test_bic_selection_and_scorecards_share_cached_table(spark, monkeypatch):
    solver_calls = []
    monkeypatch.setattr(
        scorecards,
        "solver_for",
        lambda *args: solver_calls.append(args) or newton.solver_for(*args),
    )
    comparison = scorecards.compare_scorecards(
        examples(spark, *make_logistic_data()), ["a", "b", "c"], ["a"]
    )
    assert records(comparison.report, "model_name")[-1]["variables"] == "a,b"
    assert len(solver_calls) == 1
