"""Tests for weight of evidence (WoE) binning and the points scorecard."""

import math

import numpy as np
import pytest

from creditloom.frames import create_local_df
from creditloom.models.evidence import PointsScorecard, fit_woe_bins
from creditloom.plans.scorecards import build_points_scorecard
from creditloom.queries import scorecards
from creditloom.queries.features import SCORECARD_TABLES, load_variables
from creditloom.sources.tables import table_location
from tests.support import (
    to_pandas,
    assert_same_rows,
    connect_duckdb,
    pairwise_auc,
    records,
)


def examples(spark, values, labels):
    rows = [(f"c{i}", *pair) for i, pair in enumerate(zip(values, labels))]
    return create_local_df(spark, rows, "customer_id string, x double, label int")


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_woe_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = (
        connect_duckdb(data_dir).sql(scorecards.WEIGHT_OF_EVIDENCE_SQL).to_arrow_table()
    )
    assert_same_rows(scorecards.weight_of_evidence(spark, data_dir).toArrow(), expected)


def test_missing_values_get_own_bin_and_single_class_bins_have_finite_woe(spark):
    df = examples(spark, [1.0, 2.0, 3.0, 4.0, None, math.nan], [0, 0, 1, 0, 1, 1])
    (variable,) = fit_woe_bins(df, ["x"], bins=2)
    assert [woe_bin[:5] for woe_bin in variable.bins] == [
        (0, None, None, 2, 2),
        (1, None, 2.5, 2, 0),
        (2, 2.5, None, 2, 1),
    ]
    assert [woe_bin.weight for woe_bin in variable.bins] == pytest.approx(
        [-math.log(5), math.log(5), 0]
    )
    assert variable.information_value == pytest.approx(4 / 3 * math.log(5))
    with pytest.raises(ValueError, match="both classes"):
        fit_woe_bins(df.where("label = 1"), ["x"])


def test_bin_without_training_rows_predicts_base_rate(spark):
    scorecard = PointsScorecard.fit(examples(spark, [1.0] * 4, [0, 0, 0, 1]), ["x"])
    scored = records(scorecard.score(examples(spark, [None, 7.0], [0, 0])))
    assert [row["risk_probability"] for row in scored] == pytest.approx(
        [0.25, 0.25], abs=1e-4
    )


def test_published_scorecard_reproduces_scores_and_outperforms_basic_score(
    spark, small_dir, tmp_path
):
    inputs = (
        table_location(small_dir, name)
        for name in (*SCORECARD_TABLES, "default_labels")
    )
    published = build_points_scorecard(spark, *inputs, str(tmp_path))
    scores = to_pandas(published["scores"], "customer_id")
    variables = to_pandas(load_variables(spark, small_dir), "customer_id").loc[
        scores.index
    ]

    points = 0
    matched_bins = 0
    scorecard = to_pandas(published["card"])
    for row in scorecard.fillna({"above": -math.inf, "up_to": math.inf}).itertuples():
        x = variables[row.variable_name].round(6)
        in_bin = x.between(row.above, row.up_to, "right") if row.bin_no else x.isna()
        points = points + in_bin * row.points
        matched_bins = matched_bins + in_bin
    fully_binned = matched_bins == scorecard.variable_name.nunique()
    assert fully_binned[~scores.is_test].all()
    np.testing.assert_allclose(scores.points[fully_binned], points[fully_binned])
    odds = (1 - scores.risk_probability) / scores.risk_probability
    np.testing.assert_allclose(scores.points, 600 + 20 * np.log2(odds / 50))

    holdout = scores[scores.is_test]
    baseline = variables.basic_score[scores.is_test]
    auc = pairwise_auc(holdout.defaulted, holdout.risk_probability)
    assert records(published["metrics"])[0]["roc_auc"] == pytest.approx(auc)
    assert auc > pairwise_auc(holdout.defaulted, -baseline.fillna(baseline.median()))
