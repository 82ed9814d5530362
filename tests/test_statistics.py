"""Test exact and approximate quantiles and distributions against NumPy."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.frames import create_local_df
from creditloom.operators import distributions, quantiles
from creditloom.queries import features, profiling
from creditloom.sources.tables import load
from tests.support import to_pandas, records

QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def make_numeric_df(spark, values):
    return create_local_df(spark, [(value,) for value in values], "x double")


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=40))
def test_exact_quantiles_match_numpy(spark, values):
    actual = quantiles.exact_quantiles(
        make_numeric_df(spark, [*values, None, math.nan]), ["x"], QUANTILES
    )
    tolerance = 1e-15 * max(map(abs, values))
    assert actual["x"] == pytest.approx(np.quantile(values, QUANTILES), abs=tolerance)


def test_exact_quantiles_resolve_clustered_values_over_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "FINE_BINS", 8)
    rng = np.random.default_rng(0)
    values = np.r_[1e9 + rng.random(4000), np.full(2000, 1e9 + 0.3)]
    actual = quantiles.exact_quantiles(make_numeric_df(spark, values), ["x"], QUANTILES)
    assert actual["x"] == pytest.approx(np.quantile(values, QUANTILES), abs=2e-7, rel=0)


def test_exact_medians_ignore_nulls_and_default_to_zero(spark):
    rows = [(1.0, 7, None), (2.0, None, None), (3.0, None, None), (10.0, None, None)]
    df = create_local_df(spark, rows, "a double, b bigint, c double")
    assert quantiles.exact_medians(df, ["a", "b", "c"]) == {
        "a": 2.5,
        "b": 7.0,
        "c": 0.0,
    }


def test_box_stats_for_four_values(spark):
    (stats,) = records(
        distributions.box_stats(
            make_numeric_df(spark, [1.0, 2.0, 3.0, 10.0, None]), "x"
        )
    )
    assert list(stats.values()) == [4, 1.75, 2.5, 4.75, -2.75, 9.25, 1.0, 4.75, 0, 1]


@pytest.mark.parametrize(
    "values",
    [
        [5.0] * 3,
        [i / 10 for i in range(101)],
        [1e16, 1e16 + 2, 1e16 + 4],
        [-1.0, -0.0, 0.0, 1.0],
    ],
    ids=["constant", "on the edges", "narrower than the bins", "signed zeros"],
)
def test_histogram_counts_are_consistent_with_bin_edges(spark, values):
    bins = records(
        distributions.histogram(make_numeric_df(spark, values), "x"), "bin_no"
    )
    assert len(bins) == 100 and sum(row["row_count"] for row in bins) == len(values)
    for row in bins[:-1]:
        assert row["row_count"] == sum(
            row["lower_edge"] <= x < row["upper_edge"] for x in values
        )


def test_constant_column_has_empty_density_and_null_correlation(spark):
    df = create_local_df(
        spark, [(0.1, float(i)) for i in range(30)], "x double, y double"
    )
    assert distributions.density(df, "x").count() == 0
    matrix = records(
        distributions.correlation_matrix(df, ["x", "y"]), "column_a", "column_b"
    )
    assert [row["correlation"] for row in matrix] == [None, None, None, 1.0]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_approximate_density_error_is_within_one_percent_of_peak(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact = to_pandas(profiling.amount_density(spark, data_dir), "point_no")
    approx = to_pandas(profiling.approx_amount_density(spark, data_dir), "point_no")
    assert approx.amount.equals(exact.amount) and (approx.density >= 0).all()
    assert (approx.density - exact.density).abs().max() <= 0.01 * exact.density.max()


def assert_approx_quantile(values, estimate: float, probability: float):
    tolerance = 1e-9 * abs(estimate)
    assert (values < estimate - tolerance).sum() <= (probability + 0.001) * len(
        values
    ) + 1
    assert (values > estimate + tolerance).sum() <= (1.001 - probability) * len(
        values
    ) + 1


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_approximate_box_stats_have_exact_outlier_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    amounts = to_pandas(load(spark, data_dir, "payments")).amount.dropna()
    (stats,) = records(profiling.approx_amount_box(spark, data_dir))
    for name, probability in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
        assert_approx_quantile(amounts, stats[name], probability)
    assert stats["n"] == len(amounts)
    assert stats["low_outliers"] == (amounts < stats["lower_fence"] - 1e-9).sum()
    assert stats["high_outliers"] == (amounts > stats["upper_fence"] + 1e-9).sum()


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_approximate_feature_medians(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    customers = to_pandas(features.customer_features(spark, data_dir))
    rows = records(profiling.approx_feature_medians(spark, data_dir))
    assert len(rows) == 14
    for row in rows:
        values = customers[row["feature_name"]].dropna()
        assert row["value_count"] == len(values)
        assert row["null_count"] == len(customers) - len(values)
        assert_approx_quantile(values, row["approx_median"], 0.5)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_approximate_active_customers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = to_pandas(load(spark, data_dir, "payments")).dropna(subset="customer_id")
    pdf = pdf.assign(all="all", month=pdf.transaction_start_time.dt.strftime("%Y-%m"))
    exact_counts = {
        (section, item): (len(group), group.customer_id.nunique())
        for section in ("all", "month", "product_category", "channel_id")
        for item, group in pdf.groupby(section)
    }
    for row in records(profiling.approx_active_customers(spark, data_dir)):
        row_count, customer_count = exact_counts.pop((row["section"], row["item"]))
        assert row["row_count"] == row_count
        assert row["approx_customers"] == pytest.approx(customer_count, rel=0.05, abs=2)
    assert not exact_counts
