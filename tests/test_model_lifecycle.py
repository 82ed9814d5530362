"""Tests for model backtesting, retraining, explanations and point-in-time features."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.frames import create_local_df
from creditloom.models.classifiers import Boosted
from creditloom.models.registry import Registry, load_scorer
from creditloom.operators import point_in_time
from creditloom.operators.point_in_time import features_as_of
from creditloom.plans.backtest import backtest
from creditloom.plans.explain import train_and_explain
from creditloom.plans.retrain import retrain_and_promote
from creditloom.queries import ingestion, refresh
from creditloom.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from creditloom.sources.tables import read_published, table_location
from tests.support import (
    FAST_CLASSIFIERS,
    to_pandas,
    assert_same_rows,
    logistic_probability,
    pairwise_auc,
    make_transaction,
    payments,
    fit_reference_logistic,
    records,
    parse_utc,
)


def reference_features(history: pd.DataFrame, customer_id: str, as_of) -> list:
    rows = history[
        (history.customer_id == customer_id) & (history.transaction_start_time < as_of)
    ]
    time = rows.transaction_start_time
    amount = rows.amount
    values = [(as_of - time.max()).days, len(rows), amount[amount > 0].sum()]
    values += amount.agg(["sum", "mean", "std", "min", "max"]).tolist()
    values += [rows.value.sum(), rows.value.mean()]
    for categories in (rows.product_category, rows.channel_id):
        values += [categories.nunique(), min(categories.mode(), default="missing")]
    values += [time.dt.hour.mean(), time.dt.hour.std(), time.dt.day.mean()]
    values += [time.dt.month.nunique(), time.dt.year.max()]
    return [None if pd.isna(value) else value for value in values]


def patch_dominant_customers(monkeypatch, customer_ids: list[str]) -> None:
    is_dominant = F.col("customer_id").isin(customer_ids)
    monkeypatch.setattr(point_in_time, "_is_dominant", lambda _: is_dominant)


@pytest.mark.parametrize("dominant", [None, ["ann"]], ids=["as measured", "one"])
def test_features_as_of_match_reference_over_prior_payments(
    spark, many_partitions, monkeypatch, dominant
):
    if dominant:
        patch_dominant_customers(monkeypatch, dominant)
    rng = random.Random(0)
    minutes = [0, 1, 30, 59, 60, 61, 600, 1440, 50_000, 600_000]
    times = [
        parse_utc("2024-12-31T23:00") + timedelta(minutes=offset) for offset in minutes
    ]
    rows = [
        make_transaction(
            rng.choice(["agent"] * 9 + ["ann", "bo", None]),
            amount=rng.choice([None, float("nan"), -4.0, 0.0, 1e6 + rng.random()]),
            product_category=rng.choice(["a", "b", "B", None]),
            channel_id=rng.choice(["app", "web"]),
            transaction_start_time=rng.choice([*times, None]),
        )
        for _ in range(120)
    ]
    history_df = payments(spark, rows)
    as_of_rows = [
        (name, time)
        for name in ("agent", "agent", "ann", "bo", "nobody")
        for time in times
    ]
    as_of_df = create_local_df(spark, as_of_rows, "customer_id string, at timestamp")
    actual = records(features_as_of(history_df, as_of_df, "at"))
    history_pdf = to_pandas(history_df)
    assert sorted((row["customer_id"], row["at"]) for row in actual) == sorted(
        as_of_rows
    )
    for row in actual:
        expected = reference_features(history_pdf, row["customer_id"], row["at"])
        assert [row[name] for name in FEATURES] == pytest.approx(expected, abs=1e-7)


def test_as_of_edge_cases_match_with_and_without_hourly_buckets(spark, monkeypatch):
    names = ["ann", "", None]
    days = ["2025-01-01", "2025-01-03", "2025-01-05", None]
    history_df = payments(
        spark, [make_transaction(name, day) for name in names for day in days] * 2
    )
    times = [
        parse_utc("2025-01-03"),
        parse_utc("2025-01-04"),
        parse_utc("2025-01-04"),
        None,
    ]
    as_of_rows = [(name, time) for name in [*names, "nobody"] for time in times]
    as_of_df = create_local_df(spark, as_of_rows, "customer_id string, at timestamp")
    patch_dominant_customers(monkeypatch, ["ann", "", "nobody"])
    hourly_result = features_as_of(history_df, as_of_df, "at").toArrow()
    patch_dominant_customers(monkeypatch, [])
    assert_same_rows(
        features_as_of(history_df, as_of_df, "at").toArrow(), hourly_result
    )
    assert hourly_result.num_rows == len(as_of_rows)


def test_features_as_of_handles_empty_inputs(spark):
    as_of_df = create_local_df(
        spark, [("ann", parse_utc("2025-02-01"))], "customer_id string, at timestamp"
    )
    (row,) = records(features_as_of(payments(spark, []), as_of_df, "at"))
    assert (row["frequency"], row["recency"], row["channel_id_mode"]) == (
        0,
        None,
        "missing",
    )
    assert (
        features_as_of(
            payments(spark, [make_transaction()]), as_of_df.limit(0), "at"
        ).count()
        == 0
    )


def test_backtest_trains_only_on_applicants_before_cutoff(spark, small_dir, tmp_path):
    tables = ("payments", "api_requests", "default_labels")
    input_paths = (table_location(small_dir, name) for name in tables)
    actual = to_pandas(
        backtest(spark, *input_paths, "2025-02-01", str(tmp_path)), "customer_id"
    )
    requests = to_pandas(ingestion.point_in_time_features(spark, small_dir))
    first_requests = requests.sort_values(
        ["received_at", "request_id"]
    ).drop_duplicates("customer_id")
    first_requests = first_requests.set_index("customer_id").loc[actual.index]
    assert actual.request_id.equals(first_requests.request_id)
    assert (
        actual.is_test == (first_requests.received_at >= parse_utc("2025-02-01"))
    ).all()

    is_train = ~actual.is_test
    x = first_requests[list(NUMERIC_FEATURES)]
    x = x.fillna(x[is_train].median())
    x = (x - x[is_train].mean()) / x[is_train].std(ddof=0)
    for name in CATEGORICAL_FEATURES:
        for category in set(first_requests[name][is_train]):
            x[f"{name}={category}"] = (first_requests[name] == category).astype(float)
    beta, _ = fit_reference_logistic(x[is_train], actual.defaulted[is_train], 1)
    np.testing.assert_allclose(
        actual.risk_probability, logistic_probability(beta, x), atol=1e-4
    )
    metrics = to_pandas(
        read_published(spark, str(tmp_path / "results"), "metrics"), "is_test"
    )
    for is_test, split in actual.groupby("is_test"):
        auc = pairwise_auc(split.defaulted, split.risk_probability)
        np.testing.assert_allclose([*split.roc_auc, metrics.roc_auc[is_test]], auc)


def test_retrain_promotes_only_when_auc_improves(spark, small_dir, tmp_path):
    tables = ("payments", "new_payments", "default_labels")
    input_paths = [table_location(small_dir, name) for name in tables]
    registry_dir = str(tmp_path)
    features_df = refresh.refresh_customer_features(spark, small_dir)

    def retrain_and_verify(model_dir: str, name: str | None, classifiers: dict) -> str:
        rows = to_pandas(
            retrain_and_promote(
                spark, *input_paths, model_dir, registry_dir, name, classifiers
            )
        )
        aucs = {}
        for model in ("current", *classifiers):
            test_rows = rows[rows.is_test & (rows.model_name == model)]
            aucs[model] = pairwise_auc(test_rows.defaulted, test_rows.risk_probability)
        np.testing.assert_allclose(rows.roc_auc, rows.model_name.map(aucs))
        live = rows[rows.is_live].sort_values("customer_id")
        best_model = max(aucs, key=aucs.get)
        assert set(live.model_name) == {best_model}
        scored = to_pandas(
            load_scorer(spark, registry_dir).score(features_df), "customer_id"
        )
        np.testing.assert_allclose(
            scored.risk_probability[live.customer_id], live.risk_probability
        )
        return best_model

    retrain_and_verify(
        small_dir,
        "boosted_deep",
        {
            "logistic": FAST_CLASSIFIERS["logistic"],
            "forest": FAST_CLASSIFIERS["forest"],
        },
    )
    assert (
        retrain_and_verify(
            registry_dir, None, {"constant": Boosted(trees=1, max_depth=0)}
        )
        == "current"
    )
    assert Registry(spark, registry_dir).runs().count() == 5


def test_explanations_match_predictions_for_each_model(spark, tiny_dir, tmp_path):
    input_paths = (
        table_location(tiny_dir, name) for name in ("payments", "api_requests")
    )
    rows = to_pandas(
        train_and_explain(
            spark, *input_paths, str(tmp_path), classifiers=FAST_CLASSIFIERS
        )
    )
    num_applicants = ingestion.request_features(spark, tiny_dir).count()
    assert (
        len(rows) == num_applicants * len(FAST_CLASSIFIERS) * rows.input_name.nunique()
    )
    for name, model_rows in rows.groupby("model_name"):
        by_applicant = model_rows.groupby(["request_id", "customer_id"])
        total = by_applicant.contribution.sum() + by_applicant.base_value.max()
        probability = total if name == "forest" else 1 / (1 + np.exp(-total))
        np.testing.assert_allclose(
            probability, by_applicant.risk_probability.max(), atol=1e-9
        )
    assert read_published(spark, str(tmp_path / "explained"), "rejects").count() > 0
