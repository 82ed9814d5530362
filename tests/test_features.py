import math

import pytest

from creditloom.operators import features, habits
from creditloom.queries.features import CUSTOMER_FEATURES_SQL, customer_features
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_by_key,
    make_transaction,
    payments,
    records,
    parse_utc,
)


@pytest.fixture
def two_customers(spark):
    rows = [
        make_transaction(
            "ann", "2023-01-01T10:00", 100.0, product_category="loan", channel_id="web"
        ),
        make_transaction(
            "ann", "2023-01-03T10:00", 50.0, product_category="game", channel_id="app"
        ),
        make_transaction("bo", "2023-01-02T10:00", 200.0, product_category="loan"),
        make_transaction("bo", "2023-01-05T16:00", 150.0, product_category="debit"),
        make_transaction("bo", "2023-01-07T10:00", 300.0, product_category="loan"),
    ]
    return payments(spark, rows)


@pytest.mark.parametrize(
    ("day_count", "days"), [("elapsed", (6, 2)), ("calendar", (7, 3))]
)
def test_rfm_supports_elapsed_and_calendar_day_counts(two_customers, day_count, days):
    actual = records(
        features.rfm(two_customers, "2023-01-10", day_count), "customer_id"
    )
    expected = [("ann", days[0], 2, 150.0), ("bo", days[1], 3, 650.0)]
    assert [tuple(row.values()) for row in actual] == expected


def test_profile_statistics_and_tied_modes(two_customers):
    ann, bo = records(features.customer_profile(two_customers), "customer_id")
    assert len(ann) == 17
    assert (ann["amount_sum"], ann["amount_std"]) == (
        150,
        pytest.approx(math.sqrt(1250)),
    )
    assert (ann["product_category_mode"], ann["channel_id_mode"]) == ("game", "app")
    assert (bo["product_category_mode"], bo["product_category_nunique"]) == ("loan", 2)
    assert bo["transaction_hour_mean"] == 12


def test_features_handle_missing_values_and_refunds(spark):
    rows = [
        make_transaction("refunds", "2024-01-05", -20.0),
        make_transaction("refunds", "2025-01-05", 0.0),
        make_transaction("blank", None, math.nan, product_category=None),
        make_transaction(None, "2025-01-08"),
    ]
    by_customer = collect_by_key(features.customer_features(payments(spark, rows)))
    refunds = by_customer.pop("refunds")
    blank = by_customer.pop("blank")
    assert not by_customer
    assert (refunds["recency"], refunds["monetary"], refunds["amount_sum"]) == (
        3,
        0,
        -20,
    )
    assert (refunds["transaction_month_nunique"], refunds["transaction_year_max"]) == (
        1,
        2025,
    )
    assert (blank["recency"], blank["frequency"], blank["amount_sum"]) == (0, 1, 0)
    assert (blank["amount_mean"], blank["amount_std"]) == (None, None)
    assert (blank["product_category_mode"], blank["product_category_nunique"]) == (
        "missing",
        0,
    )


def test_month_end_snapshots_include_inactive_customers_and_skip_empty_months(spark):
    rows = [
        make_transaction("ann", "2024-10-31T23:59:59"),
        make_transaction("bo", "2025-01-01"),
    ]
    actual = records(
        features.rfm_at_month_ends(payments(spark, rows)), "customer_id", "recency"
    )
    assert [
        (row["snapshot_time"], row["customer_id"], row["recency"]) for row in actual
    ] == [
        (parse_utc("2024-11-01"), "ann", 0),
        (parse_utc("2025-02-01"), "ann", 92),
        (parse_utc("2025-02-01"), "bo", 31),
    ]


@pytest.mark.parametrize(
    "operator", [features.rfm, features.customer_features, features.risk_flags]
)
def test_error_names_missing_timestamp_column(two_customers, operator):
    with pytest.raises(ValueError, match="transaction_start_time"):
        operator(two_customers.drop("transaction_start_time"))


@pytest.mark.parametrize(("counters", "combinations"), [(0, 1000), (3, 1000), (24, 4)])
def test_features_are_independent_of_counter_and_combination_limits(
    spark, awkward_dir, monkeypatch, counters, combinations
):
    monkeypatch.setattr(habits, "MAX_COUNTERS", counters)
    monkeypatch.setattr(features, "MAX_COMBINATIONS", combinations)
    expected = connect_duckdb(awkward_dir).sql(CUSTOMER_FEATURES_SQL).to_arrow_table()
    assert_same_rows(customer_features(spark, awkward_dir).toArrow(), expected)


def test_features_handle_high_cardinality_and_sql_special_characters(spark):
    sql_fragment = "') OR ${env:HOME} `x` \\"
    rows = [
        make_transaction("agent", product_category=f"shop {i}")
        for i in [*range(3000), 2999]
    ]
    rows += [make_transaction("ann", product_category=sql_fragment)] * 3
    by_customer = collect_by_key(features.customer_features(payments(spark, rows)))
    assert by_customer["agent"]["product_category_nunique"] == 3000
    assert [by_customer[c]["product_category_mode"] for c in ("agent", "ann")] == [
        "shop 2999",
        sql_fragment,
    ]
