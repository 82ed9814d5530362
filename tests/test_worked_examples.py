"""Test operators on small inputs with hand-calculated expected results."""

import math

import pytest

from creditloom.frames import create_local_df
from creditloom.operators.explanations import decision_reasons
from creditloom.operators.features import risk_flags
from creditloom.operators.scorecard_variables import basic_variables, rfms_by_category
from creditloom.operators.validation import (
    approval_cutoffs,
    calibration,
    score_stability,
)
from tests.support import make_transaction, payments, parse_utc


def assert_rows(df, expected: list[tuple]) -> None:
    assert [tuple(row) for row in sorted(df.collect())] == list(
        map(pytest.approx, expected)
    )


@pytest.fixture(scope="module")
def history(spark):
    """Return a payment history spanning 90 days from the first payment to the last."""
    rows = [
        make_transaction("ann", "2025-01-01", 4.0, account_id="gold"),
        make_transaction("ann", "2025-03-01", -12.0, account_id="plain"),
        make_transaction(
            "ann", "2025-02-01", None, account_id="plain", product_category="game"
        ),
        make_transaction("bo", "2025-03-31", 5.0, account_id="unlisted"),
        make_transaction(
            "bo", "2025-04-01", 15.0, account_id="gold", product_category="other"
        ),
    ]
    return payments(spark, rows)


def test_risk_flags(history):
    expected = [
        ("ann", 31, 1.0, 8.0, True, True, True),
        ("bo", 0, 2.0, 10.0, False, False, False),
    ]
    assert_rows(risk_flags(history), expected)


def test_basic_variables(spark, history):
    customers_df = create_local_df(
        spark,
        [("ann", parse_utc("2025-03-21T12:00"), 640)],
        "customer_id string, registered_at timestamp, basic_score int",
    )
    cards_df = create_local_df(
        spark,
        [("gold", "ann", "credit"), ("plain", "ann", "debit"), ("unused", "ann", None)],
        "account_id string, customer_id string, card_type string",
    )
    expected = [
        ("ann", 640, 10, 3, -4.0, 4.0, 1 / 3, 3),
        ("bo", None, None, 2, 10.0, 15.0, 0.5, 0),
    ]
    assert_rows(basic_variables(history, customers_df, cards_df), expected)


def test_rfms_by_category(history):
    expected = [
        ("ann", 31, 2, -4.0, math.sqrt(128), 59, 1, None, None),
        ("bo", 1, 1, 5.0, None, None, 0, None, None),
    ]
    assert_rows(rfms_by_category(history, ["loan", "game"]), expected)


def test_decision_reasons(spark):
    rows = [("ann", 0.5, [0.2, 0.9, 0.2, 0.1]), ("bo", 0.8, [0.0, -1.0, 0.0, 0.3])]
    rows.append(("cy", 0.49, [1.0, 1.0, 1.0, 1.0]))
    schema = "customer_id string, risk_probability double, contributions array<double>"
    expected = [
        ("ann", 1, "x", 0.9, 0.5),
        ("ann", 2, "a", 0.2, 0.5),
        ("ann", 3, "b", 0.2, 0.5),
    ]
    actual_df = decision_reasons(
        create_local_df(spark, rows, schema), ["b", "x", "a", "c"]
    )
    assert_rows(actual_df, [*expected, ("bo", 1, "c", 0.3, 0.8)])


def test_calibration(spark):
    rows = [(0.1, 0), (0.2, 1), (0.5, None), (1.0, 1)]
    actual_df = calibration(
        create_local_df(spark, rows, "risk_probability double, label int"), [], bins=2
    )
    assert_rows(actual_df, [(1, 2, 0.15, 0.5, 0.7 / 0.5), (2, 1, 1.0, 1.0, None)])


def test_approval_cutoffs(spark):
    rows = [
        (709, 900.0, 0),
        (700, 800.0, None),
        (655, 600.0, 1),
        (650, 500.0, 0),
        (400, 500.0, 1),
    ]
    decisions_df = create_local_df(
        spark, rows, "credit_score int, recommended_limit double, label int"
    )
    expected = [
        (400, 5, 1.0, 3300, 0.5, 0.0),
        (650, 4, 0.8, 2800, 1 / 3, 0.5),
        (700, 2, 0.4, 1700, 0.0, 0.5),
    ]
    assert_rows(approval_cutoffs(decisions_df), expected)


def test_score_stability(spark):
    baseline_df = create_local_df(spark, zip([600, 649, 620, 650]), "credit_score int")
    current_df = create_local_df(spark, zip([699]), "credit_score int")
    psi = 0.45 * math.log(0.7 / 0.25) + 0.45 * math.log(0.75 / 0.3)
    expected = [(600, 3, 0, 0.7, 0.25, psi), (650, 1, 1, 0.3, 0.75, psi)]
    assert_rows(score_stability(baseline_df, current_df), expected)
