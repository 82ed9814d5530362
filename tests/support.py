"""Test data builders, assertion helpers and in-memory reference implementations."""

import math
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.frames import create_local_df
from creditloom.models.classifiers import STANDARD_CLASSIFIERS
from creditloom.schema import DELIVERY_SCHEMA, TRANSACTION_FIELDS, TRANSACTION_SCHEMA

# The four standard classifiers with small ensembles, for testing jobs rather than model quality.
FAST_CLASSIFIERS = STANDARD_CLASSIFIERS | {
    name: replace(STANDARD_CLASSIFIERS[name], trees=num_trees)
    for name, num_trees in (("forest", 8), ("boosted", 4), ("boosted_deep", 3))
}

# A valid transaction with the field names used in files and requests. All test IDs are synthetic.
SAMPLE_TRANSACTION = {
    "TransactionId": "T1",
    "AccountId": "A1",
    "CustomerId": "ann",
    "CurrencyCode": "XTS",
    "CountryCode": "007",
    "ProviderId": "V1",
    "ProductId": "P1",
    "ProductCategory": "loan",
    "ChannelId": "app",
    "Amount": 10.0,
    "Value": 10.0,
    "TransactionStartTime": "2025-01-01T00:00:00Z",
    "PricingStrategy": "flat",
    "FraudResult": 0,
}


def parse_utc(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_transaction(
    customer="ann", time="2025-01-01", amount=10.0, **overrides
) -> dict:
    """Build a transaction row, using defaults for unspecified fields."""
    row = {field.column: SAMPLE_TRANSACTION[field.name] for field in TRANSACTION_FIELDS}
    row |= {
        "customer_id": customer,
        "transaction_start_time": parse_utc(time),
        "amount": amount,
    }
    return row | overrides


def make_delivery(
    delivery_id: int, received_at: str, transaction_id: str, *args, **overrides
) -> dict:
    """Build a delivery row for the transaction feed."""
    row = make_transaction(*args, transaction_id=transaction_id, **overrides)
    del row["fraud_result"]
    return {"delivery_id": delivery_id, "received_at": parse_utc(received_at), **row}


def payments(spark, rows) -> DataFrame:
    return create_local_df(spark, [row.values() for row in rows], TRANSACTION_SCHEMA)


def deliveries(spark, rows) -> DataFrame:
    return create_local_df(spark, [row.values() for row in rows], DELIVERY_SCHEMA)


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dicts sorted by ``sort_cols``. Unlike ``collect``, keep timestamps in UTC."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def collect_by_key(df: DataFrame, key: str = "customer_id") -> dict:
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def to_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    return float((np.sign(scores[labels][:, None] - scores[~labels]) + 1).mean() / 2)


def fit_reference_logistic(x, y, l2_penalty: float) -> tuple[np.ndarray, float]:
    """Fit a logistic regression in memory using damped Newton steps.

    Return the optimal coefficients (intercept first) and their loss.
    """
    x, y = np.c_[np.ones(len(y)), np.asarray(x)], np.asarray(y, dtype=float)
    ridge = np.r_[0.0, np.full(x.shape[1] - 1, l2_penalty)]

    def loss(beta):
        return np.logaddexp(0, (1 - 2 * y) * (x @ beta)).sum() + ridge @ beta**2 / 2

    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = logistic_probability(beta, x[:, 1:])
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + np.diag(ridge)
        step = np.linalg.pinv(hessian) @ (x.T @ (y - p) - ridge * beta)
        next_beta = min((beta + step / 2**halvings for halvings in range(12)), key=loss)
        if loss(next_beta) >= loss(beta):
            break
        beta = next_beta
    return beta, loss(beta)


def logistic_probability(beta, x) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(beta[0] + np.asarray(x) @ beta[1:])))


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    # Sort by float columns last so that rounding errors do not misalign the compared rows.
    column_order = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )

    def sort_key(row: tuple) -> list:
        values = (row[i] for i in column_order)
        return [
            (0,) if value is None else (1,) if value != value else (2, value)
            for value in values
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names, expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
