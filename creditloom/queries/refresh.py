"""Queries that apply the payment feed to the history and its derived tables."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.frames import new_scratch_dir
from creditloom.plans import refresh
from creditloom.queries.features import features_sql
from creditloom.queries.scoring import (
    DECIDING_MODEL,
    SCORE_CUSTOMERS_SQL,
    decisions_sql,
)
from creditloom.schema import CUSTOMER, FEATURES, FEED_FIELDS
from creditloom.sources.tables import table_location


def merge_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after upserting the feed's new, duplicate and corrected transactions."""
    return refresh.merge_feed(
        spark, *_history_and_feed_locations(data_dir), new_scratch_dir(spark, "merged")
    )


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the history, refresh it from the feed, and return it."""
    history_path, feed_path = _history_and_feed_locations(data_dir)
    features_dir = new_scratch_dir(spark, "features")
    refresh.store_features(spark, history_path, features_dir)
    return refresh.refresh_features(
        spark, history_path, feed_path, features_dir
    ).select(CUSTOMER, *FEATURES)


def refresh_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the history, refresh the decisions from the feed, and report risk band changes."""
    history_path, feed_path = _history_and_feed_locations(data_dir)
    features_dir = new_scratch_dir(spark, "features")
    decisions_dir = new_scratch_dir(spark, "decisions")
    refresh.store_features(spark, history_path, features_dir)
    refresh.score_features(spark, features_dir, data_dir, decisions_dir, DECIDING_MODEL)
    refresh.refresh_features(spark, history_path, feed_path, features_dir)
    return refresh.refresh_decisions(
        spark, features_dir, data_dir, decisions_dir, DECIDING_MODEL
    )


def _history_and_feed_locations(data_dir: str) -> tuple[str, str]:
    return table_location(data_dir, "payments"), table_location(
        data_dir, "new_payments"
    )


_FEED_COLUMNS = ", ".join(field.column for field in FEED_FIELDS)

LATEST_DELIVERIES_SQL = f"""
    SELECT {_FEED_COLUMNS}, delivery_id, received_at,
        count(*) OVER (PARTITION BY transaction_id) AS delivery_count
    FROM new_payments
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_at DESC, delivery_id DESC
    ) = 1
"""

MERGE_NEW_PAYMENTS_SQL = f"""
    SELECT {_FEED_COLUMNS}, fraud_result, 'kept' AS origin
    FROM payments ANTI JOIN new_payments USING (transaction_id)
    UNION ALL
    SELECT {_FEED_COLUMNS}, fraud_result, coalesce(origin, 'inserted')
    FROM ({LATEST_DELIVERIES_SQL}) LEFT JOIN (
        SELECT transaction_id, max(fraud_result) AS fraud_result, 'updated' AS origin
        FROM payments GROUP BY transaction_id
    ) USING (transaction_id)
"""

_MERGED_FEATURES = features_sql(f"({MERGE_NEW_PAYMENTS_SQL})")

REFRESH_CUSTOMER_FEATURES_SQL = (
    f"SELECT * EXCLUDE (mean_abs_amount) FROM {_MERGED_FEATURES}"
)

REFRESH_DECISIONS_SQL = f"""
    SELECT customer_id, was.risk_category AS old_category, was.credit_score AS old_score,
        fresh.risk_probability, fresh.risk_category, fresh.credit_score, fresh.recommended_limit,
        CASE WHEN was.risk_category IS NULL THEN 'added'
            WHEN fresh.risk_category IS NULL THEN 'removed'
            WHEN fresh.risk_category = was.risk_category THEN 'same'
            WHEN fresh.risk_probability > was.risk_probability THEN 'riskier'
            ELSE 'safer' END AS movement
    FROM ({SCORE_CUSTOMERS_SQL}) was
    FULL JOIN ({decisions_sql(_MERGED_FEATURES)}) fresh USING (customer_id)
"""
