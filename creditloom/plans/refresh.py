"""Jobs that apply a feed of new and corrected transactions to stored tables.

Each job publishes a new table version, so the previous one stays readable until the write
completes. The jobs are idempotent: reapplying a feed produces the same rows.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.registry import load_scorer
from creditloom.operators.decisions import band_migrations, make_credit_decisions
from creditloom.operators.features import scoring_features
from creditloom.operators.feed import Upsert
from creditloom.sources.tables import publish_table, read_table, read_transactions


def merge_feed(spark: SparkSession, history: str, feed: str, output: str) -> DataFrame:
    """Upsert the feed's latest version of each transaction into the history and publish it."""
    return publish_table(_build_upsert(spark, history, feed).merged(), output)


def store_features(
    spark: SparkSession, transactions: str, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish a feature table from a transaction history, for later incremental refreshes."""
    history = read_transactions(spark, transactions, file_format)
    return publish_table(scoring_features(history), output)


def refresh_features(
    spark: SparkSession, history: str, feed: str, features: str
) -> DataFrame:
    """Insert, update and delete the stored feature rows affected by a feed.

    ``history`` must hold the pre-feed transactions that the stored table was computed from.
    """
    stored_features = read_table(spark, features, "stored features")
    return publish_table(
        _build_upsert(spark, history, feed).refresh(stored_features), features
    )


def score_features(
    spark: SparkSession,
    features: str,
    models: str,
    output: str,
    model_name: str | None = None,
) -> DataFrame:
    """Publish a credit decision for each customer in a stored feature table."""
    scorer = load_scorer(spark, models, model_name)
    stored_features = read_table(spark, features, "stored features")
    return publish_table(make_credit_decisions(scorer.score(stored_features)), output)


def refresh_decisions(
    spark: SparkSession,
    features: str,
    models: str,
    decisions: str,
    model_name: str | None = None,
) -> DataFrame:
    """Recompute stored decisions from a refreshed feature table and return risk band migrations.

    Recency changes for every customer, so all are rescored. Decisions for customers no longer in
    the feature table are dropped.
    """
    previous_decisions = read_table(spark, decisions, "stored decisions")
    return band_migrations(
        previous_decisions,
        score_features(spark, features, models, decisions, model_name),
    )


def apply_feed(
    spark: SparkSession,
    history: str,
    feed: str,
    features: str,
    models: str,
    decisions: str,
    output: str,
    model_name: str | None = None,
) -> DataFrame:
    """Refresh features and decisions, publish the merged history and return risk band migrations.

    The history is published last because the refresh needs its pre-feed state. This lets ``output``
    be the location where an earlier run published ``history``, and makes it safe to retry a run
    interrupted at any point.
    """
    upsert = _build_upsert(spark, history, feed)
    publish_table(
        upsert.refresh(read_table(spark, features, "stored features")), features
    )
    migrations = refresh_decisions(spark, features, models, decisions, model_name)
    publish_table(upsert.merged(), output)
    return migrations


def _build_upsert(spark: SparkSession, history: str, feed: str) -> Upsert:
    return Upsert(read_transactions(spark, history), read_table(spark, feed, "feed"))
