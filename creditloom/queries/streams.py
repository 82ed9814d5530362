"""Queries that read a table as a stream and return the streaming job's output."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.frames import new_scratch_dir
from creditloom.models.release import Release
from creditloom.operators.decisions import DECISION_COLUMNS
from creditloom.plans.score import APPLICANT_KEY
from creditloom.queries.features import clean_sql
from creditloom.queries.ingestion import VALIDATE_REQUESTS_SQL
from creditloom.queries.scoring import DECIDING_MODEL, SCORE_REQUESTS_SQL
from creditloom.sources.tables import table_location
from creditloom.streaming.payments import CustomerFeatures, HourlyVolume, LatestPayments
from creditloom.streaming.requests import DecisionMonitor, RequestScoring


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream, and return the final decision table."""
    scorer = Release(spark, data_dir).scorer(DECIDING_MODEL)
    job = RequestScoring(
        spark, new_scratch_dir(spark, "request-scoring"), scorer, explain=False
    )
    return job.run(table_location(data_dir, "api_requests")).decisions.read()


def stream_explained_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream, and return decisions with each input's log-odds contribution."""
    scorer = Release(spark, data_dir).scorer(DECIDING_MODEL)
    job = RequestScoring(spark, new_scratch_dir(spark, "explained-decisions"), scorer)
    job.run(table_location(data_dir, "api_requests"))
    joined_df = job.contributions.read().join(job.decisions.read(), list(APPLICANT_KEY))
    return joined_df.select(
        *APPLICANT_KEY, "input_name", *DECISION_COLUMNS, "contribution", "base_value"
    )


def stream_decision_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily scoring metrics: request, rejection and risk band counts, and mean risk."""
    scorer = Release(spark, data_dir).scorer(DECIDING_MODEL)
    job = DecisionMonitor(spark, new_scratch_dir(spark, "decision-monitor"), scorer)
    return job.run(table_location(data_dir, "api_requests")).days()


def stream_merge_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feed deliveries, and return the latest version of each transaction."""
    job = LatestPayments(spark, new_scratch_dir(spark, "latest-payments"))
    return job.run(table_location(data_dir, "new_payments")).transactions.read()


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions, and return each customer's final features."""
    job = CustomerFeatures(spark, new_scratch_dir(spark, "customer-features"))
    return job.run(table_location(data_dir, "payments")).features()


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions, and return volume and fraud counts per hour and channel."""
    job = HourlyVolume(spark, new_scratch_dir(spark, "hourly-volume"))
    return job.run(table_location(data_dir, "payments")).hours.read()


_REQUEST_ARRIVALS_SQL = "(SELECT DISTINCT request_id, received_at FROM api_requests)"

TIMED_DECISIONS_SQL = f"""
    SELECT request_id, customer_id, received_at,
        risk_probability, risk_category, credit_score, recommended_limit
    FROM ({SCORE_REQUESTS_SQL}) JOIN {_REQUEST_ARRIVALS_SQL} USING (request_id)
"""

DAILY_DECISIONS_SQL = f"""
    SELECT make_timestamp(epoch_us(received_at))::DATE AS request_date,
        count(DISTINCT request_id) AS requests, count(*) FILTER (status <> 'ok') AS rejected,
        count(*) FILTER (risk_category = 'Low') AS low_count,
        count(*) FILTER (risk_category = 'Medium') AS medium_count,
        count(*) FILTER (risk_category = 'High') AS high_count,
        avg(risk_probability) AS mean_probability
    FROM {_REQUEST_ARRIVALS_SQL} JOIN ({VALIDATE_REQUESTS_SQL}) USING (request_id)
    LEFT JOIN ({SCORE_REQUESTS_SQL}) USING (request_id)
    GROUP BY request_date
"""

HOURLY_VOLUME_SQL = f"""
    SELECT to_timestamp(epoch(date_trunc('hour', utc_time))) AS hour_start,
        coalesce(channel_id, 'missing') AS channel_id, count(*) AS row_count,
        coalesce(sum(amount) FILTER (amount > 0), 0) AS positive_amount,
        count(*) FILTER (fraud_result = 1) AS fraud_count
    FROM {clean_sql("payments")} WHERE utc_time IS NOT NULL GROUP BY 1, 2
"""
