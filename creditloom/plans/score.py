"""Scoring jobs: credit decisions for the whole customer base and for a table of requests.

``models`` is the path to a registry or a single release. For a registry, the champion is used
unless ``model_name`` selects another model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import materialise
from creditloom.models.registry import load_scorer
from creditloom.models.release import Scorer
from creditloom.operators.decisions import make_credit_decisions
from creditloom.operators.explanations import explode_contributions
from creditloom.operators.features import applicant_features, scoring_features
from creditloom.schema import CUSTOMER, RFM_FEATURES
from creditloom.sources.requests import (
    REJECT_COLUMNS,
    check_requests,
    deduplicate_requests,
    request_transactions,
)
from creditloom.sources.tables import (
    publish_table,
    publish_tables,
    read_table,
    read_transactions,
)

APPLICANT_KEY = ("request_id", CUSTOMER)


def score_applicants(checked_requests: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the features, inputs and risk probability for each customer in each valid request."""
    return scorer.score(applicant_features(request_transactions(checked_requests)))


def request_outcomes(requests: DataFrame) -> DataFrame:
    """Validate deduplicated ``requests`` and compute applicant features without another shuffle.

    A valid request yields one feature row per applicant, with ``status`` 'ok'. A rejected request
    yields a single row with the rejection reason and request body.
    """
    is_rejected = F.col("status") != "ok"
    checked_requests = check_requests(requests).filter(
        ~is_rejected | (F.col("item_no") == 1)
    )
    checked_requests = checked_requests.withColumn(
        "body", F.when(is_rejected, F.col("body"))
    )
    return applicant_features(checked_requests, "status", "bad_fields", "body")


def select_applicants(processed_requests: DataFrame) -> DataFrame:
    """Select the applicant features from the output of ``request_outcomes``."""
    return processed_requests.filter("status = 'ok'").drop(
        "status", "bad_fields", "body"
    )


def select_rejects(processed_requests: DataFrame) -> DataFrame:
    """Select the rejected requests from the output of ``request_outcomes``."""
    return processed_requests.filter("status != 'ok'").selectExpr(*REJECT_COLUMNS)


def explain_applicants(applicants: DataFrame, scorer: Scorer) -> DataFrame:
    """Return one row per applicant and input, with that input's contribution to predicted risk."""
    explained = scorer.model.explain(scorer.preprocessor.transform(applicants))
    return explode_contributions(explained, scorer.preprocessor.names, *APPLICANT_KEY)


def decide_on_history(
    transactions: DataFrame, scorer: Scorer, as_of: str | None = None
) -> DataFrame:
    """Return one credit decision per customer based on their full transaction history."""
    return make_credit_decisions(scorer.score(scoring_features(transactions, as_of)))


def score_customers(
    spark: SparkSession,
    transactions: str,
    models: str,
    output: str,
    model_name: str | None = None,
    as_of: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Score every customer from the transaction history and publish the decision table."""
    scorer = load_scorer(spark, models, model_name)
    history = read_transactions(spark, transactions, file_format)
    return publish_table(decide_on_history(history, scorer, as_of), output)


def score_requests(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    model_name: str | None = None,
    explain: bool = True,
) -> DataFrame:
    """Score a table of JSON requests and return the credit decisions.

    Publishes ``decisions`` (including the recency, frequency and monetary features), ``rejects``
    and, if ``explain`` is true, each decision's per-input ``contributions``.
    """
    scorer = load_scorer(spark, models, model_name)
    raw_requests = read_table(spark, requests, "requests")
    processed_requests = materialise(
        request_outcomes(deduplicate_requests(raw_requests))
    )
    applicants = select_applicants(processed_requests)
    tables = {
        "decisions": make_credit_decisions(
            scorer.score(applicants), [*APPLICANT_KEY, "received_at", *RFM_FEATURES]
        ),
        "rejects": select_rejects(processed_requests),
    }
    if explain:
        tables["contributions"] = explain_applicants(applicants, scorer)
    return publish_tables(tables, output)["decisions"]
