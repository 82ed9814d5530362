"""Jobs that validate saved models against observed outcomes and check applicants for drift."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.frames import materialise
from creditloom.models.registry import (
    Registry,
    select_best_model,
    judge_release,
    load_scorer,
)
from creditloom.models.release import Release
from creditloom.operators.decisions import band_summary, make_credit_decisions
from creditloom.operators.features import customer_features, scoring_features
from creditloom.operators.profiling import feature_drift
from creditloom.operators.splits import with_outcomes
from creditloom.operators.validation import (
    approval_cutoffs,
    calibration,
    score_stability,
)
from creditloom.plans.score import score_applicants
from creditloom.schema import INPUTS
from creditloom.sources.requests import check_requests, deduplicate_requests
from creditloom.sources.tables import publish_tables, read_table, read_transactions


def evaluate_release(
    spark: SparkSession, transactions: str, outcomes: str, release: str, registry: str
) -> DataFrame:
    """Evaluate a release's models on observed outcomes, record the results and promote the best."""
    saved_release = Release(spark, release)
    features = customer_features(read_transactions(spark, transactions))
    labelled = with_outcomes(features, read_table(spark, outcomes, "outcomes"))
    results = judge_release(
        saved_release, saved_release.preprocessor.transform(labelled)
    )
    return Registry(spark, registry).record(
        saved_release, results, select_best_model(results)
    )


def validate_model(
    spark: SparkSession,
    transactions: str,
    outcomes: str,
    requests: str,
    models: str,
    output: str,
    model_name: str | None = None,
) -> dict[str, DataFrame]:
    """Publish the periodic validation report for the production model and return its tables.

    ``risk_bands``, ``calibration`` and ``cutoffs`` compare decisions for the customer base with
    observed outcomes. ``score_stability`` and ``feature_drift`` compare that base with applicants.
    """
    scorer = load_scorer(spark, models, model_name)
    outcomes_df = read_table(spark, outcomes, "outcomes")
    checked_requests = check_requests(
        deduplicate_requests(read_table(spark, requests, "requests"))
    )
    history = read_transactions(spark, transactions)
    customers = materialise(scorer.score(scoring_features(history)).drop(INPUTS))
    applicants = materialise(score_applicants(checked_requests, scorer).drop(INPUTS))

    decisions = make_credit_decisions(customers)
    decisions_with_outcomes = with_outcomes(decisions, outcomes_df, "left")
    report_tables = {
        "risk_bands": band_summary(decisions, outcomes_df),
        "calibration": calibration(decisions_with_outcomes, by=[]),
        "cutoffs": approval_cutoffs(decisions_with_outcomes),
        "score_stability": score_stability(
            decisions, make_credit_decisions(applicants)
        ),
        "feature_drift": feature_drift(customers, applicants),
    }
    return publish_tables(report_tables, output)
