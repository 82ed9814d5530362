"""Queries that evaluate the saved models against known defaults and measure score drift."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import new_scratch_dir, create_local_df
from creditloom.models.base import predict_all
from creditloom.models.registry import format_settings
from creditloom.models.release import Release
from creditloom.operators import metrics, validation
from creditloom.operators.decisions import make_credit_decisions
from creditloom.operators.splits import with_outcomes
from creditloom.plans.score import decide_on_history, score_applicants
from creditloom.plans.validate import evaluate_release
from creditloom.queries.features import customer_features
from creditloom.queries.ingestion import checked_requests
from creditloom.queries.scoring import (
    DECIDING_MODEL,
    PREDICT_SAVED_MODELS_SQL,
    SCORE_CUSTOMERS_SQL,
    SCORE_REQUESTS_SQL,
    history_decisions,
)
from creditloom.schema import LABEL
from creditloom.sources.tables import load, table_location


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's confusion matrix counts, accuracy, precision, recall and F1."""
    return _evaluate_saved_models(
        spark, data_dir, metrics.classification_metrics
    ).fillna(0)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's exact ROC AUC against known defaults."""
    auc_df = _evaluate_saved_models(spark, data_dir, metrics.roc_auc)
    return auc_df.fillna(0, ["positives", "negatives"])


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the saved models' parameters and metrics in a ledger, and return those records."""
    input_paths = (
        table_location(data_dir, name) for name in ("payments", "default_labels")
    )
    records = evaluate_release(
        spark, *input_paths, data_dir, new_scratch_dir(spark, "registry")
    )
    parameters = format_settings(F.col("parameters")).alias("parameters")
    return records.select(
        "model_name", "run_order", parameters, *metrics.METRICS, "is_best"
    )


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's probabilities with observed default rates in ten bins."""
    return validation.calibration(
        _predict_labelled_customers(spark, data_dir, Release(spark, data_dir))
    )


def approval_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of approved customers and their default rate at each score cutoff."""
    decisions_df = history_decisions(spark, data_dir)
    outcomes = load(spark, data_dir, "default_labels")
    return validation.approval_cutoffs(with_outcomes(decisions_df, outcomes, "left"))


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population stability index (PSI) of applicant versus historical credit scores."""
    scorer = Release(spark, data_dir).scorer(DECIDING_MODEL)
    customers = decide_on_history(load(spark, data_dir, "payments"), scorer)
    applicants = make_credit_decisions(
        score_applicants(checked_requests(spark, data_dir), scorer)
    )
    return validation.score_stability(customers, applicants)


def _predict_labelled_customers(
    spark: SparkSession, data_dir: str, release: Release
) -> DataFrame:
    outcomes = load(spark, data_dir, "default_labels")
    labelled_df = with_outcomes(customer_features(spark, data_dir), outcomes)
    return predict_all(
        release.models(), release.preprocessor.transform(labelled_df), LABEL
    )


def _evaluate_saved_models(
    spark: SparkSession, data_dir: str, judge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the metrics from ``judge`` for every saved model, with nulls if no labels exist."""
    release = Release(spark, data_dir)
    model_metrics = judge(_predict_labelled_customers(spark, data_dir, release))
    model_names = create_local_df(
        spark, [(name,) for name in release.catalogue], "model_name string"
    )
    return model_names.join(F.broadcast(model_metrics), "model_name", "left")


_JUDGED = f"""(
    SELECT * FROM saved_models LEFT JOIN (
        SELECT * FROM ({PREDICT_SAVED_MODELS_SQL}) JOIN default_labels USING (customer_id)
        WHERE defaulted IS NOT NULL
    ) USING (model_name)
)"""

CLASSIFICATION_METRICS_SQL = f"""
    SELECT *, (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy,
        tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM (
        SELECT model_name,
            count(*) FILTER (prediction = 1 AND defaulted) AS tp,
            count(*) FILTER (prediction = 1 AND NOT defaulted) AS fp,
            count(*) FILTER (prediction = 0 AND defaulted) AS fn,
            count(*) FILTER (prediction = 0 AND NOT defaulted) AS tn
        FROM {_JUDGED} GROUP BY model_name
    )
"""

ROC_AUC_SQL = f"""
    SELECT model_name,
        count(*) FILTER (defaulted) AS positives, count(*) FILTER (NOT defaulted) AS negatives,
        (sum(mid_rank) FILTER (defaulted) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY model_name ORDER BY risk_probability)
            + (count(*) OVER (PARTITION BY model_name, risk_probability) - 1) / 2 AS mid_rank
        FROM {_JUDGED}
    ) GROUP BY model_name
"""

RUN_LEDGER_SQL = f"""
    SELECT model_name, run_order,
        coalesce(array_to_string([
            member || '=' || json_extract_string(settings, member)
            FOR member IN list_sort(json_keys(settings))
        ], ','), '') AS parameters,
        accuracy, "precision", recall, f1, roc_auc,
        coalesce(roc_auc > 0, false)
            AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, run_order) = 1 AS is_best
    FROM saved_models JOIN ({CLASSIFICATION_METRICS_SQL}) USING (model_name)
    JOIN ({ROC_AUC_SQL}) USING (model_name)
"""

MODEL_CALIBRATION_SQL = f"""
    SELECT model_name, least(floor(risk_probability * 10) + 1, 10)::INT AS bin_no,
        count(*) AS customers, avg(risk_probability) AS mean_probability,
        avg(defaulted::INT) AS default_rate,
        sum(defaulted::INT - risk_probability)
            / nullif(sqrt(sum(risk_probability * (1 - risk_probability))), 0) AS z_score
    FROM {_JUDGED} WHERE defaulted IS NOT NULL GROUP BY model_name, bin_no
"""

APPROVAL_CUTOFFS_SQL = f"""
    WITH judged AS (FROM ({SCORE_CUSTOMERS_SQL}) LEFT JOIN default_labels USING (customer_id))
    SELECT cutoff, count(*) AS approved, count(*) / (SELECT count(*) FROM judged) AS approval_rate,
        sum(recommended_limit) AS total_limit, avg(defaulted::INT) AS default_rate,
        count(*) FILTER (NOT defaulted) / (SELECT nullif(count_if(NOT defaulted), 0) FROM judged)
            - count(*) FILTER (defaulted) / (SELECT nullif(count_if(defaulted), 0) FROM judged)
            AS separation
    FROM (SELECT DISTINCT credit_score // 10 * 10 AS cutoff FROM judged)
    JOIN judged ON credit_score >= cutoff GROUP BY cutoff
"""

SCORE_STABILITY_SQL = f"""
    SELECT *, sum((serving_share - training_share) * ln(serving_share / training_share)) OVER ()
        AS stability_index
    FROM (
        SELECT credit_score // 50 * 50 AS score_from,
            count(*) FILTER (side = 'training') AS training_count,
            count(*) FILTER (side = 'serving') AS serving_count,
            (training_count + 0.5) / sum(training_count + 0.5) OVER () AS training_share,
            (serving_count + 0.5) / sum(serving_count + 0.5) OVER () AS serving_share
        FROM (
            SELECT credit_score, 'training' AS side FROM ({SCORE_CUSTOMERS_SQL})
            UNION ALL SELECT credit_score, 'serving' FROM ({SCORE_REQUESTS_SQL})
        ) GROUP BY score_from
    )
"""
