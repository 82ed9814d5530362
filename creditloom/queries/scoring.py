"""Queries that score customers and requests with the model release in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import new_scratch_dir
from creditloom.functions.policy import credit_score, predicted_class
from creditloom.models.base import predict_all
from creditloom.models.release import Release
from creditloom.operators import decisions
from creditloom.operators.decisions import DECISION_COLUMNS, GOOD_BASIC_SCORE
from creditloom.plans import score
from creditloom.queries import building_block
from creditloom.queries.features import HISTORY_FEATURES, customer_features
from creditloom.queries.ingestion import APPLICANT_FEATURES
from creditloom.queries.preprocessing import inputs_sql
from creditloom.schema import CUSTOMER, PROBABILITY
from creditloom.sources.tables import load, table_location

# The saved model used for credit decisions, and the one used when interpretability is required.
DECIDING_MODEL = "boosted"
LINEAR_MODEL = "logistic"


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the whole customer base, and return the published decisions."""
    payments_path = table_location(data_dir, "payments")
    output_dir = new_scratch_dir(spark, "decisions")
    return score.score_customers(
        spark, payments_path, data_dir, output_dir, DECIDING_MODEL
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the JSON requests, and return a decision per applicant."""
    requests_path = table_location(data_dir, "api_requests")
    output_dir = new_scratch_dir(spark, "scored")
    decisions_df = score.score_requests(
        spark, requests_path, data_dir, output_dir, DECIDING_MODEL
    )
    return decisions_df.select(*score.APPLICANT_KEY, *DECISION_COLUMNS)


def predict_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's risk probability and predicted class for every customer."""
    release = Release(spark, data_dir)
    inputs = release.preprocessor.transform(customer_features(spark, data_dir))
    predictions = predict_all(release.models(), inputs, CUSTOMER)
    return predictions.withColumn("prediction", predicted_class(F.col(PROBABILITY)))


def credit_score_400_800(
    spark: SparkSession, data_dir: str, base: int = 400, span: int = 400
) -> DataFrame:
    """Score every customer with the linear model, on both a custom and the standard scale."""
    scorer = Release(spark, data_dir).scorer(LINEAR_MODEL)
    probability = F.col(PROBABILITY)
    return scorer.score(customer_features(spark, data_dir)).select(
        CUSTOMER,
        PROBABILITY,
        credit_score(probability, base, span).alias(f"score_{base}_{base + span}"),
        credit_score(probability).alias("credit_score"),
    )


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer counts, limits, and predicted and observed default rates by risk band."""
    outcomes = load(spark, data_dir, "default_labels")
    return decisions.band_summary(history_decisions(spark, data_dir), outcomes)


def score_disagreements(
    spark: SparkSession, data_dir: str, good_score: int = GOOD_BASIC_SCORE
) -> DataFrame:
    """Return the customers whose behavioural risk band contradicts their traditional score."""
    decisions_df = history_decisions(spark, data_dir)
    registrations = load(spark, data_dir, "registrations")
    return decisions.score_disagreements(decisions_df, registrations, good_score)


@building_block
def history_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``score_customers`` without publishing them."""
    scorer = Release(spark, data_dir).scorer(DECIDING_MODEL)
    return score.decide_on_history(load(spark, data_dir, "payments"), scorer)


def _predictions_sql(
    features: str, keys: str = "customer_id", models: str = "true"
) -> str:
    """Build SQL that scores ``features`` per ``keys`` with each saved model matching ``models``."""
    return f"""(
        WITH inputs AS {inputs_sql(features)}, steps AS (
            SELECT leaf_id, model_name, leaf_value, unnest(path, recursive := true)
            FROM saved_leaves WHERE {models}
        ), terms AS (
            SELECT {keys}, model_name, leaf_value AS term FROM inputs JOIN steps USING (input_name)
            GROUP BY {keys}, model_name, leaf_id, leaf_value
            HAVING bool_and((input_value <= threshold) = is_left)
            UNION ALL
            SELECT {keys}, model_name, weight * input_value
            FROM inputs JOIN saved_models ON kind = 'linear' AND {models}
        )
        SELECT {keys}, model_name, CASE WHEN kind = 'forest' THEN avg(term)
            ELSE 1 / (1 + exp(-intercept - sum(term))) END AS risk_probability
        FROM terms JOIN saved_models USING (model_name) GROUP BY {keys}, model_name, kind, intercept
    )"""


def decisions_sql(features: str, keys: str = "customer_id") -> str:
    """Build SQL for the credit decisions of ``DECIDING_MODEL`` on ``features``, per ``keys``."""
    predictions = _predictions_sql(
        features, f"{keys}, mean_abs_amount", "model_name = 'boosted'"
    )
    return f"""
        SELECT {keys}, risk_probability,
            CASE WHEN risk_probability < 0.2 THEN 'Low' WHEN risk_probability < 0.5 THEN 'Medium'
                ELSE 'High' END AS risk_category,
            floor(300 + (1 - risk_probability) * 550)::INT AS credit_score,
            round(greatest(mean_abs_amount * 10 * (1 - risk_probability), 500), 2)
                AS recommended_limit
        FROM {predictions}
    """


LINEAR_PREDICTIONS = _predictions_sql(
    HISTORY_FEATURES, models="model_name = 'logistic'"
)

SCORE_CUSTOMERS_SQL = decisions_sql(HISTORY_FEATURES)

SCORE_REQUESTS_SQL = decisions_sql(APPLICANT_FEATURES, "request_id, customer_id")

PREDICT_SAVED_MODELS_SQL = f"""
    SELECT *, (risk_probability > 0.5)::INT AS prediction FROM {_predictions_sql(HISTORY_FEATURES)}
"""

CREDIT_SCORE_400_800_SQL = f"""
    SELECT customer_id, risk_probability,
        floor(400 + (1 - risk_probability) * 400)::INT AS score_400_800,
        floor(300 + (1 - risk_probability) * 550)::INT AS credit_score
    FROM {LINEAR_PREDICTIONS}
"""

RISK_BAND_SUMMARY_SQL = f"""
    SELECT risk_category, count(customer_id) AS customers,
        avg(risk_probability) AS mean_probability, avg(credit_score) AS mean_score,
        coalesce(sum(recommended_limit), 0) AS total_limit,
        count(defaulted) AS known, avg(defaulted::INT) AS default_rate
    FROM (VALUES ('Low'), ('Medium'), ('High')) bands(risk_category)
    LEFT JOIN ({SCORE_CUSTOMERS_SQL}) USING (risk_category)
    LEFT JOIN default_labels USING (customer_id)
    GROUP BY risk_category
"""

SCORE_DISAGREEMENTS_SQL = f"""
    SELECT customer_id,
        CASE WHEN basic_score < 600 THEN 'better_than_score' ELSE 'worse_than_score' END AS finding,
        basic_score, risk_probability, credit_score
    FROM ({SCORE_CUSTOMERS_SQL}) JOIN registrations USING (customer_id)
    WHERE (basic_score < 600 AND risk_category = 'Low')
        OR (basic_score >= 600 AND risk_category = 'High')
"""
