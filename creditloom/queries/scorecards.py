"""Queries for the interpretable models on the 47 basic and behaviour variables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import materialise, new_scratch_dir, create_local_df
from creditloom.models import evidence, scorecards
from creditloom.operators.scorecard_variables import scorecard_matrix
from creditloom.operators.splits import with_outcomes
from creditloom.plans.scorecards import build_points_scorecard, study_scorecards
from creditloom.queries.features import (
    SCORECARD_MATRIX_SQL,
    SCORECARD_TABLES,
    load_variables,
)
from creditloom.schema import CUSTOMER, INPUTS, LABEL, PROBABILITY
from creditloom.sources.tables import load, table_location


def bic_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step of variable selection by the Bayesian information criterion (BIC)."""
    steps = scorecards.select_by_bic(*_load_examples(spark, data_dir))
    return create_local_df(spark, steps, scorecards.STEP_SCHEMA)


def scorecard_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients that show how the 47 variables affect default risk."""
    return scorecards.scorecard_coefficients(*_load_examples(spark, data_dir))


def compare_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three scorecards' holdout predictions and their lift over the traditional score."""
    output_dir = new_scratch_dir(spark, "study")
    report, predictions = study_scorecards(
        spark, *_input_locations(data_dir), output_dir
    )
    return predictions.join(F.broadcast(report), "model_name").select(
        "model_name",
        CUSTOMER,
        (F.col(LABEL) == 1).alias("defaulted"),
        F.col(PROBABILITY).alias("default_probability"),
        "variables",
        "roc_auc",
        "lift",
    )


def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable's weight of evidence (WoE) per quintile and its information value."""
    variables = load_variables(spark, data_dir)
    examples = materialise(
        with_outcomes(variables, load(spark, data_dir, "default_labels"))
    )
    woe_bins = evidence.fit_woe_bins(examples, variables.drop(CUSTOMER).columns)
    return evidence.build_woe_table(spark, woe_bins)


def points_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return WoE scorecard points and predicted risk for training and holdout customers."""
    output_dir = new_scratch_dir(spark, "points-scorecard")
    return build_points_scorecard(spark, *_input_locations(data_dir), output_dir)[
        "scores"
    ]


def _input_locations(data_dir: str) -> list[str]:
    return [
        table_location(data_dir, name) for name in (*SCORECARD_TABLES, "default_labels")
    ]


def _load_examples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    matrix = scorecard_matrix(load_variables(spark, data_dir))
    outcomes = load(spark, data_dir, "default_labels")
    return (
        materialise(with_outcomes(matrix.rows.select(CUSTOMER, INPUTS), outcomes)),
        matrix.names,
    )


WEIGHT_OF_EVIDENCE_SQL = f"""
    WITH cells AS (
        SELECT variable_name, round_even(raw_value * 1e6, 0) / 1e6 AS x, defaulted
        FROM ({SCORECARD_MATRIX_SQL}) JOIN default_labels USING (customer_id)
        WHERE defaulted IS NOT NULL
    ), quantiles AS (
        SELECT variable_name,
            list_sort(list_distinct(quantile_cont(x, [0.2, 0.4, 0.6, 0.8]))) AS cuts
        FROM cells GROUP BY variable_name
    ), bins AS (
        SELECT variable_name, cuts,
            CASE WHEN x IS NULL THEN 0 ELSE len([c FOR c IN cuts IF x > c])::INT + 1 END AS bin_no,
            count(*) AS customers, count(*) FILTER (defaulted) AS defaults
        FROM cells JOIN quantiles USING (variable_name) GROUP BY ALL
    ), shares AS (
        SELECT *, (customers - defaults + 0.5) / sum(customers - defaults) OVER same AS good,
            (defaults + 0.5) / sum(defaults) OVER same AS bad
        FROM bins WINDOW same AS (PARTITION BY variable_name)
    )
    SELECT variable_name, bin_no, CASE WHEN bin_no > 1 THEN cuts[bin_no - 1] END AS above,
        cuts[bin_no] AS up_to, customers, defaults, ln(good / bad) AS weight_of_evidence,
        sum((good - bad) * ln(good / bad)) OVER (PARTITION BY variable_name) AS information_value
    FROM shares
"""
