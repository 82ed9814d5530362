"""Queries that explain model predictions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import materialise, new_scratch_dir, create_local_df
from creditloom.functions.inputs import InputExpressions
from creditloom.functions.policy import risk_direction
from creditloom.models.linear import LinearModel
from creditloom.models.release import Release
from creditloom.operators import explanations
from creditloom.operators.explanations import explode_contributions, input_importance
from creditloom.operators.preprocessing import explode_inputs
from creditloom.plans import explain
from creditloom.plans.score import APPLICANT_KEY
from creditloom.queries.features import HISTORY_FEATURES, customer_features
from creditloom.queries.ingestion import request_features
from creditloom.queries.preprocessing import inputs_sql
from creditloom.queries.scoring import DECIDING_MODEL, LINEAR_MODEL, LINEAR_PREDICTIONS
from creditloom.schema import CUSTOMER, INPUTS
from creditloom.sources.tables import table_location


def explain_request_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input's log-odds contribution to the decision for each request."""
    release = Release(spark, data_dir)
    inputs_df = release.preprocessor.transform(request_features(spark, data_dir))
    explained_df = release.model(DECIDING_MODEL).explain(inputs_df)
    return explode_contributions(
        explained_df, release.preprocessor.names, *APPLICANT_KEY
    )


def explain_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four models and return each input's contribution to each request's predicted risk."""
    input_paths = (
        table_location(data_dir, name) for name in ("payments", "api_requests")
    )
    return explain.train_and_explain(
        spark, *input_paths, new_scratch_dir(spark, "explained")
    )


def explain_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each customer's random forest probability into per-input contributions."""
    release, inputs_df = _customer_inputs(spark, data_dir)
    explained_df = release.model("forest").explain(inputs_df)
    return explode_contributions(explained_df, release.preprocessor.names, CUSTOMER)


def explain_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's log-odds contributions relative to the average customer."""
    release, inputs_df = _customer_inputs(spark, data_dir)
    explained_df = release.model(LINEAR_MODEL).explain_against_average(
        materialise(inputs_df)
    )
    names = release.preprocessor.names
    values = InputExpressions(explained_df).dense
    exploded_inputs = explode_inputs(
        names, input_value=values, contribution="contributions"
    )
    return explained_df.select(CUSTOMER, exploded_inputs, "base_value")


def key_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the linear model's inputs by mean absolute contribution, with their risk direction."""
    release, inputs_df = _customer_inputs(spark, data_dir)
    names = release.preprocessor.names
    explained_df = LinearModel(0.0, release.weights).explain_against_average(
        materialise(inputs_df)
    )
    importance_df = input_importance(explode_contributions(explained_df, names), by=[])
    weights_df = create_local_df(
        spark, zip(names, release.weights), "input_name string, weight double"
    )
    return importance_df.join(F.broadcast(weights_df), "input_name").select(
        "input_name",
        "weight",
        risk_direction(F.col("weight")).alias("direction"),
        "mean_abs_contribution",
        "place",
    )


def tree_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved tree model's inputs by mean absolute contribution across all customers."""
    release, inputs_df = _customer_inputs(spark, data_dir)
    matrix_df = materialise(inputs_df.select(INPUTS))
    names = release.preprocessor.names
    contribution_dfs = (
        explode_contributions(model.explain(matrix_df), names).withColumn(
            "model_name", F.lit(name)
        )
        for name, model in release.models().items()
        if model.kind != "linear"
    )
    return input_importance(reduce(DataFrame.unionByName, contribution_dfs))


def decision_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three risk factors for each customer the linear model rates high risk."""
    release, inputs_df = _customer_inputs(spark, data_dir)
    model = release.model(LINEAR_MODEL)
    explained_df = model.explain_against_average(materialise(model.predict(inputs_df)))
    return explanations.decision_reasons(explained_df, release.preprocessor.names)


def _customer_inputs(spark: SparkSession, data_dir: str) -> tuple[Release, DataFrame]:
    release = Release(spark, data_dir)
    inputs_df = release.preprocessor.transform(customer_features(spark, data_dir))
    return release, inputs_df.select(CUSTOMER, INPUTS)


EXPLAIN_LINEAR_SQL = f"""
    SELECT customer_id, input_name, input_value, weight * (input_value - typical) AS contribution,
        (SELECT intercept FROM saved_models WHERE model_name = 'logistic')
            + sum(weight * typical) OVER (PARTITION BY customer_id) AS base_value
    FROM (
        SELECT *, avg(input_value) OVER (PARTITION BY input_name) AS typical
        FROM {inputs_sql(HISTORY_FEATURES)}
    )
"""

KEY_PREDICTORS_SQL = f"""
    SELECT input_name, weight,
        CASE WHEN weight > 0 THEN 'raises' WHEN weight < 0 THEN 'lowers' ELSE 'none' END
            AS direction,
        avg(abs(contribution)) AS mean_abs_contribution,
        row_number() OVER (ORDER BY round(avg(abs(contribution)), 9) DESC, input_name)::INT AS place
    FROM ({EXPLAIN_LINEAR_SQL}) JOIN saved_inputs USING (input_name) GROUP BY input_name, weight
"""

DECISION_REASONS_SQL = f"""
    SELECT customer_id, row_number() OVER (
            PARTITION BY customer_id ORDER BY round(contribution, 9) DESC, input_name
        )::INT AS place, input_name, contribution, risk_probability
    FROM ({EXPLAIN_LINEAR_SQL}) JOIN {LINEAR_PREDICTIONS} USING (customer_id)
    WHERE risk_probability >= 0.5 AND round(contribution, 9) > 0
    QUALIFY place <= 3
"""
