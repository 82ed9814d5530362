"""Jobs that fit interpretable scorecards on the 47 basic and behavioural variables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import materialise
from creditloom.models.evidence import PointsScorecard
from creditloom.models.scorecards import Comparison, compare_scorecards
from creditloom.operators.metrics import evaluate
from creditloom.operators.scorecard_variables import all_variables, scorecard_matrix
from creditloom.operators.splits import stratified_split, with_outcomes
from creditloom.schema import CUSTOMER, INPUTS, PROBABILITY, SEED
from creditloom.sources.tables import (
    publish_table,
    publish_tables,
    read_table,
    read_transactions,
)


def study_scorecards(
    spark: SparkSession,
    transactions: str,
    registrations: str,
    cards: str,
    outcomes: str,
    output: str,
    seed: int = SEED,
) -> Comparison:
    """Publish a three-row report on how much behavioural variables improve the traditional score."""
    outcomes_df = read_table(spark, outcomes, "outcomes")
    matrix = scorecard_matrix(
        _load_variables(spark, transactions, registrations, cards)
    )
    examples = materialise(
        with_outcomes(matrix.rows.select(CUSTOMER, INPUTS), outcomes_df)
    )
    report, predictions = compare_scorecards(examples, matrix.names, seed=seed)
    return Comparison(publish_table(report.coalesce(1), output), predictions)


def build_points_scorecard(
    spark: SparkSession,
    transactions: str,
    registrations: str,
    cards: str,
    outcomes: str,
    output: str,
    seed: int = SEED,
) -> dict[str, DataFrame]:
    """Fit a points scorecard on 80% of the customers with observed outcomes.

    Publishes and returns the ``card``, ``scores`` for all labelled customers and holdout ``metrics``.
    """
    outcomes_df = read_table(spark, outcomes, "outcomes")
    variables = _load_variables(spark, transactions, registrations, cards)
    split_df = stratified_split(
        materialise(with_outcomes(variables, outcomes_df)), seed=seed
    )
    scorecard = PointsScorecard.fit(
        split_df.filter("NOT is_test"), variables.drop(CUSTOMER).columns
    )
    scored = scorecard.score(split_df)
    tables = {
        "card": scorecard.to_frame(spark).coalesce(1),
        "scores": scored.select(
            CUSTOMER, "defaulted", "is_test", PROBABILITY, "points"
        ),
        "metrics": evaluate(
            scored.filter("is_test").withColumn("model_name", F.lit("points"))
        ),
    }
    return publish_tables(tables, output)


def _load_variables(
    spark: SparkSession, transactions: str, registrations: str, cards: str
) -> DataFrame:
    return all_variables(
        read_transactions(spark, transactions),
        read_table(spark, registrations, "registrations"),
        read_table(spark, cards, "bank cards"),
    )
