"""Summaries of model explanations, built from the ``contributions`` array and ``base_value``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.policy import HIGH_RISK_THRESHOLD
from creditloom.operators.preprocessing import explode_inputs
from creditloom.schema import CUSTOMER, PROBABILITY

# Round contributions before ranking so that floating-point noise cannot break ties.
RANKING_DECIMALS = 9


def explode_contributions(
    explained_df: DataFrame, input_names: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Explode each explained row into one row per model input, including zero contributions."""
    return explained_df.select(
        *keep_cols,
        explode_inputs(input_names, contribution="contributions"),
        "base_value"
    )


def input_importance(
    contributions: DataFrame, by: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Compute each input's mean and mean absolute contribution; ``place`` ranks by the latter."""
    means = contributions.groupBy(*by, "input_name").agg(
        F.avg("contribution").alias("mean_contribution"),
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
    )
    importance = F.round("mean_abs_contribution", RANKING_DECIMALS)
    rank_window = Window.partitionBy(*by).orderBy(importance.desc(), "input_name")
    return means.withColumn("place", F.row_number().over(rank_window))


def decision_reasons(
    explained_df: DataFrame, input_names: Sequence[str], max_reasons: int = 3
) -> DataFrame:
    """Return each high-risk customer's top risk-increasing inputs, ranked by sorting an array."""

    def build_candidate(name: Column, contribution: Column) -> Column:
        sort_key = -F.round(contribution, RANKING_DECIMALS)
        return F.struct(
            sort_key.alias("weakness"),
            name.alias("input_name"),
            contribution.alias("contribution"),
        )

    candidates = F.zip_with(F.lit(list(input_names)), "contributions", build_candidate)
    sorted_reasons = F.sort_array(
        F.filter(candidates, lambda reason: reason["weakness"] < 0)
    )
    ranked_df = explained_df.filter(F.col(PROBABILITY) >= HIGH_RISK_THRESHOLD).select(
        CUSTOMER, PROBABILITY, F.posexplode(F.slice(sorted_reasons, 1, max_reasons))
    )
    rank = (F.col("pos") + 1).alias("place")
    return ranked_df.select(
        CUSTOMER, rank, "col.input_name", "col.contribution", PROBABILITY
    )
