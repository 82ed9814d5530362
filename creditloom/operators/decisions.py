"""Credit decisions derived from risk probabilities, and related reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.frames import stack_rows
from creditloom.functions.numbers import zero_if_null
from creditloom.functions.policy import (
    RISK_BANDS,
    credit_score,
    recommended_limit,
    risk_band,
)
from creditloom.schema import CUSTOMER, PROBABILITY

DECISION_COLUMNS = (PROBABILITY, "risk_category", "credit_score", "recommended_limit")

# Minimum traditional score that counts as good.
GOOD_BASIC_SCORE = 600


def make_credit_decisions(
    scored: DataFrame, keep_cols: Sequence[str] = (CUSTOMER,)
) -> DataFrame:
    """Return ``keep_cols`` plus decisions based on ``risk_probability`` and ``mean_abs_amount``."""
    probability = F.col(PROBABILITY)
    return scored.select(
        *keep_cols,
        PROBABILITY,
        risk_band(probability).alias("risk_category"),
        credit_score(probability).alias("credit_score"),
        recommended_limit(probability, F.col("mean_abs_amount")).alias(
            "recommended_limit"
        ),
    )


def band_summary(decisions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Summarise each risk band, including empty ones, with predicted and observed default rates."""

    def aggregate_band(band: str) -> dict:
        in_band = F.col("risk_category") == band
        defaulted = F.when(in_band, F.col("defaulted").cast("int"))
        return {
            "risk_category": F.lit(band),
            "customers": F.count_if(in_band),
            "mean_probability": F.avg(F.when(in_band, F.col(PROBABILITY))),
            "mean_score": F.avg(F.when(in_band, F.col("credit_score"))),
            "total_limit": zero_if_null(
                F.sum(F.when(in_band, F.col("recommended_limit")))
            ),
            "known": F.count(defaulted),
            "default_rate": F.avg(defaulted),
        }

    return decisions.join(outcomes, CUSTOMER, "left").agg(
        stack_rows(map(aggregate_band, RISK_BANDS))
    )


def score_disagreements(
    decisions: DataFrame, registrations: DataFrame, good_score: int = GOOD_BASIC_SCORE
) -> DataFrame:
    """Find low-risk customers with a poor traditional score and high-risk ones with a good one."""
    band = F.col("risk_category")
    is_good = F.col("basic_score") >= good_score
    finding = F.when(~is_good & (band == RISK_BANDS[0]), "better_than_score").when(
        is_good & (band == RISK_BANDS[-1]), "worse_than_score"
    )
    disagreements = decisions.join(registrations, CUSTOMER).filter(finding.isNotNull())
    return disagreements.select(
        CUSTOMER, finding.alias("finding"), "basic_score", PROBABILITY, "credit_score"
    )


def band_migrations(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Join each customer's old band and score to the new decision and classify the band change."""
    previous = old_df.select(
        CUSTOMER,
        F.col("risk_category").alias("old_category"),
        F.col("credit_score").alias("old_score"),
    )
    old_rank, new_rank = (
        F.array_position(F.lit(list(RISK_BANDS)), F.col(band))
        for band in ("old_category", "risk_category")
    )
    movement = (
        F.when(old_rank.isNull(), "added")
        .when(new_rank.isNull(), "removed")
        .when(new_rank > old_rank, "riskier")
        .when(new_rank < old_rank, "safer")
        .otherwise("same")
    )
    joined = previous.join(new_df.select(CUSTOMER, *DECISION_COLUMNS), CUSTOMER, "full")
    return joined.withColumn("movement", movement)
