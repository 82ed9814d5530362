"""Lending policy: maps a default probability to a risk band, credit score and credit limit.

Null probabilities propagate, so an unscored customer is never assigned a band or a limit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk bands from lowest to highest risk, and the inclusive lower bounds of Medium and High.
RISK_BANDS = ("Low", "Medium", "High")
MEDIUM_RISK_THRESHOLD = 0.2
HIGH_RISK_THRESHOLD = 0.5

# Standard credit scores range from 300 to 850.
SCORE_BASE = 300
SCORE_RANGE = 550

# At zero risk, the limit is 10x the mean absolute transaction amount. The minimum always applies.
LIMIT_MULTIPLIER = 10
MINIMUM_LIMIT = 500.0

# A classifier predicts default above this probability.
CLASS_THRESHOLD = 0.5


def predicted_class(probability: Column) -> Column:
    """Return 1 for a predicted default, otherwise 0."""
    return (probability > CLASS_THRESHOLD).cast("int")


def risk_band(probability: Column) -> Column:
    """Map a default probability to its risk band name."""
    low, medium, high = RISK_BANDS
    return (
        F.when(probability < MEDIUM_RISK_THRESHOLD, low)
        .when(probability < HIGH_RISK_THRESHOLD, medium)
        .when(probability.isNotNull(), high)
    )


def credit_score(
    probability: Column, base: int = SCORE_BASE, span: int = SCORE_RANGE
) -> Column:
    """Return an integer score from ``base`` (certain default) to ``base + span`` (no risk)."""
    return F.floor(base + (1 - probability) * span).cast("int")


def recommended_limit(probability: Column, mean_abs_amount: Column) -> Column:
    """Return the credit limit rounded to cents, or the minimum if the mean amount is null."""
    limit = F.greatest(
        mean_abs_amount * LIMIT_MULTIPLIER * (1 - probability), F.lit(MINIMUM_LIMIT)
    )
    return F.when(probability.isNotNull(), F.bround(limit, 2))


def risk_direction(weight: Column) -> Column:
    """Map the sign of a feature weight to its effect on risk: 'raises', 'lowers' or 'none'."""
    return (
        F.when(weight > 0, "raises")
        .when(weight < 0, "lowers")
        .when(weight == 0, "none")
    )
