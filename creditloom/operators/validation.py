"""Model validation and monitoring: calibration, approval cutoffs and score stability.

Each report is one aggregation over a bounded range of probabilities or credit scores, so the
window functions that follow process only a few rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.schema import LABEL, PROBABILITY

# Additive smoothing for both counts of a score band; keeps the index finite if either is 0.
STABILITY_SMOOTHING = 0.5


def calibration(
    predictions: DataFrame, by: Sequence[str] = ("model_name",), bins: int = 10
) -> DataFrame:
    """Compare predicted and observed default rates in equal-width probability bins.

    Credit limits depend on the probability itself, so a model must be calibrated as well as rank
    correctly. ``z_score`` is observed minus expected defaults, in standard deviations. Empty bins
    are omitted.
    """
    probability = F.col(PROBABILITY)
    defaulted = F.col(LABEL)
    bin_no = F.least(F.floor(probability * bins) + 1, F.lit(bins)).cast("int")
    stddev = F.sqrt(F.sum(probability * (1 - probability)))
    return (
        predictions.filter(defaulted.isNotNull())
        .groupBy(*by, bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("customers"),
            F.avg(probability).alias("mean_probability"),
            F.avg(defaulted).alias("default_rate"),
            F.try_divide(F.sum(defaulted - probability), stddev).alias("z_score"),
        )
    )


def approval_cutoffs(decisions: DataFrame, band_width: int = 10) -> DataFrame:
    """Compute approval metrics using each non-empty score band's lower bound as the cutoff.

    ``decisions`` has a ``label`` where the outcome is known. ``separation`` is the rejection rate
    of defaulters minus that of non-defaulters; its maximum is the Kolmogorov-Smirnov statistic at
    this ``band_width``.
    """
    bands = decisions.groupBy(_score_band(band_width).alias("cutoff")).agg(
        F.count("*").alias("customers"),
        F.count_if(F.col(LABEL) == 1).alias("defaulters"),
        F.count_if(F.col(LABEL) == 0).alias("repayers"),
        F.sum("recommended_limit").alias("limits"),
    )

    def sum_approved(measure: str) -> Column:
        return F.sum(measure).over(Window.orderBy(F.desc("cutoff")))

    def approved_share(measure: str) -> Column:
        return F.try_divide(sum_approved(measure), _total(F.col(measure)))

    labelled_count = sum_approved("defaulters") + sum_approved("repayers")
    return bands.select(
        "cutoff",
        sum_approved("customers").alias("approved"),
        approved_share("customers").alias("approval_rate"),
        sum_approved("limits").alias("total_limit"),
        F.try_divide(sum_approved("defaulters"), labelled_count).alias("default_rate"),
        (approved_share("repayers") - approved_share("defaulters")).alias("separation"),
    )


def score_stability(
    training: DataFrame, serving: DataFrame, band_width: int = 50
) -> DataFrame:
    """Compare the credit score distributions of training and serving decisions by score band.

    ``stability_index`` is the population stability index (PSI) over all bands. By convention,
    under 0.1 is stable and over 0.25 calls for retraining.
    """
    combined = training.select("credit_score", F.lit(False).alias("is_serving")).union(
        serving.select("credit_score", F.lit(True))
    )
    bands = combined.groupBy(_score_band(band_width).alias("score_from")).agg(
        F.count_if(~F.col("is_serving")).alias("training_count"),
        F.count_if("is_serving").alias("serving_count"),
    )
    datasets = ("training", "serving")
    counts = {name: F.col(f"{name}_count") + STABILITY_SMOOTHING for name in datasets}
    shares = bands.withColumns(
        {f"{name}_share": n / _total(n) for name, n in counts.items()}
    )
    expected = F.col("training_share")
    actual = F.col("serving_share")
    return shares.withColumn(
        "stability_index", _total((actual - expected) * F.log(actual / expected))
    )


def _score_band(band_width: int) -> Column:
    return F.col("credit_score") - F.col("credit_score") % band_width


def _total(measure: Column) -> Column:
    return F.sum(measure).over(Window.partitionBy())
