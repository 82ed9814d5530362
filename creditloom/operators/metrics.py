"""Evaluation metrics for predictions with ``risk_probability``, true ``label`` and group columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.frames import materialise
from creditloom.functions.numbers import zero_if_null
from creditloom.functions.policy import predicted_class
from creditloom.operators.ordering import with_range_buckets
from creditloom.schema import LABEL, PROBABILITY

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def classification_metrics(
    predictions: DataFrame, by: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Compute confusion counts, accuracy, and class 1 precision, recall and F1 (0 if undefined)."""
    predicted = predicted_class(F.col(PROBABILITY)) == 1
    actual = F.col(LABEL) == 1
    counts = predictions.groupBy(*by).agg(
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & actual).alias("fn"),
        F.count_if(~predicted & ~actual).alias("tn"),
    )
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNTS)
    fractions = {
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return counts.withColumns(
        {name: zero_if_null(F.try_divide(*f)) for name, f in fractions.items()}
    )


def roc_auc(predictions: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Compute the exact ROC AUC, counting tied pairs as half; null if only one class is present.

    Rows are first aggregated by probability. Concordant pairs (a positive scored above a negative)
    are then counted within probability range buckets, and across buckets from their totals alone,
    so no task sorts an entire group.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")

    def count_negatives_below(order_col: str, *group_cols: str) -> Column:
        return (
            F.sum(negatives).over(Window.partitionBy(*group_cols).orderBy(order_col))
            - negatives
        )

    def sum_counts(
        df: DataFrame, concordant_pairs: Column, *group_cols: str
    ) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("positives", "negatives", "wins"))
        return df.withColumn("wins", concordant_pairs).groupBy(*group_cols).agg(*sums)

    counts_by_score = predictions.groupBy(*by, PROBABILITY).agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    )
    within_bucket_pairs = positives * (
        count_negatives_below(PROBABILITY, *by, "slice_no") + negatives / 2
    )
    bucket_totals = sum_counts(
        with_range_buckets(materialise(counts_by_score), *by, PROBABILITY),
        within_bucket_pairs,
        *by,
        "slice_no"
    )
    cross_bucket_pairs = positives.cast("double") * count_negatives_below(
        "slice_no", *by
    )
    auc = F.try_divide("wins", positives.cast("double") * negatives)
    return (
        sum_counts(bucket_totals, F.col("wins") + cross_bucket_pairs, *by)
        .withColumn("roc_auc", auc)
        .drop("wins")
    )


def evaluate(predictions: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Return confusion counts and all five metrics per group, computing predictions only once."""
    scored_df = materialise(predictions.select(*by, LABEL, PROBABILITY))
    metrics_df = classification_metrics(scored_df, by).join(
        roc_auc(scored_df, by), list(by)
    )
    return metrics_df.select(*by, *CONFUSION_COUNTS, *METRICS)
