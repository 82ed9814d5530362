"""Out-of-time backtest of how well a model trained on earlier applicants ranks later ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import materialise
from creditloom.functions.times import TimestampLike, as_timestamp
from creditloom.models.classifiers import Logistic
from creditloom.operators.metrics import evaluate
from creditloom.operators.point_in_time import features_as_of
from creditloom.operators.preprocessing import Preprocessor
from creditloom.operators.splits import with_outcomes
from creditloom.plans.score import APPLICANT_KEY
from creditloom.plans.train import fit_release
from creditloom.schema import CUSTOMER, PROBABILITY
from creditloom.sources.locations import join_path
from creditloom.sources.requests import (
    check_requests,
    deduplicate_requests,
    request_transactions,
)
from creditloom.sources.tables import publish_tables, read_table, read_transactions


def features_before_requests(
    transactions: DataFrame, raw_requests: DataFrame
) -> DataFrame:
    """Compute applicant features from the transactions before each valid request was received."""
    return features_as_of(
        transactions, materialise(_applications(raw_requests)), "received_at"
    )


def backtest(
    spark: SparkSession,
    transactions: str,
    requests: str,
    outcomes: str,
    cut_off: TimestampLike,
    output: str,
) -> DataFrame:
    """Fit a logistic model on customers who first applied before ``cut_off`` and test on the rest.

    Features are computed as of each customer's first request, and later applicants are excluded
    from all fitting to prevent leakage. Publishes ``model`` and, under ``results``, ``predictions``
    and per-period ``metrics``. Returns the predictions with their period's ROC AUC.
    """
    history = read_transactions(spark, transactions)
    outcomes_df = read_table(spark, outcomes, "outcomes")
    by_customer = _applications(read_table(spark, requests, "requests")).groupBy(
        CUSTOMER
    )
    first_requests = by_customer.agg(
        F.min(F.struct("received_at", "request_id")).alias("first")
    )
    labelled = materialise(
        with_outcomes(first_requests.select(CUSTOMER, "first.*"), outcomes_df)
    )
    is_test = F.col("received_at") >= as_timestamp(cut_off)
    features = materialise(features_as_of(history, labelled, "received_at"))
    examples = features.withColumn("is_test", is_test)

    train_df = examples.filter("NOT is_test")
    preprocessor = Preprocessor.fit(train_df)
    classifiers = {"logistic": Logistic()}
    inputs = preprocessor.transform(train_df)
    release = fit_release(inputs, preprocessor, classifiers, join_path(output, "model"))
    scored = release.scorer("logistic").score(examples)

    columns = (CUSTOMER, "request_id", "defaulted", "is_test", PROBABILITY)
    tables = {
        "predictions": scored.select(*columns),
        "metrics": evaluate(scored, ["is_test"]),
    }
    results = publish_tables(tables, join_path(output, "results"))
    auc_by_period = F.broadcast(results["metrics"].select("is_test", "roc_auc"))
    return (
        results["predictions"]
        .join(auc_by_period, "is_test")
        .select(*columns, "roc_auc")
    )


def _applications(raw_requests: DataFrame) -> DataFrame:
    accepted = request_transactions(check_requests(deduplicate_requests(raw_requests)))
    return accepted.select(*APPLICANT_KEY, "received_at").distinct()
