"""Queries that prepare training data, and fit, tune and compare models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import materialise, new_scratch_dir
from creditloom.models.classifiers import Classifier, Logistic
from creditloom.models.registry import format_settings
from creditloom.models.stages import FeatureTransformer, InputEncoder, RiskLabeller
from creditloom.models.tuning import LOGISTIC_GRID, TREE_GRID
from creditloom.operators import splits
from creditloom.plans import backtest, end_to_end, prepare, retrain, train
from creditloom.queries.scoring import DECIDING_MODEL
from creditloom.schema import CUSTOMER, PROBABILITY
from creditloom.sources.tables import load, table_location


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job, and return the labelled customer table."""
    payments_path = table_location(data_dir, "payments")
    return prepare.prepare_training_data(
        spark, payments_path, new_scratch_dir(spark, "prepared")
    )


def train_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation and training jobs, and return metrics for the four classifiers."""
    prepared_dir = new_scratch_dir(spark, "prepared")
    prepare.prepare_training_data(
        spark, table_location(data_dir, "payments"), prepared_dir
    )
    return train.train_and_select_model(
        spark, prepared_dir, new_scratch_dir(spark, "registry")
    )


def prepare_train_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the history, train and select a model, and return its decisions on the requests."""
    input_paths = (
        table_location(data_dir, name) for name in ("payments", "api_requests")
    )
    return end_to_end.prepare_train_serve(
        spark, *input_paths, new_scratch_dir(spark, "end-to-end")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random, stratified 80/20 train/test split of labelled customers with payments."""
    customers = load(spark, data_dir, "payments").select(CUSTOMER).distinct()
    labelled_df = materialise(
        splits.with_outcomes(customers, load(spark, data_dir, "default_labels"))
    )
    return splits.stratified_split(labelled_df).select(CUSTOMER, "defaulted", "is_test")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regularised logistic regression, and return its predictions of default."""
    return _train_on_defaults(spark, data_dir, "logistic")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest, and return its predictions of default."""
    return _train_on_defaults(spark, data_dir, "forest")


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train shallow boosted trees, and return their predictions of default."""
    return _train_on_defaults(spark, data_dir, "boosted")


def train_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train deeper boosted trees with a higher learning rate, and return predictions of default."""
    return _train_on_defaults(spark, data_dir, "boosted_deep")


def train_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the proxy label without the three features that define it."""
    payments_path = table_location(data_dir, "payments")
    return train.train_without_leakage(
        spark, payments_path, new_scratch_dir(spark, "without-leakage")
    )


def grid_search_logistic(
    spark: SparkSession, data_dir: str, candidates: Sequence[Logistic] = LOGISTIC_GRID
) -> DataFrame:
    """Return the five-fold cross-validated ROC AUC per penalty. Refit and save the best model."""
    trials = _tune(spark, data_dir, candidates, folds=5)
    c = F.col("settings")["c"].cast("double").alias("c")
    return trials.select("candidate_no", c, "mean_auc", "min_auc", "max_auc", "is_best")


def grid_search_trees(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[Classifier] = TREE_GRID,
    folds: int = 3,
) -> DataFrame:
    """Return the cross-validated ROC AUC per tree model. Refit and save the best model."""
    trials = _tune(spark, data_dir, candidates, folds)
    return trials.withColumn("settings", format_settings(F.col("settings")))


def backtest_later_period(
    spark: SparkSession, data_dir: str, cut_off: str = "2025-02-01T00:00:00Z"
) -> DataFrame:
    """Train on applicants before ``cut_off``, and return in-sample and out-of-time predictions."""
    tables = ("payments", "api_requests", "default_labels")
    input_paths = (table_location(data_dir, name) for name in tables)
    return backtest.backtest(
        spark, *input_paths, cut_off, new_scratch_dir(spark, "backtest")
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion with four challengers retrained after the feed, and flag the winner."""
    tables = ("payments", "new_payments", "default_labels")
    input_paths = (table_location(data_dir, name) for name in tables)
    registry_dir = new_scratch_dir(spark, "registry")
    return retrain.retrain_and_promote(
        spark, *input_paths, data_dir, registry_dir, DECIDING_MODEL
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload an MLlib pipeline, then score the feed's customers with it.

    The pipeline takes raw transactions and fits a logistic regression to the history's proxy label.
    """
    classifier = LogisticRegression(labelCol="is_high_risk", regParam=0.01)
    pipeline = Pipeline(
        stages=[FeatureTransformer(), RiskLabeller(), InputEncoder(), classifier]
    )
    model_dir = new_scratch_dir(spark, "stages")
    pipeline.fit(load(spark, data_dir, "payments")).save(model_dir)
    scored_df = PipelineModel.load(model_dir).transform(
        load(spark, data_dir, "new_payments")
    )
    probability = vector_to_array(F.col("probability"))[1].alias(PROBABILITY)
    return scored_df.select(CUSTOMER, "segment", "is_high_risk", probability)


def _train_on_defaults(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    input_paths = (
        table_location(data_dir, name) for name in ("payments", "default_labels")
    )
    return train.train_on_defaults(
        spark, *input_paths, new_scratch_dir(spark, "release"), model_name
    )


def _tune(
    spark: SparkSession, data_dir: str, candidates: Sequence[Classifier], folds: int
) -> DataFrame:
    input_paths = (
        table_location(data_dir, name) for name in ("payments", "default_labels")
    )
    return train.tune_on_defaults(
        spark, *input_paths, new_scratch_dir(spark, "tuned"), candidates, folds
    )
