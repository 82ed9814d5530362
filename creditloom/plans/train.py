"""Jobs that train models on the proxy label or on observed defaults."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import map_concurrently, materialise, create_local_df
from creditloom.functions.policy import predicted_class
from creditloom.models.classifiers import (
    STANDARD_CLASSIFIERS,
    Classifier,
    Logistic,
    TrainingSet,
    serialise_settings,
)
from creditloom.models.registry import Registry, select_best_model, judge_release
from creditloom.models.release import Release, publish_release
from creditloom.models.tuning import LOGISTIC_GRID, best_trial, cross_validate
from creditloom.operators.features import customer_features
from creditloom.operators.metrics import CONFUSION_COUNTS, METRICS, evaluate
from creditloom.operators.preprocessing import Preprocessor
from creditloom.operators.segmentation import segment_from_centres
from creditloom.operators.splits import stratified_split, with_outcomes
from creditloom.plans.prepare import PreparedData
from creditloom.schema import (
    CUSTOMER,
    LABEL,
    NUMERIC_FEATURES,
    PROBABILITY,
    RFM_FEATURES,
    SEED,
)
from creditloom.sources.locations import join_path
from creditloom.sources.tables import publish_table, read_table, read_transactions

log = logging.getLogger(__name__)


def fit_release(
    train_df: DataFrame,
    preprocessor: Preprocessor,
    classifiers: Mapping[str, Classifier],
    location: str,
) -> Release:
    """Fit ``classifiers`` concurrently and publish them with their preprocessor."""
    spark = train_df.sparkSession
    training_set = TrainingSet(train_df)
    models = map_concurrently(
        spark, lambda classifier: classifier.fit(training_set), classifiers.values()
    )
    settings = {
        name: serialise_settings(classifier) for name, classifier in classifiers.items()
    }
    return publish_release(
        spark, location, preprocessor, dict(zip(classifiers, models)), settings
    )


def train_and_select_model(
    spark: SparkSession,
    prepared: str,
    registry: str,
    classifiers: Mapping[str, Classifier] = STANDARD_CLASSIFIERS,
    seed: int = SEED,
) -> DataFrame:
    """Fit the classifiers on a prepared training set, record every run and promote the best model.

    Models are saved, reloaded and evaluated on a 20% holdout of customers. If the holdout contains
    only one class, ROC AUC is undefined and the first model is promoted.
    """
    prepared_data = PreparedData(spark, prepared)
    model_registry = Registry(spark, registry)
    split_df = stratified_split(prepared_data.training_set(), seed=seed)
    train_df = split_df.filter("NOT is_test")
    release = fit_release(
        train_df, prepared_data.preprocessor(), classifiers, model_registry.releases
    )

    results = judge_release(release, split_df.filter("is_test"))
    run_records = model_registry.record(
        release, results, select_best_model(results) or next(iter(results))
    )
    return run_records.select(
        "model_name",
        "run_order",
        F.lit(train_df.count()).cast("long").alias("train_rows"),
        sum(map(F.col, CONFUSION_COUNTS)).alias("test_rows"),
        *CONFUSION_COUNTS,
        *METRICS,
        "is_best",
    )


def train_on_defaults(
    spark: SparkSession,
    transactions: str,
    outcomes: str,
    output: str,
    model_name: str = "logistic",
    classifiers: Mapping[str, Classifier] = STANDARD_CLASSIFIERS,
    seed: int = SEED,
) -> DataFrame:
    """Fit one classifier on 80% of the customers with observed outcomes and publish the release.

    Returns the reloaded model's predictions for both training and holdout customers.
    """
    if model_name not in classifiers:
        raise ValueError(
            f"model_name must be one of {', '.join(classifiers)}, not {model_name!r}"
        )
    preprocessor, examples = _load_labelled_examples(spark, transactions, outcomes)
    split_df = stratified_split(examples, seed=seed)
    selected_classifiers = {model_name: classifiers[model_name]}
    release = fit_release(
        split_df.filter("NOT is_test"), preprocessor, selected_classifiers, output
    )
    return _select_predictions(release.model(model_name).predict(split_df), "defaulted")


def train_without_leakage(
    spark: SparkSession, transactions: str, output: str, seed: int = SEED
) -> DataFrame:
    """Evaluate how well the proxy label can be predicted without the RFM features that define it.

    The preprocessor is fitted on training customers only. Publishes the ``model`` and its holdout
    ``metrics``, and returns its predictions for all customers.
    """
    features = materialise(customer_features(read_transactions(spark, transactions)))
    labelled = segment_from_centres(features).label(features)
    examples = labelled.withColumn(LABEL, F.col("is_high_risk"))
    split_df = stratified_split(examples, seed=seed)

    train_df = split_df.filter("NOT is_test")
    numeric_features = [name for name in NUMERIC_FEATURES if name not in RFM_FEATURES]
    preprocessor = Preprocessor.fit(train_df, numeric_features)
    inputs = preprocessor.transform(train_df)
    model_path = join_path(output, "model")
    release = fit_release(inputs, preprocessor, {"logistic": Logistic()}, model_path)
    scored = release.scorer("logistic").score(split_df)

    test_predictions = scored.filter("is_test").withColumn(
        "model_name", F.lit("logistic")
    )
    metrics = publish_table(evaluate(test_predictions), join_path(output, "metrics"))
    log.info("Held-out metrics: %s", metrics.select(*METRICS).first().asDict())
    return _select_predictions(scored, "is_high_risk")


def tune_on_defaults(
    spark: SparkSession,
    transactions: str,
    outcomes: str,
    output: str,
    candidates: Sequence[Classifier] = LOGISTIC_GRID,
    folds: int = 5,
) -> DataFrame:
    """Cross-validate candidates on observed outcomes, refit the best on all folds and publish it.

    Returns one row per candidate with its hyperparameters and its ROC AUC across folds.
    """
    preprocessor, examples = _load_labelled_examples(spark, transactions, outcomes)
    trials = cross_validate(examples, candidates, folds)
    best = best_trial(trials)
    fit_release(
        examples, preprocessor, {_model_family(best.candidate): best.candidate}, output
    )
    rows = [
        (
            candidate_no,
            _model_family(candidate),
            serialise_settings(candidate),
            *auc_stats,
            candidate_no == best.candidate_no,
        )
        for candidate_no, candidate, *auc_stats in trials
    ]
    schema = (
        "candidate_no int, model_name string, settings map<string, string>, "
        "mean_auc double, min_auc double, max_auc double, is_best boolean"
    )
    return create_local_df(spark, rows, schema)


def _load_labelled_examples(
    spark: SparkSession, transactions: str, outcomes: str
) -> tuple[Preprocessor, DataFrame]:
    """Return a preprocessor fitted on all customers and the model inputs of labelled customers."""
    outcomes_df = read_table(spark, outcomes, "outcomes")
    features = customer_features(read_transactions(spark, transactions))
    customers = materialise(with_outcomes(features, outcomes_df, "left"))
    preprocessor = Preprocessor.fit(customers)
    return preprocessor, preprocessor.transform(customers.dropna(subset=LABEL))


def _select_predictions(scored: DataFrame, label_column: str) -> DataFrame:
    prediction = predicted_class(F.col(PROBABILITY)).alias("prediction")
    return scored.select(CUSTOMER, label_column, "is_test", PROBABILITY, prediction)


def _model_family(classifier: Classifier) -> str:
    return type(classifier).__name__.lower()
