"""Champion/challenger retraining after a feed: a new model must beat the champion to replace it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import materialise
from creditloom.models.base import predict_all
from creditloom.models.classifiers import STANDARD_CLASSIFIERS, Classifier
from creditloom.models.registry import (
    CURRENT,
    Registry,
    select_best_model,
    find_model,
    evaluate_by_model,
)
from creditloom.operators.features import customer_features
from creditloom.operators.feed import Upsert
from creditloom.operators.preprocessing import Preprocessor
from creditloom.operators.splits import stratified_split, with_outcomes
from creditloom.plans.train import fit_release
from creditloom.schema import CUSTOMER, LABEL, PROBABILITY, SEED
from creditloom.sources.tables import read_feed, read_table, read_transactions


def retrain_and_promote(
    spark: SparkSession,
    history: str,
    feed: str,
    outcomes: str,
    models: str,
    registry: str,
    model_name: str | None = None,
    classifiers: Mapping[str, Classifier] = STANDARD_CLASSIFIERS,
    seed: int = SEED,
) -> DataFrame:
    """Retrain the classifiers on observed defaults and promote the best if it beats the champion.

    The champion is loaded from ``models``, which may be the same as ``registry``. Each saved model
    is evaluated with its own preprocessor on the same 20% holdout of customers. The champion wins
    ties, and promotion is the last step, so an interrupted run leaves it in production. Returns
    each model's predictions, holdout ROC AUC and ``is_live`` flag.
    """
    champion_release, champion_name = find_model(spark, models, model_name)
    champion = champion_release.scorer(champion_name)
    model_registry = Registry(spark, registry)
    outcomes_df = read_table(spark, outcomes, "outcomes")
    merged = Upsert(read_transactions(spark, history), read_feed(spark, feed)).merged()
    examples = materialise(with_outcomes(customer_features(merged), outcomes_df))
    split_df = stratified_split(examples, seed=seed)

    train_df = split_df.filter("NOT is_test")
    preprocessor = Preprocessor.fit(train_df)
    inputs = preprocessor.transform(train_df)
    release = fit_release(inputs, preprocessor, classifiers, model_registry.releases)

    passthrough_columns = (CUSTOMER, "defaulted", "is_test", LABEL)
    champion_predictions = predict_all(
        {CURRENT: champion.model},
        champion.preprocessor.transform(split_df),
        *passthrough_columns
    )
    challenger_predictions = predict_all(
        release.models(), release.preprocessor.transform(split_df), *passthrough_columns
    )
    predictions = materialise(champion_predictions.union(challenger_predictions))
    results = evaluate_by_model(predictions.filter("is_test"), [CURRENT, *classifiers])
    best_model_name = select_best_model(results) or CURRENT
    run_records = model_registry.record(
        release, results, best_model_name, (champion_release, champion_name)
    )

    model_summary = F.broadcast(
        run_records.selectExpr("model_name", "roc_auc", "is_best AS is_live")
    )
    return predictions.join(model_summary, "model_name").select(
        "model_name",
        CUSTOMER,
        "defaulted",
        "is_test",
        PROBABILITY,
        "roc_auc",
        "is_live",
    )
