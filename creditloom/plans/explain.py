"""Explain request scores for every newly trained model, so that any of them can be served."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import map_concurrently, materialise
from creditloom.functions.inputs import InputExpressions
from creditloom.models.classifiers import STANDARD_CLASSIFIERS, Classifier
from creditloom.operators.features import customer_features
from creditloom.operators.preprocessing import Preprocessor, explode_inputs
from creditloom.operators.segmentation import segment_from_centres
from creditloom.plans.score import (
    APPLICANT_KEY,
    select_applicants,
    select_rejects,
    request_outcomes,
)
from creditloom.plans.train import fit_release
from creditloom.schema import INPUTS, LABEL, PROBABILITY
from creditloom.sources.locations import join_path
from creditloom.sources.requests import deduplicate_requests
from creditloom.sources.tables import publish_tables, read_table, read_transactions


def train_and_explain(
    spark: SparkSession,
    transactions: str,
    requests: str,
    output: str,
    file_format: str = "parquet",
    classifiers: Mapping[str, Classifier] = STANDARD_CLASSIFIERS,
) -> DataFrame:
    """Fit the classifiers on all customers' proxy labels and explain every request with each model.

    Publishes ``models`` and, under ``explained``, ``rejects`` and ``contributions``. Returns the
    contributions, computed with the reloaded models. Linear models use the average customer as
    their baseline.
    """
    raw_requests = read_table(spark, requests, "requests")
    features = materialise(
        customer_features(read_transactions(spark, transactions, file_format))
    )
    segmentation = segment_from_centres(features)
    labelled = segmentation.label(features).withColumnRenamed("is_high_risk", LABEL)
    preprocessor = Preprocessor.fit(features)
    train_df = preprocessor.transform(labelled)
    release = fit_release(
        train_df, preprocessor, classifiers, join_path(output, "models")
    )

    processed_requests = materialise(
        request_outcomes(deduplicate_requests(raw_requests))
    )
    inputs = release.preprocessor.transform(
        select_applicants(processed_requests)
    ).select(*APPLICANT_KEY, INPUTS)
    input_names = release.preprocessor.names
    exploded_inputs = explode_inputs(
        input_names,
        input_value=InputExpressions(inputs).dense,
        contribution="contributions",
    )

    def compute_contributions(name: str) -> DataFrame:
        model = release.model(name)
        if model.kind == "linear":
            explained = model.explain_against_average(
                model.predict(inputs), of=train_df
            )
        else:
            explained = model.explain(model.predict(inputs))
        model_name = F.lit(name).alias("model_name")
        return explained.select(
            *APPLICANT_KEY, model_name, exploded_inputs, "base_value", PROBABILITY
        )

    tables = {
        "contributions": reduce(
            DataFrame.union, map_concurrently(spark, compute_contributions, classifiers)
        ),
        "rejects": select_rejects(processed_requests),
    }
    return publish_tables(tables, join_path(output, "explained"))["contributions"]
