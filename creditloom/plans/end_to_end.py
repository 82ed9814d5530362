"""End-to-end pipeline: prepare, train and score, each stage reading the previous one's output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.models.classifiers import STANDARD_CLASSIFIERS, Classifier
from creditloom.models.registry import Registry
from creditloom.operators.decisions import DECISION_COLUMNS
from creditloom.plans.prepare import PreparedData, prepare_training_data
from creditloom.plans.score import APPLICANT_KEY, score_requests
from creditloom.plans.train import train_and_select_model
from creditloom.schema import RFM_FEATURES
from creditloom.sources.locations import join_path

STAGES = ("prepare", "train", "score")


def prepare_train_serve(
    spark: SparkSession,
    transactions: str,
    requests: str,
    output: str,
    start_at: str = "prepare",
    file_format: str = "parquet",
    explain: bool = True,
    classifiers: Mapping[str, Classifier] = STANDARD_CLASSIFIERS,
) -> DataFrame:
    """Prepare the training data, train and select a model, and score requests with it.

    The stages publish to ``prepared``, ``registry`` and ``scored`` under ``output``. To resume an
    interrupted run, use ``start_at`` to skip completed stages. Returns the decisions with the model
    name and each applicant's nearest training segment.
    """
    if start_at not in STAGES:
        raise ValueError(
            f"start_at must be one of {', '.join(STAGES)}, not {start_at!r}"
        )
    stages_to_run = STAGES[STAGES.index(start_at) :]
    prepared_path = join_path(output, "prepared")
    registry_path = join_path(output, "registry")

    if "prepare" in stages_to_run:
        prepare_training_data(spark, transactions, prepared_path, file_format)
    if "train" in stages_to_run:
        train_and_select_model(spark, prepared_path, registry_path, classifiers)
    decisions = score_requests(
        spark, requests, registry_path, join_path(output, "scored"), explain=explain
    )

    _, champion_name = Registry(spark, registry_path).champion()
    return decisions.select(
        *APPLICANT_KEY,
        *RFM_FEATURES,
        F.lit(champion_name).alias("model_name"),
        PreparedData(spark, prepared_path)
        .segmentation()
        .nearest_segment()
        .alias("nearest_segment"),
        *DECISION_COLUMNS,
    )
