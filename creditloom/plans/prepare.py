"""Build the labelled customer table and training artifacts from transactions.

Each run publishes these outputs atomically, so downstream jobs never read a mix of runs:

``customers``      CSV with a header: each customer's features and proxy label
``segmentation``   the fitted segmentation used to derive the label
``label_balance``  the number and share of customers per label
``preprocessor``   the fitted preprocessor, including input names and order
``training_set``   ``customer_id``, ``label`` and ``inputs``
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import materialise, run_concurrently
from creditloom.operators.features import customer_features
from creditloom.operators.preprocessing import Preprocessor
from creditloom.operators.segmentation import (
    Segmentation,
    label_balance,
    segment_customers,
)
from creditloom.schema import (
    CUSTOMER,
    FEATURE_TYPES,
    INPUTS,
    LABEL,
    PROFILE_FEATURES,
    RFM_FEATURES,
    SEED,
)
from creditloom.sources.locations import join_path, current, publishing
from creditloom.sources.tables import (
    read_csv,
    read_table,
    read_transactions,
    write_csv,
    write_table,
)

log = logging.getLogger(__name__)

CUSTOMER_TABLE_COLUMNS = (CUSTOMER, *RFM_FEATURES, "is_high_risk", *PROFILE_FEATURES)
_COLUMN_TYPES = {CUSTOMER: "string", "is_high_risk": "int", **FEATURE_TYPES}


def prepare_training_data(
    spark: SparkSession,
    transactions: str,
    output: str,
    file_format: str = "parquet",
    seed: int = SEED,
) -> DataFrame:
    """Label every customer, fit the preprocessor and publish the training set.

    Returns the customer table with each customer's ``segment``.
    """
    features = materialise(
        customer_features(read_transactions(spark, transactions, file_format))
    )
    segmentation, preprocessor = run_concurrently(
        spark,
        lambda: segment_customers(features, seed=seed),
        lambda: Preprocessor.fit(features),
    )
    labelled = segmentation.label(features)
    training_set = preprocessor.transform(labelled).select(
        CUSTOMER, F.col("is_high_risk").alias(LABEL), INPUTS
    )

    with publishing(spark, output) as version_dir:
        class_balance, *_ = run_concurrently(
            spark,
            lambda: write_table(
                label_balance(labelled), join_path(version_dir, "label_balance")
            ),
            lambda: write_csv(
                labelled.select(*CUSTOMER_TABLE_COLUMNS),
                join_path(version_dir, "customers"),
            ),
            lambda: write_table(training_set, join_path(version_dir, "training_set")),
            lambda: preprocessor.save(spark, join_path(version_dir, "preprocessor")),
            lambda: segmentation.save(spark, join_path(version_dir, "segmentation")),
        )
    for label, customer_count, share in class_balance.collect():
        log.info(
            "is_high_risk = %d: %d customers (%.1f%%)",
            label,
            customer_count,
            100 * share,
        )
    return labelled.select(*CUSTOMER_TABLE_COLUMNS, "segment")


class PreparedData:
    """Reader for the outputs of the latest completed preparation run at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.folder = current(spark, location, "prepared training data")

    def customers(self) -> DataFrame:
        column_types = {name: _COLUMN_TYPES[name] for name in CUSTOMER_TABLE_COLUMNS}
        return read_csv(self._spark, join_path(self.folder, "customers"), column_types)

    def label_balance(self) -> DataFrame:
        return read_table(
            self._spark, join_path(self.folder, "label_balance"), "label balance"
        )

    def training_set(self) -> DataFrame:
        return read_table(
            self._spark, join_path(self.folder, "training_set"), "training set"
        )

    def preprocessor(self) -> Preprocessor:
        return Preprocessor.load(self._spark, join_path(self.folder, "preprocessor"))

    def segmentation(self) -> Segmentation:
        return Segmentation.load(self._spark, join_path(self.folder, "segmentation"))
