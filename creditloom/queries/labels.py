"""Queries for customer segmentation and the proxy risk label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.frames import materialise
from creditloom.operators import segmentation
from creditloom.operators.segmentation import DEFAULT_CENTRES, Z_COLUMNS, Point
from creditloom.queries.features import RFM_SQL, rfm
from creditloom.schema import CUSTOMER, RFM_FEATURES
from creditloom.sources.tables import load


def rfm_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise recency, frequency and monetary value to z-scores for segmentation."""
    rfm_df = materialise(rfm(spark, data_dir))
    scaled_df = segmentation.with_zscores(rfm_df, segmentation.fit_scaler(rfm_df))
    return scaled_df.select(CUSTOMER, *Z_COLUMNS)


def proxy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a proxy high-risk label to the least engaged of three seeded k-means segments."""
    rfm_df = materialise(rfm(spark, data_dir))
    return segmentation.segment_customers(rfm_df).label(rfm_df)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of customers in each proxy label class."""
    return segmentation.label_balance(proxy_label(spark, data_dir))


def segments_from_centres(
    spark: SparkSession, data_dir: str, centres: Sequence[Point] = DEFAULT_CENTRES
) -> DataFrame:
    """Assign a deterministic risk label by running k-means from ``centres`` to convergence."""
    rfm_df = materialise(rfm(spark, data_dir))
    labelled_df = segmentation.segment_from_centres(rfm_df, centres).label(rfm_df)
    return labelled_df.select(CUSTOMER, "segment", "is_high_risk")


def segment_profile(
    spark: SparkSession, data_dir: str, centres: Sequence[Point] = DEFAULT_CENTRES
) -> DataFrame:
    """Return the size, means and risk score of each segment from ``segments_from_centres``."""
    rfm_df = materialise(rfm(spark, data_dir))
    return segmentation.segment_from_centres(rfm_df, centres).profile(spark)


def segment_count_study(
    spark: SparkSession, data_dir: str, counts: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Evaluate the clustering fit and high-risk segment size for each number of segments."""
    return segmentation.evaluate_segment_counts(
        materialise(rfm(spark, data_dir)), counts
    )


def proxy_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed default rates of high-risk and other customers."""
    outcomes_df = load(spark, data_dir, "default_labels")
    return segmentation.audit_label(segments_from_centres(spark, data_dir), outcomes_df)


_ZSCORES = ", ".join(
    f"coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_pop({c}) OVER (), 0), 0) AS {c}_z"
    for c in RFM_FEATURES
)

RFM_ZSCORES_SQL = f"SELECT customer_id, {_ZSCORES} FROM ({RFM_SQL})"
