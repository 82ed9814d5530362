"""Ingestion jobs for raw CSV uploads and the typed transaction feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import stored, run_concurrently
from creditloom.operators.features import customer_features
from creditloom.operators.feed import check_required_fields
from creditloom.operators.joins import Lookup
from creditloom.schema import CUSTOMER, FEATURE_TYPES
from creditloom.sources.locations import join_path, published_versions, publishing
from creditloom.sources.tables import (
    publish_tables,
    read_csv,
    read_table,
    write_csv,
    write_table,
)
from creditloom.sources.uploads import (
    LINE_COLUMNS,
    accepted_records,
    check_lines,
    merged_receipts,
    rejected_records,
    unseen_lines,
    upload_receipts,
)


def ingest_uploads(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Incrementally ingest a table of upload lines and return all transactions ingested so far.

    Each run appends one batch, writing every checked line once. Use ``read_ingested_table`` to read
    ``transactions``, ``rejects`` and ``receipts`` across batches. If an upload is redelivered, its
    existing lines are skipped and new ones are appended. A line whose text has changed is
    quarantined, as the original may already be in use: a corrected file needs a new ``upload_id``.
    """
    pending_lines = read_table(spark, lines, "upload lines")
    headers = None
    if any(published_versions(spark, output)):
        pending_lines, headers = _find_new_or_changed_lines(
            pending_lines, _read_all_versions(spark, output, "lines")
        )
    with publishing(spark, output) as version_dir:
        checked = write_table(
            check_lines(pending_lines, headers), join_path(version_dir, "lines")
        )
        write_table(upload_receipts(checked), join_path(version_dir, "receipts"))
    return read_ingested_table(spark, output, "transactions")


def read_ingested_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read 'transactions', 'rejects' or 'receipts' across all completed ``ingest_uploads`` runs."""
    source_table, transform = {
        "transactions": ("lines", accepted_records),
        "rejects": ("lines", rejected_records),
        "receipts": ("receipts", merged_receipts),
    }[name]
    return transform(_read_all_versions(spark, location, source_table))


def _read_all_versions(
    spark: SparkSession, location: str, table_name: str
) -> DataFrame:
    paths = [
        join_path(version_dir, table_name)
        for version_dir in published_versions(spark, location)
    ]
    if not paths:
        raise FileNotFoundError(f"No loaded uploads found at {location}")
    return spark.read.parquet(*paths)


def _find_new_or_changed_lines(
    lines: DataFrame, ingested: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return new or changed lines, and their uploads' headers from this or an earlier batch.

    Only lines from redelivered uploads are compared, which limits the shuffle to those lines.
    """
    redelivered_ids = (
        lines.select("upload_id")
        .distinct()
        .intersect(ingested.select("upload_id").distinct())
    )
    redelivered_lookup = Lookup(stored(redelivered_ids, "known-uploads"), "upload_id")
    existing_lines = redelivered_lookup.matching(ingested)
    unseen = stored(
        unseen_lines(redelivered_lookup.matching(lines), existing_lines), "unseen-lines"
    )
    new_upload_lines = (
        redelivered_lookup.others(lines)
        .withColumn("is_changed", F.lit(False))
        .select(unseen.columns)
    )
    pending_lines = new_upload_lines.union(unseen)
    existing_headers = existing_lines.filter("status = 'header'").select(*LINE_COLUMNS)
    return pending_lines, pending_lines.filter("NOT is_changed").select(
        *LINE_COLUMNS
    ).union(existing_headers)


def uploads_to_features(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Compute customer features from raw uploads, write them as CSV and return the reloaded table.

    Publishes the features as ``customers`` and the excluded records as ``rejects``.
    """
    checked = stored(
        check_lines(read_table(spark, lines, "upload lines")), "checked-lines"
    )
    features = customer_features(accepted_records(checked))
    with publishing(spark, output) as version_dir:
        run_concurrently(
            spark,
            lambda: write_csv(features, join_path(version_dir, "customers")),
            lambda: write_table(
                rejected_records(checked), join_path(version_dir, "rejects")
            ),
        )
    return read_csv(
        spark,
        join_path(version_dir, "customers"),
        {CUSTOMER: "string", **FEATURE_TYPES},
    )


def validate_feed(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Split a typed feed into ``valid`` and ``rejects`` tables and return their union."""
    checked = check_required_fields(read_table(spark, feed, "feed"))
    valid_df = checked.filter("is_valid").drop("is_valid", "missing_fields")
    published = publish_tables(
        {"valid": valid_df, "rejects": checked.filter("NOT is_valid")}, output
    )
    combined_df = published["rejects"].unionByName(
        published["valid"], allowMissingColumns=True
    )
    return combined_df.fillna({"is_valid": True, "missing_fields": ""})
