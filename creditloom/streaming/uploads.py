"""Ingest transaction CSV files as they arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from creditloom.frames import cached, materialise, run_concurrently
from creditloom.operators.joins import Lookup
from creditloom.sources.locations import join_path, filter_files_by_content_prefix
from creditloom.sources.uploads import (
    accepted_records,
    check_lines,
    rejected_records,
    upload_receipts,
)
from creditloom.streaming.batch_table import BatchTable
from creditloom.streaming.job import StreamJob

# Matches the upload id in a file path, such as "upload_id=17/data.csv" or "17.csv".
_UPLOAD_ID_PATTERN = r"(?<=/upload_id=)-?\d+(?=/[^/]*\z)|(?<=/)-?\d+(?=\.[^/]*\z)"
_BYTE_ORDER_MARK = "\ufeff"


class UploadIngest(StreamJob):
    """Ingest each CSV file exactly once using its own header, and quarantine invalid records.

    Files must arrive atomically, for example by a rename into the directory. Every row includes
    its ``source_file``, and an ``upload_id`` if the path contains one.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.transactions = BatchTable(spark, join_path(output, "transactions"))
        self.rejects = BatchTable(spark, join_path(output, "rejects"))
        self.receipts = BatchTable(spark, join_path(output, "receipts"))

    def open(self, reader: DataStreamReader, location: str) -> DataFrame:
        return reader.text(location, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("value").alias("line"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        def append(table: BatchTable, df: DataFrame) -> None:
            upload_id = F.regexp_extract("source_file", _UPLOAD_ID_PATTERN, 0).try_cast(
                "long"
            )
            renamed_df = df.withColumnRenamed("upload_id", "source_file")
            table.write(renamed_df.select(upload_id.alias("upload_id"), "*"), batch_id)

        lines = _with_sequence_ids(batch)
        with cached(lines), cached(check_lines(_to_upload_lines(lines))) as checked:
            append(self.transactions, accepted_records(checked))
            run_concurrently(
                batch.sparkSession,
                lambda: append(self.rejects, rejected_records(checked)),
                lambda: append(self.receipts, upload_receipts(checked)),
            )


def _with_sequence_ids(lines: DataFrame) -> DataFrame:
    """Add a file split id, ``block``, and a sequence id, ``serial``, that increases within it."""
    block_id = F.concat_ws("@", "source_file", "block_start")
    return lines.withColumns(
        {"block": block_id, "serial": F.monotonically_increasing_id()}
    )


def _to_upload_lines(lines: DataFrame) -> DataFrame:
    """Build the input for ``check_lines``, using each file's path as its upload id.

    Line numbers are derived from sequence ids and per-block row counts to avoid shuffling lines.
    """
    blocks = lines.groupBy("block", "source_file", "block_start").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("source_file").orderBy("block_start")
    )
    blocks = materialise(
        blocks.withColumn("shift", last_line_no - F.col("last_serial"))
    )
    joined_df = Lookup(blocks.select("block", "shift"), "block").join(lines, "inner")
    numbered_df = joined_df.selectExpr(
        "source_file AS upload_id", "serial + shift AS line_no", "line"
    )

    # Restore the header's byte order mark (BOM), which the text source strips but a lines table
    # retains. Collecting the batch's file names is safe: the source already listed them on the driver.
    files = [
        name
        for (name,) in blocks.filter("block_start = 0").select("source_file").collect()
    ]
    bom_files = filter_files_by_content_prefix(
        lines.sparkSession, files, _BYTE_ORDER_MARK.encode()
    )
    needs_bom = F.col("upload_id").isin(bom_files) & (F.col("line_no") == 1)
    bom_prefix = F.when(needs_bom, _BYTE_ORDER_MARK).otherwise("")
    return numbered_df.withColumn("line", F.concat(bom_prefix, "line"))
