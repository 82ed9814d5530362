"""Distributed ordering that avoids moving an entire table or label class into one partition."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.frames import materialise
from creditloom.schema import CUSTOMER

# Iterative training has per-partition overhead on every pass, so the partition count grows with
# the square root of the row count, as long as each partition stays small enough to cache.
_SINGLE_PARTITION_MAX_ROWS = 150
_MAX_ROWS_PER_PARTITION = 2_000_000

# Partitioning that affects random sampling must depend only on the row count.
_MIN_TASKS = 8
_ROWS_PER_TASK = 100_000


def with_range_buckets(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Range-partition by ``order_cols`` into evenly sized buckets, numbered by ``slice_no``.

    A global running total is then the running total within a bucket plus earlier buckets' totals.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        "slice_no", F.spark_partition_id()
    )


def with_rank_in_class(
    df: DataFrame, label_col: str, *order_cols: Column | str
) -> DataFrame:
    """Add a zero-based ``rank`` within each class. ``order_cols`` must define a unique ordering."""
    # Range boundaries are sampled, so materialise them before two plans depend on them.
    bucketed_df = materialise(with_range_buckets(df, label_col, *order_cols))
    preceding_count = F.sum("count").over(
        Window.partitionBy(label_col).orderBy("slice_no")
    ) - F.col("count")
    # One row per bucket, plus one for each boundary between classes.
    offsets = (
        bucketed_df.groupBy(label_col, "slice_no")
        .count()
        .withColumn("offset", preceding_count)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(label_col, "slice_no").orderBy(*order_cols)
    )
    return bucketed_df.join(
        F.broadcast(offsets.drop("count")), [label_col, "slice_no"]
    ).select(*df.columns, (F.col("offset") + rank_in_bucket - 1).alias("rank"))


def training_partition_count(df: DataFrame, rows: int) -> int:
    """How many partitions an iterative fit over ``rows`` rows should have."""
    return _partitions(
        rows, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _partitions(rows: int, parallelism: int) -> int:
    target_partitions = math.ceil(math.sqrt(rows / _SINGLE_PARTITION_MAX_ROWS))
    return max(
        1,
        min(parallelism, target_partitions),
        math.ceil(rows / _MAX_ROWS_PER_PARTITION),
    )


def repeatable_layout(customers: DataFrame, rows: int) -> DataFrame:
    """Deterministically repartition and sort customers by ID, given their row count ``rows``.

    MLlib generates random numbers per partition and row. With this layout, a seed gives the same
    results regardless of input order and session configuration, even when a lost partition is
    recomputed.
    """
    num_partitions = _partitions(rows, max(_MIN_TASKS, rows // _ROWS_PER_TASK))
    return customers.repartition(num_partitions, CUSTOMER).sortWithinPartitions(
        CUSTOMER
    )
