"""A Parquet table that a stream updates incrementally, without a full rewrite per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.locations import (
    join_path,
    list_child_names,
    current,
    published_versions,
)
from creditloom.sources.tables import publish_table

FOLD_EVERY = 16


class BatchTable:
    """A table that stores each micro-batch's changes in a directory named after the batch id.

    Writes are idempotent: a replayed batch publishes a new version of the same directory.
    ``merge`` reduces any union of changes to one row per key; without it, rows are appended.

    Every 16th batch compacts the previous 15 into its own directory, every 256th the previous 255,
    and so on. This tiered compaction keeps both read and write amplification low.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._location = location
        self._merge = merge

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Every batch id from 0 must be written, including empty batches."""
        paths_to_compact = self._folders(
            batch_id + 1 - _compaction_span(batch_id), batch_id - 1
        )
        if paths_to_compact:
            changes = changes.unionByName(
                changes.sparkSession.read.parquet(*paths_to_compact)
            )
        publish_table(self._merge(changes), self._batch(batch_id))

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        names = list_child_names(self._spark, self._location, "batch-*")
        for batch_id in sorted(
            (int(name.removeprefix("batch-")) for name in names), reverse=True
        ):
            if any(published_versions(self._spark, self._batch(batch_id))):
                paths = self._folders(0, batch_id)
                df = self._spark.read.parquet(*paths)
                return self._merge(df) if len(paths) > 1 else df
        raise FileNotFoundError(f"No finished batch found at {self._location}")

    def _batch(self, batch_id: int) -> str:
        return join_path(self._location, f"batch-{batch_id:09d}")

    def _folders(self, first_id: int, last_id: int) -> list[str]:
        """Return the directories covering batches ``first_id`` to ``last_id``, inclusive."""
        paths = []
        while last_id >= first_id:
            paths.append(current(self._spark, self._batch(last_id), "finished batch"))
            last_id -= _compaction_span(last_id)
        return paths


def _compaction_span(batch_id: int) -> int:
    """Return the number of batches stored in the directory for ``batch_id``, including itself."""
    span = 1
    while (batch_id + 1) % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    return span
