"""Base class for streaming jobs: source setup, checkpointing and query startup."""

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from creditloom.frames import create_local_df
from creditloom.sources.locations import join_path, exists, is_file

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# By default, Spark skips files last modified over a week before the newest file, even if they
# were only just moved into the directory.
_UNBOUNDED_AGE = "36500d"

# Cap the micro-batch size when processing a backlog, so an interruption loses little work.
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


class StreamJob(ABC):
    """A streaming job that maintains its tables and checkpoint under ``output``.

    Restarting with the same ``output`` resumes from the checkpoint. No job sets a watermark, so
    late data is never dropped.
    """

    schema: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self._batch_schema = None

    def start(
        self,
        source: str | DataFrame,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query on an input path or any stream with the job's schema.

        With a trigger ``interval`` such as '30 seconds', the job runs indefinitely. Without one,
        it processes all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        _set_stream_defaults(self.spark)
        stream = (
            self._watch(source, files_per_batch) if isinstance(source, str) else source
        )
        prepared_df = self.prepare(stream)
        checkpoint_dir = join_path(self.output, "progress")
        self._batch_schema = prepared_df.schema
        return (
            prepared_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
            .start()
        )

    def run(
        self,
        source: str | DataFrame,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> Self:
        """Call ``start`` and block until the query terminates.

        If no data has ever arrived, the job's tables are created empty.
        """
        self.start(source, interval, files_per_batch).awaitTermination()
        if not exists(
            self.spark, join_path(self.output, "progress", "offsets", "[0-9]*")
        ):
            # The first real batch has the same id, so it replaces this one as a replay would.
            self.write_batch(
                create_local_df(self.spark, [], self._batch_schema.toDDL()), 0
            )
        return self

    def open(self, reader: DataStreamReader, location: str) -> DataFrame:
        """Return a streaming DataFrame over the files arriving at ``location``."""
        return reader.schema(self.schema).parquet(location)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the stateful transformations that span micro-batches."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables. Must be idempotent on replay."""

    def _watch(self, location: str, files_per_batch: int | None) -> DataFrame:
        if not exists(self.spark, location):
            raise FileNotFoundError(f"No stream input found at {location}")
        # The file source only accepts directories and globs, so convert a file path to a glob.
        if is_file(self.spark, location):
            parent_dir, separator, filename = location.rpartition("/")
            location = f"{parent_dir}{separator}{{{filename}}}"
        reader = self.spark.readStream.option("maxFileAge", _UNBOUNDED_AGE)
        if files_per_batch:
            return self.open(
                reader.option("maxFilesPerTrigger", files_per_batch), location
            )
        batch_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return self.open(reader.option("maxBytesPerTrigger", batch_bytes), location)


def _set_stream_defaults(spark: SparkSession) -> None:
    """Set session-wide streaming defaults without overriding existing settings.

    Streaming state outgrows the JVM heap, and Spark would otherwise list files with one task each.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
