"""Streaming jobs that maintain tables from transactions, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import known, positive_sum
from creditloom.functions.times import hour_start
from creditloom.operators.features import (
    numeric_aggregates,
    normalise_transactions,
    recency,
)
from creditloom.operators.feed import latest_deliveries
from creditloom.operators.habits import (
    CommonItems,
    rare_item_aggregates,
    with_rare_item_stats,
)
from creditloom.schema import (
    BEHAVIOUR_CATEGORIES,
    CUSTOMER,
    DELIVERY_SCHEMA,
    FEATURES,
    MISSING,
    TIME,
    TRANSACTION_SCHEMA,
    COMMON_CHANNELS,
)
from creditloom.sources.locations import join_path
from creditloom.streaming.batch_table import BatchTable
from creditloom.streaming.job import StreamJob


class LatestPayments(StreamJob):
    """Maintain the latest version and delivery count of each transaction.

    Deduplication is independent of processing order, so no state is needed beyond the output
    table.
    """

    schema = DELIVERY_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.transactions = BatchTable(
            spark, join_path(output, "transactions"), latest_deliveries
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.transactions.write(batch.withColumn("delivery_count", F.lit(1)), batch_id)


class HourlyVolume(StreamJob):
    """Maintain volume and fraud counts per UTC hour and channel, including late-arriving rows."""

    schema = TRANSACTION_SCHEMA
    _KEYS = ("hour_start", "channel_id")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.hours = BatchTable(spark, join_path(output, "hours"), self._add_up)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        timestamped_df = batch.filter(F.col(TIME).isNotNull()).fillna(
            {"channel_id": MISSING}
        )
        changes = (
            timestamped_df.withColumn("hour_start", hour_start(F.col(TIME)))
            .groupBy(*self._KEYS)
            .agg(
                F.count("*").alias("row_count"),
                positive_sum(known("amount")).alias("positive_amount"),
                F.count_if(F.col("fraud_result") == 1).alias("fraud_count"),
            )
        )
        self.hours.write(changes, batch_id)

    def _add_up(self, changes: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in changes.columns
            if name not in self._KEYS
        )
        return changes.groupBy(*self._KEYS).agg(*sums)


class CustomerFeatures(StreamJob):
    """Maintain customer features incrementally.

    State consists of fixed-size rows: totals per customer, and a count per customer and rare
    category or channel. Each micro-batch writes one row per affected customer.
    Recency is computed at read time because one new transaction can change it for all customers.
    """

    schema = TRANSACTION_SCHEMA
    output_mode = "update"

    # These lists define the state schema, so changing them invalidates existing checkpoints.
    _COMMON = CommonItems(
        {"product_category": BEHAVIOUR_CATEGORIES, "channel_id": COMMON_CHANNELS}
    )
    _KEYS = (CUSTOMER, "habit_no", "item")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._customers = BatchTable(
            spark, join_path(output, "customers"), _merge_customer_state
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Keep rows with a null customer as their own group, since they advance the snapshot time.
        rare_items = self._COMMON.rare_items(stream)
        combined_df = normalise_transactions(stream).unionByName(
            rare_items, allowMissingColumns=True
        )
        # In a streaming query, this is the micro-batch timestamp, which is stable across replays.
        timestamped_df = combined_df.withColumn("batch_time", F.current_timestamp())
        is_new = F.min("batch_time") == F.max("batch_time")
        totals = F.struct(*numeric_aggregates(), *self._COMMON.measures())
        return timestamped_df.groupBy(*self._KEYS).agg(
            is_new.alias("is_new"), totals.alias("totals")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        changes = with_rare_item_stats(batch, "totals.frequency", "is_new").withColumn(
            "totals", F.when(F.col("habit_no").isNull(), F.col("totals"))
        )
        self._customers.write(changes.drop("habit_no", "item", "is_new"), batch_id)

    def features(self) -> DataFrame:
        """Return the feature table as of the last committed batch."""
        state_df = self._customers.read().select("*", "totals.*")
        recency_days = recency(state_df.agg(F.max("last_time")).scalar()).alias(
            "recency"
        )
        features = state_df.select(
            "*", recency_days, *self._COMMON.features(with_rare=True)
        )
        return features.filter(F.col(CUSTOMER).isNotNull()).select(CUSTOMER, *FEATURES)


def _merge_customer_state(changes: DataFrame) -> DataFrame:
    """Merge changes per customer. Counts only grow, so the latest totals have the highest count."""
    latest_totals = F.max_by("totals", "totals.frequency").alias("totals")
    return changes.groupBy(CUSTOMER).agg(latest_totals, *rare_item_aggregates())
