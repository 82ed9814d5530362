"""Ingest the transaction feed, handling incomplete, duplicate, late and corrected records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.frames import materialise, stored
from creditloom.functions.numbers import known
from creditloom.operators.features import (
    ACTIVITY_COLUMNS,
    FEATURE_SOURCES,
    Outline,
    customer_activity,
    recency,
)
from creditloom.operators.joins import Lookup
from creditloom.schema import (
    CUSTOMER,
    FEED_FIELDS,
    TRANSACTION_COLUMNS,
    require_columns,
)

UPSERT_KEY = "transaction_id"
DELIVERY_COLUMNS = (
    *(field.column for field in FEED_FIELDS),
    "delivery_id",
    "received_at",
)


def check_required_fields(transactions: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``missing_fields``, which lists required columns that are null or NaN."""
    required_fields = [field for field in FEED_FIELDS if field.required]
    require_columns(
        transactions, [field.column for field in required_fields], "the feed"
    )
    values = {
        f.column: (known if f.data_type == "double" else F.col)(f.column)
        for f in required_fields
    }
    missing = F.concat_ws(
        ",", *(F.when(value.isNull(), name) for name, value in values.items())
    )
    return transactions.withColumns(
        {"is_valid": missing == "", "missing_fields": missing}
    )


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by transaction, keeping the entire latest record and its ``delivery_count``.

    The latest ``received_at`` is kept, with ties broken by the highest ``delivery_id``. Running
    this on a union of its outputs is equivalent to running it on all the original deliveries. An
    aggregate is used instead of a window so that heavily duplicated transactions are reduced
    before the shuffle.
    """
    require_columns(deliveries, DELIVERY_COLUMNS, "the feed")
    delivery_count = (
        F.col("delivery_count") if "delivery_count" in deliveries.columns else F.lit(1)
    )
    payload = F.struct(*(column for column in DELIVERY_COLUMNS if column != UPSERT_KEY))
    latest_df = deliveries.groupBy(UPSERT_KEY).agg(
        F.max_by(payload, F.struct("received_at", "delivery_id")).alias("winner"),
        F.sum(delivery_count).alias("delivery_count"),
    )
    return latest_df.select(UPSERT_KEY, "winner.*", "delivery_count")


class Upsert:
    """Upsert a feed into a history: each delivered transaction replaces all rows with its ID.

    A feed is large but contains few updates, which are identified by reading three columns of the
    history. If there are too many IDs to broadcast, a Bloom filter prunes non-matching history
    rows before the shuffle.
    """

    def __init__(self, history: DataFrame, feed: DataFrame):
        require_columns(history, TRANSACTION_COLUMNS, "the history")
        self._history = history
        self._delivered = materialise(latest_deliveries(feed))
        projected_df = history.select(UPSERT_KEY, CUSTOMER, "fraud_result")
        replaced_df = Lookup(self._delivered.select(UPSERT_KEY), UPSERT_KEY).matching(
            projected_df
        )
        self._replaced = materialise(replaced_df.distinct())

    def merged(self) -> DataFrame:
        """Return the merged history, with ``origin`` set to 'kept', 'updated' or 'inserted'.

        The feed has no fraud flag, so an update inherits the maximum flag of the rows it replaces.
        """
        updates = self._replaced.groupBy(UPSERT_KEY).agg(
            F.max("fraud_result").alias("fraud_result"),
            F.lit("updated").alias("origin"),
        )
        updates_lookup = Lookup(updates, UPSERT_KEY)
        unchanged_df = updates_lookup.others(self._history)
        # The join key is unique on both sides, so hot key detection is unnecessary.
        lookup_df = F.broadcast(updates) if updates_lookup.fits_broadcast else updates
        upserted_df = self._delivered.join(lookup_df, UPSERT_KEY, "left")
        return unchanged_df.selectExpr(*TRANSACTION_COLUMNS, "'kept' AS origin").union(
            upserted_df.selectExpr(*TRANSACTION_COLUMNS, "coalesce(origin, 'inserted')")
        )

    def touched_customers(self) -> DataFrame:
        """Return the distinct customers who gain or lose a row in the upsert."""
        customers = self._delivered.select(CUSTOMER).unionByName(
            self._replaced.select(CUSTOMER)
        )
        return customers.filter(F.col(CUSTOMER).isNotNull()).distinct()

    def refresh(self, features: DataFrame) -> DataFrame:
        """Incrementally refresh the stored ``scoring_features`` with one more scan of the history.

        Minima, maxima and modes cannot be updated by subtraction, so affected customers are
        re-aggregated from their merged rows, and dropped if none remain. Other customers keep
        their existing row, with recency recomputed at the new snapshot time.
        """
        affected_customers = Lookup(materialise(self.touched_customers()), CUSTOMER)
        # Rows with a null customer produce no features but may hold the latest timestamp.
        is_needed = affected_customers.may_match | F.col(CUSTOMER).isNull()
        history_subset = stored(
            self._history.filter(is_needed).select(UPSERT_KEY, *FEATURE_SOURCES),
            "touched",
        )
        unchanged_df = Lookup(
            self._replaced.select(UPSERT_KEY).distinct(), UPSERT_KEY
        ).others(history_subset)
        merged_df = unchanged_df.unionByName(
            self._delivered.select(history_subset.columns)
        )
        outline = Outline.of(merged_df)

        recomputed_df = affected_customers.matching(
            customer_activity(merged_df, outline)
        )
        unaffected_df = affected_customers.others(
            features.selectExpr(CUSTOMER, *ACTIVITY_COLUMNS)
        )
        latest_time = F.greatest(
            outline.latest_time, unaffected_df.agg(F.max("last_time")).scalar()
        )
        return unaffected_df.unionByName(recomputed_df).withColumn(
            "recency", recency(latest_time)
        )
