"""Customer features: recency, frequency, monetary value (RFM), and amount and categorical stats.

Every aggregate over a customer's history uses a fixed-size buffer and partial aggregation before
the shuffle, so even a customer with a third of all transactions causes no task skew.
IDs and strings are compared exactly, duplicate rows are counted, and NaN is treated as null.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions import sql_text
from creditloom.functions.numbers import known, zero_if_null
from creditloom.functions.times import (
    TimestampLike,
    calendar_days,
    elapsed_days,
    as_timestamp,
    next_month_start,
    utc_date,
    utc_hour,
    utc_weekday_name,
)
from creditloom.operators.habits import (
    CommonItems,
    rare_item_aggregates,
    with_rare_item_stats,
)
from creditloom.schema import (
    CUSTOMER,
    FEATURES,
    CATEGORICAL_COLUMNS,
    MISSING,
    PROFILE_FEATURES,
    RFM_FEATURES,
    TIME,
    require_columns,
)

# In addition to the features, jobs need the last transaction time to advance the snapshot and the
# mean absolute amount to recommend a limit.
ACTIVITY_COLUMNS = ("last_time", "mean_abs_amount", *FEATURES[1:])

# Transaction columns used to compute features.
FEATURE_SOURCES = (CUSTOMER, TIME, "amount", "value", *CATEGORICAL_COLUMNS)

DAY_COUNTS = {"elapsed": elapsed_days, "calendar": calendar_days}
DAYS_PER_MONTH = 30

# Maximum number of (category, channel) pairs collected to select the common items.
MAX_COMBINATIONS = 1000

_RFM_MEASURES = {
    "last_time": f"max({TIME})",
    "frequency": "count(*)",
    "monetary": "sum(IF(amount > 0, amount, 0))",
}
_PROFILE_MEASURES = {
    "mean_abs_amount": "try_divide(sum(abs(amount)), count(amount))",
    "amount_sum": "coalesce(sum(amount), 0)",
    "amount_mean": "try_divide(sum(amount), count(amount))",
    "amount_std": "stddev_samp(amount)",
    "amount_min": "min(amount)",
    "amount_max": "max(amount)",
    "value_sum": "coalesce(sum(value), 0)",
    "value_mean": "try_divide(sum(value), count(value))",
    "transaction_hour_mean": "avg(utc_hour)",
    "transaction_hour_std": "stddev_samp(utc_hour)",
    "transaction_day_mean": "avg(day(utc_date))",
    "transaction_month_nunique": "coalesce(bit_count(bit_or(shiftleft(1, month(utc_date)))), 0L)",
    "transaction_year_max": "year(max(utc_date))",
}


class Outline(NamedTuple):
    """Statistics for the main aggregation, from a preliminary scan of three history columns."""

    common: CommonItems
    has_rare_items: bool
    latest_time: Column

    @classmethod
    def of(cls, transactions: DataFrame) -> "Outline":
        """Scan ``transactions`` for the common items and the latest transaction time."""
        require_columns(transactions, [TIME, *CATEGORICAL_COLUMNS], "the transactions")
        agg_exprs = sql_text.columns(
            {"uses": "count(*)", "latest": f"unix_micros(max({TIME}))"}
        )
        combinations = transactions.groupBy(*CATEGORICAL_COLUMNS).agg(*agg_exprs)
        top_rows = (
            combinations.orderBy(F.desc("uses")).limit(MAX_COMBINATIONS).collect()
        )
        common = CommonItems.of(top_rows)
        if len(top_rows) == MAX_COMBINATIONS:
            return cls(common, True, snapshot_time(transactions))
        latest_micros = max(
            (row.latest for row in top_rows if row.latest is not None), default=None
        )
        latest_time = F.timestamp_micros(F.lit(latest_micros).cast("long"))
        return cls(common, not all(map(common.covers, top_rows)), latest_time)


def with_time_parts(transactions: DataFrame) -> DataFrame:
    """Add each transaction's UTC hour, day of the month, month, year and weekday name."""
    time = F.col(TIME)
    date = utc_date(time)
    return transactions.withColumns(
        {
            "transaction_hour": utc_hour(time),
            "transaction_day": F.dayofmonth(date),
            "transaction_month": F.month(date),
            "transaction_year": F.year(date),
            "day_of_week": utc_weekday_name(time),
        }
    )


def snapshot_time(
    transactions: DataFrame, as_of: TimestampLike | None = None
) -> Column:
    """Return the reference time for recency: ``as_of`` if given, else the latest transaction time.

    Wall-clock time is never used, so the same data always produces the same features.
    """
    return (
        transactions.agg(F.max(TIME)).scalar() if as_of is None else as_timestamp(as_of)
    )


def clean_customer_transactions(
    transactions: DataFrame, *extra_required_cols: str
) -> DataFrame:
    """Drop transactions with a null customer ID and replace NaN amounts with null.

    Raises ``ValueError`` if a required column is missing.
    """
    require_columns(
        transactions,
        [CUSTOMER, TIME, "amount", *extra_required_cols],
        "the transactions",
    )
    return transactions.filter(f"{CUSTOMER} IS NOT NULL").withColumn(
        "amount", known("amount")
    )


def recency(as_of: Column, day_count: str = "elapsed") -> Column:
    """Return the days from ``last_time`` to ``as_of``, or 0 for a customer with no timestamps."""
    if day_count not in DAY_COUNTS:
        raise ValueError(
            f"day_count must be one of {', '.join(DAY_COUNTS)}, not {day_count!r}"
        )
    return zero_if_null(DAY_COUNTS[day_count](F.col("last_time"), as_of))


def rfm_aggregates() -> list[Column]:
    """Return the RFM aggregates to apply after ``clean_customer_transactions``."""
    return sql_text.columns(_RFM_MEASURES)


def normalise_transactions(transactions: DataFrame) -> DataFrame:
    """Replace NaN amounts and values with null, and add ``utc_hour`` and ``utc_date``."""
    time = F.col(TIME)
    time_parts = {"utc_hour": utc_hour(time), "utc_date": utc_date(time)}
    return transactions.withColumns(
        {"amount": known("amount"), "value": known("value"), **time_parts}
    )


def numeric_aggregates() -> list[Column]:
    """Return the non-categorical feature aggregates to apply after ``normalise_transactions``."""
    return sql_text.columns(_RFM_MEASURES | _PROFILE_MEASURES)


def rfm_totals(transactions: DataFrame) -> DataFrame:
    """Compute ``last_time``, ``frequency`` and ``monetary`` per customer."""
    return (
        clean_customer_transactions(transactions)
        .groupBy(CUSTOMER)
        .agg(*rfm_aggregates())
    )


def rfm(
    transactions: DataFrame,
    as_of: TimestampLike | None = None,
    day_count: str = "elapsed",
) -> DataFrame:
    """Compute each customer's recency in days, transaction count and sum of positive amounts.

    ``as_of`` does not filter rows, so later transactions give a negative recency. ``day_count`` is
    'elapsed' for whole 24-hour days or 'calendar' for UTC dates.
    """
    totals = rfm_totals(transactions)
    recency_days = recency(snapshot_time(transactions, as_of), day_count)
    return totals.withColumn("recency", recency_days).select(CUSTOMER, *RFM_FEATURES)


def rfm_at_month_ends(transactions: DataFrame) -> DataFrame:
    """Compute point-in-time RFM at the end of every month that has transactions.

    Transactions are pre-aggregated by customer and month, so both the window and the snapshot
    list are bounded by the number of months.
    """
    dated_df = clean_customer_transactions(transactions).filter(F.col(TIME).isNotNull())
    dated_df = dated_df.withColumn("month_end", next_month_start(F.col(TIME)))
    snapshots = (
        dated_df.select("month_end")
        .distinct()
        .agg(F.collect_list("month_end"))
        .scalar()
    )

    customer_window = Window.partitionBy(CUSTOMER).orderBy("month_end")
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    monthly_totals = dated_df.groupBy(CUSTOMER, "month_end").agg(*rfm_aggregates())
    running_totals = monthly_totals.withColumns(
        {
            "frequency": F.sum("frequency").over(cumulative_window),
            "monetary": F.sum("monetary").over(cumulative_window),
            "superseded_at": F.lead("month_end").over(customer_window),
        }
    )

    def is_valid_at(snapshot: Column) -> Column:
        still_valid = F.col("superseded_at").isNull() | (
            snapshot < F.col("superseded_at")
        )
        return (snapshot >= F.col("month_end")) & still_valid

    exploded_df = running_totals.withColumn("snapshots", snapshots).withColumn(
        "snapshot_time", F.explode(F.filter("snapshots", is_valid_at))
    )
    return exploded_df.withColumn("recency", recency(F.col("snapshot_time"))).select(
        "snapshot_time", CUSTOMER, *RFM_FEATURES
    )


def customer_activity(transactions: DataFrame, outline: Outline) -> DataFrame:
    """Compute the snapshot-independent ``ACTIVITY_COLUMNS`` per customer.

    ``outline`` must be computed from ``transactions`` or a superset of it. This takes one
    aggregation and one shuffle; only rows with a rare category or channel are shuffled again.
    """
    normalised_df = normalise_transactions(
        clean_customer_transactions(transactions, "value", *CATEGORICAL_COLUMNS)
    )
    common = outline.common
    totals = normalised_df.groupBy(CUSTOMER).agg(
        *numeric_aggregates(), *common.measures()
    )
    if outline.has_rare_items:
        rare_counts = (
            common.rare_items(normalised_df)
            .groupBy(CUSTOMER, "habit_no", "item")
            .count()
        )
        rare_stats = (
            with_rare_item_stats(rare_counts, "count")
            .groupBy(CUSTOMER)
            .agg(*rare_item_aggregates())
        )
        totals = totals.join(rare_stats, CUSTOMER, "left")
    activity = totals.select("*", *common.features(outline.has_rare_items))
    return activity.selectExpr(CUSTOMER, *ACTIVITY_COLUMNS)


def customer_profile(transactions: DataFrame) -> DataFrame:
    """Compute sixteen statistics of each customer's amounts, categories, channels and times."""
    return scoring_features(transactions).selectExpr(CUSTOMER, *PROFILE_FEATURES)


def scoring_features(
    transactions: DataFrame, as_of: TimestampLike | None = None
) -> DataFrame:
    """Compute each customer's features, plus ``last_time`` and ``mean_abs_amount``."""
    outline = Outline.of(transactions)
    recency_days = recency(
        outline.latest_time if as_of is None else as_timestamp(as_of)
    )
    return customer_activity(transactions, outline).withColumn("recency", recency_days)


def customer_features(
    transactions: DataFrame, as_of: TimestampLike | None = None
) -> DataFrame:
    """Build the per-customer RFM and profile feature table shared by training and scoring."""
    return scoring_features(transactions, as_of).selectExpr(CUSTOMER, *FEATURES)


def applicant_features(request_transactions: DataFrame, *kept: str) -> DataFrame:
    """Compute ``scoring_features`` per request and customer, with recency as of ``received_at``.

    Each group comes from a single request body, so its strings fit in memory and one aggregation
    is enough. No shuffle is needed if the rows are already partitioned by request.
    ``kept`` names additional passthrough columns, which must be constant within a request.
    """
    categorical_aggs = {}
    for column in CATEGORICAL_COLUMNS:
        categorical_aggs[f"{column}_nunique"] = f"bigint(size(collect_set({column})))"
        categorical_aggs[f"{column}_mode"] = (
            f"coalesce(mode({column}, true), {sql_text.text(MISSING)})"
        )
    group_cols = ("request_id", CUSTOMER, "received_at", *kept)
    applicants = normalise_transactions(request_transactions).groupBy(*group_cols)
    activity = applicants.agg(
        *numeric_aggregates(), *sql_text.columns(categorical_aggs)
    )
    return activity.withColumn("recency", recency(F.col("received_at")))


def risk_flags(
    transactions: DataFrame,
    as_of: TimestampLike | None = None,
    max_recency: int = 30,
    min_monthly_frequency: float = 2.0,
    min_amount: float = 10.0,
) -> DataFrame:
    """Flag customers for long inactivity, low transaction frequency and small amounts."""
    totals = (
        clean_customer_transactions(transactions)
        .groupBy(CUSTOMER)
        .agg(
            *rfm_aggregates(),
            F.min(TIME).alias("first_time"),
            F.avg(F.abs("amount")).alias("mean_abs_amount"),
        )
    )
    tenure_days = elapsed_days(F.col("first_time"), F.col("as_of"))
    tenure_months = F.greatest(tenure_days / DAYS_PER_MONTH, F.lit(1.0))
    customer_stats = totals.withColumn(
        "as_of", snapshot_time(transactions, as_of)
    ).select(
        CUSTOMER,
        recency(F.col("as_of")).alias("recency"),
        (F.col("frequency") / tenure_months).alias("monthly_frequency"),
        "mean_abs_amount",
    )
    # Round so that floating-point summation order cannot flip the flag for a mean at the threshold.
    is_small = F.round("mean_abs_amount", 6) < min_amount
    return customer_stats.withColumns(
        {
            "long_recency": F.col("recency") > max_recency,
            "low_frequency": F.col("monthly_frequency") < min_monthly_frequency,
            "small_amounts": F.coalesce(is_small, F.lit(False)),
        }
    )
