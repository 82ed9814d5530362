"""Point-in-time customer features, which prevent future payments from leaking into a model.

Joining each cutoff time to all earlier payments would be quadratic for a high-volume customer.
Instead, each payment is aggregated once, at the first *step* after it, and running totals are
computed over the per-step aggregates. A customer's steps are their cutoff times. For a hot customer
the end of every hour is also a step, so hours are independent and can be spread across all tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.frames import stored
from creditloom.functions import sql_text
from creditloom.functions.times import MICROS_PER_HOUR, elapsed_days, hour_start
from creditloom.operators.bloom import may_match
from creditloom.operators.features import (
    FEATURE_SOURCES,
    clean_customer_transactions,
    normalise_transactions,
)
from creditloom.operators.habits import with_rare_item_stats
from creditloom.operators.joins import HOT_SHARE
from creditloom.schema import CUSTOMER, FEATURES, CATEGORICAL_COLUMNS, MISSING, TIME

_SO_FAR = f"OVER (PARTITION BY {CUSTOMER} ORDER BY step)"

# Maps each measure to its per-step aggregate and the function that accumulates it across steps.
_MEASURES = {
    "last_time": (f"max({TIME})", "max"),
    "payments": ("count(*)", "sum"),
    "paid": ("sum(IF(amount > 0, amount, 0))", "sum"),
    "amounts": ("count(amount)", "sum"),
    "amount_total": ("sum(amount)", "sum"),
    "amount_min": ("min(amount)", "min"),
    "amount_max": ("max(amount)", "max"),
    "values": ("count(value)", "sum"),
    "value_total": ("sum(value)", "sum"),
    "utc_hour_total": ("sum(utc_hour)", "sum"),
    "day_total": ("sum(day(utc_date))", "sum"),
    "months": ("bit_or(shiftleft(1, month(utc_date)))", "bit_or"),
    "transaction_year_max": ("year(max(utc_date))", "max"),
}

# Maps each column with a standard deviation feature to the measure that counts its values.
_SPREADS = {"amount": "amounts", "utc_hour": "payments"}

# Sentinel step for a payment with no later cutoff time.
_NEVER = 2**63 - 1

# The minimum support that Spark's freqItems accepts.
_LEAST_SHARE = 1e-4


def features_as_of(transactions: DataFrame, cutoffs: DataFrame, time: str) -> DataFrame:
    """Add customer features to each row of ``cutoffs``, using only payments before its ``time``.

    Payments exactly at the cutoff or with a null timestamp are excluded. A customer with no earlier
    payments gets 0 for counts and sums, 'missing' for modes and null otherwise. ``cutoffs`` is read
    several times, so it should be stored or materialised.
    """
    step = F.unix_micros(time).alias("step")
    cutoff_steps = cutoffs.select(CUSTOMER, step, F.struct("*").alias("moment"))
    payments = stored(_with_steps(transactions, cutoff_steps), "payment-steps")
    timeline = cutoff_steps
    for step_totals in (_numeric_steps(payments), _categorical_steps(payments)):
        timeline = timeline.unionByName(step_totals, allowMissingColumns=True)

    feature_exprs = {
        "frequency": "coalesce(payments, 0)",
        "monetary": "coalesce(paid, 0)",
        "amount_sum": "coalesce(amount_total, 0)",
        "amount_mean": "try_divide(amount_total, amounts)",
        "amount_std": "IF(amounts > 1, sqrt(amount_squares / (amounts - 1)), NULL)",
        "value_sum": "coalesce(value_total, 0)",
        "value_mean": "try_divide(value_total, `values`)",
        "transaction_hour_mean": "utc_hour_total / payments",
        "transaction_hour_std": "sqrt(try_divide(utc_hour_squares, payments - 1))",
        "transaction_day_mean": "day_total / payments",
        "transaction_month_nunique": "coalesce(bit_count(months), 0L)",
    }
    for column in CATEGORICAL_COLUMNS:
        feature_exprs[f"{column}_nunique"] = f"coalesce({column}_nunique, 0)"
        feature_exprs[f"{column}_mode"] = (
            f"coalesce({column}_leader.item, {sql_text.text(MISSING)})"
        )
    feature_cols = {name: F.expr(sql) for name, sql in feature_exprs.items()}
    feature_cols["recency"] = elapsed_days(
        F.col("last_time"), F.timestamp_micros("step")
    )
    cutoff_totals = _running_totals(timeline).filter(F.col("moment").isNotNull())
    return cutoff_totals.withColumns(feature_cols).select("moment.*", *FEATURES)


def _with_steps(transactions: DataFrame, cutoff_steps: DataFrame) -> DataFrame:
    """Assign each payment of the customers in ``cutoff_steps`` to the first ``step`` after it."""
    payments = clean_customer_transactions(
        transactions, "value", *CATEGORICAL_COLUMNS
    ).select(*FEATURE_SOURCES)
    payments = payments.filter(
        F.col(TIME).isNotNull() & may_match(cutoff_steps.select(CUSTOMER), CUSTOMER)
    )
    cutoff_markers = cutoff_steps.select(
        CUSTOMER, "step", F.timestamp_micros("step").alias(TIME)
    )
    events = payments.unionByName(cutoff_markers, allowMissingColumns=True)
    hour_end = F.unix_micros(hour_start(F.col(TIME))) + MICROS_PER_HOUR
    bucket_end = F.when(_is_dominant(payments), hour_end).when(
        F.col(TIME).isNotNull(), _NEVER
    )
    # In descending time order, a payment sorts before a cutoff with the same timestamp, so that
    # cutoff is outside the payment's window frame.
    reverse_window = Window.partitionBy(CUSTOMER, bucket_end).orderBy(
        F.desc(TIME), F.asc_nulls_first("step")
    )
    assigned_df = events.withColumn(
        "next_step", F.coalesce(F.min("step").over(reverse_window), bucket_end)
    )
    eligible_payments = assigned_df.filter(
        F.col("step").isNull() & ~F.col("next_step").eqNullSafe(_NEVER)
    )
    return eligible_payments.select(*FEATURE_SOURCES, F.col("next_step").alias("step"))


def _is_dominant(payments: DataFrame) -> Column:
    """Return a predicate for customers that are hot keys or exceed one task's share of ``payments``.

    False positives are possible but harmless. At most 10,000 customers match in total.
    """
    shuffle_partitions = int(
        payments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    support = max(min(HOT_SHARE, 1 / shuffle_partitions), _LEAST_SHARE)
    return F.col(CUSTOMER).isin(payments.freqItems([CUSTOMER], support).first()[0])


def _numeric_steps(payments: DataFrame) -> DataFrame:
    step_aggs = {f"own_{name}": agg_expr for name, (agg_expr, _) in _MEASURES.items()}
    step_aggs |= {
        f"own_{name}_squares": f"var_pop({name}) * count({name})" for name in _SPREADS
    }
    return (
        normalise_transactions(payments)
        .groupBy(CUSTOMER, "step")
        .agg(*sql_text.columns(step_aggs))
    )


def _categorical_steps(payments: DataFrame) -> DataFrame:
    """Compute each item's mode sort key at every step where it occurs. Keys only ever decrease."""
    exploded_items = F.posexplode(F.array(*CATEGORICAL_COLUMNS)).alias(
        "habit_no", "item"
    )
    items = payments.select(CUSTOMER, "step", exploded_items)
    counts = items.dropna().groupBy(CUSTOMER, "habit_no", "item", "step").count()
    running_count = F.sum("count").over(
        Window.partitionBy(CUSTOMER, "habit_no", "item").orderBy("step")
    )
    item_stats = with_rare_item_stats(
        counts.withColumn("uses", running_count), "uses", is_new="uses = count"
    )
    return item_stats.drop("habit_no", "item", "count", "uses")


def _running_totals(timeline: DataFrame) -> DataFrame:
    total_exprs = {
        name: f"{merge_func}(own_{name}) {_SO_FAR}"
        for name, (_, merge_func) in _MEASURES.items()
    }
    for column in CATEGORICAL_COLUMNS:
        total_exprs[f"{column}_leader"] = f"min({column}_rare_standing) {_SO_FAR}"
        total_exprs[f"{column}_nunique"] = f"sum({column}_rare_nunique) {_SO_FAR}"

    def sum_squared_deviations(name: str, count_col: str) -> str:
        """Sum squared deviations with Chan's update, which is stable unlike a raw sum of squares."""
        prev_count = f"({count_col} - own_{count_col})"
        prev_mean = f"try_divide({name}_total - own_{name}_total, {prev_count})"
        delta_squared = (
            f"pow(try_divide(own_{name}_total, own_{count_col}) - {prev_mean}, 2)"
        )
        correction = f"coalesce(try_divide({delta_squared} * own_{count_col} * {prev_count}, {count_col}), 0)"
        return f"sum(own_{name}_squares + {correction}) {_SO_FAR}"

    deviation_exprs = {
        f"{name}_squares": sum_squared_deviations(name, count_col)
        for name, count_col in _SPREADS.items()
    }
    return timeline.select("*", *sql_text.columns(total_exprs)).select(
        "*", *sql_text.columns(deviation_exprs)
    )
