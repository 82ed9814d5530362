"""Queries for customer features and scorecard variables."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.times import TimestampLike, as_timestamp
from creditloom.operators import features, scorecard_variables
from creditloom.operators.preprocessing import explode_inputs
from creditloom.queries import building_block
from creditloom.schema import (
    BEHAVIOUR_CATEGORIES,
    CUSTOMER,
    FEATURES,
    INPUTS,
    PROFILE_FEATURES,
    TIME,
)
from creditloom.sources.tables import load

SCORECARD_TABLES = ("payments", "registrations", "bank_cards")


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC hour, day, month, year and weekday name of each transaction."""
    timestamps_df = load(spark, data_dir, "payments").select("transaction_id", TIME)
    return features.with_time_parts(timestamps_df)


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer recency, frequency and monetary value as of the latest transaction."""
    return features.rfm(load(spark, data_dir, "payments"))


def rfm_at_snapshot(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2025-01-15"
) -> DataFrame:
    """Compute RFM with recency relative to ``as_of``, in both elapsed and calendar days."""
    return features.rfm_totals(load(spark, data_dir, "payments")).select(
        CUSTOMER,
        "last_time",
        features.recency(as_timestamp(as_of)).alias("recency"),
        features.recency(as_timestamp(as_of), "calendar").alias("calendar_recency"),
        "frequency",
        "monetary",
    )


def rfm_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's point-in-time RFM at every month end."""
    return features.rfm_at_month_ends(load(spark, data_dir, "payments"))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16 per-customer aggregates of amounts, categories, channels and timestamps."""
    return features.customer_profile(load(spark, data_dir, "payments"))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table shared by training and scoring."""
    return features.customer_features(load(spark, data_dir, "payments"))


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers with prolonged inactivity, low transaction frequency or small amounts."""
    return features.risk_flags(load(spark, data_dir, "payments"))


def basic_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven basic scorecard variables from payments, registrations and bank cards."""
    tables = (load(spark, data_dir, name) for name in SCORECARD_TABLES)
    return scorecard_variables.basic_variables(*tables)


def rfms_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency, and amount mean and stddev in ten categories."""
    return scorecard_variables.rfms_by_category(load(spark, data_dir, "payments"))


@building_block
def load_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 47 scorecard variables per customer from the tables in ``data_dir``."""
    tables = (load(spark, data_dir, name) for name in SCORECARD_TABLES)
    return scorecard_variables.all_variables(*tables)


def scorecard_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 47 variables, both raw and preprocessed for logistic regression."""
    matrix = scorecard_variables.scorecard_matrix(load_variables(spark, data_dir))
    exploded_inputs = explode_inputs(
        matrix.names, raw_value="raw_values", model_value=INPUTS
    )
    return matrix.rows.select(CUSTOMER, exploded_inputs).withColumnRenamed(
        "input_name", "variable_name"
    )


def clean_sql(transactions: str) -> str:
    """Build SQL that replaces NaN with null and adds a timezone-naive ``utc_time`` column."""
    return f"""(
        SELECT * REPLACE (
            CASE WHEN NOT isnan(amount) THEN amount END AS amount,
            CASE WHEN NOT isnan(value) THEN value END AS value
        ), make_timestamp(epoch_us(transaction_start_time)) AS utc_time
        FROM {transactions}
    )"""


def days_sql(
    start: str, end: str = "(SELECT max(transaction_start_time) FROM payments)"
) -> str:
    """Build SQL for the number of whole days from ``start`` to ``end``."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def features_sql(
    transactions: str, keys: str = "customer_id", as_of: str | None = None
) -> str:
    """Build SQL aggregating ``transactions`` by ``keys`` into features and ``mean_abs_amount``."""
    as_of = as_of or "(SELECT max(utc_time) FROM counted)"
    return f"""(
        WITH counted AS (
            SELECT *,
                count(product_category) OVER (PARTITION BY {keys}, product_category)
                    AS category_uses,
                count(channel_id) OVER (PARTITION BY {keys}, channel_id) AS channel_uses
            FROM {clean_sql(transactions)}
        )
        SELECT {keys},
            coalesce({days_sql("max(utc_time)", as_of)}, 0) AS recency,
            count(*) AS frequency,
            coalesce(sum(amount) FILTER (amount > 0), 0) AS monetary,
            coalesce(sum(amount), 0) AS amount_sum,
            avg(amount) AS amount_mean,
            stddev_samp(amount) AS amount_std,
            min(amount) AS amount_min,
            max(amount) AS amount_max,
            coalesce(sum(value), 0) AS value_sum,
            avg(value) AS value_mean,
            count(DISTINCT product_category) AS product_category_nunique,
            coalesce(first(product_category ORDER BY category_uses DESC, product_category),
                'missing') AS product_category_mode,
            count(DISTINCT channel_id) AS channel_id_nunique,
            coalesce(first(channel_id ORDER BY channel_uses DESC, channel_id), 'missing')
                AS channel_id_mode,
            avg(hour(utc_time)) AS transaction_hour_mean,
            stddev_samp(hour(utc_time)) AS transaction_hour_std,
            avg(day(utc_time)) AS transaction_day_mean,
            count(DISTINCT month(utc_time)) AS transaction_month_nunique,
            max(year(utc_time))::INT AS transaction_year_max,
            avg(abs(amount)) AS mean_abs_amount
        FROM counted WHERE customer_id IS NOT NULL GROUP BY {keys}
    )"""


_PAYERS = f"(SELECT * FROM {clean_sql('payments')} WHERE customer_id IS NOT NULL)"
HISTORY_FEATURES = features_sql("payments")

TIME_PARTS_SQL = f"""
    SELECT transaction_id, transaction_start_time,
        hour(utc_time)::INT AS transaction_hour, day(utc_time)::INT AS transaction_day,
        month(utc_time)::INT AS transaction_month, year(utc_time)::INT AS transaction_year,
        dayname(utc_time) AS day_of_week
    FROM {clean_sql("payments")}
"""

RFM_SQL = f"SELECT customer_id, recency, frequency, monetary FROM {HISTORY_FEATURES}"

CUSTOMER_PROFILE_SQL = (
    f"SELECT customer_id, {', '.join(PROFILE_FEATURES)} FROM {HISTORY_FEATURES}"
)

CUSTOMER_FEATURES_SQL = (
    f"SELECT customer_id, {', '.join(FEATURES)} FROM {HISTORY_FEATURES}"
)

RFM_AT_SNAPSHOT_SQL = f"""
    SELECT customer_id, max(transaction_start_time) AS last_time,
        coalesce({days_sql("max(utc_time)", "TIMESTAMP '2025-01-15'")}, 0) AS recency,
        coalesce(DATE '2025-01-15' - max(utc_time)::DATE, 0) AS calendar_recency,
        count(*) AS frequency, coalesce(sum(amount) FILTER (amount > 0), 0) AS monetary
    FROM {_PAYERS} GROUP BY customer_id
"""

RFM_MONTH_ENDS_SQL = f"""
    WITH snapshots AS (
        SELECT DISTINCT (last_day(utc_time) + 1)::TIMESTAMP AS month_end FROM {_PAYERS}
    )
    SELECT to_timestamp(epoch(month_end)) AS snapshot_time, customer_id,
        {days_sql("max(utc_time)", "month_end")} AS recency,
        count(*) AS frequency, coalesce(sum(amount) FILTER (amount > 0), 0) AS monetary
    FROM {_PAYERS} JOIN snapshots ON utc_time < month_end
    GROUP BY month_end, customer_id
"""

RISK_FLAGS_SQL = f"""
    SELECT *, recency > 30 AS long_recency, monthly_frequency < 2 AS low_frequency,
        coalesce(round(mean_abs_amount, 6) < 10, false) AS small_amounts
    FROM (
        SELECT customer_id, coalesce({days_sql("max(utc_time)")}, 0) AS recency,
            count(*) / greatest({days_sql("min(utc_time)")} / 30, 1) AS monthly_frequency,
            avg(abs(amount)) AS mean_abs_amount
        FROM {_PAYERS} GROUP BY customer_id
    )
"""

BASIC_VARIABLES_SQL = f"""
    SELECT customer_id, basic_score, {days_sql("registered_at")} AS reg_days,
        trans_count, avg_transaction, max_transaction, credit_debit_ratio,
        (SELECT count(*) FROM bank_cards c WHERE c.customer_id = spending.customer_id) AS card_count
    FROM (
        SELECT p.customer_id, count(*) AS trans_count, avg(amount) AS avg_transaction,
            max(amount) AS max_transaction,
            count(*) FILTER (card_type = 'credit') / count(*) AS credit_debit_ratio
        FROM {_PAYERS} p LEFT JOIN bank_cards USING (account_id) GROUP BY p.customer_id
    ) spending LEFT JOIN registrations USING (customer_id)
"""

_PER_CATEGORY = ", ".join(
    f"""{days_sql(f"max(utc_time) FILTER (product_category = '{name}')")} AS {name}_recency,
        count(*) FILTER (product_category = '{name}') AS {name}_frequency,
        avg(amount) FILTER (product_category = '{name}') AS {name}_monetary,
        stddev_samp(amount) FILTER (product_category = '{name}') AS {name}_std"""
    for name in BEHAVIOUR_CATEGORIES
)

RFMS_BY_CATEGORY_SQL = (
    f"SELECT customer_id, {_PER_CATEGORY} FROM {_PAYERS} GROUP BY customer_id"
)

SCORECARD_MATRIX_SQL = f"""
    WITH wide AS (
        SELECT customer_id, COLUMNS(* EXCLUDE (customer_id))::DOUBLE FROM (
            SELECT * FROM ({BASIC_VARIABLES_SQL}) JOIN ({RFMS_BY_CATEGORY_SQL}) USING (customer_id)
        )
    ), logged AS (
        SELECT *, CASE WHEN regexp_matches(variable_name, '_(transaction|monetary|std)$')
            THEN sign(raw_value) * ln(1 + abs(raw_value)) ELSE raw_value END AS x
        FROM wide UNPIVOT INCLUDE NULLS (
            raw_value FOR variable_name IN (COLUMNS(* EXCLUDE (customer_id)))
        )
    ), filled AS (
        SELECT *, coalesce(x, median(x) OVER (PARTITION BY variable_name), 0) AS y FROM logged
    )
    SELECT customer_id, variable_name, raw_value,
        CASE WHEN min(y) OVER same = max(y) OVER same THEN 0
            ELSE (y - avg(y) OVER same) / stddev_pop(y) OVER same END AS model_value
    FROM filled WINDOW same AS (PARTITION BY variable_name)
"""
