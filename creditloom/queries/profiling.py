"""Data profiling queries: row counts, missing values, distributions, category shift and drift."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.frames import new_scratch_dir
from creditloom.functions.times import WEEKDAYS
from creditloom.operators import distributions, profiling
from creditloom.plans.report import write_report
from creditloom.queries.features import HISTORY_FEATURES, clean_sql, customer_features
from creditloom.queries.ingestion import APPLICANT_FEATURES, request_features
from creditloom.schema import CUSTOMER, NUMERIC_FEATURES
from creditloom.sources.tables import load, table_location

_TRANSACTION_TABLES = ("payments", "new_payments")


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data report, and return its counts by category, channel, fraud flag and time."""
    input_paths = (table_location(data_dir, name) for name in _TRANSACTION_TABLES)
    return write_report(spark, *input_paths, new_scratch_dir(spark, "report"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and time range of the history and feed tables."""
    return profiling.per_table(
        profiling.dataset_summary, _load_transaction_tables(spark, data_dir)
    )


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's data type and missing value rate in the history and feed tables."""
    return profiling.per_table(
        profiling.column_overview, _load_transaction_tables(spark, data_dir)
    )


def category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category and channel distributions between the history and feed tables."""
    return profiling.category_shift(*_load_transaction_tables(spark, data_dir).values())


def serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between historical customers and the applicants being scored."""
    training_df = customer_features(spark, data_dir)
    serving_df = request_features(spark, data_dir)
    return profiling.feature_drift(training_df, serving_df)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of amounts with 100 equal-width bins, plus the overall mean."""
    return distributions.histogram(load(spark, data_dir, "payments"), "amount")


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate (KDE) of amounts, scaled to overlay the histogram."""
    return distributions.density(load(spark, data_dir, "payments"), "amount").drop(
        "bandwidth"
    )


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier counts of amounts."""
    return distributions.box_stats(load(spark, data_dir, "payments"), "amount")


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions whose amounts fall outside the 1.5 * IQR fences."""
    payments_df = load(spark, data_dir, "payments").select(
        "transaction_id", CUSTOMER, "amount"
    )
    return distributions.outliers(payments_df, "amount")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of amount and value."""
    return distributions.correlation_matrix(
        load(spark, data_dir, "payments"), ["amount", "value"]
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of the numeric features in a single pass."""
    return profiling.approximate_medians(customer_features(spark, data_dir))


def approx_amount_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quartiles and exact outlier counts for the resulting fences."""
    stats_df = distributions.box_stats(
        load(spark, data_dir, "payments"), "amount", exact=False
    )
    return stats_df.drop("lower_whisker", "upper_whisker")


def approx_amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximate KDE of amounts, with error within 1% of the exact peak density."""
    density_df = distributions.density(
        load(spark, data_dir, "payments"), "amount", exact=False
    )
    return density_df.drop("scaled_count")


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts overall and per category, channel and month."""
    return profiling.active_customers(load(spark, data_dir, "payments"))


def _load_transaction_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {name: load(spark, data_dir, name) for name in _TRANSACTION_TABLES}


_AMOUNTS = "(SELECT amount AS x FROM payments WHERE NOT isnan(amount))"

PROFILE_TRANSACTIONS_SQL = f"""
    WITH items AS (
        SELECT unnest(['product_category', 'channel_id', 'fraud_result', 'hour', 'weekday'])
                AS section,
            unnest([product_category, channel_id, fraud_result::VARCHAR, hour(utc_time)::VARCHAR,
                dayname(utc_time)]) AS item, 1 AS seen
        FROM {clean_sql("payments")}
        UNION ALL SELECT 'weekday', unnest({list(WEEKDAYS)}), NULL
    )
    SELECT section, item, count(seen) AS row_count,
        100 * count(seen) / (SELECT nullif(count(*), 0) FROM payments) AS "percent"
    FROM items WHERE item IS NOT NULL GROUP BY section, item
    UNION ALL SELECT 'table', 'payments', count(*), NULL FROM payments
    UNION ALL SELECT 'table', 'new_payments', count(*), NULL FROM new_payments
"""

DATASET_SUMMARY_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
        count(DISTINCT transaction_id) AS transaction_count,
        count(DISTINCT customer_id) AS customer_count,
        min(transaction_start_time) AS first_time, max(transaction_start_time) AS snapshot_time
    FROM {name}
    """ for name in _TRANSACTION_TABLES)

COLUMN_OVERVIEW_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name, column_no, data_type, row_count,
        row_count - count(cell) FILTER (data_type <> 'double' OR cell NOT LIKE '%nan')
            AS missing_count,
        100 * missing_count / nullif(row_count, 0) AS missing_percent
    FROM (
        SELECT column_name, row_number() OVER ()::INT AS column_no,
            (SELECT count(*) FROM {name}) AS row_count,
            CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(split_part(column_type, ' ', 1)) END AS data_type
        FROM (DESCRIBE {name})
    ) LEFT JOIN (
        SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM {name})
        UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    ) USING (column_name)
    GROUP BY column_name, column_no, data_type, row_count
    """ for name in _TRANSACTION_TABLES)

CATEGORY_SHIFT_SQL = """
    SELECT *, 100 * history_count / (SELECT nullif(count(*), 0) FROM payments) AS history_percent,
        100 * feed_count / (SELECT nullif(count(*), 0) FROM new_payments) AS feed_percent,
        history_count = 0 AS is_unseen
    FROM (
        SELECT column_name, item,
            count(*) FILTER (NOT in_feed) AS history_count, count(*) FILTER (in_feed) AS feed_count
        FROM (
            SELECT product_category, channel_id, false AS in_feed FROM payments
            UNION ALL SELECT product_category, channel_id, true FROM new_payments
        ) UNPIVOT (item FOR column_name IN (product_category, channel_id))
        GROUP BY column_name, item
    )
"""


def _moments_sql(features: str) -> str:
    return f"""(
        SELECT feature_name, count(x) AS n, avg(x) AS mean, stddev_pop(x) AS std FROM (
            SELECT unnest({list(NUMERIC_FEATURES)}) AS feature_name,
                unnest([{", ".join(NUMERIC_FEATURES)}]) AS x
            FROM {features}
            UNION ALL SELECT unnest({list(NUMERIC_FEATURES)}), NULL
        ) GROUP BY feature_name
    )"""


SERVING_DRIFT_SQL = f"""
    SELECT feature_name, t.n AS training_count, s.n AS serving_count, t.mean AS training_mean,
        t.std AS training_std, s.mean AS serving_mean, (s.mean - t.mean) / nullif(t.std, 0) AS shift
    FROM {_moments_sql(HISTORY_FEATURES)} t
    JOIN {_moments_sql(APPLICANT_FEATURES)} s USING (feature_name)
"""

AMOUNT_HISTOGRAM_SQL = f"""
    WITH span AS (
        SELECT CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS margin,
            min(x) - margin AS lo, max(x) + margin AS hi, avg(x) AS mean_amount
        FROM {_AMOUNTS} HAVING count(*) > 0
    ), bins AS (
        SELECT bin_no::INT AS bin_no, lo + (bin_no - 1) * ((hi - lo) / 100) AS lower_edge,
            CASE WHEN bin_no = 100 THEN hi ELSE lo + bin_no * ((hi - lo) / 100) END AS upper_edge,
            mean_amount
        FROM (SELECT *, unnest(range(1, 101)) AS bin_no FROM span)
    )
    SELECT bin_no, lower_edge, upper_edge, count(x) AS row_count, mean_amount
    FROM bins LEFT JOIN {_AMOUNTS} ON x >= lower_edge AND (x < upper_edge OR bin_no = 100)
    GROUP BY bin_no, lower_edge, upper_edge, mean_amount
"""

AMOUNT_DENSITY_SQL = f"""
    WITH span AS (
        SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h
        FROM {_AMOUNTS} HAVING min(x) < max(x)
    ), points AS (
        SELECT *, lo + (point_no - 1) * (hi - lo) / 199 AS amount
        FROM (SELECT *, unnest(range(1, 201))::INT AS point_no FROM span)
    )
    SELECT point_no, amount,
        avg(exp(-pow((amount - x) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density,
        density * n * (hi - lo) / 100 AS scaled_count
    FROM points, {_AMOUNTS} GROUP BY point_no, amount, h, n, lo, hi
"""

_FENCED = f"""(
    SELECT *, CASE WHEN lower_fence - amount > 1e-9 THEN 'low'
        WHEN amount - upper_fence > 1e-9 THEN 'high' END AS side
    FROM payments, (
        SELECT quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM {_AMOUNTS}
    ) WHERE NOT isnan(amount)
)"""

AMOUNT_BOX_STATS_SQL = f"""
    SELECT count(*) AS n, q1, median, q3, lower_fence, upper_fence,
        least(min(amount) FILTER (side IS NULL), q1) AS lower_whisker,
        greatest(max(amount) FILTER (side IS NULL), q3) AS upper_whisker,
        count(*) FILTER (side = 'low') AS low_outliers,
        count(*) FILTER (side = 'high') AS high_outliers
    FROM {_FENCED} GROUP BY q1, median, q3, lower_fence, upper_fence
"""

AMOUNT_OUTLIERS_SQL = f"""
    SELECT transaction_id, customer_id, amount, side FROM {_FENCED} WHERE side IS NOT NULL
"""

CORRELATION_MATRIX_SQL = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM payments WHERE NOT isnan({a}) AND NOT isnan({b})
    """ for a in ("amount", "value") for b in ("amount", "value"))
