"""Queries that fit and apply feature preprocessing."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.frames import materialise, new_scratch_dir
from creditloom.functions.inputs import InputExpressions
from creditloom.operators import preprocessing
from creditloom.operators.features import customer_features
from creditloom.operators.preprocessing import Preprocessor, explode_inputs
from creditloom.queries.features import HISTORY_FEATURES, clean_sql, features_sql
from creditloom.schema import (
    CATEGORICAL_FEATURES,
    CUSTOMER,
    CATEGORICAL_COLUMNS,
    INPUTS,
    NUMERIC_FEATURES,
)
from creditloom.sources.tables import load, publish_table, publish_tables

_AMOUNTS = ("amount", "value")


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the imputation, scaling and encoding parameters for historical data."""
    preprocessor = Preprocessor.fit(_history_features(spark, data_dir))
    return publish_table(
        preprocessor.to_frame(spark), new_scratch_dir(spark, "preprocessor")
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each customer's model inputs and read them back as a downstream job would."""
    features_df = _history_features(spark, data_dir)
    preprocessor = Preprocessor.fit(features_df)
    tables = {
        "matrix": preprocessor.transform(features_df).select(CUSTOMER, INPUTS),
        "preprocessor": preprocessor.to_frame(spark),
    }
    published = publish_tables(tables, new_scratch_dir(spark, "design-matrix"))
    return _input_rows(
        published["matrix"], Preprocessor.from_table(published["preprocessor"])
    )


def preprocess_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the feed's customers with a reloaded preprocessor fitted on historical data."""
    preprocessor_dir = new_scratch_dir(spark, "preprocessor")
    Preprocessor.fit(_history_features(spark, data_dir)).save(spark, preprocessor_dir)
    preprocessor = Preprocessor.load(spark, preprocessor_dir)
    new_customers_df = customer_features(load(spark, data_dir, "new_payments"))
    return _input_rows(preprocessor.transform(new_customers_df), preprocessor)


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the feed with historical medians and modes."""
    fill_values = preprocessing.fit_fill_values(
        load(spark, data_dir, "payments"), _AMOUNTS, CATEGORICAL_COLUMNS
    )
    feed_df = load(spark, data_dir, "new_payments").select(
        "delivery_id", *_AMOUNTS, *CATEGORICAL_COLUMNS
    )
    return preprocessing.impute_missing(feed_df, fill_values)


def _history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(customer_features(load(spark, data_dir, "payments")))


def _input_rows(matrix: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    return matrix.select(
        CUSTOMER,
        explode_inputs(preprocessor.names, input_value=InputExpressions(matrix).dense),
    )


def inputs_sql(features: str, inputs: str = "saved_inputs") -> str:
    """Build SQL that cross joins ``features`` with ``inputs`` and computes ``input_value``."""
    numeric_cases = " ".join(f"WHEN '{name}' THEN {name}" for name in NUMERIC_FEATURES)
    indicators = ", ".join(f"'{name}=' || {name}" for name in CATEGORICAL_FEATURES)
    raw_expr = (
        f"CASE input_name {numeric_cases} ELSE (input_name IN ({indicators}))::INT END"
    )
    return f"""(
        SELECT *, (coalesce({raw_expr}, fill_value) - center) / scale AS input_value
        FROM {features}, {inputs}
    )"""


FIT_PREPROCESSOR_SQL = f"""
    WITH features AS {HISTORY_FEATURES}, numbers AS (
        SELECT unnest({list(NUMERIC_FEATURES)}) AS input_name,
            unnest([{", ".join(NUMERIC_FEATURES)}]) AS x
        FROM features
    ), filled AS (
        SELECT input_name, coalesce(median(x) OVER (PARTITION BY input_name), 0) AS fill_value,
            coalesce(x, fill_value) AS y
        FROM numbers
    ), texts AS (
        SELECT feature, item, count(*) AS uses FROM (
            SELECT unnest({list(CATEGORICAL_FEATURES)}) AS feature,
                unnest([{", ".join(CATEGORICAL_FEATURES)}]) AS item
            FROM features
        ) GROUP BY feature, item
    ), fitted AS (
        SELECT input_name, input_name AS feature, coalesce(max(fill_value), 0) AS fill_value,
            coalesce(avg(y), 0) AS center,
            CASE WHEN min(y) < max(y) THEN stddev_pop(y) ELSE 1 END AS scale
        FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS input_name)
        LEFT JOIN filled USING (input_name) GROUP BY input_name
        UNION ALL
        SELECT feature || '=' || item, feature,
            (row_number() OVER (PARTITION BY feature ORDER BY uses DESC, item) = 1)::INT, 0, 1
        FROM texts
    )
    SELECT input_name, row_number() OVER (
            ORDER BY list_position({list(NUMERIC_FEATURES + CATEGORICAL_FEATURES)}, feature),
                input_name
        )::INT AS input_no, fill_value, center, scale
    FROM fitted
"""

DESIGN_MATRIX_SQL = f"""
    SELECT customer_id, input_name, input_value
    FROM {inputs_sql(HISTORY_FEATURES, f"({FIT_PREPROCESSOR_SQL})")}
"""

PREPROCESS_NEW_CUSTOMERS_SQL = f"""
    SELECT customer_id, input_name, input_value
    FROM {inputs_sql(features_sql("new_payments"), f"({FIT_PREPROCESSOR_SQL})")}
"""

_FILLED_AMOUNTS = ", ".join(
    f"coalesce({c}, (SELECT median({c}) FROM {clean_sql('payments')}), 0) AS {c}"
    for c in _AMOUNTS
)
_FILLED_TEXTS = ", ".join(
    f"""coalesce({c}, (SELECT {c} FROM payments GROUP BY {c} ORDER BY count({c}) DESC, {c} LIMIT 1),
        'missing') AS {c}"""
    for c in CATEGORICAL_COLUMNS
)

IMPUTE_MISSING_VALUES_SQL = f"""
    SELECT delivery_id, {_FILLED_AMOUNTS}, {_FILLED_TEXTS},
        {" + ".join(f"(feed.{c} IS NULL)::INT" for c in _AMOUNTS + CATEGORICAL_COLUMNS)} AS filled_count
    FROM {clean_sql("new_payments")} feed
"""
