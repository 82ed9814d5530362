"""Queries that validate and parse raw data: CSV uploads, JSON requests and the transaction feed."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.frames import new_scratch_dir
from creditloom.operators.features import applicant_features
from creditloom.plans import backtest, ingest
from creditloom.queries import building_block
from creditloom.queries.features import features_sql
from creditloom.schema import (
    CUSTOMER,
    FEATURES,
    FEED_FIELDS,
    FIELDS_BY_NAME,
    TRANSACTION_COLUMNS,
    TRANSACTION_FIELDS,
    Field,
)
from creditloom.sources import requests
from creditloom.sources.tables import load, table_location
from creditloom.sources.uploads import check_lines, rejected_records, upload_receipts


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV files into a typed table, mapping columns by header name."""
    lines_path = table_location(data_dir, "upload_lines")
    return ingest.ingest_uploads(spark, lines_path, new_scratch_dir(spark, "uploads"))


def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected CSV records with their rejection reason and invalid fields."""
    return rejected_records(check_lines(load(spark, data_dir, "upload_lines")))


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity and accepted and rejected record counts for each CSV file."""
    return upload_receipts(check_lines(load(spark, data_dir, "upload_lines")))


def uploads_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer features from raw CSV files, write them as CSV and read them back."""
    lines_path = table_location(data_dir, "upload_lines")
    return ingest.uploads_to_features(
        spark, lines_path, new_scratch_dir(spark, "upload-features")
    )


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed record and list any missing required fields."""
    feed_path = table_location(data_dir, "new_payments")
    validated_df = ingest.validate_feed(
        spark, feed_path, new_scratch_dir(spark, "validated-feed")
    )
    return validated_df.select(
        "delivery_id", "transaction_id", "is_valid", "missing_fields"
    )


@building_block
def checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, deduplicate and validate the API requests in ``data_dir``."""
    requests_df = load(spark, data_dir, "api_requests")
    return requests.check_requests(requests.deduplicate_requests(requests_df))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's features from the payment history as of their request time."""
    payments_df, requests_df = (
        load(spark, data_dir, name) for name in ("payments", "api_requests")
    )
    return backtest.features_before_requests(payments_df, requests_df)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request against the schema and report any failure reason."""
    statuses_df = requests.request_statuses(checked_requests(spark, data_dir))
    return statuses_df.select("request_id", "status", "transaction_count", "bad_fields")


def flatten_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid requests into typed transaction rows with request ID and item position."""
    return requests.request_transactions(checked_requests(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the transaction time strings in each request into UTC timestamps."""
    return requests.request_times(
        requests.deduplicate_requests(load(spark, data_dir, "api_requests"))
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scoring features, with one row per request and applicant."""
    features_df = applicant_features(flatten_requests(spark, data_dir))
    return features_df.select("request_id", CUSTOMER, *FEATURES)


def _parse_timestamp_sql(text: str) -> str:
    hh_mm = r"([01]\d|2[0-3]):[0-5]\d"
    pattern = rf"\d{{4}}-\d\d-\d\d([T ]{hh_mm}:[0-5]\d(\.\d+)?(Z|[+-]{hh_mm})?)?"
    text_with_tz = f"""CASE WHEN length({text}) = 10 THEN {text} || 'T00:00:00Z'
        WHEN regexp_matches({text}, '(Z|[+-]..:..)$') THEN {text} ELSE {text} || 'Z' END"""
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
        THEN try_cast({text_with_tz} AS TIMESTAMPTZ) END"""


def _cast_field_sql(field: Field, text: str) -> str:
    if field.data_type == "timestamp":
        return _parse_timestamp_sql(text)
    if field.data_type == "int":
        return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS INT) END"
    if field.data_type == "double":
        return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""
    return text


def _matching_names_sql(conditions: dict[str, str]) -> str:
    cases = ", ".join(
        f"CASE WHEN {cond} THEN '{name}' END" for name, cond in conditions.items()
    )
    return f"concat_ws(',', {cases})"


def _invalid_fields_sql(raw_exprs: dict[Field, str]) -> str:
    """Build SQL listing the fields that are required but missing, or present but unparseable."""
    return _matching_names_sql(
        {
            f.name: f"{f.column} IS NULL AND ({f.required} OR {raw_exprs[f]} IS NOT NULL)"
            for f in FIELDS_BY_NAME
        }
    )


_COLUMNS = ", ".join(TRANSACTION_COLUMNS)
_CSV_FIELD = '("([^"]|"")*"|[^",]*)'
_CELLS = {
    f: f"nullif(cells[list_position(header, '{f.name}')], '')"
    for f in TRANSACTION_FIELDS
}
_REQUIRED_NAMES = [field.name for field in TRANSACTION_FIELDS if field.required]

_CHECKED_LINES = f"""(
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD}(,{_CSV_FIELD})*') THEN [
            CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(',' || line, ',{_CSV_FIELD}', 1)
        ] END AS cells
        FROM upload_lines
    ), bound AS (
        SELECT split.*, coalesce(top.cells, []) AS header FROM split
        LEFT JOIN split top ON top.upload_id = split.upload_id AND top.line_no = 1
    ), typed AS (
        SELECT *, list_has_all(header, {_REQUIRED_NAMES}) AS header_ok,
            {", ".join(f"{_cast_field_sql(f, text)} AS {f.column}" for f, text in _CELLS.items())}
        FROM bound
    )
    SELECT *, {_invalid_fields_sql(_CELLS)} AS faults,
        CASE WHEN line_no = 1 OR line = '' THEN NULL
            WHEN NOT header_ok THEN 'bad_header'
            WHEN cells IS NULL OR len(cells) <> len(header) THEN 'bad_shape'
            WHEN faults <> '' THEN 'bad_fields' ELSE 'ok' END AS status
    FROM typed
)"""

INGEST_UPLOADS_SQL = f"""
    SELECT upload_id, line_no, {_COLUMNS} FROM {_CHECKED_LINES} WHERE status = 'ok'
"""

UPLOAD_REJECTS_SQL = f"""
    SELECT upload_id, line_no, line, status AS reason,
        CASE WHEN status = 'bad_fields' THEN faults ELSE '' END AS bad_fields
    FROM {_CHECKED_LINES} WHERE status <> 'ok'
"""

UPLOAD_AUDIT_SQL = f"""
    SELECT upload_id, header_ok,
        {_matching_names_sql({f.name: f"NOT list_contains(header, '{f.name}')" for f in FIELDS_BY_NAME})}
            AS missing_columns,
        count(status) AS records,
        count(*) FILTER (status = 'ok') AS accepted, count(*) FILTER (status <> 'ok') AS rejected,
        min(transaction_start_time) FILTER (status = 'ok') AS first_time,
        max(transaction_start_time) FILTER (status = 'ok') AS last_time
    FROM {_CHECKED_LINES} GROUP BY upload_id, header_ok, header
"""

UPLOADS_TO_FEATURES_SQL = f"""
    SELECT * EXCLUDE (mean_abs_amount) FROM {features_sql(f"({INGEST_UPLOADS_SQL})")}
"""

_GAPS = {
    f.column: f"{f.column} IS NULL"
    + (f" OR isnan({f.column})" if f.data_type == "double" else "")
    for f in FEED_FIELDS
    if f.required
}

VALIDATE_TRANSACTIONS_SQL = f"""
    SELECT delivery_id, transaction_id, missing_fields = '' AS is_valid, missing_fields
    FROM (SELECT *, {_matching_names_sql(_GAPS)} AS missing_fields FROM new_payments)
"""

_SHAPED_REQUESTS = """(
    SELECT request_id, received_at, document IS NOT NULL AS is_json,
        CASE WHEN json_type(document, '$.transactions') = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(document, '$.transactions[*]'))
            THEN json_extract(document, '$.transactions[*]') END AS items
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_requests)
)"""

_REQUEST_ITEMS = f"""(
    SELECT request_id, received_at, generate_subscripts(items, 1)::INT AS item_no,
        unnest(items) AS item
    FROM {_SHAPED_REQUESTS}
)"""

_MEMBERS = {f: f"json_extract_string(item, '$.{f.name}')" for f in TRANSACTION_FIELDS}


def _json_field_sql(field: Field) -> str:
    expr = _cast_field_sql(field, _MEMBERS[field])
    if field.data_type in ("string", "timestamp"):
        expr = (
            f"CASE WHEN json_type(item, '$.{field.name}') = 'VARCHAR' THEN {expr} END"
        )
    return f"{expr} AS {field.column}"


_TYPED_ITEMS = f"""(
    SELECT *, {_invalid_fields_sql(_MEMBERS)} AS faults
    FROM (SELECT *, {", ".join(map(_json_field_sql, TRANSACTION_FIELDS))} FROM {_REQUEST_ITEMS})
)"""

VALIDATE_REQUESTS_SQL = f"""
    WITH faulty AS (
        SELECT request_id, string_agg(DISTINCT fault, ',' ORDER BY fault) AS faults
        FROM (SELECT request_id, unnest(string_split(faults, ',')) AS fault FROM {_TYPED_ITEMS})
        WHERE fault <> '' GROUP BY request_id
    )
    SELECT request_id,
        CASE WHEN NOT is_json THEN 'bad_json' WHEN items IS NULL THEN 'bad_shape'
            WHEN len(items) = 0 THEN 'empty' WHEN faults IS NOT NULL THEN 'bad_fields'
            ELSE 'ok' END AS status,
        len(items)::INT AS transaction_count, coalesce(faults, '') AS bad_fields
    FROM {_SHAPED_REQUESTS} LEFT JOIN faulty USING (request_id)
"""

FLATTEN_REQUESTS_SQL = f"""
    SELECT request_id, item_no, received_at, {_COLUMNS} FROM {_TYPED_ITEMS}
    QUALIFY max(faults) OVER (PARTITION BY request_id) = ''
"""

PARSE_EVENT_TIME_SQL = f"""
    SELECT *, {_parse_timestamp_sql("time_text")} AS event_time FROM (
        SELECT request_id, item_no, json_extract_string(item, '$.TransactionStartTime') AS time_text
        FROM {_REQUEST_ITEMS} WHERE json_type(item, '$.TransactionStartTime') = 'VARCHAR'
    )
"""

APPLICANT_FEATURES = features_sql(
    f"({FLATTEN_REQUESTS_SQL})",
    keys="request_id, customer_id",
    as_of="max(received_at)",
)

REQUEST_FEATURES_SQL = f"SELECT * EXCLUDE (mean_abs_amount) FROM {APPLICANT_FEATURES}"
