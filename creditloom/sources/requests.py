"""Scoring requests: strict checking of JSON bodies of the form ``{"transactions": [...]}``.

A request is judged by its own transactions alone, so no request can affect another. They all come
out of one row, and stay in its task: the only shuffle is the one that drops redeliveries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.frames import with_expensive_columns
from creditloom.functions import json_text, sql_text
from creditloom.functions.numbers import parse_decimal, to_exact_int
from creditloom.functions.times import parse_time
from creditloom.schema import (
    TRANSACTION_COLUMNS,
    TRANSACTION_FIELDS,
    Field,
    require_columns,
)
from creditloom.sources.fields import invalid_field_names_sql, with_typed_fields

REQUEST_COLUMNS = ("request_id", "received_at", "body")
REJECT_COLUMNS = ("request_id", "received_at", "status AS reason", "bad_fields", "body")


def deduplicate_requests(deliveries: DataFrame) -> DataFrame:
    """Deduplicate a table or stream by ``request_id``, assuming redeliveries are identical rows."""
    require_columns(deliveries, REQUEST_COLUMNS, "the requests")
    return deliveries.select(*REQUEST_COLUMNS).dropDuplicates(["request_id"])


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate deduplicated ``requests``, rejecting the whole request if any field is invalid.

    Returns one row per transaction, or a single row for a request without any. ``status`` is the
    request's first match among 'bad_json', 'bad_shape', 'empty', 'bad_fields' and 'ok'.
    """
    body_error = (
        F.when(F.array_size("items") > 0, None)
        .when(F.array_size("items") == 0, "empty")
        .when(json_text.is_single_json_value(_marked_body()), "bad_shape")
        .otherwise("bad_json")
    )
    parsed_df = _with_parsed_items(
        requests, *(field.name for field in TRANSACTION_FIELDS)
    )
    body_checked_df = with_expensive_columns(
        parsed_df, flaw=body_error, size=F.array_size("items")
    )
    # The quarantine output needs the body. Zipping keeps it on only the request's first row.
    zipped = F.arrays_zip(
        F.expr("coalesce(items, array()) AS item"), F.expr("array(body) AS body")
    )
    items = body_checked_df.select(
        "request_id", "received_at", "flaw", "size", F.posexplode(zipped)
    )
    items = items.selectExpr("* EXCEPT (pos, col)", "pos + 1 AS item_no", "col.*")
    text_exprs = {field: _field_text_sql(field) for field in TRANSACTION_FIELDS}
    presence_exprs = {
        field: json_text.value_sql("item", field.name) for field in TRANSACTION_FIELDS
    }
    typed_df = with_typed_fields(
        items,
        text_exprs,
        presence_exprs,
        lambda text: to_exact_int(parse_decimal(text)),
    )

    validated_df = typed_df.withColumn(
        "faults", F.expr("bit_or(faults) OVER (PARTITION BY request_id)")
    )
    status_exprs = {
        "status": "coalesce(flaw, IF(faults = 0, 'ok', 'bad_fields'))",
        "transaction_count": "size",
        "bad_fields": f"IF(flaw IS NULL AND faults > 0, {invalid_field_names_sql('faults')}, '')",
    }
    columns = (*REQUEST_COLUMNS, "item_no", *TRANSACTION_COLUMNS)
    return validated_df.select(*map(F.expr, columns), *sql_text.columns(status_exprs))


def request_statuses(validated_df: DataFrame) -> DataFrame:
    """Return one row per request, with its ``status``, ``transaction_count`` and ``bad_fields``."""
    first_rows = validated_df.filter("item_no = 1")
    return first_rows.select(
        *REQUEST_COLUMNS, "status", "transaction_count", "bad_fields"
    )


def request_transactions(validated_df: DataFrame) -> DataFrame:
    """Return one typed row per transaction of each accepted request; ``item_no`` is 1-based."""
    accepted_df = validated_df.filter("status = 'ok'")
    return accepted_df.selectExpr(
        "request_id", "item_no", "received_at", *TRANSACTION_COLUMNS
    )


def request_times(requests: DataFrame) -> DataFrame:
    """Return each transaction timestamp string in well-formed requests, with its parsed value."""
    field = "TransactionStartTime"
    text_expr = json_text.string_sql("col", field)
    items = _with_parsed_items(requests, field).select(
        "request_id", F.posexplode("items")
    )
    times = items.selectExpr(
        "request_id", "pos + 1 AS item_no", f"{text_expr} AS time_text"
    )
    return times.dropna(subset="time_text").withColumn(
        "event_time", parse_time(F.col("time_text"))
    )


def _marked_body() -> Column:
    return json_text.mark_strings(F.col("body"))


def _with_parsed_items(requests: DataFrame, *fields: str) -> DataFrame:
    """Add ``items``: the raw ``fields`` of each transaction, or null if the body is malformed."""
    items = json_text.parse_object_array(_marked_body(), "transactions", fields)
    return with_expensive_columns(requests.select(*REQUEST_COLUMNS), items=items)


def _field_text_sql(field: Field) -> str:
    """Build SQL for a field's text. Any field accepts a string; only numeric ones accept numbers."""
    is_number = field.data_type in ("double", "int")
    return (json_text.text_sql if is_number else json_text.string_sql)(
        "item", field.name
    )
