"""Parse untrusted CSV uploads using each file's own header, and validate every record.

Uploads are represented as a table of lines, ``(upload_id, line_no, line)``, so one large file is
parsed with the same parallelism as many small ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.frames import materialise, with_expensive_columns
from creditloom.functions import sql_text
from creditloom.functions.csv_text import split_fields
from creditloom.functions.numbers import parse_integer
from creditloom.operators.joins import Lookup
from creditloom.schema import FIELDS_BY_NAME, TIME, TRANSACTION_COLUMNS, require_columns
from creditloom.sources.fields import invalid_field_names_sql, with_typed_fields

LINE_COLUMNS = ("upload_id", "line_no", "line")

_POSITION_COLUMNS = {field: f"{field.column}_place" for field in FIELDS_BY_NAME}
_MISSING_HEADER_DEFAULTS = {
    "header_ok": False,
    "missing_columns": ",".join(f.name for f in FIELDS_BY_NAME),
}
_IS_REJECTED_SQL = "status IN ('bad_header', 'bad_shape', 'bad_fields', 'changed')"


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return the column count and field positions (0 if absent) of each validly quoted header."""
    headers = with_expensive_columns(
        lines.filter("line_no = 1"), names=split_fields(F.col("line"))
    )
    position_exprs = {
        pos_col: f"int(array_position(names, '{f.name}'))"
        for f, pos_col in _POSITION_COLUMNS.items()
    }
    missing_exprs = (
        f"IF({pos_col} = 0, '{f.name}', NULL)"
        for f, pos_col in _POSITION_COLUMNS.items()
    )
    validation_exprs = {
        "header_ok": " AND ".join(
            f"{pos_col} > 0" for f, pos_col in _POSITION_COLUMNS.items() if f.required
        ),
        "missing_columns": f"concat_ws(',', {', '.join(missing_exprs)})",
    }
    layouts = headers.filter("names IS NOT NULL").select(
        "upload_id", F.size("names").alias("width"), *sql_text.columns(position_exprs)
    )
    return layouts.select("*", *sql_text.columns(validation_exprs))


def check_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Validate each line against its upload's header (line 1), taken from ``headers`` if given.

    ``status`` is 'header', 'blank', 'ok' or the first applicable rejection reason:
    'bad_header' if the header lacks a required column, 'bad_shape' if the record's quoting or field
    count is invalid, or 'bad_fields' if those listed in ``bad_fields`` are empty or unparseable.
    Lines that ``unseen_lines`` flagged as conflicting with an earlier version are 'changed'. Only
    headers and rejected records retain ``line``, but every row has a ``line_hash``.
    """
    require_columns(lines, LINE_COLUMNS, "the upload lines")
    is_changed = F.col("is_changed") if "is_changed" in lines.columns else F.lit(False)
    lines = lines.select(*LINE_COLUMNS, is_changed.alias("is_changed"))
    layouts = materialise(parse_headers(lines if headers is None else headers))
    joined_df = (
        Lookup(layouts, "upload_id").join(lines).fillna(_MISSING_HEADER_DEFAULTS)
    )
    split_df = with_expensive_columns(joined_df, fields=split_fields(F.col("line")))
    field_exprs = {
        field: f"nullif(get(fields, {pos_col} - 1), '')"
        for field, pos_col in _POSITION_COLUMNS.items()
    }
    status = F.expr("""CASE WHEN is_changed THEN 'changed'
            WHEN line_no = 1 THEN 'header'
            WHEN line = '' THEN 'blank'
            WHEN NOT header_ok THEN 'bad_header'
            WHEN NOT array_size(fields) <=> width THEN 'bad_shape'
            WHEN faults > 0 THEN 'bad_fields'
            ELSE 'ok' END""")
    checked = with_typed_fields(
        split_df, field_exprs, field_exprs, parse_integer
    ).withColumn("status", status)
    return checked.selectExpr(
        "upload_id",
        "line_no",
        "header_ok",
        "missing_columns",
        "status",
        f"IF(status = 'header' OR {_IS_REJECTED_SQL}, line, NULL) AS line",
        "xxhash64(line) AS line_hash",
        f"IF(status = 'bad_fields', {invalid_field_names_sql('faults')}, '') AS bad_fields",
        *TRANSACTION_COLUMNS,
    )


def unseen_lines(lines: DataFrame, checked: DataFrame) -> DataFrame:
    """Return the ``lines`` that are not already in ``checked``.

    ``is_changed`` flags lines whose upload id and line number were checked with different content.
    """
    join_keys = ["upload_id", "line_no"]
    seen_hashes = checked.groupBy(join_keys).agg(
        F.collect_set("line_hash").alias("seen")
    )
    is_duplicate = F.coalesce(
        F.array_contains("seen", F.xxhash64("line")), F.lit(False)
    )
    unseen_df = (
        lines.select(*LINE_COLUMNS)
        .join(seen_hashes, join_keys, "left")
        .filter(~is_duplicate)
    )
    return unseen_df.select(
        *LINE_COLUMNS, F.col("seen").isNotNull().alias("is_changed")
    )


def accepted_records(checked: DataFrame) -> DataFrame:
    """Return valid records as typed transactions, with their upload id and line number."""
    return checked.filter("status = 'ok'").selectExpr(
        "upload_id", "line_no", *TRANSACTION_COLUMNS
    )


def rejected_records(checked: DataFrame) -> DataFrame:
    """Return rejected records with their raw line and rejection reason."""
    rejected_df = checked.filter(_IS_REJECTED_SQL)
    return rejected_df.selectExpr(
        "upload_id", "line_no", "line", "status AS reason", "bad_fields"
    )


def upload_receipts(checked: DataFrame) -> DataFrame:
    """Return one row per upload with its header validity, record counts and time range."""
    agg_exprs = {
        "records": f"count_if(status = 'ok' OR {_IS_REJECTED_SQL})",
        "accepted": "count_if(status = 'ok')",
        "rejected": f"count_if({_IS_REJECTED_SQL})",
        "first_time": f"min({TIME}) FILTER (WHERE status = 'ok')",
        "last_time": f"max({TIME}) FILTER (WHERE status = 'ok')",
    }
    by_upload = checked.groupBy("upload_id", "header_ok", "missing_columns")
    return by_upload.agg(*sql_text.columns(agg_exprs))


def merged_receipts(receipts: DataFrame) -> DataFrame:
    """Merge the partial receipts from incremental loads into one receipt per upload."""
    agg_exprs = {
        "header_ok": "max(header_ok)",
        "missing_columns": "min_by(missing_columns, length(missing_columns))",
        **{name: f"sum({name})" for name in ("records", "accepted", "rejected")},
        "first_time": "min(first_time)",
        "last_time": "max(last_time)",
    }
    return receipts.groupBy("upload_id").agg(*sql_text.columns(agg_exprs))
