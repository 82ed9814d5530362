"""Parse raw transaction fields into typed columns and report invalid fields."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.frames import with_expensive_columns
from creditloom.functions import sql_text
from creditloom.functions.numbers import parse_decimal
from creditloom.functions.times import parse_time
from creditloom.schema import FIELDS_BY_NAME, Field

_PARSED_FIELDS = tuple(field for field in FIELDS_BY_NAME if field.data_type != "string")
_FIELD_ERROR_BITS = {field: 1 << index for index, field in enumerate(FIELDS_BY_NAME)}


def with_typed_fields(
    records: DataFrame,
    text_exprs: Mapping[Field, str],
    presence_exprs: Mapping[Field, str],
    parse_flag: Callable[[Column], Column],
) -> DataFrame:
    """Add a typed column per field (null if invalid) and the error bitmask ``faults``.

    ``text_exprs`` maps each field to SQL for its raw text. ``presence_exprs`` maps it to SQL that
    is null if and only if the field was omitted. Omitting an optional field is not an error.
    """
    parsers = {"double": parse_decimal, "int": parse_flag, "timestamp": parse_time}
    parsed_columns = {
        f.column: parsers[f.data_type](F.col(f"{f.column}_text"))
        for f in _PARSED_FIELDS
    }
    text_columns = {
        f"{f.column}_text" if f in _PARSED_FIELDS else f.column: text_exprs[f]
        for f in text_exprs
    }
    error_exprs = (
        f"IF({f.column} IS NULL AND ({f.required} OR {presence_exprs[f]} IS NOT NULL), {bit}, 0)"
        for f, bit in _FIELD_ERROR_BITS.items()
    )
    typed_df = with_expensive_columns(
        records.select("*", *sql_text.columns(text_columns)), **parsed_columns
    )
    return typed_df.withColumn("faults", F.expr(" | ".join(error_exprs)))


def invalid_field_names_sql(error_mask: str) -> str:
    """Build SQL for the sorted, comma-separated names of the fields flagged in ``error_mask``."""
    name_exprs = (
        f"IF({error_mask} & {bit} > 0, '{f.name}', NULL)"
        for f, bit in _FIELD_ERROR_BITS.items()
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"
