"""Corpus column definitions and helpers for joining annotations back to documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.frames import stored
from creditloom.operators.bloom import bloom_left_join

ID_COL = "doc_id"
TEXT_COL = "text"


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(TEXT_COL), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Build a document join key that also works for null or duplicate ids."""
    return F.struct(
        F.col(ID_COL).alias(ID_COL), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_spans(docs: DataFrame, output_col: str, spans: DataFrame) -> DataFrame:
    """Add the new column ``output_col`` with each document's sorted ``spans``, or an empty array.

    ``spans`` holds the ``row_key`` in ``row``; its other columns become the span struct's fields.
    """
    join_key = unique_column_name(docs, f"{output_col}_row")
    span = F.struct(*spans.drop("row").columns)
    sorted_spans = F.sort_array(F.collect_set(span))
    doc_spans = spans.groupBy(F.col("row").alias(join_key)).agg(
        sorted_spans.alias(output_col)
    )
    joined = bloom_left_join(
        docs.withColumn(join_key, row_key()), stored(doc_spans, "spans"), join_key
    )
    return joined.withColumn(output_col, F.coalesce(output_col, F.array())).drop(
        join_key
    )
