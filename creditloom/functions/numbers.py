"""Numeric expressions and strict parsing of numeric strings."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions import sql_text

# Spark's built-in casts also accept padded strings, "NaN", "Infinity", "1d" and hexadecimal floats.
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string (optional sign and exponent) as a finite double; null if invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer; null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_exact_int(number: Column) -> Column:
    """Cast a double to a 32-bit integer, or return null if the cast is lossy."""
    int_value = number.try_cast("int")
    return F.when(int_value == number, int_value)


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite numbers in a single JVM call, regardless of length."""
    return F.expr(sql_text.array(map(sql_text.number, values)))


def known(column: str) -> Column:
    """Cast a numeric column to double and replace NaN with null so aggregates skip it."""
    return F.expr(sql_text.known(column))


def zero_if_null(value: Column) -> Column:
    """Replace null with 0 of the same type."""
    return F.coalesce(value, F.lit(0))


def positive_sum(value: Column) -> Column:
    """Sum the positive values in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(F.when(value > 0, value)))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def signed_log(value: Column) -> Column:
    """Compute ``sign(x) * ln(1 + |x|)``, a log transform that handles zero and negative amounts."""
    return F.signum(value) * F.log1p(F.abs(value))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability, saturating at 0 and 1 instead of overflowing."""
    return 1.0 / (1.0 + F.exp(-log_odds))
