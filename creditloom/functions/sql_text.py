"""Spark SQL literals and identifiers for expressions generated from fitted state.

Each ``Column`` operation makes several JVM calls, which adds up to seconds for a model with
hundreds of terms. Building the same expression from a SQL string takes one call.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def number(value: float) -> str:
    """Format a finite number as a double literal without loss of precision."""
    return f"{float(value)!r}D"


def text(value: str) -> str:
    """Format a string as a SQL constant, hex-encoded to prevent SQL injection."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def name(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def array(elements: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(elements)})"


def known(column: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(CAST({name(column)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def isolate_codegen(sql: str) -> str:
    """Exclude a large expression from whole-stage codegen without changing its value.

    Whole-stage codegen compiles a projection into one Java method, which the JIT compiler skips
    if it exceeds 8 kB. A projection containing a lambda is split into small methods instead.
    """
    return f"IF(exists(array(), nothing -> true), NULL, {sql})"


def columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of alias to SQL expression."""
    return [F.expr(f"{sql} AS {name(alias)}") for alias, sql in expressions.items()]
