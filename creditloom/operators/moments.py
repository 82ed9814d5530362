"""Counts, means and variances of many numeric columns, computed in one narrow aggregation.

Aggregating several statistics for each of dozens of columns generates a Java method too large for
the JIT compiler. Unpivoting first keeps the generated code size independent of the column count.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from creditloom.functions import sql_text


class Moments(NamedTuple):
    """A column's counts of valid and missing (null or NaN) values, and statistics of the former."""

    values: int = 0
    gaps: int = 0
    mean: float | None = None
    variance: float | None = None
    low: float | None = None
    high: float | None = None

    @property
    def deviation(self) -> float | None:
        """The population standard deviation."""
        return math.sqrt(self.variance) if self.values else None

    def filled(self, fill_value: float) -> "Moments":
        """Return the column's moments after imputing missing values with ``fill_value``."""
        if not self.gaps:
            return self
        if not self.values:
            return Moments(self.gaps, 0, fill_value, 0.0, fill_value, fill_value)
        row_count = self.values + self.gaps
        missing_fraction = self.gaps / row_count
        delta = fill_value - self.mean
        variance = (1 - missing_fraction) * (
            self.variance + missing_fraction * delta**2
        )
        mean = self.mean + missing_fraction * delta
        return Moments(
            row_count,
            0,
            mean,
            variance,
            min(self.low, fill_value),
            max(self.high, fill_value),
        )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot numeric ``columns`` into ``(column_no, value)`` rows, replacing NaN with null."""
    values = sql_text.array(map(sql_text.known, columns))
    return df.selectExpr(f"posexplode({values}) AS (column_no, value)", *keep_cols)


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each of ``columns``, keyed by column name."""
    agg_exprs = {
        "values": "count(value)",
        "gaps": "count(*) - count(value)",
        "mean": "avg(value)",
        "variance": "var_pop(value)",
        "low": "min(value)",
        "high": "max(value)",
    }
    grouped = unpivot_numeric_columns(df, columns).groupBy("column_no")
    rows = grouped.agg(*sql_text.columns(agg_exprs)).collect()
    moments_by_index = {index: Moments(*stats) for index, *stats in rows}
    return {
        column: moments_by_index.get(index, Moments())
        for index, column in enumerate(columns)
    }
