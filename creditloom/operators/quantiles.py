"""Exact quantiles without sorting the data or collecting a column on one node.

Spark's ``median`` and ``percentile`` merge every distinct value into one buffer. Here the first
pass builds a log-scale histogram, and each later pass subdivides only the bins that contain a
target rank, until each has a single distinct value. Only bin counts are shuffled and collected,
and their number does not grow with the row count. Two or three passes are typical.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.frames import create_local_df
from creditloom.functions.numbers import known, signed_log
from creditloom.operators.moments import unpivot_numeric_columns

# The log of a double stays under 710, so the first pass has at most 22,720 bins per column.
BINS_PER_LOG_UNIT = 16
FINE_BINS = 4096

# A sketch of this accuracy has a rank error of at most 0.01%.
SKETCH_ACCURACY = 10_000


class _Bin(NamedTuple):
    """A histogram bin of ``rows`` values in ``[low, high]``; ``before`` counts smaller values."""

    column_no: int
    low: float
    high: float
    rows: int
    before: int


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    repeats: str = "1",
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles per column, ignoring null and NaN.

    ``repeats`` is a SQL expression for each row's frequency weight. Columns with no values are
    omitted from the result.
    """
    values = unpivot_numeric_columns(df, columns, f"{repeats} AS repeats").where(
        "value IS NOT NULL"
    )
    coarse_bins = _count(
        values, "column_no", F.floor(signed_log(F.col("value")) * BINS_PER_LOG_UNIT)
    )

    positions, rank_bins = {}, {}
    for column_no, bins in coarse_bins.items():
        positions[column_no] = [
            (int(bins["rows"].sum()) - 1) * p for p in probabilities
        ]
        for position in positions[column_no]:
            for rank in (math.floor(position), math.ceil(position)):
                rank_bins[column_no, rank] = _find_bin_for_rank(
                    bins, rank, column_no, before=0
                )

    while unresolved_bins := sorted(
        {bin_ for bin_ in rank_bins.values() if bin_.low < bin_.high}
    ):
        fine_bins = _subdivide_bins(values, unresolved_bins)
        for (column_no, rank), bin_ in rank_bins.items():
            if bin_ in fine_bins:
                rank_bins[column_no, rank] = _find_bin_for_rank(
                    fine_bins[bin_], rank, column_no, bin_.before
                )

    def interpolate(column_no: int, position: float) -> float:
        lower = rank_bins[column_no, math.floor(position)].low
        upper = rank_bins[column_no, math.ceil(position)].low
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    return {
        columns[column_no]: [
            interpolate(column_no, position) for position in column_positions
        ]
        for column_no, column_positions in positions.items()
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute each column's median (mean of the middle two for an even count), or 0 if empty."""
    quantiles = exact_quantiles(df, columns, [0.5])
    return {column: quantiles.get(column, [0.0])[0] for column in columns}


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Approximate ``exact_quantiles`` in a single pass, with a rank error of at most 0.01%."""
    sketches = (
        F.percentile_approx(known(c), list(probabilities), SKETCH_ACCURACY)
        for c in columns
    )
    results = zip(columns, df.agg(*sketches).first())
    return {column: quantiles for column, quantiles in results if quantiles is not None}


def _count(
    values: DataFrame, group_col: str, bin_no: Column
) -> dict[int, pd.DataFrame]:
    """Return each group's non-empty histogram bins in ascending order."""
    bins = values.groupBy(group_col, bin_no.alias("bin_no")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("repeats").alias("rows"),
    )
    return dict(list(bins.toArrow().to_pandas().sort_values("low").groupby(group_col)))


def _subdivide_bins(
    values: DataFrame, parent_bins: list[_Bin]
) -> dict[_Bin, pd.DataFrame]:
    """Split each parent bin into equal-width bins, or one per distinct value if it has few rows."""
    ranges_df = create_local_df(
        values.sparkSession,
        [
            (i, bin_.column_no, bin_.low, bin_.high, bin_.rows)
            for i, bin_ in enumerate(parent_bins)
        ],
        "span_no int, column_no int, start double, end double, size long",
    )
    value = F.col("value")
    start = F.col("start")
    end = F.col("end")
    in_range_df = values.join(F.broadcast(ranges_df), "column_no").where(
        value.between(start, end)
    )
    equal_width_bin = F.floor((value - start) / (end - start) * FINE_BINS)
    bin_no = F.when(F.col("size") <= FINE_BINS, value).otherwise(equal_width_bin)
    return {
        parent_bins[i]: bins
        for i, bins in _count(in_range_df, "span_no", bin_no).items()
    }


def _find_bin_for_rank(
    bins: pd.DataFrame, rank: int, column_no: int, before: int
) -> _Bin:
    """Return the bin containing the value at the 0-based ``rank``."""
    cumulative_counts = before + bins["rows"].to_numpy().cumsum()
    index = cumulative_counts.searchsorted(rank, side="right")
    low, high, row_count = (
        bins[name].iloc[index].item() for name in ("low", "high", "rows")
    )
    return _Bin(
        column_no, low, high, row_count, int(cumulative_counts[index]) - row_count
    )
