"""Numeric profiling tables for the data report: histogram, density, box plot and correlation.

Null and NaN values are ignored throughout. A first aggregation collects a few summary statistics,
which the second pass uses as literals. The single-column functions also accept a ``ValueCounts``
instead of a DataFrame, which lets several of them share one scan.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.frames import materialise, create_local_df, stack_rows
from creditloom.functions.numbers import known, zero_if_null
from creditloom.operators.quantiles import approximate_quantiles, exact_quantiles
from creditloom.operators.totals import MaterialisedTotals, compute_totals

# The outlier fences lie this many interquartile ranges beyond the quartiles. The tolerance stops
# rounding error from turning a value on a fence into an outlier.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

# Beyond this many bandwidths the normal density underflows to exactly 0.
_KERNEL_CUTOFF_BANDWIDTHS = 39

# Binning at 1/32 of the bandwidth changes the density by well under 1% of its peak.
_CELLS_PER_BANDWIDTH = 32


class _Summary(NamedTuple):
    n: int
    low: float | None
    high: float | None
    mean: float | None
    deviation: float | None


class _WeightedValues:
    """A column's non-missing values, as ``rows`` of value ``x`` and frequency weight ``count``."""

    def __init__(self, df: DataFrame, column: str):
        # Adding 0.0 turns -0.0 into 0.0, which would otherwise sort below it.
        x = (known(column) + 0.0).alias("x")
        self.rows = df.select(x, F.lit(1).alias("count")).filter(F.col("x").isNotNull())

    @cached_property
    def summary(self) -> _Summary:
        agg_funcs = (F.count, F.min, F.max, F.avg, F.stddev_samp)
        return _Summary(
            *self.rows.agg(*(agg_func("x") for agg_func in agg_funcs)).first()
        )

    def distinct(self) -> DataFrame:
        return self.rows.groupBy("x").agg(_total())


class ValueCounts(_WeightedValues):
    """Materialised counts of each distinct value in a column."""

    def __init__(self, df: DataFrame, column: str):
        super().__init__(df, column)
        self.rows = materialise(super().distinct())
        x = F.col("x")
        n, low, high, mean = self.rows.agg(
            _total(), F.min(x), F.max(x), _weighted_mean(x)
        ).first()
        variance = self.rows.agg(_weighted_mean((x - mean) * (x - mean))).first()[0]
        stddev = math.sqrt(variance * n / (n - 1)) if n > 1 else None
        self.summary = _Summary(n, low, high, mean, stddev)

    def distinct(self) -> DataFrame:
        return self.rows


def _as_weighted_values(
    source: DataFrame | ValueCounts, column: str
) -> _WeightedValues:
    return (
        source if isinstance(source, ValueCounts) else _WeightedValues(source, column)
    )


def _total(condition: Column | None = None) -> Column:
    counts = F.col("count") if condition is None else F.when(condition, F.col("count"))
    return zero_if_null(F.sum(counts)).alias("count")


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("count")) / F.sum("count")


def histogram(
    source: DataFrame | ValueCounts, column: str, bins: int = 100
) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge.
    """
    values = _as_weighted_values(source, column)
    spark = values.rows.sparkSession
    schema = f"bin_no int, lower_edge double, upper_edge double, row_count bigint, mean_{column} double"
    _, low, high, mean, _ = values.summary
    if low is None:
        return create_local_df(spark, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5
    lower_edges = [low + i * ((high - low) / bins) for i in range(bins)]

    # Searching the edges is exact, whereas dividing by the width can be off by one bin. In a very
    # narrow range several edges round to the same double, and the last such bin gets the values.
    bin_by_edge = {edge: bin_no for bin_no, edge in enumerate(lower_edges, 1)}
    bucket_by_bin = {
        bin_no: float(bucket) for bucket, bin_no in enumerate(bin_by_edge.values())
    }
    bucketizer = Bucketizer(
        splits=[-math.inf, *bin_by_edge, math.inf], inputCol="x", outputCol="found"
    )
    bucket = (F.col("found") - 1).alias("bucket")
    counts = bucketizer.transform(values.rows).groupBy(bucket).agg(_total())

    edges = enumerate(zip(lower_edges, [*lower_edges[1:], high]), 1)
    bins_df = create_local_df(
        spark,
        [
            (bin_no, lower, upper, bucket_by_bin.get(bin_no))
            for bin_no, (lower, upper) in edges
        ],
        "bin_no int, lower_edge double, upper_edge double, bucket double",
    )
    return bins_df.join(F.broadcast(counts), "bucket", "left").select(
        "bin_no",
        "lower_edge",
        "upper_edge",
        zero_if_null(F.col("count")).alias("row_count"),
        F.lit(mean).alias(f"mean_{column}"),
    )


def density(
    source: DataFrame | ValueCounts, column: str, points: int = 200, exact: bool = True
) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth on a uniform grid from min to max.

    ``scaled_count`` scales the density to overlay a 100-bin histogram. Equal values are aggregated
    first, and each contributes only to grid points within the kernel cutoff. Unless ``exact``,
    nearby values are also binned, which makes the shuffle negligible. The result is empty if there
    are fewer than two distinct values.
    """
    values = _as_weighted_values(source, column)
    x = F.col("x")
    spark = values.rows.sparkSession
    n, low, high, _, stddev = values.summary
    if low == high:
        base_schema = f"point_no int, {column} double, bandwidth double, density double"
        return create_local_df(spark, [], f"{base_schema}, scaled_count double")
    bandwidth = stddev * n**-0.2
    step = (high - low) / (points - 1)

    if exact:
        counts = values.distinct()
    else:
        cell = F.floor((x - low) / (bandwidth / _CELLS_PER_BANDWIDTH))
        counts = values.rows.groupBy(cell).agg(_weighted_mean(x).alias("x"), _total())

    index = F.col("id")
    position = F.when(index == points - 1, high).otherwise(low + index * step)
    cutoff = _KERNEL_CUTOFF_BANDWIDTHS * bandwidth
    first = F.greatest(F.floor((x - low - cutoff) / step), F.lit(0))
    last = F.least(F.ceil((x - low + cutoff) / step), F.lit(points - 1))
    distance = (position - x) / bandwidth
    exploded = counts.withColumn("id", F.explode(F.sequence(first, last)))
    kernel_sums = exploded.groupBy("id").agg(
        F.sum(F.col("count") * F.exp(-0.5 * distance * distance)).alias("height")
    )

    estimate = zero_if_null(F.col("height")) / (n * bandwidth * math.sqrt(2 * math.pi))
    return (
        spark.range(points, numPartitions=1)
        .join(F.broadcast(kernel_sums), "id", "left")
        .select(
            (index + 1).cast("int").alias("point_no"),
            position.alias(column),
            F.lit(bandwidth).alias("bandwidth"),
            estimate.alias("density"),
            (estimate * n * (high - low) / 100).alias("scaled_count"),
        )
    )


@dataclass(frozen=True)
class Box:
    """A column's quartiles and the outlier fences derived from them."""

    q1: float
    median: float
    q3: float

    @classmethod
    def of(
        cls, source: DataFrame | ValueCounts, column: str, exact: bool = True
    ) -> "Box":
        """Compute the quartiles. Unless ``exact``, allow a one-pass estimate (0.01% rank error)."""
        df = _as_weighted_values(source, column).rows
        probabilities = [0.25, 0.5, 0.75]
        if exact or isinstance(source, ValueCounts):
            quartiles = exact_quantiles(df, ["x"], probabilities, repeats="count")
        else:
            quartiles = approximate_quantiles(df, ["x"], probabilities)
        return cls(*quartiles.get("x", [0.0, 0.0, 0.0]))

    @property
    def lower_fence(self) -> float:
        return self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)

    @property
    def upper_fence(self) -> float:
        return self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)

    def side(self, value: Column) -> Column:
        """Return 'low' or 'high' for an outlier, otherwise null."""
        is_low = self.lower_fence - value > FENCE_TOLERANCE
        return F.when(is_low, "low").when(
            value - self.upper_fence > FENCE_TOLERANCE, "high"
        )


def box_stats(
    source: DataFrame | ValueCounts, column: str, exact: bool = True
) -> DataFrame:
    """Return one row of quartiles, fences, whiskers and outlier counts; empty if no values."""
    box, x = Box.of(source, column, exact), F.col("x")
    side = box.side(x)
    inlier = F.when(side.isNull(), x)
    stat_names = ("q1", "median", "q3", "lower_fence", "upper_fence")
    stats = _as_weighted_values(source, column).rows.agg(
        _total().alias("n"),
        *(F.lit(getattr(box, name)).alias(name) for name in stat_names),
        F.least(F.min(inlier), F.lit(box.q1)).alias("lower_whisker"),
        F.greatest(F.max(inlier), F.lit(box.q3)).alias("upper_whisker"),
        _total(side == "low").alias("low_outliers"),
        _total(side == "high").alias("high_outliers"),
    )
    return stats.filter("n > 0")


def outliers(df: DataFrame, column: str) -> DataFrame:
    """Return the rows outside the exact IQR fences, with ``side`` set to 'low' or 'high'."""
    side = Box.of(df, column).side(known(column))
    return df.withColumn("side", side).filter(F.col("side").isNotNull())


def correlation_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build the aggregate expressions used by ``correlation_matrix``."""
    agg_funcs = {
        "pairs": F.regr_count,
        "sxx": F.regr_sxx,
        "syy": F.regr_syy,
        "sxy": F.regr_sxy,
    }
    # Sort each pair so both orderings use the same aggregates and the matrix is symmetric.
    return [
        agg_func(*map(known, sorted(pair))).alias(f"{name}_{i}")
        for i, pair in enumerate(product(columns, repeat=2))
        for name, agg_func in agg_funcs.items()
    ]


def correlation_matrix(
    source: DataFrame | MaterialisedTotals, columns: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair, over rows with both values.

    The result is null if either column is constant, where Spark's ``corr`` would raise an error.
    """

    def build_cell(i: int, name_a: str, name_b: str) -> dict[str, Column]:
        denom = F.sqrt(f"sxx_{i}") * F.sqrt(f"syy_{i}")
        corr = F.lit(1.0) if name_a == name_b else F.try_divide(f"sxy_{i}", denom)
        return {
            "column_a": F.lit(name_a),
            "column_b": F.lit(name_b),
            "pair_count": F.col(f"pairs_{i}"),
            "correlation": F.when(
                denom > 0, F.greatest(F.least(corr, F.lit(1.0)), F.lit(-1.0))
            ),
        }

    cells = (build_cell(i, *pair) for i, pair in enumerate(product(columns, repeat=2)))
    return compute_totals(source, correlation_aggregates(columns)).select(
        stack_rows(cells)
    )
