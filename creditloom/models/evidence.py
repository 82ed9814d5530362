"""Weight of evidence (WoE) binning, and an auditable points scorecard built on it.

Each variable is split into a few bins of about equal frequency, plus one for missing values. A
bin's WoE is the log of the ratio of its share of non-defaults to its share of defaults.
``examples`` is a stored or materialised DataFrame with ``label`` and one column per variable. Only
per-bin counts are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import create_local_df
from creditloom.functions import sql_text
from creditloom.functions.numbers import sigmoid
from creditloom.models.classifiers import Logistic
from creditloom.operators.quantiles import exact_quantiles
from creditloom.schema import INPUTS, LABEL, PROBABILITY

BINS = 5

# Added to both class counts of a bin, which keeps the WoE of a single-class bin finite.
SMOOTHING = 0.5

# By convention, a variable with an information value below this is not predictive.
MIN_INFORMATION_VALUE = 0.02

# Standard scorecard scaling: 600 points at good:bad odds of 50:1, and 20 points to double the odds.
BASE_POINTS = 600
BASE_ODDS = 50
POINTS_TO_DOUBLE_ODDS = 20

# Round to six decimals before binning, so summation order cannot move a mean across a cut point.
_ROUNDING_FACTOR = 1e6

BIN_SCHEMA = (
    "variable_name string, bin_no int, above double, up_to double, customers bigint, "
    "defaults bigint, weight_of_evidence double, information_value double"
)


class Bin(NamedTuple):
    """Counts and WoE for values in the interval ``(above, up_to]``. Bin 0 holds missing values."""

    bin_no: int
    above: float | None
    up_to: float | None
    customers: int
    defaults: int
    weight: float


@dataclass(frozen=True)
class BinnedVariable:
    """A variable's cut points, non-empty bins and information value."""

    name: str
    cuts: tuple[float, ...]
    bins: tuple[Bin, ...]
    information_value: float

    def weight_sql(self) -> str:
        """Return SQL for a row's WoE. Bins that were empty during fitting get a neutral 0."""
        woe_by_bin = {woe_bin.bin_no: woe_bin.weight for woe_bin in self.bins}
        literals = (
            sql_text.number(woe_by_bin.get(bin_no, 0.0))
            for bin_no in range(len(self.cuts) + 2)
        )
        return f"{sql_text.array(literals)}[{_bin_sql(self.name, self.cuts)}]"

    def rows(self) -> list[tuple]:
        """Return one ``BIN_SCHEMA`` row per bin."""
        return [(self.name, *woe_bin, self.information_value) for woe_bin in self.bins]


def fit_woe_bins(
    examples: DataFrame, names: Sequence[str], bins: int = BINS
) -> list[BinnedVariable]:
    """Bin each variable at its exact quantiles and compute the WoE of every bin."""
    rounded = examples.select(
        *sql_text.columns({name: _rounded_sql(name) for name in names})
    )
    quantiles = exact_quantiles(
        rounded, names, [step / bins for step in range(1, bins)]
    )
    cuts = [tuple(sorted(set(quantiles.get(name, ())))) for name in names]

    bin_numbers = sql_text.isolate_codegen(sql_text.array(map(_bin_sql, names, cuts)))
    binned = examples.selectExpr(LABEL, f"{bin_numbers} AS bin_numbers")
    exploded = binned.selectExpr(
        LABEL, "posexplode(bin_numbers) AS (variable_no, bin_no)"
    )
    counts = [{} for _ in names]
    for row in (
        exploded.groupBy("variable_no", "bin_no")
        .agg(F.count("*"), F.sum(LABEL))
        .collect()
    ):
        counts[row.variable_no][row.bin_no] = row[2:]
    return list(map(_build_binned_variable, names, cuts, counts))


def build_woe_table(
    spark: SparkSession, variables: Sequence[BinnedVariable]
) -> DataFrame:
    """Return one row per variable and bin. The information value is the variable's total."""
    return create_local_df(
        spark, [row for variable in variables for row in variable.rows()], BIN_SCHEMA
    )


@dataclass(frozen=True)
class PointsScorecard:
    """A logistic regression on WoE-encoded variables, expressed as additive points per bin."""

    variables: tuple[BinnedVariable, ...]
    coefficients: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls, examples: DataFrame, names: Sequence[str], bins: int = BINS
    ) -> "PointsScorecard":
        """Fit on the variables that reach ``MIN_INFORMATION_VALUE``, or the best one if none do."""
        ranked = sorted(
            fit_woe_bins(examples, names, bins), key=lambda v: -v.information_value
        )
        selected = [
            v for v in ranked if v.information_value >= MIN_INFORMATION_VALUE
        ] or ranked[:1]
        inputs = sql_text.array(variable.weight_sql() for variable in selected)
        model = Logistic().fit(
            examples.withColumn(INPUTS, F.expr(sql_text.isolate_codegen(inputs)))
        )
        return cls(tuple(selected), model.weights, model.intercept)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scorecard: the ``build_woe_table`` columns plus each bin's ``points``."""
        intercept_share = _points(self.intercept) / len(self.variables)
        rows = [
            (
                *row,
                intercept_share + _points(coefficient * woe_bin.weight) - _points(0.0),
            )
            for variable, coefficient in zip(self.variables, self.coefficients)
            for row, woe_bin in zip(variable.rows(), variable.bins)
        ]
        return create_local_df(spark, rows, f"{BIN_SCHEMA}, points double")

    def score(self, customers: DataFrame) -> DataFrame:
        """Add ``risk_probability`` and ``points``, the sum of the points of a customer's bins."""
        terms = (
            f"{sql_text.number(coefficient)} * {variable.weight_sql()}"
            for variable, coefficient in zip(self.variables, self.coefficients)
        )
        log_odds = F.expr(sql_text.isolate_codegen(" + ".join(terms))) + self.intercept
        return customers.withColumns(
            {PROBABILITY: sigmoid(log_odds), "points": _points(log_odds)}
        )


def _points(log_odds):
    """Convert the log-odds of default, given as a number or a column, to scorecard points."""
    return BASE_POINTS - (
        log_odds + math.log(BASE_ODDS)
    ) * POINTS_TO_DOUBLE_ODDS / math.log(2)


def _rounded_sql(name: str) -> str:
    factor = sql_text.number(_ROUNDING_FACTOR)
    return f"(rint({sql_text.known(name)} * {factor}) / {factor})"


def _bin_sql(name: str, cuts: Sequence[float]) -> str:
    value = _rounded_sql(name)
    cases = (
        f"WHEN {value} <= {sql_text.number(cut)} THEN {bin_no}"
        for bin_no, cut in enumerate(cuts, 1)
    )
    return (
        f"CASE WHEN {value} IS NULL THEN 0 {' '.join(cases)} ELSE {len(cuts) + 1} END"
    )


def _build_binned_variable(
    name: str, cuts: tuple[float, ...], counts: dict[int, tuple]
) -> BinnedVariable:
    """Build a ``BinnedVariable`` from per-bin counts of customers and defaults."""
    total_defaults = sum(defaults for _, defaults in counts.values())
    total_non_defaults = (
        sum(customers for customers, _ in counts.values()) - total_defaults
    )
    if not total_defaults or not total_non_defaults:
        raise ValueError("Weighing evidence needs both classes")
    edges = [None, None, *cuts, None]
    bins = []
    information_value = 0.0
    for bin_no, (customers, defaults) in sorted(counts.items()):
        non_default_share = (customers - defaults + SMOOTHING) / total_non_defaults
        default_share = (defaults + SMOOTHING) / total_defaults
        woe = math.log(non_default_share / default_share)
        bins.append(
            Bin(bin_no, edges[bin_no], edges[bin_no + 1], customers, defaults, woe)
        )
        information_value += (non_default_share - default_share) * woe
    return BinnedVariable(name, cuts, tuple(bins), information_value)
