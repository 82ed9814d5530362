"""The logistic model as plain arithmetic on the inputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.inputs import InputExpressions
from creditloom.functions.numbers import double_array, sigmoid
from creditloom.schema import PROBABILITY


@dataclass(frozen=True)
class LinearModel:
    """Log-odds that are the intercept plus each input times its weight."""

    intercept: float
    weights: tuple[float, ...]
    kind: ClassVar[str] = "linear"

    def predict(self, rows: DataFrame, output: str = PROBABILITY) -> DataFrame:
        """Add the probability of default."""
        log_odds = self.intercept + InputExpressions(rows).dot(
            double_array(self.weights)
        )
        return rows.withColumn(output, sigmoid(log_odds))

    def explain(
        self, rows: DataFrame, baseline: Sequence[float] | None = None
    ) -> DataFrame:
        """Add each input's contribution to the log-odds, against a customer with ``baseline``.

        The default baseline has all inputs 0: average numbers and no indicator set.
        """
        baseline = [0.0] * len(self.weights) if baseline is None else baseline
        gaps = F.zip_with(
            InputExpressions(rows).dense,
            double_array(baseline),
            lambda x, typical: x - typical,
        )
        terms = (
            weight * typical
            for weight, typical in zip(self.weights, baseline, strict=True)
        )
        return rows.withColumns(
            {
                "contributions": F.zip_with(
                    gaps, double_array(self.weights), lambda gap, w: gap * w
                ),
                "base_value": F.lit(float(self.intercept + sum(terms))),
            }
        )

    def explain_against_average(
        self, rows: DataFrame, of: DataFrame | None = None
    ) -> DataFrame:
        """``explain`` against the mean inputs ``of`` a table, by default of ``rows`` themselves."""
        of = rows if of is None else of
        means = dict(
            of.select(F.posexplode(InputExpressions(of).dense))
            .groupBy("pos")
            .avg("col")
            .collect()
        )
        return self.explain(
            rows, [means.get(no, 0.0) for no in range(len(self.weights))]
        )
