"""The common interface for risk models, regardless of how they are fitted or stored."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.frames import stack_rows
from creditloom.schema import PROBABILITY


class RiskModel(Protocol):
    """A model over the array column ``inputs``. Its ``kind`` is 'linear', 'forest' or 'boosted'."""

    kind: str
    intercept: float

    def predict(self, df: DataFrame, output: str = PROBABILITY) -> DataFrame:
        """Add the probability of default."""

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``base_value`` and a ``contributions`` array with one element per input.

        Together they sum to the probability for a forest, and to the log-odds for other models.
        """


def predict_all(
    models: Mapping[str, RiskModel], df: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols``, ``model_name`` and ``risk_probability`` per row and model in one pass."""
    output_cols = {name: f"_probability_{i}" for i, name in enumerate(models)}
    for name, model in models.items():
        df = model.predict(df, output_cols[name])
    per_model = (
        {"model_name": F.lit(name), PROBABILITY: F.col(c)}
        for name, c in output_cols.items()
    )
    return df.select(*keep_cols, stack_rows(per_model))
