"""Global aggregates computed during an existing pass over the data, avoiding an extra scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation

from creditloom.frames import create_local_df, stored


class MaterialisedTotals:
    """Materialise the ``kept`` columns and compute ``agg_exprs`` in a single pass.

    ``rows`` is the stored copy, and ``totals`` is a single row of aggregates. These are observed
    in the write tasks, each of which Spark counts once even if it is retried.
    """

    def __init__(self, df: DataFrame, agg_exprs: Sequence[Column], kept: Sequence[str]):
        observation = Observation()
        schema = df.agg(*agg_exprs).schema
        self.dtypes = df.dtypes
        self.rows = stored(
            df.observe(observation, *agg_exprs).select(*kept), "measured"
        )
        self.totals = create_local_df(
            df.sparkSession, [observation.get.values()], schema.toDDL()
        )


def compute_totals(
    table: DataFrame | MaterialisedTotals, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Return a single row with the results of ``agg_exprs``.

    A ``MaterialisedTotals`` is not rescanned, so it must have been built with the same aggregates.
    """
    return (
        table.totals if isinstance(table, MaterialisedTotals) else table.agg(*agg_exprs)
    )
