"""Streaming jobs for request scoring and daily decision monitoring.

Each request includes its own transaction history, so the only state is the set of seen request
ids, used to deduplicate redeliveries no matter how late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import cached
from creditloom.functions.numbers import zero_if_null
from creditloom.functions.policy import RISK_BANDS, risk_band
from creditloom.functions.times import utc_date
from creditloom.models.release import Scorer
from creditloom.operators.decisions import make_credit_decisions
from creditloom.plans.score import (
    APPLICANT_KEY,
    select_applicants,
    explain_applicants,
    select_rejects,
    request_outcomes,
    score_applicants,
)
from creditloom.schema import PROBABILITY, REQUEST_SCHEMA
from creditloom.sources.locations import join_path
from creditloom.sources.requests import (
    check_requests,
    deduplicate_requests,
    request_statuses,
)
from creditloom.streaming.batch_table import BatchTable
from creditloom.streaming.job import StreamJob

_BAND_COUNTS = {band: f"{band.lower()}_count" for band in RISK_BANDS}


class _RequestJob(StreamJob):
    schema = REQUEST_SCHEMA

    def __init__(self, spark: SparkSession, output: str, scorer: Scorer):
        super().__init__(spark, output)
        self.scorer = scorer

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_requests(stream)


class RequestScoring(_RequestJob):
    """Make credit decisions for incoming requests and quarantine invalid requests.

    If ``explain`` is set, per-feature ``contributions`` are published just before the decisions.
    """

    def __init__(
        self, spark: SparkSession, output: str, scorer: Scorer, explain: bool = True
    ):
        super().__init__(spark, output, scorer)
        self.decisions = BatchTable(spark, join_path(output, "decisions"))
        self.contributions = BatchTable(spark, join_path(output, "contributions"))
        self.rejects = BatchTable(spark, join_path(output, "rejects"))
        self._explain = explain

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(request_outcomes(batch)) as outcomes:
            self.rejects.write(select_rejects(outcomes), batch_id)
            applicants = select_applicants(outcomes)
            # Write every batch, even if empty, so ``explain`` can be toggled across restarts.
            contributions = explain_applicants(applicants, self.scorer).filter(
                F.lit(self._explain)
            )
            self.contributions.write(contributions, batch_id)
            decisions = make_credit_decisions(
                self.scorer.score(applicants), [*APPLICANT_KEY, "received_at"]
            )
            self.decisions.write(decisions, batch_id)


class DecisionMonitor(_RequestJob):
    """Track request, rejection and risk band counts and mean risk per UTC arrival date."""

    def __init__(self, spark: SparkSession, output: str, scorer: Scorer):
        super().__init__(spark, output, scorer)
        self._totals = BatchTable(spark, join_path(output, "days"), _sum_daily_totals)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        request_date = utc_date(F.col("received_at")).alias("request_date")
        band = risk_band(F.col(PROBABILITY))
        with cached(check_requests(batch)) as checked:
            request_totals = (
                request_statuses(checked)
                .groupBy(request_date)
                .agg(
                    F.count("*").alias("requests"),
                    F.count_if(F.col("status") != "ok").alias("rejected"),
                )
            )
            risk_totals = (
                score_applicants(checked, self.scorer)
                .groupBy(request_date)
                .agg(
                    *(
                        F.count_if(band == name).alias(column)
                        for name, column in _BAND_COUNTS.items()
                    ),
                    F.sum(PROBABILITY).alias("probability_sum"),
                )
            )
            self._totals.write(
                request_totals.unionByName(risk_totals, allowMissingColumns=True),
                batch_id,
            )

    def days(self) -> DataFrame:
        """Return the daily metrics as of the last committed batch."""
        count_cols = _BAND_COUNTS.values()
        mean = F.try_divide("probability_sum", sum(map(F.col, count_cols)))
        return self._totals.read().select(
            "request_date",
            "requests",
            "rejected",
            *count_cols,
            mean.alias("mean_probability"),
        )


def _sum_daily_totals(totals: DataFrame) -> DataFrame:
    sums = (
        zero_if_null(F.sum(name)).alias(name)
        for name in totals.columns
        if name != "request_date"
    )
    return totals.groupBy("request_date").agg(*sums)
