"""A proxy risk label for customers without known outcomes.

Customers are clustered by standardised recency, frequency and monetary value (RFM), and the least
engaged segment is labelled high risk. All functions here take several passes over the customer
table, so it should be stored or materialised.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import cached, collect_bounded, create_local_df, run_concurrently
from creditloom.functions import sql_text
from creditloom.operators.centres import Point, select_initial_centres
from creditloom.operators.moments import column_moments
from creditloom.operators.preprocessing import ModelInput, Preprocessor
from creditloom.schema import CUSTOMER, RFM_FEATURES, SEED
from creditloom.sources.locations import join_path
from creditloom.sources.tables import read_table

# Risk score weights for a segment's unscaled mean recency, frequency and monetary value.
RISK_WEIGHTS = (0.6, -0.2, -0.2)

# Initial centres for lapsed, active and high-usage customers, in standardised RFM space.
DEFAULT_CENTRES = ((1.0, 0.0, 0.0), (-1.0, 0.0, 0.0), (0.0, 3.0, 3.0))

MAX_ITERATIONS = 300
MAX_SEGMENTS = 1000
Z_COLUMNS = tuple(f"{name}_z" for name in RFM_FEATURES)

# Round centres and costs so that floating-point summation order cannot break a tie.
_DECIMALS = 10


@dataclass(frozen=True)
class Segment:
    """A k-means cluster: its ``centre``, customer count and unscaled ``means`` (None if empty)."""

    number: int
    centre: Point
    customers: int = 0
    means: Point | None = None

    @property
    def risk_score(self) -> float | None:
        """A score that rises with longer inactivity, fewer transactions and lower spend."""
        return _risk_score(self.means) if self.customers else None


@dataclass(frozen=True)
class Segmentation:
    """Fitted segments, numbered from 1, and the scaler that defines their feature space."""

    scaler: Preprocessor
    segments: tuple[Segment, ...]

    @property
    def high_risk(self) -> int:
        """The number of the riskiest non-empty segment. Ties go to the lowest number."""
        non_empty = (segment for segment in self.segments if segment.customers)
        return max(
            non_empty, key=lambda s: s.risk_score, default=self.segments[0]
        ).number

    def nearest_segment(self) -> Column:
        """Return an expression for the number of the segment nearest to a row's RFM values."""
        point = [item.sql() for item in self.scaler.inputs]
        return F.expr(
            _nearest_centre_sql(
                point, [_literals(segment.centre) for segment in self.segments]
            )
        )

    def label(self, customers: DataFrame) -> DataFrame:
        """Add ``segment``, that segment's ``risk_score`` and ``is_high_risk``."""
        scores = F.lit([segment.risk_score for segment in self.segments]).cast(
            "array<double>"
        )
        return customers.withColumn("segment", self.nearest_segment()).withColumns(
            {
                "risk_score": F.element_at(scores, F.col("segment")),
                "is_high_risk": (F.col("segment") == self.high_risk).cast("int"),
            }
        )

    def profile(self, spark: SparkSession) -> DataFrame:
        """Return one summary row per non-empty segment to explain the high-risk label."""
        total = sum(segment.customers for segment in self.segments)
        rows = [
            (s.number, s.customers, s.customers / total, *s.means, s.risk_score)
            for s in self.segments
            if s.customers
        ]
        schema = (
            "segment int, customers bigint, share double, mean_recency double, "
            "mean_frequency double, mean_monetary double, risk_score double"
        )
        is_high_risk = (F.col("segment") == self.high_risk).cast("int")
        return create_local_df(spark, rows, schema).withColumn(
            "is_high_risk", is_high_risk
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the segmentation to a new folder."""
        schema = (
            "number int, centre array<double>, customers bigint, means array<double>"
        )
        segments_df = create_local_df(spark, map(astuple, self.segments), schema)
        segments_df.coalesce(1).write.parquet(join_path(folder, "segments"))
        self.scaler.save(spark, join_path(folder, "scaler"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Segmentation":
        """Load a segmentation written by ``save``."""
        segments_df = read_table(
            spark, join_path(folder, "segments"), "saved segmentation"
        )
        rows = sorted(collect_bounded(segments_df, MAX_SEGMENTS, "segments"))
        scaler = Preprocessor.load(spark, join_path(folder, "scaler"))
        return cls(scaler, tuple(Segment(*row) for row in rows))


def fit_scaler(customers: DataFrame) -> Preprocessor:
    """Fit a scaler using the RFM features' means and population standard deviations."""
    moments = column_moments(customers, RFM_FEATURES)
    return Preprocessor(
        tuple(ModelInput.standardising(name, moments[name]) for name in moments)
    )


def with_zscores(customers: DataFrame, scaler: Preprocessor) -> DataFrame:
    """Add ``recency_z``, ``frequency_z`` and ``monetary_z``."""
    zscores = (F.expr(item.sql()) for item in scaler.inputs)
    return customers.withColumns(dict(zip(Z_COLUMNS, zscores)))


def segment_from_centres(
    customers: DataFrame,
    centres: Sequence[Point] = DEFAULT_CENTRES,
    max_iterations: int = MAX_ITERATIONS,
) -> Segmentation:
    """Run deterministic k-means from the given standardised centres, preserving their order."""
    scaler = fit_scaler(customers)
    with cached(with_zscores(customers.select(*RFM_FEATURES), scaler)) as points:
        (run,) = _run_kmeans(points, [centres], max_iterations)
    return Segmentation(scaler, run.segments)


def segment_customers(
    customers: DataFrame, k: int = 3, seed: int = SEED
) -> Segmentation:
    """Fit ``k`` non-empty k-means segments, numbered by descending risk score.

    Keeps the lowest-cost result of many seeded initialisations. The result is independent of row
    order, partitioning and session configuration.
    """
    results = _best_segmentations(customers, [k], seed)
    if not results:
        raise ValueError(
            f"{k} segments need {k} customers who differ in their RFM values"
        )
    return results[0][0]


def evaluate_segment_counts(
    customers: DataFrame, k_values: Sequence[int] = range(2, 9), seed: int = SEED
) -> DataFrame:
    """Return the segment profiles and clustering ``cost`` for each ``segment_count``.

    The cost is the within-cluster sum of squared distances in standardised space. Values of k
    above the number of distinct RFM points produce no rows.
    """
    spark = customers.sparkSession

    def build_profile(segmentation: Segmentation, cost: float) -> DataFrame:
        count = F.lit(len(segmentation.segments)).alias("segment_count")
        return segmentation.profile(spark).select(count, "*", F.lit(cost).alias("cost"))

    empty_df = build_profile(Segmentation(Preprocessor(()), (Segment(1, ()),)), 0.0)
    results = _best_segmentations(customers, k_values, seed)
    return reduce(
        DataFrame.union, (build_profile(*result) for result in results), empty_df
    )


def label_balance(labelled: DataFrame, label_col: str = "is_high_risk") -> DataFrame:
    """Return the count and share of customers per label, largest first."""
    counts = labelled.groupBy(label_col).agg(F.count("*").alias("customers"))
    share = F.col("customers") / counts.agg(F.sum("customers")).scalar()
    return counts.withColumn("share", share).orderBy(F.desc("customers"), label_col)


def audit_label(labelled: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the default rate per ``is_high_risk`` value among customers with known outcomes."""
    joined = labelled.join(outcomes, CUSTOMER, "left")
    counts = joined.groupBy("is_high_risk").agg(
        F.count("*").alias("customers"),
        F.count("defaulted").alias("known"),
        F.count_if("defaulted").alias("defaults"),
    )
    total_defaults = counts.agg(F.sum("defaults")).scalar()
    return counts.withColumns(
        {
            "default_rate": F.try_divide("defaults", "known"),
            "share_of_defaults": F.try_divide("defaults", total_defaults),
        }
    )


def _risk_score(means: Point) -> float:
    return sum(weight * mean for weight, mean in zip(RISK_WEIGHTS, means))


def _literals(point: Point) -> list[str]:
    return list(map(sql_text.number, point))


def _squared_distances_sql(
    point: Sequence[str], centres: Iterable[Sequence[str]]
) -> str:
    def build_distance_sql(centre: Sequence[str]) -> str:
        diffs = (f"({z} - {coord})" for z, coord in zip(point, centre, strict=True))
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return sql_text.array(map(build_distance_sql, centres))


def _nearest_centre_sql(point: Sequence[str], centres: Iterable[Sequence[str]]) -> str:
    distances = _squared_distances_sql(point, centres)
    return f"int(array_position({distances}, array_min({distances})))"


def _farthest_point(points: DataFrame, centres: Sequence[Point]) -> Point:
    distance = F.array_min(
        F.expr(_squared_distances_sql(Z_COLUMNS, map(_literals, centres)))
    )
    return list(points.agg(F.max(F.struct(distance, *Z_COLUMNS))).first()[0][1:])


class _KMeansRun(NamedTuple):
    """The state of a k-means run from one initialisation."""

    segments: tuple[Segment, ...]
    cost: float


def _best_segmentations(
    customers: DataFrame, k_values: Sequence[int], seed: int
) -> list[tuple[Segmentation, float]]:
    """Return the lowest-cost segmentation and its cost for each feasible k in ``k_values``."""
    rfm = customers.select(CUSTOMER, *RFM_FEATURES)
    distinct = rfm.drop(CUSTOMER).distinct().limit(max(k_values))
    spark = rfm.sparkSession
    scaler, row_count, max_k = run_concurrently(
        spark, lambda: fit_scaler(rfm), rfm.count, distinct.count
    )
    k_values = [k for k in k_values if k <= max_k]
    if not k_values:
        return []

    def score_centre(centre: Point) -> float:
        return _risk_score(
            [z * item.scale + item.center for z, item in zip(centre, scaler.inputs)]
        )

    scaled = with_zscores(rfm, scaler)
    initial_centres = select_initial_centres(
        scaled, Z_COLUMNS, row_count, k_values, seed
    )
    with cached(scaled.drop(CUSTOMER)) as points:
        runs = _run_kmeans(
            points,
            [
                sorted(centres, key=score_centre, reverse=True)
                for centres in initial_centres
            ],
        )
        runs.sort(key=lambda run: round(run.cost / row_count, _DECIMALS))
        best_runs = (
            next(run for run in runs if len(run.segments) == k) for k in k_values
        )
        ranked = [_rank_segments_by_risk(points, run) for run in best_runs]
    return [(Segmentation(scaler, run.segments), run.cost) for run in ranked]


def _rank_segments_by_risk(points: DataFrame, run: _KMeansRun) -> _KMeansRun:
    """Reinitialise empty segments and renumber all segments by descending risk score.

    Renumbering can reassign customers equidistant from two centres, and an empty segment is
    reinitialised at the point farthest from its nearest centre. Both lower the cost, so the loop
    terminates.
    """
    k = len(run.segments)
    while True:
        ranked = sorted(
            (s for s in run.segments if s.customers), key=lambda s: -s.risk_score
        )
        if len(ranked) == k and tuple(ranked) == run.segments:
            return run
        centres = [segment.centre for segment in ranked]
        if len(centres) < k:
            centres.append(_farthest_point(points, centres))
        (run,) = _run_kmeans(points, [centres])


def _with_nearest_centres(
    points: DataFrame, runs: dict[int, dict[str, Sequence[Point]]]
) -> DataFrame:
    """Return one row per point and ``run``, with the nearest centre's number in each named group.

    The coordinates come from a generator rather than literals in the distance expression. This
    keeps the generated code the same for any centres, so it is compiled once, not per iteration.
    Runs with fewer centres are padded with copies of their last one, which are never selected.
    """
    names = list(next(iter(runs.values())))
    max_k = max(len(groups[names[0]]) for groups in runs.values())
    columns = {
        n: [[f"{n}_{i}_{z}" for z in Z_COLUMNS] for i in range(max_k)] for n in names
    }

    def build_centres_struct(run_id: int) -> str:
        fields = (
            f"{coord} AS {column}"
            for name, group in runs[run_id].items()
            for i, centre in enumerate(columns[name])
            for coord, column in zip(
                _literals(group[min(i, len(group) - 1)]), centre, strict=True
            )
        )
        return f"struct({run_id} AS run, {', '.join(fields)})"

    exploded = points.selectExpr(
        "*", f"inline({sql_text.array(map(build_centres_struct, runs))})"
    )
    distances = (
        f"{_squared_distances_sql(Z_COLUMNS, columns[name])} AS to_{name}"
        for name in names
    )
    nearest = (
        f"array_position(to_{name}, array_min(to_{name})) AS {name}" for name in names
    )
    return exploded.selectExpr("run", *points.columns, *distances).selectExpr(
        "*", *nearest
    )


def _run_kmeans(
    points: DataFrame,
    initial_centres: Sequence[Sequence[Point]],
    max_iterations: int = MAX_ITERATIONS,
) -> list[_KMeansRun]:
    """Run Lloyd's algorithm from each set of ``initial_centres`` until assignments converge.

    Each iteration is one aggregation across all runs, with a row per segment. Assignments are
    never stored: the previous ones are recomputed from the previous centres.
    """
    if max_iterations < 1:
        raise ValueError(f"max_iterations must be at least 1, not {max_iterations}")
    agg_exprs = sql_text.columns(
        {
            "customers": "count(*)",
            "moved": "count_if(segment != previous)",
            "middle": sql_text.array(
                f"round(avg({z}), {_DECIMALS})" for z in Z_COLUMNS
            ),
            "means": sql_text.array(f"avg({name})" for name in RFM_FEATURES),
            "cost": "sum(array_min(to_segment))",
        }
    )
    runs = {}
    active_runs = {
        run_id: {"segment": centres, "previous": centres}
        for run_id, centres in enumerate(initial_centres)
    }
    for iteration in range(max_iterations):
        rows = (
            _with_nearest_centres(points, active_runs)
            .groupBy("run", "segment")
            .agg(*agg_exprs)
            .collect()
        )
        for run_id in list(active_runs):
            centres = active_runs.pop(run_id)["segment"]
            stats = {row.segment: row for row in rows if row.run == run_id}
            segments = [
                Segment(number, list(centre))
                for number, centre in enumerate(centres, 1)
            ]
            for number, row in stats.items():
                centre = list(centres[number - 1])
                segments[number - 1] = Segment(number, centre, row.customers, row.means)
            runs[run_id] = _KMeansRun(
                tuple(segments), sum(row.cost for row in stats.values())
            )
            if iteration == 0 or any(row.moved for row in stats.values()):
                new_centres = [
                    stats[s.number].middle if s.customers else s.centre
                    for s in segments
                ]
                active_runs[run_id] = {"segment": new_centres, "previous": centres}
        if not active_runs:
            break
    return list(runs.values())
