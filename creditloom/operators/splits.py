"""Outcome labels, and stratified train/test splits and folds with exact class proportions."""

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.frames import collect_bounded
from creditloom.functions.inputs import InputExpressions
from creditloom.operators.ordering import with_rank_in_class
from creditloom.schema import CUSTOMER, LABEL, SEED, require_columns

MAX_CLASSES = 100

# Hashes are counted in 2 ** _RANGE_BITS range buckets, and only one bucket per class is sorted.
_RANGE_BITS = 14


class DatasetShape(NamedTuple):
    """The number of examples and the number of inputs per example."""

    rows: int
    width: int


def with_outcomes(
    customers: DataFrame, outcomes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join customers to their known outcomes, adding ``defaulted`` and ``label``.

    A 'left' join also keeps customers without a known outcome, with nulls in both columns.
    """
    require_columns(outcomes, [CUSTOMER, "defaulted"], "the outcomes")
    known_outcomes = outcomes.where("defaulted IS NOT NULL").select(
        CUSTOMER, "defaulted"
    )
    return customers.join(known_outcomes, CUSTOMER, how).withColumn(
        LABEL, F.col("defaulted").cast("int")
    )


def validate_examples(examples: DataFrame, per_class: int = 1) -> DatasetShape:
    """Return the dataset shape; raise ``ValueError`` unless both labels have ``per_class`` rows."""
    class_stats = examples.groupBy(LABEL).agg(
        F.count("*"), F.max(InputExpressions(examples).width)
    )
    rows = collect_bounded(class_stats, MAX_CLASSES, "classes")
    sizes = {label: size for label, size, _ in rows}
    if set(sizes) != {0, 1} or min(sizes.values()) < per_class:
        raise ValueError(
            f"Fitting needs both classes with {per_class} or more rows, not {sizes}"
        )
    return DatasetShape(sum(sizes.values()), max(width for *_, width in rows))


def allocate_test_counts(sizes: Mapping, test_share: float) -> dict:
    """Allocate ``ceil(n * test_share)`` test rows to classes by the largest remainder method.

    Ties go to the smaller label.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    total = sum(sizes.values())
    test_size = math.ceil(total * Fraction(str(test_share)))
    quotas = {label: size * test_size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * test_size % total), label)
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    customers: DataFrame,
    label_col: str = LABEL,
    test_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test`` to a table keyed by customer, holding out an exact share of each class.

    The customers with the lowest seeded ID hashes in each class are held out, so the split is
    independent of row order and partitioning. Two passes find each class's cutoff hash, after
    which ``is_test`` is a comparison that needs no shuffle. ``customers`` should be stored or
    materialised.
    """
    id_hash = F.xxhash64(F.lit(seed), CUSTOMER)
    sort_key = F.struct(id_hash.alias("draw"), CUSTOMER)
    bucket_col = F.shiftright(id_hash, 64 - _RANGE_BITS).alias("range_no")
    hashed = customers.select(
        F.col(label_col).alias("class"), bucket_col, sort_key.alias("ticket")
    )

    cutoff_rank = F.lit(None)
    for label, (bucket, rank) in _find_test_cutoffs(
        hashed, label_col, test_share
    ).items():
        in_cutoff_bucket = (F.col("class") == label) & (F.col("range_no") == bucket)
        cutoff_rank = F.when(in_cutoff_bucket, rank).otherwise(cutoff_rank)
    rank_in_bucket = F.row_number().over(Window.partitionBy("class").orderBy("ticket"))
    ranked = hashed.where(cutoff_rank.isNotNull()).withColumn("place", rank_in_bucket)

    is_test = F.lit(False)
    for row in ranked.where(F.col("place") == cutoff_rank).collect():
        cutoff = F.struct(
            F.lit(row.ticket.draw).cast("long"), F.lit(row.ticket[CUSTOMER])
        )
        is_test = F.when(
            F.col(label_col) == row["class"], sort_key <= cutoff
        ).otherwise(is_test)
    return customers.withColumn("is_test", is_test)


def stratified_folds(
    customers: DataFrame, folds: int, label_col: str = LABEL
) -> DataFrame:
    """Add ``fold`` (1 to ``folds``), assigned round-robin within each class in ID order."""
    ranked = with_rank_in_class(customers, label_col, CUSTOMER)
    return ranked.withColumn("fold", (F.col("rank") % folds + 1).cast("int")).drop(
        "rank"
    )


def _find_test_cutoffs(hashed: DataFrame, label_col: str, test_share: float) -> dict:
    """Return the cutoff's hash bucket and 1-based rank within it for each class with test rows."""
    max_rows = MAX_CLASSES << _RANGE_BITS
    counts = hashed.groupBy("class", "range_no").count().limit(max_rows + 1).toArrow()
    if counts["class"].null_count:
        raise ValueError(f"Some rows have no {label_col}")
    buckets_by_class = dict(
        list(counts.to_pandas().sort_values("range_no").groupby("class"))
    )
    if len(buckets_by_class) > MAX_CLASSES:
        raise ValueError(f"Expected at most {MAX_CLASSES} classes")

    cutoffs = {}
    sizes = {
        label: int(buckets["count"].sum())
        for label, buckets in buckets_by_class.items()
    }
    for label, quota in allocate_test_counts(sizes, test_share).items():
        buckets = buckets_by_class[label]
        is_before_cutoff = buckets["count"].cumsum() < quota
        if quota:
            bucket = buckets["range_no"][~is_before_cutoff].iloc[0]
            cutoffs[label] = int(bucket), quota - int(
                buckets["count"][is_before_cutoff].sum()
            )
    return cutoffs
