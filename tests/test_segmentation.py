from itertools import product
from pathlib import Path

import numpy as np
import pytest

from creditloom.frames import materialise, create_local_df
from creditloom.operators.segmentation import (
    DEFAULT_CENTRES,
    Segmentation,
    evaluate_segment_counts,
    segment_customers,
    segment_from_centres,
)
from creditloom.queries import features, labels
from creditloom.sources.tables import load
from tests.support import to_pandas, collect_by_key, records

RFM = ["recency", "frequency", "monetary"]
WEIGHTS = [0.6, -0.2, -0.2]


def customers(spark, points):
    rows = [(f"c{i}", *point) for i, point in enumerate(points)]
    schema = "customer_id string, recency bigint, frequency bigint, monetary double"
    return create_local_df(spark, rows, schema)


def zscores(pdf) -> np.ndarray:
    values = pdf[RFM].to_numpy(dtype=float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def assign_clusters(points, centres) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1) + 1


def cost(points, segments) -> float:
    clusters = (points[segments == segment] for segment in set(segments))
    return sum(np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters)


def reference_k_means(points, centres, iterations=300) -> np.ndarray:
    centres = np.array(centres)
    for _ in range(iterations):
        assignments = assign_clusters(points, centres)
        for segment in set(assignments):
            centres[segment - 1] = points[assignments == segment].mean(axis=0)
    return assignments


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_segments_profile_and_audit_match_reference_k_means(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = to_pandas(features.rfm(spark, data_dir), "customer_id")
    pdf["segment"] = reference_k_means(zscores(pdf), DEFAULT_CENTRES)
    risk = pdf.groupby("segment")[RFM].mean() @ WEIGHTS
    pdf["is_high_risk"] = (pdf.segment == risk.idxmax()).astype(int)

    actual = to_pandas(labels.segments_from_centres(spark, data_dir), "customer_id")
    assert actual.to_dict() == pdf[["segment", "is_high_risk"]].to_dict()

    profile = to_pandas(labels.segment_profile(spark, data_dir), "segment")
    assert profile.risk_score.to_dict() == pytest.approx(risk.to_dict())
    assert profile.share.to_dict() == pdf.segment.value_counts(normalize=True).to_dict()

    outcomes = to_pandas(load(spark, data_dir, "default_labels"), "customer_id")
    defaulted = pdf.join(outcomes.astype(float)).groupby("is_high_risk").defaulted
    audit = to_pandas(labels.proxy_label_audit(spark, data_dir), "is_high_risk")
    expected = defaulted.agg(["size", "count", "sum", "mean"])
    expected["share"] = expected["sum"] / expected["sum"].sum()
    np.testing.assert_allclose(audit, expected)


def test_k_means_keeps_empty_cluster_centre_and_respects_iteration_limit(spark):
    df = customers(spark, [(i**2, i % 3, float(i % 5)) for i in range(30)])
    pdf = to_pandas(df, "customer_id")
    centres = [(-1.0, 0.0, 0.0), (-0.9, 0.0, 0.0), (50.0, 50.0, 50.0)]
    for iterations in (1, 2):
        model = segment_from_centres(df, centres, iterations)
        actual = to_pandas(model.label(df), "customer_id").segment
        assert (
            actual.tolist()
            == reference_k_means(zscores(pdf), centres, iterations).tolist()
        )
        assert list(model.segments[2].centre) == [50.0] * 3


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_proxy_label_segments_converge_and_are_ordered_by_risk(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = to_pandas(labels.proxy_label(spark, data_dir))
    points = zscores(pdf)
    centres = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in (1, 2, 3)]
    )
    assert (assign_clusters(points, centres) == pdf.segment).all()
    risk = pdf.groupby("segment")[RFM].mean() @ WEIGHTS
    assert risk.is_monotonic_decreasing
    np.testing.assert_allclose(pdf.risk_score, risk[pdf.segment])
    assert (pdf.is_high_risk == (pdf.segment == 1)).all()
    balance = to_pandas(labels.label_balance(spark, data_dir), "is_high_risk")
    assert (
        balance.share.to_dict()
        == pdf.is_high_risk.value_counts(normalize=True).to_dict()
    )


def test_reloaded_model_labels_least_engaged_customer_high_risk(spark, tmp_path):
    points = [
        (90, 6, 450.0),
        (40, 11, 1100.0),
        (5, 25, 2400.0),
        (210, 1, 80.0),
        (160, 3, 190.0),
    ]
    df = customers(spark, points)
    segment_customers(df).save(spark, str(tmp_path))
    actual = collect_by_key(Segmentation.load(spark, str(tmp_path)).label(df))
    assert (actual["c3"]["is_high_risk"], actual["c2"]["is_high_risk"]) == (1, 0)


def test_segmentation_is_independent_of_row_order_and_partitioning(spark):
    rng = np.random.default_rng(0)
    df = customers(spark, [(a, b, float(c)) for a, b, c in rng.integers(0, 9, (60, 3))])
    shuffled_df = df.orderBy("monetary").repartition(5)
    models = map(segment_customers, (df, shuffled_df))
    first_df, second_df = (model.label(df).drop("risk_score") for model in models)
    assert records(first_df, "customer_id") == records(second_df, "customer_id")


def test_segmentation_requires_three_distinct_points(spark):
    points = [(1, 1, 1.0)] * 200 + [(2, 1, 1.0)] * 200
    with pytest.raises(ValueError, match="3 customers who differ"):
        segment_customers(customers(spark, points))
    model = segment_customers(customers(spark, [*points, (900, 1, 1.0)]))
    assert [segment.customers for segment in model.segments] == [1, 200, 200]


def test_segmentation_is_independent_of_shuffle_partition_count(spark, small_dir):
    df = materialise(features.rfm(spark, str(Path(small_dir).with_name("sf0.1"))))
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in (4, 9, 16, 200):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(to_pandas(segment_customers(df).label(df), "customer_id"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert all(labelled.segment.equals(results[0].segment) for labelled in results)
    points = zscores(results[0])
    baseline = reference_k_means(points, DEFAULT_CENTRES, iterations=50)
    assert cost(points, results[0].segment.to_numpy()) <= 1.0001 * cost(
        points, baseline
    )
    assert 0.1 < results[0].is_high_risk.mean() < 0.5


def test_evaluate_segment_counts_minimises_cost_for_each_feasible_k(spark):
    distinct_points = [
        (1, 9, 90),
        (3, 7, 20),
        (40, 1, 5),
        (90, 2, 9),
        (2, 300, 90_000),
        (50, 1, 400),
    ]
    df = customers(spark, [*distinct_points, distinct_points[0]])
    actual = to_pandas(
        evaluate_segment_counts(df, [2, 3, 6, 7]), "segment_count", "segment"
    )
    assert actual.groupby("segment_count").customers.sum().to_dict() == {
        2: 7,
        3: 7,
        6: 7,
    }
    points = zscores(to_pandas(df))
    for k in (2, 3):
        min_cost = min(
            cost(points, np.array(assignments))
            for assignments in product(range(k), repeat=7)
        )
        assert actual.cost[k].tolist() == pytest.approx([min_cost] * k)
        assert actual.risk_score[k].is_monotonic_decreasing
    assert actual.is_high_risk[6].tolist() == [1, 0, 0, 0, 0, 0]
    assert evaluate_segment_counts(df.limit(0)).count() == 0
