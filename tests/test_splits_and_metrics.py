import numpy as np
import pytest

from creditloom.frames import create_local_df
from creditloom.operators import metrics, splits
from creditloom.queries import training
from tests.support import to_pandas, collect_by_key, pairwise_auc, records


def make_labels_df(spark, labels):
    rows = [(f"c{i:05d}", label) for i, label in enumerate(labels)]
    return create_local_df(spark, rows, "customer_id string, label int")


def predictions(spark, rows):
    return create_local_df(
        spark, rows, "model_name string, label int, risk_probability double"
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 8, 1: 2}, {0: 2, 1: 0}),
        ({0: 7, 1: 4}, {0: 2, 1: 1}),
        ({True: 2, False: 2}, {False: 1, True: 0}),
        ({1: 15}, {1: 3}),
        ({}, {}),
    ],
)
def test_allocate_test_counts_uses_largest_remainder(sizes, quotas):
    assert splits.allocate_test_counts(sizes, 0.2) == quotas


def test_stratified_split_is_exact_random_and_reproducible(spark, many_partitions):
    labels_df = make_labels_df(spark, [0, 0, 0, 1] * 500 + [1])

    def get_test_mask(df, seed=42):
        split = to_pandas(splits.stratified_split(df, seed=seed), "customer_id")
        assert len(split) == 2001
        assert split.groupby("label").is_test.sum().tolist() == [301, 100]
        return split.is_test

    test_mask = get_test_mask(labels_df)
    assert 0.16 < test_mask[:1000].mean() < 0.24
    assert test_mask.equals(get_test_mask(labels_df.orderBy("label").repartition(3)))
    assert not test_mask.equals(get_test_mask(labels_df, seed=7))


def test_stratified_split_includes_only_labelled_customers_with_payments(
    spark, awkward_dir
):
    actual = collect_by_key(training.stratified_split(spark, awkward_dir))
    assert set(actual) == {"ann", "bo", "di"}
    assert [row["defaulted"] for row in actual.values() if row["is_test"]] == [False]


def test_stratified_split_is_unchanged_by_coarser_range_buckets(spark, monkeypatch):
    labels_df = make_labels_df(spark, [0, 1, 0] * 100)
    expected = records(splits.stratified_split(labels_df), "customer_id")
    monkeypatch.setattr(splits, "_RANGE_BITS", 3)
    assert records(splits.stratified_split(labels_df), "customer_id") == expected


def test_stratified_split_handles_empty_and_single_row_input(spark):
    assert records(splits.stratified_split(make_labels_df(spark, []))) == []
    assert records(splits.stratified_split(make_labels_df(spark, [1])))[0]["is_test"]


def test_stratified_split_raises_on_null_labels(spark):
    with pytest.raises(ValueError, match="no label"):
        splits.stratified_split(make_labels_df(spark, [0, 1, None]))


def test_folds_are_assigned_round_robin_by_id_within_each_class(spark, many_partitions):
    labels = np.random.default_rng(0).integers(0, 2, 300).tolist()
    folds = to_pandas(
        splits.stratified_folds(make_labels_df(spark, labels), 5), "customer_id"
    )
    assert folds.fold.tolist() == (folds.groupby("label").cumcount() % 5 + 1).tolist()


def test_roc_auc_matches_pairwise_auc(spark, many_partitions):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 900).tolist()
    raw_scores = rng.random(900) * 0.8 + np.array(labels) * 0.2
    scores = {
        "fine": raw_scores,
        "tied": np.floor(raw_scores * 5) / 5,
        "flat": raw_scores * 0,
    }
    rows = [
        (name, *pair) for name, values in scores.items() for pair in zip(labels, values)
    ]
    actual = collect_by_key(
        metrics.roc_auc(predictions(spark, [*rows, ("one class", 1, 0.3)])),
        "model_name",
    )
    assert actual.pop("one class")["roc_auc"] is None
    for name, values in scores.items():
        assert actual[name]["roc_auc"] == pytest.approx(
            pairwise_auc(labels, values), abs=1e-12
        )


def test_confusion_matrix_counts_and_derived_metrics(spark):
    rows = (
        [("m", 1, 0.9)] * 287
        + [("m", 1, 0.5)] * 3
        + [("m", 0, 0.1)] * 459
        + [("never", 0, 0.1)]
    )
    typical, all_negative = records(
        metrics.classification_metrics(predictions(spark, rows)), "model_name"
    )
    expected = [287, 0, 3, 459, 0.9960, 1.0, 0.9897, 0.9948]
    assert list(typical.values())[1:] == pytest.approx(expected, abs=5e-5)
    assert list(all_negative.values())[1:] == [0, 0, 0, 1, 1.0, 0.0, 0.0, 0.0]
