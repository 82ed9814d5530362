"""Tests for quality scoring and filtering. All low-quality and toxic texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from creditloom.frames import create_local_df
from creditloom.llm.quality import (
    CoTrainingConfig,
    fit_quality_model,
    filter_by_quality,
    with_quality,
)
from creditloom.llm.quality_views import Logistic, describe, probability, unpack_terms
from creditloom.llm.queries import document_quality, build_training_labels
from creditloom.sources.tables import load
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    random_text,
    collect_row_counts,
    with_conflicting_columns,
    words,
)
from tests.support import to_pandas, pairwise_auc

LABELS_SCHEMA = "doc_id bigint, is_good boolean"


def scores(docs, model):
    return to_pandas(with_quality(docs, model).select("doc_id", "quality.*"), "doc_id")


def test_model_separates_clean_from_low_quality_and_toxic_holdout_documents(
    spark, small_dir
):
    docs = load(spark, small_dir, "documents")
    labels = load(spark, small_dir, "labels")
    model = fit_quality_model(
        docs, build_training_labels(labels.where("doc_id % 4 > 0"))
    )
    holdout = to_pandas(labels.where("doc_id % 4 = 0"), "doc_id").join(
        scores(docs, model)
    )
    is_clean = (holdout.quality == 1) & (holdout.toxic == 0)
    assert (holdout.score[is_clean] >= 0.5).mean() >= 0.97
    assert (holdout.score[~is_clean] < 0.5).mean() >= 0.8
    assert ((holdout.score - is_clean) ** 2).mean() < 0.05


def test_content_view_learns_unseen_words_from_page_view_pseudo_labels(spark):
    rng = random.Random(9)
    word_pools = {kind: words(seed, 60) for seed, kind in enumerate(["good", "bad"], 1)}
    word_pools |= {
        kind: words(seed, 60) for seed, kind in enumerate(["new good", "new bad"], 3)
    }
    kinds = ["good", "bad"] * 150 + ["new good", "new bad"] * 200
    rows = [
        (
            doc_id,
            " ".join(rng.sample(word_pools[kind], 15)),
            "en",
            "farm" if "bad" in kind else "press",
            0,
        )
        for doc_id, kind in enumerate(kinds)
    ]
    docs = create_local_df(spark, rows, DOCUMENTS_SCHEMA)
    y_true = ["good" in kind for kind in kinds]
    labels = create_local_df(spark, enumerate(y_true[:300]), LABELS_SCHEMA)

    def compute_unseen_word_auc(rounds: int) -> float:
        model = fit_quality_model(
            docs, labels, CoTrainingConfig(rounds=rounds, max_fit_rows=250)
        )
        return pairwise_auc(y_true[300:], scores(docs, model).content[300:])

    assert compute_unseen_word_auc(0) < 0.7
    assert compute_unseen_word_auc(1) > 0.99


def make_templated_texts(seed: int, template_words: int, count: int) -> list[str]:
    """Generate texts with the same `family` value, each a shared template plus one unique word."""
    template = random_text(seed, template_words)
    texts = [f"{template} own{seed}x{i}" for i in range(2 * count)]
    template_family, *families = (
        describe(pa.array([template, *texts])).field("family").to_pylist()
    )
    return [text for text, family in zip(texts, families) if family == template_family][
        :count
    ]


def extract_unique_terms(texts: list[str]) -> np.ndarray:
    return np.unique(unpack_terms(describe(pa.array(texts)).field("terms"))[0])


def test_lexicon_counts_all_member_terms_once_per_family_and_label(
    spark, many_partitions
):
    small_family = make_templated_texts(1, 200, 6)
    large_family = make_templated_texts(2, 2000, 150)
    groups = [
        (small_family[:3], 1),
        (small_family[3:] * 2, 0),
        (large_family, 1),
        ([random_text(2, 20)], 1),
    ]
    texts, y_true = zip(
        *((text, bool(label)) for group, label in groups for text in group)
    )
    labels = create_local_df(spark, enumerate(y_true), LABELS_SCHEMA)
    lexicon = fit_quality_model(
        documents(spark, texts), labels, CoTrainingConfig(rounds=0)
    ).lexicon.value
    expected = np.zeros_like(lexicon)
    for group, label in groups:
        expected[label, [*extract_unique_terms(group), -1]] += 1
    assert np.array_equal(lexicon, expected)


def test_lexicon_includes_terms_from_unlabelled_family_members(spark):
    family_texts = make_templated_texts(1, 200, 5)
    texts = [
        random_text(i, 200 if i < 200 else 10) for i in range(100, 300)
    ] + family_texts
    labels = create_local_df(
        spark, [(i, not 100 <= i < 200) for i in range(201)], LABELS_SCHEMA
    )
    model = fit_quality_model(
        documents(spark, texts), labels, CoTrainingConfig(metadata=(), rounds=1)
    )
    assert model.lexicon.value[1, extract_unique_terms(family_texts)].min() == 1
    assert model.lexicon.value[:, -1].tolist() == [100, 101]


def test_calibration_corrects_an_overconfident_model():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 1))
    labels = (rng.random(20_000) < probability(features[:, 0] - 1)).astype(int)
    model = Logistic(np.array([8.0]), 3.0).calibrated(features, labels)
    assert [*model.weights, model.intercept] == pytest.approx([1, -1], abs=0.06)


def test_handles_edge_case_rows(spark, many_partitions):
    good = [random_text(i, 30) for i in range(40)]
    bad = [f"{random_text(i, 9).upper()} $$$" for i in range(40, 80)]
    edge_cases = [None, "", "?!", random_text(99, 200_000), good[0], good[0], bad[0]]
    docs = documents(spark, good + bad + edge_cases, [*range(84), 84, 84, None])
    docs = with_conflicting_columns(docs, "quality", "tags")
    label_rows = [(i, i < 40) for i in range(81)]
    label_rows += [(None, True), (1, None), (79, True), (500, True)]
    model = fit_quality_model(
        docs,
        create_local_df(spark, label_rows, LABELS_SCHEMA),
        CoTrainingConfig(rounds=1),
    )
    assert collect_row_counts(filter_by_quality(docs, model)) == collect_row_counts(
        docs.where("doc_id < 40 OR doc_id >= 83")
    )


def test_falls_back_to_default_scores_when_a_class_is_missing(spark):
    docs = documents(spark, ["a", "b", None])
    labels = create_local_df(spark, [(0, False)], LABELS_SCHEMA)
    assert fit_quality_model(docs, labels) is None
    assert fit_quality_model(documents(spark, []), labels.limit(0)) is None
    assert scores(docs, None).score.tolist() == [0.5, 0.5, 0.0]


def test_model_fits_with_one_label_per_class(spark):
    docs = documents(spark, ["a", "B $"])
    labels = create_local_df(spark, [(0, True), (1, False)], LABELS_SCHEMA)
    actual = scores(
        docs, fit_quality_model(docs, labels, CoTrainingConfig(metadata=(), rounds=1))
    ).score
    assert actual[0] > 0.5 > actual[1]


def test_report_scores_every_document(spark, tiny_dir):
    report = to_pandas(document_quality(spark, tiny_dir), "doc_id")
    assert len(report) == load(spark, tiny_dir, "documents").count()
    assert report.score.between(0, 1).all() and 0.6 < report.kept.mean() < 0.95
