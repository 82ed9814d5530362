import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.frames import create_local_df
from creditloom.llm import kd_tree, vector_search
from creditloom.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from creditloom.llm.vector_search import quantise, top_k
from tests.llm.support import collect_row_counts, with_conflicting_columns
from tests.support import assert_same_rows, connect_duckdb

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_knn(points: np.ndarray, query_ids, k: int, metric: str) -> Counter:
    hits = Counter()
    for query_id in query_ids:
        distances = np.square(points - points[query_id]).sum(axis=1)
        scores = (
            -distances if metric == "euclidean" else points @ points[query_id]
        ).tolist()
        nearest = sorted(
            (-score, i) for i, score in enumerate(scores) if i != query_id
        )[:k]
        hits.update(
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(nearest, 1)
        )
    return hits


@pytest.mark.parametrize("metric", kd_tree.METRICS)
@pytest.mark.parametrize(("width", "largest"), [(3, 4), (24, 200), (2, 10**9)])
def test_top_k_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, metric, width, largest
):
    points = np.random.default_rng(width).integers(-largest, largest, (900, width))
    points[::3] = points[0]
    vectors_df = create_local_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    result_df = top_k(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        7,
        metric,
        shard_rows=250,
        leaf_rows=8,
    )
    assert collect_row_counts(result_df) == brute_force_knn(
        points, range(0, 900, 20), 7, metric
    )


def test_bounds_and_score_thresholds_prune_most_leaves(monkeypatch):
    offer_calls = []
    original_offer = kd_tree._BestSoFar.offer
    monkeypatch.setattr(
        kd_tree._BestSoFar,
        "offer",
        lambda *args: offer_calls.append(original_offer(*args)),
    )
    points = np.random.default_rng(0).integers(0, 1000, (4096, 2))
    tree = kd_tree.KdTree(np.arange(4096), points, "euclidean", 16)
    query = np.array([[500, 500]])
    kd_tree.search_trees([tree], None, query, np.array([kd_tree.MIN_SCORE]), 3)
    assert 1 <= len(offer_calls) <= 4
    offer_calls.clear()
    rows, *_ = kd_tree.search_trees([tree], None, query + 5000, np.array([-100]), 3)
    assert len(rows) == len(offer_calls) == 0


def test_kth_score_from_one_tree_prunes_next_tree(monkeypatch):
    candidate_ids = []
    original_offer = kd_tree._BestSoFar.offer

    def spy_offer(self, rows, ids, scores):
        candidate_ids.extend(ids)
        original_offer(self, rows, ids, scores)

    monkeypatch.setattr(kd_tree._BestSoFar, "offer", spy_offer)
    ids = np.arange(256)
    points = np.random.default_rng(0).integers(0, 100, (256, 2))
    trees = [
        kd_tree.KdTree(ids + offset, points + offset, "euclidean", 16)
        for offset in (0, 1000)
    ]
    kd_tree.search_trees(trees, None, points[:5], np.full(5, kd_tree.MIN_SCORE), 3)
    assert max(candidate_ids) < 1000


@pytest.mark.parametrize("bundle_components", [10**6, 200])
def test_multi_shard_bundles_match_brute_force(spark, bundle_components):
    points = np.random.default_rng(1).integers(-5, 5, (900, 4))
    points[::3] = points[0]
    vectors_df = create_local_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    size_options = {
        "shard_rows": 10,
        "leaf_rows": 4,
        "bundle_components": bundle_components,
    }
    result_df = top_k(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 7, **size_options
    )
    assert collect_row_counts(result_df) == brute_force_knn(
        points, range(0, 900, 20), 7, "inner_product"
    )


@pytest.mark.parametrize(
    ("rows", "bundle_rows", "expected"),
    [
        (0, 80, (1, 1)),
        (30, 80, (3, 3)),
        (8000, 80, (100, 800)),
        (8000, 2, (4000, 4000)),
    ],
)
def test_shard_layout_uses_all_cores_before_increasing_bundle_size(
    rows, bundle_rows, expected
):
    assert vector_search._plan_shard_layout(rows, 10, bundle_rows, cores=4) == expected


def test_handles_invalid_ragged_and_duplicate_vectors(spark, many_partitions):
    rows = [
        (0, [1.0, -0.3]),
        (1, [0.5]),
        (2, []),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (4, None),
    ]
    rows += [
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf]),
        (None, [9.0, 9.0]),
    ]
    raw_df = create_local_df(spark, rows, "vec_id int, embedding array<float>")
    vectors_df = raw_df.withColumn("embedding", quantise(F.col("embedding"), 4))
    vectors_df = with_conflicting_columns(vectors_df, "shard", "bundle", "floor")
    result_df = top_k(
        vectors_df, vectors_df.filter("vec_id in (0, 3, 4, 6)"), 9, shard_rows=1
    )
    expected = [(0, 1, 1, 8), (0, 2, 3, 8), (0, 3, 3, 8), (0, 4, 2, 0)]
    expected += [(3, 1, 0, 8), (3, 2, 1, 8), (3, 3, 2, 0)]
    assert collect_row_counts(result_df) == Counter(expected)
    self_match_df = top_k(
        vectors_df, vectors_df.filter("vec_id = 0"), 1, skip_own_id=False
    )
    assert collect_row_counts(self_match_df) == Counter([(0, 1, 0, 20)])


def test_empty_tables_and_oversized_components(spark):
    empty_df = create_local_df(spark, [], VECTORS_SCHEMA)
    oversized_df = create_local_df(spark, [(0, [2**40])], VECTORS_SCHEMA)
    assert (
        top_k(empty_df, oversized_df, 3).count()
        == top_k(oversized_df, empty_df, 3).count()
        == 0
    )
    with pytest.raises(ValueError, match="too large"):
        top_k(oversized_df, oversized_df, 3)


def test_nearest_embeddings_match_reference_sql(spark, small_dir):
    expected = connect_duckdb(small_dir).sql(NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_rows(nearest_embeddings(spark, small_dir).toArrow(), expected)
