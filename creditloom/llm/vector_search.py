"""Exact top-k search over embeddings, with a KD-tree for each shard.

Vectors are hash-partitioned into shards by id, so identical embeddings do not skew shard sizes. A
task builds the trees of one *bundle* (a group of shards that fits in its memory) and searches them
with blocks of queries. Each query is therefore shuffled once per bundle, and nothing is broadcast.

Each query first searches one bundle, carrying its k-th best score from tree to tree. That score is
then used as a lower bound in all other bundles, where it prunes the trees from the root and keeps
hits that cannot reach the top k out of the final shuffle.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.frames import stored
from creditloom.llm.batches import list_array_to_matrix, iter_sorted_groups
from creditloom.llm.kd_tree import MIN_SCORE, METRICS, KdTree, search_trees

# A tree stores each component twice, so this many components take 128 MB.
BUNDLE_COMPONENTS = 1 << 23

_BLOCK_COMPONENTS = 1 << 20
# Sentinel shard id that sorts the queries after all vectors in their bundle.
_PROBES = 2**63 - 1
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null for non-finite components."""

    def quantise_component(x: Column) -> Column:
        return F.when(F.abs(x) < math.inf, F.floor(x * scale))

    return F.transform(vector.cast("array<double>"), quantise_component)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    leaf_rows: int = 256,
    bundle_components: int = BUNDLE_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs need a ``vec_id`` and an integer ``embedding``; see ``quantise``. The score is the
    inner product, or the negated squared distance when ``metric`` is "euclidean". Ranks start at 1
    and ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned.
    A task holds at most about ``bundle_components`` values, regardless of the vector dimension.
    That setting, ``shard_rows`` and ``leaf_rows`` do not affect the results.

    Rows with a null id, vector or component are dropped. Short vectors are zero-padded. Duplicate
    vectors count as separate candidates. Queries are deduplicated by id, keeping the greatest
    vector. The result is empty if either input is empty. Raises ``ValueError`` if the components
    are so large that a score could overflow 64 bits.
    """
    if metric not in METRICS or min(k, shard_rows, leaf_rows, bundle_components) < 1:
        raise ValueError(f"Expected a metric among {METRICS}, and positive sizes")
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    queries = queries.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    queries = stored(queries, "queries")
    (num_rows, *vector_stats), (_, *query_stats) = _vector_stats(
        vectors
    ), _vector_stats(queries)
    dim = max(vector_stats[0], query_stats[0], 1)
    max_diff = vector_stats[1] + query_stats[1]
    if (
        dim
        * (max_diff**2 if metric == "euclidean" else vector_stats[1] * query_stats[1])
        >= 2**63
    ):
        raise ValueError("The components are too large for 64-bit scores")

    padded = F.concat("embedding", F.array_repeat(F.lit(0), dim - F.size("embedding")))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_bundles, num_shards = _plan_shard_layout(
        num_rows, shard_rows, max(bundle_components // dim, 1), cores
    )
    id_hash = F.xxhash64("vec_id")
    shared_cols = {"embedding": padded, "bundle": F.pmod(id_hash, num_bundles)}
    vectors = vectors.withColumns(shared_cols | {"shard": F.pmod(id_hash, num_shards)})
    queries = queries.withColumns(shared_cols)

    def search(probes: DataFrame) -> DataFrame:
        return _search_bundles(vectors, probes, k, metric, skip_own_id, leaf_rows)

    hits = search(queries.withColumn("floor", F.lit(MIN_SCORE)))
    if num_bundles > 1:
        hits = stored(hits, "first-hits")
        kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
        lower_bounds = hits.groupBy(F.col("query_id").alias("vec_id")).agg(kth_score)
        other_bundles = F.array_remove(
            F.sequence(F.lit(0), F.lit(num_bundles - 1)), F.col("bundle")
        )
        probes = queries.join(lower_bounds, "vec_id", "left").withColumn(
            "bundle", F.explode(other_bundles)
        )
        hits = hits.union(
            search(probes.withColumn("floor", F.nvl("floor", F.lit(MIN_SCORE))))
        )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _plan_shard_layout(
    num_rows: int, shard_rows: int, bundle_rows: int, cores: int
) -> tuple[int, int]:
    """Return the bundle count and the shard count, which is a multiple of the bundle count.

    A bundle holds multiple shards only once there is at least one shard per core.
    """
    num_bundles = max(
        math.ceil(num_rows / bundle_rows),
        min(math.ceil(num_rows / shard_rows), cores),
        1,
    )
    return num_bundles, num_bundles * max(
        math.ceil(num_rows / num_bundles / shard_rows), 1
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    if not dict(df.dtypes)["embedding"].endswith("int>"):
        raise ValueError("Exact scores need integer vectors; quantise them first")
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>")
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", F.isnotnull)
    )


def _vector_stats(df: DataFrame) -> tuple[int, int, int]:
    """Return the vector count, maximum dimension and maximum absolute component."""
    num_rows, dim, min_value, max_value = df.agg(
        F.count("*"),
        F.max(F.size("embedding")),
        F.min(F.array_min("embedding")),
        F.max(F.array_max("embedding")),
    ).first()
    return num_rows, dim or 0, max(-(min_value or 0), max_value or 0)


def _search_bundles(
    vectors: DataFrame,
    probes: DataFrame,
    k: int,
    metric: str,
    skip_own_id: bool,
    leaf_rows: int,
) -> DataFrame:
    """Return the top hits for each probe (a query with a score ``floor``) within its ``bundle``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in iter_sorted_groups(batches, "bundle"):
            trees = []
            for shard_batches in iter_sorted_groups(bundle, "shard"):
                first_batch = next(shard_batches)
                if first_batch["shard"][0].as_py() != _PROBES:
                    trees.append(
                        build_tree(pa.concat_batches([first_batch, *shard_batches]))
                    )
                elif trees:
                    blocks = chain.from_iterable(
                        map(_iter_probe_blocks, chain([first_batch], shard_batches))
                    )
                    yield from (search_block(trees, block) for block in blocks)

    def build_tree(shard: pa.RecordBatch) -> KdTree:
        return KdTree(
            shard["vec_id"].to_numpy(),
            list_array_to_matrix(shard["embedding"]),
            metric,
            leaf_rows,
        )

    def search_block(trees: list[KdTree], block: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = block["vec_id"].to_numpy()
        lower_bounds = block["floor"].to_numpy()
        excluded_ids = query_ids if skip_own_id else None
        row_indices, *hit_cols = search_trees(
            trees,
            excluded_ids,
            list_array_to_matrix(block["embedding"]),
            lower_bounds,
            k,
        )
        return pa.record_batch(
            [np.take(query_ids, row_indices), *hit_cols],
            ["query_id", "vec_id", "score"],
        )

    combined = vectors.unionByName(
        probes.withColumn("shard", F.lit(_PROBES)), allowMissingColumns=True
    )
    sorted_df = combined.repartition("bundle").sortWithinPartitions("bundle", "shard")
    return sorted_df.mapInArrow(search_partition, _HITS_SCHEMA)


def _iter_probe_blocks(probes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split ``probes`` into blocks to limit the size of the working arrays."""
    block_rows = max(_BLOCK_COMPONENTS // len(probes["embedding"][0]), 1)
    return (
        probes.slice(start, block_rows)
        for start in range(0, probes.num_rows, block_rows)
    )
