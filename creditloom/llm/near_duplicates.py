"""Cluster near-duplicate documents using a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Its signature is indexed under one key per chunk and mismatch position. By the pigeonhole
   principle, any two signatures within ``MinHashConfig.max_distance`` share a key.
3. Near duplicates share dozens of keys, so all keys with the same minimum document id are merged
   into one candidate *bucket*. A text is then shuffled once per bucket rather than once per key.
4. Tasks compare the signatures in a bucket, verify candidate pairs on the full shingle sets, and
   emit a spanning forest instead of all matching pairs. Its components are the duplicate groups.

Large buckets are split into blocks, and no task holds more than two at a time. Blocks are first
searched individually, which connects a cluster of any size in linear time. A shingle count filter,
also linear and with no false negatives, then prunes documents that only share a template or a
passage. Only the remaining documents outside the largest cluster are compared with the other
blocks, so that no match is lost.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.frames import stored
from creditloom.llm.batches import sliced_udf, iter_sorted_groups
from creditloom.llm.components import connected_components
from creditloom.llm.corpus import ID_COL, TEXT_COL
from creditloom.llm.minhash import SKETCH_SCHEMA, MinHashConfig
from creditloom.operators.bloom import may_match

BLOCK_DOCUMENTS = 512

# A document's weight in a block is its shingle count divided by this value, rounded up.
_SHINGLES_PER_DOCUMENT = 2048
# Each signature explodes into hundreds of keys, which a task should be able to aggregate in memory.
_SIGNATURES_PER_TASK = 10_000
_SET = ["n_shingles", "set_hash", "signature"]


def find_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. Ids must be integers. Texts of any length are compared in full, and ``block_documents``
    does not affect the result.

    A null or blank text has no shingles and matches nothing. A row with a null id has no matches
    and no component, and is kept. Rows that share an id are treated as one document, which can
    match on any of their texts. Empty input produces empty output.
    """
    sketches = _compute_sketches(docs, similarity)
    roots = _find_component_roots(docs, sketches, similarity, block_documents)
    return sketches.join(
        roots.withColumnRenamed("node", ID_COL), ID_COL, "left"
    ).select(
        ID_COL,
        "n_shingles",
        F.coalesce("root", ID_COL).alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return the rows kept by ``find_duplicate_groups``, deduplicated on non-null id and text."""
    sketches = _compute_sketches(docs, similarity)
    dropped_ids = _find_component_roots(
        docs, sketches, similarity, block_documents
    ).select("node")
    duplicate_ids = (
        sketches.groupBy(ID_COL).count().filter(F.col("count") > 1).select(ID_COL)
    )
    is_candidate = F.col(ID_COL).isNotNull() & may_match(
        dropped_ids.union(duplicate_ids), _node_id()
    )
    candidates = docs.filter(is_candidate)
    retained_docs = candidates.join(
        dropped_ids, candidates[ID_COL] == dropped_ids["node"], "anti"
    )
    return docs.filter(~is_candidate).union(
        retained_docs.dropDuplicates([ID_COL, TEXT_COL])
    )


def _node_id() -> Column:
    return F.col(ID_COL).cast("long")


def _compute_sketches(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    sketch = sliced_udf(similarity.sketch, SKETCH_SCHEMA)(TEXT_COL).alias("sketch")
    return stored(
        docs.select(_node_id().alias(ID_COL), sketch).select(ID_COL, "sketch.*"),
        "sketches",
    )


def _find_component_roots(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: MinHashConfig,
    block_documents: int,
) -> DataFrame:
    """Map each non-root document (``node``) to the smallest id in its group (``root``)."""
    valid_sketches = sketches.filter(
        F.col(ID_COL).isNotNull() & (F.col("n_shingles") > 0)
    )
    sets = valid_sketches.groupBy(_SET).agg(
        F.min(ID_COL).alias("node"), F.count("*").alias("copies")
    )
    sets = stored(sets, "shingle-sets")
    exact_edges = valid_sketches.join(sets.filter(F.col("copies") > 1), _SET).select(
        ID_COL, "node"
    )

    members = stored(_candidate_buckets(sets, similarity), "neighbourhoods")
    texts = stored(_get_member_texts(members, docs), "candidate-texts")
    n_blocks = F.ceil(F.sum("weight") / block_documents).alias("blocks")
    bucket_sizes = stored(members.groupBy("pivot").agg(n_blocks), "neighbourhood-sizes")

    edges = _links(
        _single_block_tiles(members.join(bucket_sizes, "pivot")), texts, similarity
    )
    large_buckets = bucket_sizes.filter(F.col("blocks") > 1)
    if not large_buckets.isEmpty():
        edges = connected_components(edges)
        unresolved = _find_unresolved_members(
            members.join(large_buckets, "pivot", "semi"), edges, texts, similarity
        )
        edges = edges.union(
            _links(_block_pair_tiles(unresolved, block_documents), texts, similarity)
        )
    return connected_components(edges.union(exact_edges))


def _candidate_buckets(sets: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return each ``node`` sharing a key, its ``weight``, and the key's minimum node (``pivot``)."""
    n_partitions = math.ceil(sets.count() / _SIGNATURES_PER_TASK) or 1
    keys = sliced_udf(similarity.index_keys, "array<bigint>")("signature").alias("keys")
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT).alias("weight")
    index = sets.repartition(n_partitions).select("node", weight, keys)
    index = index.select("node", "weight", F.explode("keys").alias("key"))
    key_stats = index.groupBy("key").agg(
        F.min("node").alias("pivot"), F.count("*").alias("nodes")
    )
    shared_keys = stored(
        key_stats.filter(F.col("nodes") > 1).drop("nodes"), "shared-keys"
    )
    prefiltered = index.filter(may_match(shared_keys.select("key"), "key"))
    return (
        prefiltered.join(shared_keys, "key")
        .select("pivot", "node", "weight")
        .distinct()
    )


def _get_member_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the distinct non-blank texts of each node in ``members``."""
    texts = docs.select(_node_id().alias("node"), TEXT_COL)
    prefiltered = texts.filter(
        may_match(members.select("node"), "node") & F.col(TEXT_COL).rlike(r"\S")
    )
    return prefiltered.join(
        members.select("node").distinct(), "node", "semi"
    ).distinct()


def _block_id(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("pivot", "node"), n_blocks)


def _single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to every block to connect them."""
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    is_pivot = F.col("node") == F.col("pivot")
    blocks = F.when(is_pivot, all_blocks).otherwise(F.array(_block_id("blocks")))
    return members.withColumn("block", F.explode(blocks)).select(
        F.xxhash64("pivot", "block").alias("tile"), "node", F.col("node").alias("group")
    )


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the ``members`` that could still match another group, with their current ``group``.

    Prunes on an upper bound of Jaccard similarity, which assumes that a text shares with its match
    every shingle that occurs in any other group, and that the match is as small as the smallest
    text in the bucket.
    """
    grouped = members.join(roots, "node", "left").withColumn(
        "group", F.coalesce("root", "node")
    )
    sets = texts.join(grouped.select("node", "group").distinct(), "node").select(
        "node",
        "group",
        sliced_udf(similarity.shingle_lists, "array<bigint>")(TEXT_COL).alias("set"),
    )
    shingles = sets.withColumn("size", F.size("set")).withColumn(
        "shingle", F.explode("set")
    )
    flagged = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("is_common")
    )
    common = shingles.join(
        stored(flagged.filter("is_common"), "common-shingles"), "shingle", "semi"
    )
    counts = common.groupBy("node").agg(
        F.count("*").alias("shared"), F.min("size").alias("size")
    )

    def can_meet_threshold(other_size_col: str) -> Column:
        union = F.col("size") + F.col(other_size_col) - F.col("shared")
        return 100 * F.col("shared") >= similarity.min_percent * union

    candidates = stored(
        grouped.join(counts.filter(can_meet_threshold("shared")), "node"), "unsettled"
    )
    min_sizes = candidates.groupBy("pivot").agg(F.min("size").alias("smallest"))
    return candidates.join(stored(min_sizes, "smallest-sets"), "pivot").filter(
        can_meet_threshold("smallest")
    )


def _block_pair_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Build tiles that compare each member outside a bucket's largest group with all other members.

    The largest group fills the inner blocks, and the rest fill the outer blocks, which are numbered
    first. Each tile pairs an outer block with a higher-numbered block.
    """
    groups = members.groupBy("pivot", "group").agg(F.sum("weight").alias("weight"))
    layouts = groups.groupBy("pivot").agg(
        F.max(F.struct("weight", "group"))["group"].alias("main"),
        F.ceil(F.max("weight") / block_documents).alias("inner"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_documents).alias("outer"),
    )
    layouts = stored(layouts.filter(F.col("outer") > 0), "block-layouts")
    is_outer = F.col("group") != F.col("main")
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    block = F.when(is_outer, _block_id(n_outer)).otherwise(n_outer + _block_id(n_inner))
    last_partner = n_outer - 1 + F.when(is_outer, n_inner).otherwise(0)
    partner_blocks = F.sequence(F.lit(0).cast("long"), last_partner)
    paired = members.join(layouts, "pivot").withColumn(
        "partner", F.explode(partner_blocks)
    )
    tile = F.xxhash64("pivot", F.least(block, "partner"), F.greatest(block, "partner"))
    # Skip pairing a block with itself: every tile containing it already compares its members.
    return paired.filter(block != F.col("partner")).select(
        tile.alias("tile"), "node", "group"
    )


def _links(tiles: DataFrame, texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return edges connecting the groups within each tile that have near-duplicate texts."""
    schema = pa.schema({"node": pa.int64(), "root": pa.int64()})

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_batches in iter_sorted_groups(batches, "tile"):
            tile = pa.concat_batches(list(tile_batches))
            if edges := list(
                similarity.spanning_links(tile["group"].to_numpy(), tile[TEXT_COL])
            ):
                yield pa.record_batch(list(zip(*edges)), schema=schema)

    tile_texts = tiles.join(texts, "node").select("tile", "group", TEXT_COL)
    sorted_by_tile = tile_texts.repartition("tile").sortWithinPartitions("tile")
    return sorted_by_tile.mapInArrow(find_edges, "node bigint, root bigint")
