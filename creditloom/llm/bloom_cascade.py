"""Exact set membership over a known universe of keys, using a Bloom filter cascade.

The first filter holds the member keys, the second the non-members that match the first, the third
the members that match the second, and so on until no false positives remain (Larisch et al.,
"CRLite", 2017). A key is a member if it passes an odd number of levels. The first level is sized to
produce fewer false positives than there are members, so the cascade uses a few bytes per member
and grows only logarithmically with the size of the universe.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.frames import stored
from creditloom.llm.batches import from_binary_array, to_list_array
from creditloom.llm.words import GOLDEN_GAMMA, counts_to_offsets, mix64

MAX_CASCADE_BYTES = 256 * 1024 * 1024

# Oversize small filters so the last few keys do not each need an extra level.
_MIN_FILTER_WORDS = 2

# (level index, number of hash functions, bit array as 64-bit words)
CascadeLevel = tuple[int, int, np.ndarray]


def fingerprint(key: Column) -> Column:
    """Hash a string key to a 16-byte fingerprint (truncated SHA-256)."""
    return F.unhex(F.left(F.sha2(key, 256), F.lit(32)))


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> list[CascadeLevel]:
    """Build a cascade that distinguishes keys in ``members_df`` from the rest of ``universe_df``.

    Both need a non-null ``fingerprint`` in ``key``; duplicates are allowed. The universe is scanned
    twice and never fully shuffled. Raises ``ValueError`` if the cascade would exceed ``max_bytes``.
    """
    spark = members_df.sparkSession
    included_df = stored(members_df.select("key").distinct(), "cascade-keys")
    excluded_df = universe_df.select("key")
    levels = []
    while num_keys := included_df.count():
        num_hashes = (
            1
            if levels
            else 1 + math.ceil(math.log2(max(universe_df.count() / num_keys, 1)))
        )
        num_words = max(
            _MIN_FILTER_WORDS, math.ceil(num_keys * num_hashes / math.log(2) / 64)
        )
        if 8 * (num_words + sum(len(level[2]) for level in levels)) > max_bytes:
            raise ValueError(f"The cascade exceeds {max_bytes:,} bytes")
        levels.append(_build_level(included_df, len(levels), num_hashes, num_words))
        matched_df = excluded_df.filter(
            make_membership_udf(spark, levels[-1:])(F.array("key"))[0]
        )
        if len(levels) == 1:
            matched_df = _subtract_keys(matched_df, included_df)
        included_df, excluded_df = stored(matched_df, "cascade-keys"), included_df
    return levels


def make_membership_udf(
    spark: SparkSession, levels: list[CascadeLevel]
) -> Callable[[Column], Column]:
    """Build a UDF that tests each fingerprint in an array for membership."""
    broadcast_levels = spark.sparkContext.broadcast(levels)

    def check_membership(keys: pa.Array) -> pa.Array:
        hash_pairs = _split_fingerprints(pc.list_flatten(keys))
        is_member = np.zeros(len(hash_pairs), bool)
        candidates = np.arange(len(hash_pairs))
        for level_index, num_hashes, words in broadcast_levels.value:
            for seed in _hash_seeds(level_index, num_hashes):
                word_indices, bit_masks = _bit_positions(
                    hash_pairs[candidates], seed, len(words)
                )
                candidates = candidates[words[word_indices] & bit_masks != 0]
            is_member[candidates] ^= True
        return to_list_array(
            is_member,
            counts_to_offsets(pc.list_value_length(keys).fill_null(0).to_numpy()),
        )

    return F.arrow_udf(check_membership, "array<boolean>")


def _subtract_keys(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return distinct ``left_df`` keys not in ``right_df``, deduplicating before the shuffle."""
    union_df = left_df.withColumn("own", F.lit(True)).union(
        right_df.withColumn("own", F.lit(False))
    )
    return (
        union_df.groupBy("key")
        .agg(F.bool_and("own").alias("own"))
        .filter("own")
        .select("key")
    )


def _build_level(
    keys_df: DataFrame, level_index: int, num_hashes: int, num_words: int
) -> CascadeLevel:
    def emit_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_pairs = _split_fingerprints(batch["key"])
            for seed in _hash_seeds(level_index, num_hashes):
                yield pa.record_batch(
                    list(_bit_positions(hash_pairs, seed, num_words)), ["word", "bits"]
                )

    masks_df = keys_df.mapInArrow(emit_bit_masks, "word bigint, bits bigint")
    nonzero_words = (
        masks_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return level_index, num_hashes, words


def _split_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    return from_binary_array(fingerprints)[0].view("<u8").reshape(-1, 2)


def _hash_seeds(level_index: int, num_hashes: int) -> np.ndarray:
    return mix64(
        (np.arange(1, num_hashes + 1, dtype=np.uint64) + (level_index << 32))
        * GOLDEN_GAMMA
    )


def _bit_positions(
    hash_pairs: np.ndarray, seed: np.uint64, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask for one hash function."""
    positions = (
        mix64(mix64(hash_pairs[:, 0] + seed) ^ hash_pairs[:, 1]) % (64 * num_words)
    ).astype(np.int64)
    return positions >> 6, 1 << (positions & 63)
