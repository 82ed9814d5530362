"""Bloom filters on join keys, used to avoid shuffling rows that cannot match."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.frames import stored

MAX_FILTER_BYTES = 64 * 1024 * 1024

# The false positive rate is about 1 in 200 at the target bits per key, and 1 in 6 at the minimum.
_TARGET_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 4
_BITS_SET_PER_KEY = 4
_WORDS_PER_PAGE = 1024


def may_match(keys: DataFrame, *probe_cols: Column | str) -> Column:
    """Build a predicate for ``probe_cols`` matching a row of ``keys``, with rare false positives.

    ``probe_cols`` must have the same column types as ``keys``, which is read twice. The filter
    never exceeds ``MAX_FILTER_BYTES``. If there are too many keys to fit, the predicate is always
    true, so the subsequent join shuffles every row and gives the same result.
    """
    num_keys = keys.count()
    if num_keys == 0 or num_keys * _MIN_BITS_PER_KEY > MAX_FILTER_BYTES * 8:
        return F.lit(num_keys > 0)
    num_bits = min(num_keys * _TARGET_BITS_PER_KEY, MAX_FILTER_BYTES * 8)
    num_words = math.ceil(num_bits / 64 / _WORDS_PER_PAGE) * _WORDS_PER_PAGE
    word_idx, mask = _place(F.xxhash64(*probe_cols), num_words)
    return (
        F.get(_build_bloom_filter(keys, num_words).scalar(), word_idx).bitwiseAND(mask)
        == mask
    )


def _place(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Map a key's hash to a word index and bit mask, so that each lookup reads only one word."""
    offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_SET_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in offsets
    )
    word_idx = F.shiftrightunsigned(key_hash, 6 * _BITS_SET_PER_KEY) % num_words
    return word_idx.cast("int"), reduce(lambda a, b: a.bitwiseOR(b), bits)


def _build_bloom_filter(keys: DataFrame, num_words: int) -> DataFrame:
    """Build the filter as a single row holding its word array. Pages are assembled in parallel."""

    def collect_sorted(order_col: str, value_col: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]

    zeros = keys.sparkSession.range(num_words).select(
        F.col("id").cast("int"), F.lit(0).cast("long")
    )
    masks = (
        keys.select(*_place(F.xxhash64("*"), num_words))
        .union(zeros)
        .toDF("word", "bits")
    )
    merged = masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    pages = merged.groupBy(F.floor(F.col("word") / _WORDS_PER_PAGE).alias("page")).agg(
        collect_sorted("word", "bits").alias("words")
    )
    return stored(
        pages.agg(F.flatten(collect_sorted("page", "words")).alias("words")),
        "key-filter",
    )


def bloom_left_join(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left join a wide ``df`` to a ``lookup`` that matches a minority of its rows.

    ``df`` is read twice, but only rows that pass the Bloom filter are shuffled.
    """
    is_candidate = may_match(lookup.select(join_key), join_key)
    joined = df.filter(is_candidate).join(lookup, join_key, "left")
    return df.filter(~is_candidate).unionByName(joined, allowMissingColumns=True)
