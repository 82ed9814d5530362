"""Skew-aware joins between a large table and a lookup table with unique keys."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.bloom import may_match

# A broadcast table is stored as a hash table, which adds a copy of the key, headers and up to four
# slots per row. For narrow rows this overhead is several times the row size.
BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_VALUE = 16
_BYTES_PER_ENTRY = 96

# A key with at least this fraction of the rows is hot, so there are at most 1 / HOT_SHARE hot keys.
# Each gets one salt per shuffle partition, with a minimum of MIN_SALTS.
HOT_SHARE = 0.001
MIN_SALTS = 256


class Lookup:
    """A flat-schema lookup table with one row per ``key``; its size is estimated on construction."""

    def __init__(self, table: DataFrame, key: str):
        self._table, self._key = table, key
        entry_dtypes = table.dtypes + table.select(key).dtypes
        string_cols = [
            name for name, data_type in entry_dtypes if data_type == "string"
        ]
        fixed_bytes = _BYTES_PER_ENTRY + _BYTES_PER_VALUE * len(entry_dtypes)
        row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + fixed_bytes
        self.fits_broadcast = (
            table.agg(F.sum(row_bytes)).first()[0] or 0
        ) <= BROADCAST_BYTES

    def join(
        self, df: DataFrame, how: str = "left", key_source: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to this table with an inner, left, semi or anti join.

        A small table is broadcast to avoid shuffling ``df``. Otherwise, the key column is scanned
        once to find the hot keys for a salted join. If ``df`` is expensive to compute, pass a
        cheaper DataFrame with the same keys as ``key_source``.
        """
        if self.fits_broadcast:
            return df.join(F.broadcast(self._table), self._key, how)
        keys_df = df if key_source is None else key_source
        return self._salted_join(
            df, how, keys_df.freqItems([self._key], HOT_SHARE).first()[0]
        )

    @cached_property
    def may_match(self) -> Column:
        """A Bloom filter predicate that is true for this table's keys, with few false positives."""
        return may_match(self._table.select(self._key), self._key)

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi join ``df``, assuming few rows match. At most the candidate matches are shuffled."""
        if self.fits_broadcast:
            return self.join(df, "left_semi")
        return df.filter(self.may_match).join(self._table, self._key, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Anti join ``df``, pruning as in ``matching``. Without a broadcast, ``df`` is read twice."""
        if self.fits_broadcast:
            return self.join(df, "left_anti")
        false_positives = df.filter(self.may_match).join(
            self._table, self._key, "left_anti"
        )
        return false_positives.unionByName(df.filter(~self.may_match))

    def _salted_join(self, df: DataFrame, how: str, hot_keys: list) -> DataFrame:
        """Run a shuffle join, salting ``hot_keys`` and the null key to spread them across tasks.

        The salt is derived from the input partition ID rather than row values, so exact duplicates
        are spread too. Each hot key's lookup row is replicated for every salt, so the result does
        not depend on which salt a row gets.
        """
        key = F.col(self._key)
        is_hot = key.isNull() | key.isin(
            [value for value in hot_keys if value is not None]
        )
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = F.when(is_hot, max(MIN_SALTS, shuffle_partitions)).otherwise(1)
        salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
        replicated_df = self._table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [self._key, "_salt"], how).drop("_salt")
