"""Join to materialized tables, choosing a broadcast or salted shuffle join by row count."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfmark.llm import bloom
from shelfmark.operators import skew
from shelfmark.sources.scratch import materialize_and_count


class Lookup:
    """A materialized lookup table, unique on ``key``. ``wide`` tables are never broadcast."""

    def __init__(self, df: DataFrame, key: str, *, wide: bool = False) -> None:
        self.key = key
        self.rows, self._size = materialize_and_count(df)
        self._small = not wide and self._size <= skew.MAX_BROADCAST_ROWS

    def join(self, df: DataFrame, how: str = "inner", **renames: str) -> DataFrame:
        """Join ``df`` to this lookup table, optionally renaming the lookup columns first."""
        lookup_df = self.rows.withColumnsRenamed(renames)
        key = renames.get(self.key, self.key)
        if self._small:
            return df.join(broadcast(lookup_df), key, how)
        return skew.lookup(df, lookup_df, [key], how)

    def sift(
        self, wide: DataFrame, how: Literal["inner", "anti"], keys_df: DataFrame
    ) -> DataFrame:
        """Join rows that are costly to read and shuffle, with keys materialized in ``keys_df``.

        A lookup table too large to broadcast may still fit in a Bloom filter. In that case only
        possible matches are shuffled, and a hash join avoids sorting them.
        """
        if self._small:
            return self.join(wide, how)

        def join_exact(df: DataFrame) -> DataFrame:
            return skew.lookup(
                df, self.rows, [self.key], how, estimate_from=keys_df, hash_join=True
            )

        if not bloom.is_selective(self._size):
            return join_exact(wide)
        probed = bloom.probe_bloom_filter(wide, self.rows, self.key, self._size)
        joined = join_exact(probed.filter("possible_hit"))
        if how == "anti":
            joined = joined.unionByName(probed.filter("NOT possible_hit"))
        return joined.drop("possible_hit")


class GroupSummary(Lookup):
    """A per-group summary whose ``members`` row count identifies hot keys."""

    def describe(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Join each row to its group's summary, salting large groups across multiple tasks.

        Only the largest ``MAX_HOT_KEYS`` groups are salted; any other has under 0.1% of the rows.
        """
        if self._small:
            return self.join(df)
        num_salts = ceil(col("members") / skew.ROWS_PER_SHARE)
        hot_keys = (
            self.rows.filter(col("members") > skew.ROWS_PER_SHARE)
            .orderBy(desc("members"), self.key)
            .limit(skew.MAX_HOT_KEYS)
            .select(self.key, num_salts.alias("share"))
        )
        salt = coalesce(pmod(xxhash64(salt_by), col("share")), lit(0))
        salted = df.join(broadcast(hot_keys), self.key, "left").withColumn(
            "share", salt
        )
        replicated = self.rows.withColumn(
            "share", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated, [self.key, "share"]).drop("share")
