"""Many-to-one lookup joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from deskmart.operators import sizing
from deskmart.operators.figures import materialize_with_metrics
from deskmart.sources import scratch

# Maximum number of keys to salt. Any key beyond this limit holds less than 1 / MAX_HOT_KEYS of the
# rows, and AQE can still split its partition.
MAX_HOT_KEYS = 256

# Maximum number of 64-bit words in a Bloom filter, and the bits each key sets within one word.
_BLOOM_FILTER_WORDS = 1 << 18
_BITS_PER_KEY = 4


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join `lookup_df` to `df`, broadcasting it if it fits and salting hot keys otherwise.

    Unless `hot` is given, detecting hot keys takes an extra scan of the join keys in `df`. The salt
    is a hash of `spread_by`, columns that vary within a key, so partitioning is deterministic across
    task retries. Only the hot keys' rows of `lookup_df` are replicated.
    """
    if sizing.fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    if how in ("left_semi", "left_anti"):
        lookup_df = lookup_df.select(*on).distinct()
    hot = find_hot_keys(df, on) if hot is None else hot
    if not hot:
        return df.join(lookup_df, list(on), how)

    map_entries = ", ".join(
        f"{key_hash}L, {num_salts}" for key_hash, num_salts in hot.items()
    )
    num_salts = f"coalesce(try_element_at(map({map_entries}), {_key_hash(df, on)}), 1)"
    salted_df = df.withColumn(
        "_salt", expr(f"pmod(hash({', '.join(spread_by)}), {num_salts})")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map the hashes of the largest keys exceeding the slice row limit to their task counts."""
    if sizing.is_small(df):
        return {}
    spark = df.sparkSession
    counts_df = df.groupBy(expr(_key_hash(df, on))).count()
    hot_keys_df = counts_df.where(col("count") > sizing.get_slice_rows(spark)).orderBy(
        desc("count")
    )
    return {
        key_hash: sizing.estimate_task_count(spark, count)
        for key_hash, count in hot_keys_df.take(MAX_HOT_KEYS)
    }


class BloomFilter:
    """A Bloom filter of `keys`, used to avoid shuffling rows that cannot match in a join.

    It splits rows with the column types of `like` into `candidates` and `others`. Its size is
    bounded, so it is always broadcast; many millions of keys only raise the false positive rate.
    """

    def __init__(self, keys: DataFrame, like: DataFrame):
        key_hash = _key_hash(like, keys.columns)
        bit_positions = (
            f"int(shiftright({key_hash}, {6 * bit}) & 63)"
            for bit in range(_BITS_PER_KEY)
        )
        bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        self._word = expr(
            f"shiftright({key_hash}, 32) & {_BLOOM_FILTER_WORDS - 1} AS _word"
        )
        self._passes = expr(f"(({bitmask}) & ~ifnull(_bits, 0L)) = 0")
        words_df = keys.groupBy(self._word).agg(expr(f"bit_or({bitmask}) AS _bits"))
        words_df, metrics = materialize_with_metrics(
            words_df, bits="coalesce(sum(bit_count(_bits)), 0)"
        )
        self._words = broadcast(words_df)
        self._bits_set = metrics["bits"]

    def share_of(self, df: DataFrame) -> float:
        """Estimate the fraction of `df` that passes, with false positives, assuming unique keys."""
        false_positive_rate = (
            self._bits_set / (64 * _BLOOM_FILTER_WORDS)
        ) ** _BITS_PER_KEY
        return (
            false_positive_rate
            + self._bits_set / _BITS_PER_KEY / sizing.estimate_row_count(df)
        )

    def marked(self, df: DataFrame) -> DataFrame:
        """Add a `_candidate` flag indicating whether each row passes the filter."""
        joined_df = df.select("*", self._word).join(self._words, "_word", "left")
        return joined_df.select(*df.columns, self._passes.alias("_candidate"))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key (null-safe), plus any false positives."""
        return self.marked(df).where("_candidate").drop("_candidate")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self.marked(df).where("NOT _candidate").drop("_candidate")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by name. All must have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _key_hash(df: DataFrame, on: Sequence[str]) -> str:
    """Build SQL that hashes the join key, cast to its types in `df` so both join sides agree."""
    cast_exprs = [
        f"try_cast({name} AS {dtype})" for name, dtype in df.select(*on).dtypes
    ]
    return f"xxhash64({', '.join(cast_exprs)})"
