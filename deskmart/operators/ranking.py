"""Select the earliest, latest or top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order`, plus `aggregates` over all of the key's rows.

    Both the ranking and max_by paths shuffle only one row per key per task. Ranking is slightly
    faster, but supports neither extra aggregates nor streaming.
    """
    if not aggregates and not df.isStreaming:
        return _first(df, keys, list(map(desc, order)))
    non_key_cols = ", ".join(name for name in df.columns if name not in keys)
    latest_row = expr(f"max_by(struct({non_key_cols}), ({', '.join(order)})) AS _row")
    latest_df = df.groupBy(*keys).agg(latest_row, *aggregates)
    return latest_df.select(*keys, "_row.*", *latest_df.columns[len(keys) + 1 :])


def earliest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the earliest row per key by `order`."""
    return _first(df, keys, order)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based row number in `place`.

    Spark applies a limit on row_number in every task before the shuffle (WindowGroupLimit), so
    even a skewed key shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(f"place <= {n:d}")


def highest(df: DataFrame, column: str, default: int | None = 0) -> int | None:
    """Return the maximum of `column`, or `default` if it has no non-null values."""
    (max_value,) = df.select(column).orderBy(desc(column)).first() or [None]
    return default if max_value is None else max_value


def _first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return get_top_n_per_key(df, keys, order, 1).select(
        *dict.fromkeys([*keys, *df.columns])
    )
