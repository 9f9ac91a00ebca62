"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    transform,
    xxhash64,
)

_MIN_BYTES_PER_TASK = 256 << 10


def utf8(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def doc_id() -> Column:
    return col("doc_id").cast("bigint")


def text_key() -> Column:
    """Hash `text` to distinguish rows that have the same (or a null) id but different texts."""
    return xxhash64(utf8())


def select_ids_and_bytes(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as bigint and `text` as binary."""
    return docs.select(doc_id().alias("doc_id"), utf8().alias("text"))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    An expression used directly in a higher-order function's lambda is re-evaluated per element.
    """
    return transform(array(value), func)[0]


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `rows` as a column, replacing any column of the same name."""
    temp_col = _temp_column_name()
    struct_df = rows.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def left_join_lookup(
    rows: DataFrame, lookup_df: DataFrame, **keys: Column
) -> DataFrame:
    """Left join `rows` to `lookup_df` on `keys`, adding the lookup's non-key columns.

    `lookup_df` must have at most one row per key. The join is null-safe, and unmatched rows get
    nulls. Lookup columns replace any existing columns of the same name.
    """
    key_col = _temp_column_name()
    value_col = _temp_column_name()
    fields = [name for name in lookup_df.columns if name not in keys]
    keyed_df = rows.withColumn(
        key_col, F.struct(*(expr.alias(name) for name, expr in keys.items()))
    )
    packed_df = lookup_df.select(
        F.struct(*keys).alias(key_col), F.struct(*fields).alias(value_col)
    )
    # A shuffle hash join streams the texts; a sort-merge join would sort and possibly spill them.
    joined_df = keyed_df.join(packed_df.hint("shuffle_hash"), key_col, "left")
    return with_fields(joined_df, col(value_col)).drop(key_col, value_col)


def num_partitions_for_bytes(
    spark: SparkSession, total_bytes: int, bytes_per_task: int
) -> int:
    """Return a partition count that respects `bytes_per_task` and uses all cores if size allows."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BYTES_PER_TASK
    )
    return max(math.ceil(total_bytes / bytes_per_task), min_partitions, 1)


def count_text_bytes(docs: DataFrame) -> int:
    """Compute the total size of the `text` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def num_partitions_for_texts(docs: DataFrame, bytes_per_task: int) -> int:
    """Apply `num_partitions_for_bytes` to the measured size of the `text` column."""
    return num_partitions_for_bytes(
        docs.sparkSession, count_text_bytes(docs), bytes_per_task
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for a deterministic sample of up to `max_docs` ids.

    Labels that are null or match no document are ignored. Duplicate ids are reduced to one row
    with the maximum label and the minimum text. The sampled ids are bounded, so they are
    broadcast and only the sampled texts are shuffled.
    """
    doc_ids = docs.select(doc_id().alias("doc_id")).distinct()
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy(doc_id().alias("doc_id"))
        .agg(F.max(col("label").cast("int")).alias("label"))
        .join(doc_ids.hint("merge"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    sampled_docs = select_ids_and_bytes(docs).join(broadcast(sampled_labels), "doc_id")
    return sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
