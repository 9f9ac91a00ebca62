"""Projection helpers for columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like withColumns, but through a single-row generator.

    Predicate pushdown copies a regular column's expression into every pushed filter, whereas these
    columns are evaluated once. They also get their own codegen method: a whole parse-and-convert
    stage in one method exceeds the JVM's JIT size limit and runs several times slower.
    """
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*aliased_cols))))
