"""Skew-resistant window functions.

A standard window sorts each group in a single task, and one probe ticket or chat bot can account
for a third of a table. This module range-partitions each skewed group into slices and evaluates
the window on them in parallel. Each slice is also aggregated to one row; a second window over those
rows computes the carry-over from other slices, which is merged with the per-slice result. The
output matches that of a standard window, which is used directly when no group is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, row_number

from deskmart.operators import sizing
from deskmart.operators.projection import with_expensive_columns
from deskmart.operators.ranking import highest
from deskmart.sources import scratch

SLICE = "_slice"

# Approximate cap on slices per table. Slices grow to fit it, bounding sample and broadcast sizes.
MAX_SLICES = 2**15
_SAMPLES_PER_SLICE = 16
_MIN_PARTITIONS = 8
_BLOCK_WIDTH = 4096
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowScan:
    """SQL templates for evaluating a window function over `value` one slice at a time.

    `over` is the window expression, `summary` is the per-slice aggregate, and `merge` combines
    a row's result within its slice with the carry-over from other slices.
    """

    value: str
    over: str
    summary: str
    merge: str


def previous_row(*columns: str) -> WindowScan:
    """Build a scan for a struct of `columns` from the previous row, or null for the first row."""
    return WindowScan(
        f"struct({', '.join(columns)})",
        "lag({value}) OVER ({window})",
        "max_by({value}, {position})",
        "coalesce({own}, {carried})",
    )


def next_matching_row(*columns: str, where: str = "true") -> WindowScan:
    """Build a scan for a struct of `columns` from the next row matching `where`, or null."""
    return WindowScan(
        f"CASE WHEN {where} THEN struct({', '.join(columns)}) END",
        "lead({value}) IGNORE NULLS OVER ({window})",
        "min_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)",
        "coalesce({own}, {carried})",
    )


def first_row(*columns: str) -> WindowScan:
    """Build a scan for a struct of `columns` from the group's first row."""
    return WindowScan(
        f"struct({', '.join(columns)})",
        "first({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
        "min_by({value}, {position})",
        "coalesce({carried}, {own})",
    )


def max_before(value: str) -> WindowScan:
    """Build a scan for the maximum `value` over preceding rows, or null if there are none."""
    return WindowScan(
        value,
        f"max({{value}}) OVER ({{window}} {_PRECEDING_FRAME})",
        "max({value})",
        "greatest({own}, {carried})",
    )


def min_before(value: str) -> WindowScan:
    """Build a scan for the minimum `value` over preceding rows, or null if there are none."""
    return WindowScan(
        value,
        f"min({{value}}) OVER ({{window}} {_PRECEDING_FRAME})",
        "min({value})",
        "least({own}, {carried})",
    )


def sum_before(value: str) -> WindowScan:
    """Build a scan for the sum of `value` over preceding rows, or 0 if there are none."""
    return WindowScan(
        value,
        f"coalesce(sum({{value}}) OVER ({{window}} {_PRECEDING_FRAME}), 0)",
        "sum({value})",
        "{own} + coalesce({carried}, 0)",
    )


def count_before() -> WindowScan:
    """Build a scan for the number of preceding rows."""
    return sum_before("1")


def group_sum(value: str) -> WindowScan:
    """Build a scan for the sum of `value` over the whole group."""
    return WindowScan(
        value,
        f"sum({{value}}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        "sum({value})",
        "coalesce({carried}, {own})",
    )


class SlicingStrategy(Enum):
    NONE = auto()
    HOT_GROUPS = auto()
    BLOCKS = auto()


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows. `sliced` includes the SLICE column, null for unsliced groups."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    slicing: SlicingStrategy

    @classmethod
    def by(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group by `keys` and sort by `order`, which must be unique within each group.

        Large inputs are sampled to detect skewed groups, so `df` should be cheap to re-read.
        """
        sliced_df = _slice_hot_groups(df, keys, order)
        if sliced_df is None:
            unsliced_df = df.selectExpr("*", f"int(NULL) AS {SLICE}")
            return cls(unsliced_df, tuple(keys), tuple(order), SlicingStrategy.NONE)
        return cls(sliced_df, tuple(keys), tuple(order), SlicingStrategy.HOT_GROUPS)

    @classmethod
    def by_counter(
        cls, df: DataFrame, counter_col: str, *tiebreakers: str
    ) -> OrderedGroups:
        """Order all rows globally by an integer column with few duplicates.

        Slices are fixed-width value ranges, so no sampling is needed, but the input is read twice.
        """
        sliced_df = df.selectExpr("*", f"{counter_col} div {_BLOCK_WIDTH} AS {SLICE}")
        return cls(sliced_df, (), (counter_col, *tiebreakers), SlicingStrategy.BLOCKS)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    def where(self, condition: str) -> OrderedGroups:
        """Filter the rows seen by subsequent scans without requiring another shuffle."""
        return self.with_rows(self.sliced.where(condition))

    def with_rows(self, sliced_df: DataFrame) -> OrderedGroups:
        """Return a copy using a DataFrame derived from `self.sliced`, skipping skew detection."""
        return replace(self, sliced=sliced_df)

    def add(self, **scans: WindowScan) -> OrderedGroups:
        """Add one column per scan."""
        window_exprs = {
            name: scan.over.format(value=scan.value, window=self._window())
            for name, scan in scans.items()
        }
        windowed_df = self.sliced.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in window_exprs.items()]
        )
        if self.slicing is SlicingStrategy.NONE:
            return self.with_rows(windowed_df)

        merge_exprs = [
            f"{scan.merge.format(own=name, carried=f'_carried_{name}')} AS {name}"
            for name, scan in scans.items()
        ]
        join_conditions = [
            f"{SLICE} = _of_slice",
            *[f"{key} <=> _of_{key}" for key in self.keys],
        ]
        joined_df = windowed_df.join(
            self._carried(scans), expr(" AND ".join(join_conditions)), "left"
        )
        return self.with_rows(joined_df.selectExpr(*self.sliced.columns, *merge_exprs))

    def _window(self) -> str:
        partition_cols = (
            self.keys if self.slicing is SlicingStrategy.NONE else (*self.keys, SLICE)
        )
        order_clause = f"ORDER BY {', '.join(self.order)}"
        return (
            f"PARTITION BY {', '.join(partition_cols)} {order_clause}"
            if partition_cols
            else order_clause
        )

    def _carried(self, scans: dict[str, WindowScan]) -> DataFrame:
        """Return one carry-over row per slice by running each scan over the slice summaries."""
        sort_key = f"struct({', '.join(self.order)})"
        aggregates = [
            expr(
                f"{scan.summary.format(value=scan.value, position=sort_key)} AS {name}"
            )
            for name, scan in scans.items()
        ]
        summaries_df = (
            self.sliced.where(f"{SLICE} IS NOT NULL")
            .groupBy(expr(f"{SLICE} AS _number"), *self.keys)
            .agg(*aggregates)
        )
        carry_scans = {
            f"_carried_{name}": replace(scan, value=name)
            for name, scan in scans.items()
        }
        columns = [
            "_number AS _of_slice",
            *[f"{key} AS _of_{key}" for key in self.keys],
            *carry_scans,
        ]
        if self.slicing is SlicingStrategy.BLOCKS:
            blocks = OrderedGroups.by(
                sizing.materialize_if_large(summaries_df), self.keys, ["_number"]
            )
            return blocks.add(**carry_scans).rows.selectExpr(*columns)
        slices = OrderedGroups(
            summaries_df, self.keys, ("_number",), SlicingStrategy.NONE
        )
        return broadcast(
            scratch.checkpoint(slices.add(**carry_scans).rows.selectExpr(*columns))
        )


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Return the sorted slice boundaries for each skewed group.

    A group is skewed if it has more rows than both a slice and an average shuffle partition. The
    boundaries are checkpointed so they stay consistent across re-evaluations and task retries.
    """
    if sizing.is_small(df):
        return None
    spark, row_count = df.sparkSession, df.count()
    slice_rows = max(sizing.get_slice_rows(spark), row_count // MAX_SLICES)
    if row_count <= slice_rows:
        return None

    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    avg_partition_rows = row_count // max(
        sizing.get_shuffle_partitions(spark), _MIN_PARTITIONS
    )
    return scratch.checkpoint(
        df.select(*keys, *order)
        .sample(fraction=samples_per_slice / slice_rows, seed=0)
        .selectExpr(_group(keys), f"struct({', '.join(order)}) AS _position")
        .withColumn(
            "_rank",
            row_number().over(Window.partitionBy("_group").orderBy("_position")),
        )
        .where(f"_rank % {samples_per_slice} = 0")
        .groupBy("_group")
        .agg(expr("sort_array(collect_list(_position)) AS _cuts"))
        .where(f"size(_cuts) * {slice_rows}L >= {avg_partition_rows}")
    )


def _slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Assign slice indexes by binary search over the boundaries; return None if there is no skew."""
    boundaries_df = _find_slice_boundaries(df, keys, order)
    max_boundaries = (
        0
        if boundaries_df is None
        else highest(boundaries_df.selectExpr("size(_cuts) AS size"), "size")
    )
    if not max_boundaries:
        return None

    indexed_df = (
        df.selectExpr("*", _group(keys))
        .join(broadcast(boundaries_df), "_group", "left")
        .selectExpr("*", "CASE WHEN _cuts IS NOT NULL THEN 0 END AS _passed")
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        boundary_reached = (
            f"get(_cuts, _passed + {2**bit - 1}) <= struct({', '.join(order)})"
        )
        indexed_df = indexed_df.withColumn(
            "_passed", expr(f"_passed + if({boundary_reached}, {2**bit}, 0)")
        )
    return with_expensive_columns(indexed_df, **{SLICE: expr("_passed")}).select(
        *df.columns, SLICE
    )


def _group(keys: Sequence[str]) -> str:
    """Return SQL that hashes the group keys. Colliding groups just share slice boundaries."""
    return f"xxhash64({', '.join(keys) or '0'}) AS _group"
