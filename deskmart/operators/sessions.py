"""Gap-based sessionization of time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deskmart.operators.ordered import OrderedGroups, max_before


def with_sessions(
    df: DataFrame,
    keys: Sequence[str],
    *,
    start: str,
    end: str,
    tie: str,
    gap_seconds: int,
) -> DataFrame:
    """Sessionize intervals from `start` to `end`, adding `session_start` and `reach` columns.

    `reach` is the latest end time among the key's preceding rows. A row begins a new session if it
    starts more than `gap_seconds` after that. `tie` is the tiebreaker for equal start times.
    """
    continues_session = f"{start} <= reach + INTERVAL {gap_seconds:d} SECONDS"
    new_session_start = f"if({continues_session}, NULL, {start})"
    windowed_groups = (
        OrderedGroups.by(df, keys, [start, tie])
        .add(reach=max_before(end))
        .add(_opened=max_before(new_session_start))
    )
    return windowed_groups.rows.selectExpr(
        *df.columns, "reach", f"coalesce({new_session_start}, _opened) AS session_start"
    )
