"""Test that sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

import bisect

from deskmart.plans import sketches
from tests.support import collect_rows, fetch_sql_rows


def index_by_key(result, *key_columns):
    rows = collect_rows(result)
    by_key = {tuple(row[column] for column in key_columns): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def test_approx_quantiles_are_within_rank_error_bound(setting):
    approx = index_by_key(
        sketches.approx_handle_time_quantiles(*setting), "source_id", "month"
    )
    exact = index_by_key(
        fetch_sql_rows(setting[1], "FROM monthly_handle_times"), "source_id", "month"
    )
    assert approx.keys() == exact.keys()
    for key, row in approx.items():
        times = exact[key]["times"]
        assert row["interactions"] == len(times)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = times.index(row[name]) + 1
            max_rank = bisect.bisect(times, row[name])
            tolerance = 0.002 * len(times) + 1
            assert min_rank - tolerance <= quantile * len(times) <= max_rank + tolerance


def test_approx_distinct_counts_are_within_five_percent(setting):
    approx = index_by_key(
        sketches.approx_distinct_tickets(*setting), "source_id", "load_day"
    )
    exact = index_by_key(
        fetch_sql_rows(setting[1], "FROM exact_distinct_tickets"),
        "source_id",
        "load_day",
    )
    assert approx.keys() == exact.keys()
    for key, expected in exact.items():
        assert approx[key]["versions_28d"] == expected["versions_28d"]
        for name in ("tickets_28d", "agents_28d"):
            assert abs(approx[key][name] - expected[name]) <= max(
                2, 0.05 * expected[name]
            )


def test_approx_frequent_keys_include_all_heavy_hitters_and_no_rare_keys(setting):
    approx = index_by_key(sketches.approx_frequent_keys(*setting), "kind", "key_value")
    exact = index_by_key(
        fetch_sql_rows(setting[1], "FROM exact_key_counts"), "kind", "key_value"
    )
    frequent_keys = {
        key
        for key, counts in exact.items()
        if counts["records"] >= 0.01 * counts["total"]
    }
    assert frequent_keys
    assert frequent_keys <= approx.keys()
    for key, row in approx.items():
        exact_count = exact[key]["records"]
        total = exact[key]["total"]
        assert exact_count >= 0.008 * total
        assert 0 <= exact_count - row["estimated_records"] <= 0.002 * total
