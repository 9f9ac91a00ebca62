"""Test operators against brute-force results on skewed inputs with one hot key."""

from __future__ import annotations

import math
import random
from itertools import groupby

import numpy as np
import pytest

from deskmart.operators import ordered
from deskmart.operators.ids import with_slots
from deskmart.operators.joins import find_hot_keys
from deskmart.operators.ordered import SLICE, OrderedGroups, SlicingStrategy
from deskmart.operators.sizing import SLICE_ROWS_SETTING
from deskmart.operators.sizing import SLICE_ROWS_SETTING
from deskmart.session import clone_session
from deskmart.session import clone_session

EVENTS_SCHEMA = "key bigint, id bigint, time bigint, value bigint"
SCANS = {
    "before": ordered.previous_row("value"),
    "after": ordered.next_matching_row("id", where="value = 49"),
    "first": ordered.first_row("value"),
    "high": ordered.max_before("value"),
    "low": ordered.min_before("value"),
    "total": ordered.sum_before("value"),
    "older": ordered.count_before(),
    "size": ordered.group_sum("1"),
}


@pytest.fixture(params=["spark", "large_scale_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def make_skewed_events(hot_key, values, num_rows=600):
    rng = random.Random(num_rows)
    return [
        {
            "key": hot_key if rng.random() < 0.5 else rng.randrange(1, 40),
            "id": row_id,
            "time": rng.randrange(30),
            "value": rng.choice(values),
        }
        for row_id in range(num_rows)
    ]


def compute_expected_scans(group):
    for i, row in enumerate(group):
        preceding_values = [
            other["value"] for other in group[:i] if other["value"] is not None
        ]
        following_matches = [other for other in group[i + 1 :] if other["value"] == 49]
        yield row | {
            "before": {"value": group[i - 1]["value"]} if i else None,
            "after": {"id": following_matches[0]["id"]} if following_matches else None,
            "first": {"value": group[0]["value"]},
            "high": max(preceding_values, default=None),
            "low": min(preceding_values, default=None),
            "total": sum(preceding_values),
            "older": i,
            "size": len(group),
        }


def test_skewed_group_is_split_into_small_slices_despite_tied_timestamps(spark):
    session = clone_session(spark, {SLICE_ROWS_SETTING: "50"})
    df = session.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS time", "id"
    )
    groups = OrderedGroups.by(df, ["key"], ["time", "id"])
    slice_sizes = dict(groups.sliced.groupBy(SLICE).count().collect())
    assert slice_sizes.pop(None) == 200_000
    assert max(slice_sizes.values()) < 150
    numbered_df = groups.add(older=ordered.count_before()).rows
    assert numbered_df.where("older != if(key = -1, id div 3, 0)").isEmpty()


def test_uniform_groups_are_not_sliced(large_scale_spark):
    df = large_scale_spark.range(1000).selectExpr("id % 100 AS key", "id")
    assert OrderedGroups.by(df, ["key"], ["id"]).slicing is SlicingStrategy.NONE


def test_salts_only_hot_keys_in_proportion_to_row_count(spark):
    session = clone_session(
        spark, {SLICE_ROWS_SETTING: "100", "spark.sql.shuffle.partitions": "99"}
    )
    df = session.range(9000).selectExpr("if(id < 4000, sign(id div 3000), id) AS key")
    assert sorted(find_hot_keys(df, ["key"]).values()) == [12, 32]


def test_slots_are_unique_and_nearly_contiguous(spark):
    df, stats = with_slots(spark.range(0, 1000, 1, 7))
    used_slots = {row.slot for row in df.collect()}
    assert (len(used_slots), min(used_slots)) == (1000, 0)
    assert max(used_slots) < stats["slots"] <= 1007
