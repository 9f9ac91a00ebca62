from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from deskmart.llm.decontamination import find_contamination
from deskmart.llm.queries import benchmark_overlap
from deskmart.llm.wu_manber import WuManber
from tests.llm import brute_force
from tests.llm.made_up import (
    awkward,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_checked_rows,
)

BENCHMARK_ITEMS = [
    (10, generate_text(70, 1)),
    (9, generate_text(15, 1).replace(" ", ", ")),
    (9, generate_text(15, 1)),
    (None, generate_text(12, 3)),
    (3, "ONE two"),
    (4, "end"),
    (5, "two ünïcödé"),
    (6, "?!"),
    (7, None),
]


def test_sample_matches_brute_force(spark, sample_tables, sample_texts):
    items = pq.read_table(f"{sample_tables}/benchmark.parquet").to_pydict()
    reference_rows = brute_force.contamination(
        list(sample_texts.items()), list(zip(*items.values()))
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert (
        sorted(map(tuple, benchmark_overlap(spark, sample_tables).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("documents", "items", "block_bytes"),
    [
        (awkward(), BENCHMARK_ITEMS, 9999),
        (awkward(), BENCHMARK_ITEMS, 250),
        (awkward(), [], 100),
        ([], BENCHMARK_ITEMS, 9999),
    ],
    ids=["one block", "several blocks", "no items", "no documents"],
)
def test_edge_cases_match_brute_force(spark, documents, items, block_bytes):
    benchmark = make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    actual = find_contamination(
        make_documents_df(spark, documents), benchmark, block_bytes=block_bytes
    )
    expected = sort_rows(brute_force.contamination(documents, items))
    assert (
        collect_checked_rows(actual, "doc_id", "n_words", "hit_words", "item_ids")
        == expected
    )


def test_search_tables_are_built_only_on_executors(spark, monkeypatch):
    driver_pid = os.getpid()
    original_init = WuManber.__init__

    def init_on_executor_only(matcher, patterns):
        if os.getpid() == driver_pid:
            raise AssertionError("tables are built outside a task")
        original_init(matcher, patterns)

    benchmark = make_documents_df(spark, BENCHMARK_ITEMS).withColumnRenamed(
        "doc_id", "item_id"
    )
    monkeypatch.setattr(WuManber, "__init__", init_on_executor_only)
    actual = find_contamination(
        make_documents_df(spark, awkward()), benchmark, block_bytes=500
    )
    expected = sort_rows(brute_force.contamination(awkward(), BENCHMARK_ITEMS))
    assert (
        collect_checked_rows(actual, "doc_id", "n_words", "hit_words", "item_ids")
        == expected
    )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 10])
def test_search_finds_all_overlapping_matches(length):
    text = np.random.default_rng(length).integers(0, 3, 3000)
    patterns = np.unique(
        [text[start : start + length] for start in (0, 700, 1500, 3000 - length)],
        axis=0,
    )
    assert set(zip(*WuManber(patterns).search(text))) == {
        (start, pattern_index)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(text))
        if np.array_equal(text[start : start + length], pattern)
    }


def test_shift_table_prunes_most_positions_in_clean_text():
    token_ids = np.random.default_rng(0).integers(0, 5000, 101_000)
    matcher = WuManber(token_ids[:1000].reshape(-1, 10))
    assert len(matcher.possible_ends(token_ids[1000:])) < 1000
