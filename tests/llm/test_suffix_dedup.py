from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from deskmart.llm import suffix_dedup
from deskmart.llm.difference_cover import rank_rows, repeated_spans
from deskmart.llm.queries import repeated_substrings
from deskmart.llm.shared_passages import window_anchors
from deskmart.llm.suffix_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.made_up import (
    awkward,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_checked_rows,
)


def test_sample_matches_brute_force(spark, sample_tables, sample_texts):
    expected = [
        (doc_id, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for doc_id, spans, kept in brute_force.remove_repeated_spans(
            list(sample_texts.items()), 50
        )
        for size in [len(sample_texts[doc_id].encode())]
    ]
    assert (
        sorted(map(tuple, repeated_substrings(spark, sample_tables).collect()))
        == expected
    )


def test_edge_cases_and_shared_boilerplate_match_brute_force(spark):
    boilerplate = generate_text(20, 9)
    documents = awkward() + [
        (100 + n, f"{generate_text(3, n)} {boilerplate} {generate_text(3, -n)}")
        for n in range(300)
    ]
    deduped = remove_repeated_substrings(
        make_documents_df(spark, documents), block_bytes=30_000
    )
    expected = sort_rows(brute_force.remove_repeated_spans(documents, 50))
    assert collect_checked_rows(deduped, "doc_id", "removed", "kept") == expected


def test_sorts_suffixes_in_batches_for_heavily_overlapping_text(spark, monkeypatch):
    # Synthetic documents: distinct but overlapping excerpts of a single text.
    rng = random.Random(0)
    source = "".join(rng.choices("abcdefghij é", k=15_000))
    starts = rng.sample(range(len(source) - 120), 420)
    documents = [
        (n, source[start : start + rng.randint(60, 120)])
        for n, start in enumerate(starts)
    ]
    suffix_counts = []

    def repeated_spans_spy(passages, length, **kwargs):
        suffix_counts.append(
            passages.selectExpr(f"sum(length(data) - {length} + 1)").first()[0]
        )
        return repeated_spans(passages, length, **kwargs)

    monkeypatch.setattr(suffix_dedup, "repeated_spans", repeated_spans_spy)
    deduped = remove_repeated_substrings(
        make_documents_df(spark, documents), block_bytes=2_000
    )
    expected = sort_rows(brute_force.remove_repeated_spans(documents, 50))
    assert collect_checked_rows(deduped, "doc_id", "removed", "kept") == expected
    assert max(suffix_counts) < 0.6 * sum(suffix_counts)


@pytest.mark.parametrize("length", [3, 8, 18, 50, 61])
def test_suffix_array_finds_all_repeats_for_any_min_length(spark, length):
    # A small alphabet with long runs produces long common prefixes, some of them very frequent.
    rng = random.Random(length)
    texts = [
        "".join(
            rng.choices("\0ab", [1, length, 1], k=rng.randint(length, 4 * length + 9))
        )
        for _ in range(60)
    ]
    documents = [(index // 2, text) for index, text in enumerate(texts)]
    passages = spark.createDataFrame(
        [
            (bytes([index]), doc_id, text.encode())
            for index, (doc_id, text) in enumerate(documents)
        ],
        "key binary, owner bigint, data binary",
    )
    spans = repeated_spans(passages, length, block_bytes=40 * length).collect()
    actual = {
        (span.key[0], offset)
        for span in spans
        for offset in range(span.start, span.end)
    }
    assert actual == {
        (index, offset)
        for index, (_, removed, _) in enumerate(
            brute_force.remove_repeated_spans(documents, length)
        )
        for span in removed
        for offset in range(span["start"], span["end"])
    }


@pytest.mark.parametrize(
    "documents", [[], [(1, None), (2, "short")]], ids=["none", "too short"]
)
def test_removes_nothing_from_empty_or_short_input(spark, documents):
    deduped = remove_repeated_substrings(make_documents_df(spark, documents))
    assert collect_checked_rows(deduped, "doc_id", "n_removed") == [
        (doc_id, 0) for doc_id, _ in documents
    ]


@pytest.mark.parametrize(
    ("length", "gram"), [(1, 1), (2, 1), (7, 5), (50, 32), (50, 44), (130, 8)]
)
def test_anchor_depends_only_on_its_window(length, gram):
    data = generate_text(60, 1).encode()
    windows = [data[start : start + length] for start in range(len(data) - length + 1)]
    expected = [window_anchors(window, length, gram).item() >> 8 for window in windows]
    assert (window_anchors(data, length, gram) >> 8).tolist() == expected


def test_ranks_rows_wider_than_one_sort_key():
    columns = np.random.default_rng(0).integers(0, 3, (4, 200)).astype(np.uint64) << 62
    rows = list(zip(*columns.tolist()))
    assert rank_rows(*columns).tolist() == [
        sum(other < row for other in rows) for row in rows
    ]
