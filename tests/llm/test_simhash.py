from __future__ import annotations

from itertools import combinations

import pytest

from deskmart.llm.queries import near_duplicate_groups
from deskmart.llm.simhash import (
    choose_num_bands,
    group_near_duplicates,
    build_bucket_masks,
    find_candidate_tile_pairs,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    awkward,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_checked_rows,
)


def test_sample_matches_brute_force(spark, sample_tables, sample_texts):
    fingerprints = [
        (doc_id, brute_force.simhash(text)) for doc_id, text in sample_texts.items()
    ]
    component_ids = brute_force.connected_components(fingerprints, 3)
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id]) for doc_id, bits in fingerprints
    ]
    assert (
        sorted(map(tuple, near_duplicate_groups(spark, sample_tables).collect()))
        == expected
    )


@pytest.mark.parametrize(("radius", "bands"), [(0, None), (3, None), (3, 5)])
def test_groups_edge_cases_and_transitive_duplicates_across_tiles(
    large_scale_spark, radius, bands
):
    words = generate_text(300, 8).split()
    documents = awkward()
    for step in range(200):
        words[step * 7 % 300] = f"edit{step}"
        documents.append((1000 - step, " ".join(words)))
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in documents]
    component_ids = brute_force.connected_components(
        [row for row in fingerprints if row[0] is not None], radius
    )

    groups = group_near_duplicates(
        make_documents_df(large_scale_spark, documents),
        radius=radius,
        pool_size=40,
        tile_size=5,
        bands=bands,
    )
    actual = collect_checked_rows(groups, "doc_id", "fingerprint", "component_id")
    assert sort_rows(
        (doc_id, bits % 2**64, component_id) for doc_id, bits, component_id in actual
    ) == sort_rows(
        (doc_id, bits, component_ids.get(doc_id)) for doc_id, bits in fingerprints
    )


def test_prunes_tile_pairs_with_popcount_difference_above_radius(spark):
    tiles = spark.createDataFrame(
        [
            ((pool, popcount, 0),)
            for pool, popcount in [(0, 30), (0, 33), (0, 34), (1, 31)]
        ],
        "tile struct<pool: bigint, ones: int, least: bigint>",
    )
    pairs = sorted(
        (row.tile.ones, row.other.ones)
        for row in find_candidate_tile_pairs(tiles, 3).collect()
    )
    assert pairs == [(30, 30), (30, 33), (31, 31), (33, 33), (33, 34), (34, 34)]


@pytest.mark.parametrize("bands", [4, 5, 6])
def test_fingerprints_at_hamming_distance_three_share_a_bucket(bands):
    masks = build_bucket_masks(bands, 3)
    for differing_bits in map(sum, combinations([1 << bit for bit in range(64)], 3)):
        assert not all(mask & differing_bits for mask in masks)


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**9, 10**10, 10**11, 10**12])
def test_expected_bucket_size_is_bounded_for_any_corpus_size(fingerprints):
    masks = build_bucket_masks(choose_num_bands(fingerprints, 3, 8192), 3)
    min_mask_bits = min((mask % 2**64).bit_count() for mask in masks)
    assert len(masks) <= 20 and fingerprints / 2**min_mask_bits < 3 * 8192


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []
