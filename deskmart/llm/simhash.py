"""Near-duplicate clustering with SimHash (Charikar, 2002) and exact Hamming-distance search.

Identical fingerprints are deduplicated first. The rest are compared in tiles using XOR and
popcount. All fingerprints in a tile have the same popcount, and a pair of tiles is pruned if their
popcounts differ by more than the radius.

That alone would still compare almost half of all pairs. However, when the bits are split into
bands, fingerprints within distance r differ in at most r bands (Manku et al., 2007). For each way
to exclude r bands, fingerprints are hashed on the remaining bits into buckets (pools) of a few
thousand, and tiles are compared only within a pool. Using more bands keeps the pools small on a
larger corpus without changing the matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    explode,
    pmod,
    xxhash64,
)

from deskmart.llm.arrays import iter_texts, find_run_starts
from deskmart.llm.frames import doc_id, text_key, utf8, left_join_lookup
from deskmart.operators.components import (
    connected_components,
    local_connected_components,
)
from deskmart.operators.joins import join_lookup
from deskmart.sources import scratch

_BITS = 64
_SEED = 42

# Must be below 65536 so that the per-bit counts of a batch fit in uint16.
_HASH_BATCH_SIZE = 8192


def simhash(text: Column | str = "text", shingle: int = 3) -> Column:
    """Compute a 64-bit SimHash by strict majority vote over the bits of XXH64 shingle hashes.

    A shingle is `shingle` consecutive words, ASCII-lowercased and joined by a space. Duplicate
    shingles are counted. A shorter text forms one shingle, and a text without words hashes to zero.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(_fingerprint(text, shingle) for text in iter_texts(texts))
        return pa.array(np.frombuffer(packed, "<i8"))

    return compute_fingerprints(utf8(text))


def _fingerprint(text: bytes, shingle: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    votes = np.zeros(_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * counts.astype(np.int64) - len(batch)
    return np.packbits(votes > 0).tobytes()


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 3,
    radius: int = 3,
    pool_size: int = 8192,
    tile_size: int = 512,
    bands: int | None = None,
) -> DataFrame:
    """Add `fingerprint` and `component_id`, the smallest id in the document's connected component.

    Fingerprints within Hamming distance `radius` are connected. Rows with a null id create no edges
    and have no component. Rows that share an id count as one document with several fingerprints.
    `pool_size`, `tile_size` and `bands` only affect performance; `bands` defaults to the cheapest.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"the radius must be from 0 to {_BITS - 1} bits")
    if bands is not None and not radius < bands <= _BITS:
        raise ValueError(f"there must be from {radius + 1} to {_BITS} bands")
    keys = {"doc_id": doc_id(), "text_key": text_key()}
    with scratch.temporary(docs.sparkSession) as persist:
        hashed_df = docs.select(*keys.values(), simhash("text", shingle)).toDF(
            *keys, "fingerprint"
        )
        fingerprints_df = scratch.materialize(hashed_df.distinct())
        nodes_df = scratch.materialize(
            fingerprints_df.groupBy("fingerprint")
            .agg(F.min("doc_id").alias("node"))
            .dropna()
        )
        num_nodes = nodes_df.count()
        masks = build_bucket_masks(
            bands or choose_num_bands(num_nodes, radius, pool_size), radius
        )
        num_pools = max(math.ceil(num_nodes / pool_size), 1)
        tiles_df = scratch.materialize(
            _build_tiles(nodes_df, masks, num_pools, tile_size)
        )
        doc_nodes_df = join_lookup(
            fingerprints_df, nodes_df, ["fingerprint"], spread_by=["doc_id"]
        )
        edges_df = scratch.materialize(_build_edges(tiles_df, radius)).union(
            doc_nodes_df.select("doc_id", "node")
        )
        components_df = connected_components(edges_df, "node", "lower").toDF(
            "doc_id", "component"
        )
        groups_df = persist(
            fingerprints_df.join(components_df, "doc_id", "left").selectExpr(
                *keys, "fingerprint", "coalesce(component, doc_id) AS component_id"
            )
        )
    return left_join_lookup(docs, groups_df, **keys)


def choose_num_bands(num_fingerprints: int, radius: int, pool_size: int) -> int:
    """Return the number of bands that minimises the estimated comparisons per fingerprint."""

    def estimate_comparisons(bands: int) -> float:
        pool_bits = _BITS * (bands - radius) // bands
        return math.comb(bands, radius) * max(
            pool_size, num_fingerprints / 2**pool_bits
        )

    return min(range(radius + 1, _BITS + 1), key=estimate_comparisons)


def build_bucket_masks(bands: int, radius: int) -> list[int]:
    """Build signed bit masks such that fingerprints within `radius` match under at least one."""
    boundaries = [_BITS * band // bands for band in range(bands + 1)]
    band_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
    masks = list(map(sum, combinations(band_masks, bands - radius)))
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(
    df: DataFrame, masks: list[int], num_pools: int, tile_size: int
) -> DataFrame:
    """Group fingerprints and their nodes by pool and popcount into tiles of up to `tile_size`.

    Tiles are built from globally sorted rows, so a skewed pool is distributed across many tasks.
    """
    pool_by_mask = [
        mask_index * num_pools
        + pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), num_pools)
        for mask_index, mask in enumerate(masks)
    ]

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = find_run_starts(batch["pool"].to_numpy(), batch["ones"].to_numpy())
            ranks = np.arange(len(batch)) - np.repeat(
                starts, np.diff(starts, append=len(batch))
            )
            tile_starts = np.flatnonzero(ranks % tile_size == 0)
            offsets = np.append(tile_starts, len(batch))
            yield pa.record_batch(
                {
                    "pool": batch["pool"].take(tile_starts),
                    "ones": batch["ones"].take(tile_starts),
                    "least": batch["fingerprint"].take(tile_starts),
                    "fingerprints": pa.ListArray.from_arrays(
                        offsets, batch["fingerprint"]
                    ),
                    "nodes": pa.ListArray.from_arrays(offsets, batch["node"]),
                }
            )

    array_fields = "fingerprints array<bigint>, nodes array<bigint>"
    return (
        df.withColumn("ones", bit_count("fingerprint"))
        .withColumn("pool", explode(array(*pool_by_mask)))
        .orderBy("pool", "ones", "fingerprint")
        .mapInArrow(
            split_into_tiles, f"pool bigint, ones int, least bigint, {array_fields}"
        )
        .selectExpr("struct(pool, ones, least) AS tile", "fingerprints", "nodes")
    )


def find_candidate_tile_pairs(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Return pairs `tile <= other` in the same pool whose popcounts differ by at most `radius`."""
    left_df = tiles_df.selectExpr(
        "tile",
        "tile.pool",
        f"explode(sequence(tile.ones, tile.ones + {radius})) AS ones",
    )
    right_df = tiles_df.selectExpr("tile AS other", "tile.pool", "tile.ones")
    return (
        left_df.join(right_df, ["pool", "ones"])
        .where("tile <= other")
        .select("tile", "other")
    )


def _build_edges(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Build edges that preserve the connectivity of all matches, at most one per node and tile pair."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for pair in zip(*batch.columns):
                left, left_nodes, right, right_nodes = (
                    field.values.to_numpy() for field in pair
                )
                distances = np.bitwise_count(
                    left.view("u8")[:, None] ^ right.view("u8")
                )
                if len(matches := np.flatnonzero(distances <= radius)):
                    rows, columns = np.divmod(matches, len(right))
                    edges.append(
                        local_connected_components(
                            left_nodes[rows], right_nodes[columns]
                        )
                    )
            if edges:
                yield pa.concat_batches(edges)

    other_tiles_df = tiles_df.toDF("other", "other_fingerprints", "other_nodes")
    return (
        find_candidate_tile_pairs(tiles_df, radius)
        .join(tiles_df, "tile")
        .join(other_tiles_df, "other")
        .select("fingerprints", "nodes", "other_fingerprints", "other_nodes")
        .mapInArrow(compare_tiles, "node bigint, lower bigint")
    )
