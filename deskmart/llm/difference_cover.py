"""Distributed suffix array construction using the difference cover modulo 3.

The algorithm is DC3 of Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction"
(2006), with each sort implemented as a shuffle:

1. Sort the triples that start at the sampled positions (those not divisible by 3) and assign them
   lexicographic names.
2. Rank the sampled suffixes by recursing on the string of these names.
3. Merge in the remaining suffixes. Any two positions are both sampled after a common shift of 0, 1
   or 2, so comparing them takes only a few symbols and one rank.

Suffixes are sorted only up to the prefix length the caller compares, and tie beyond that. This
bounds the recursion depth regardless of how long the repeats are.

The text is stored in blocks of whole passages. A level's string is never materialised: the symbol
for the 3**level bytes starting at a position is stored at that position, with a stride of 3**level
to the next symbol. In each sort, blocks send records to buckets (range partitions of the suffix
array) and receive ranks back. Comparisons never cross passage boundaries, since a prefix is
considered only if it fits within its passage.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from deskmart.llm.arrays import sliding_byte_view, lengths_to_offsets, find_run_starts
from deskmart.llm.frames import num_partitions_for_bytes
from deskmart.llm.parcels import (
    PARCEL_SCHEMA,
    Layout,
    Records,
    shuffle_and_apply,
    group_by_address,
    pack_records,
    unpack_records,
)
from deskmart.operators.joins import union_all
from deskmart.sources import scratch

_RANK_LAYOUT = {"position": 4, "rank": 7}
_POSITION_LAYOUT = {"position": 4}

# Prefixes of up to this many symbols are sorted directly, since a merge would shuffle as many.
_DIRECT_DEPTH = 4

# Prefix sample size for choosing splitters: the target per bucket and the overall cap.
_SAMPLES_PER_BUCKET = 64
_MAX_SAMPLES = 1 << 20


def repeated_spans(
    passages: DataFrame, length: int, *, block_bytes: int, max_buckets: int = 1 << 18
) -> DataFrame:
    """Find substrings of `length` bytes that also occur in a passage with a smaller `owner`.

    Each passage has a `key` of any type, an `owner` and at least `length` bytes of `data`. Returns
    the passage `key` with the `start` and `end` of each span covered by such substrings. Every
    task holds all bucket boundaries, so `max_buckets` caps their number.
    """
    spark = passages.sparkSession
    total_bytes, passage_count = passages.agg(
        F.sum(F.length("data")), count("*")
    ).first()
    if not passage_count:
        return passages.selectExpr("key", "0L AS start", "0L AS end")
    block_count = num_partitions_for_bytes(spark, total_bytes, block_bytes)
    suffix_count = total_bytes - passage_count * (length - 1)
    splitters = _sample_splitters(
        passages, length, suffix_count, min(block_count, max_buckets)
    )
    address = pmod(F.hash("key"), block_count)
    grouped = group_by_address(passages.withColumn("address", address), block_count)
    key_type = passages.schema["key"].dataType.simpleString()
    blocks = grouped.applyInArrow(_Block.row, _Block.COLUMNS.format(key_type))
    with scratch.temporary(spark) as persist:
        suffix_array = _SuffixArray(scratch.materialize(blocks), block_count, splitters)
        return persist(suffix_array.repeated_spans(length, key_type))


def _sample_splitters(
    passages: DataFrame, length: int, suffix_count: int, bucket_count: int
) -> np.ndarray:
    """Sample prefixes that range-partition the suffix array into roughly equal buckets.

    The result is sorted and starts with the empty prefix.
    """
    stride = math.ceil(
        suffix_count / min(bucket_count * _SAMPLES_PER_BUCKET, _MAX_SAMPLES)
    )
    sample = (
        passages.selectExpr("data", f"pmod(xxhash64(key), {stride}) AS first")
        .withColumn("last", F.length("data") - length)
        .where("first <= last")
        .selectExpr("data", f"explode(sequence(first, last, {stride})) AS start")
        .selectExpr(f"substring(data, int(start) + 1, {length}) AS prefix")
    )
    prefixes = np.sort(
        np.array([b"", *sample.toArrow()["prefix"].to_pylist()], f"S{length}")
    )
    return prefixes[np.arange(bucket_count) * len(prefixes) // bucket_count]


@dataclass(frozen=True)
class _SuffixArray:
    """Runs the DC3 recursion as a series of shuffles between blocks and buckets."""

    blocks: DataFrame
    block_count: int
    splitters: np.ndarray

    def repeated_spans(self, length: int, key_type: str) -> DataFrame:
        spec = _SortSpec(
            self.splitters, level=0, depth=length, among=0, with_owners=True
        )
        suffixes = self._from_blocks(
            spec.owned_suffixes, self._needed_by(spec, {}), PARCEL_SCHEMA
        )
        repeats = shuffle_and_apply(suffixes, len(self.splitters), spec.find_repeats)
        return self._from_blocks(
            lambda block: block.spans(length),
            {"repeats": repeats},
            f"key {key_type}, start bigint, end bigint",
        )

    def _ranks(self, spec: _SortSpec, symbols: dict[str, DataFrame]) -> DataFrame:
        with scratch.temporary(self.blocks.sparkSession) as persist:
            suffixes = self._from_blocks(
                spec.suffixes, self._needed_by(spec, symbols), PARCEL_SCHEMA
            )
            return persist(shuffle_and_apply(suffixes, len(self.splitters), spec.rank))

    def _needed_by(
        self, spec: _SortSpec, symbols: dict[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Return the inputs of a sort: its level's `symbols` and, for a merge, its sample ranks."""
        if not spec.merges:
            return symbols
        # At level 0, a byte triple serves as its own lexicographic name and needs no ranking.
        next_symbols = (
            {"symbols": self._ranks(spec.triples, symbols)} if spec.level else {}
        )
        return symbols | {"sample": self._ranks(spec.sample, next_symbols)}

    def _from_blocks(
        self,
        func: Callable[[_Block], pa.Table],
        inputs: dict[str, DataFrame],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block, cogrouped with the parcels in `inputs` addressed to it."""
        blocks = group_by_address(self.blocks, self.block_count)
        if not inputs:
            return blocks.applyInArrow(lambda row: func(_Block(row, None)), schema)
        parcels = union_all(
            df.withColumn("kind", lit(kind)) for kind, df in inputs.items()
        )
        return blocks.cogroup(group_by_address(parcels, self.block_count)).applyInArrow(
            lambda row, block_parcels: func(_Block(row, block_parcels)), schema
        )


class _Block:
    """Concatenated whole passages, plus the per-position results received from the buckets."""

    COLUMNS = "address int, data binary, lengths array<int>, owners array<bigint>, keys array<{}>"

    @staticmethod
    def row(passages: pa.Table) -> pa.Table:
        def collect_list(column: pa.ChunkedArray) -> pa.Array:
            return pa.ListArray.from_arrays([0, len(column)], column.combine_chunks())

        passages = passages.sort_by("owner")
        return pa.table(
            {
                "address": passages["address"][:1],
                "data": pc.binary_join(collect_list(passages["data"]), b""),
                "lengths": collect_list(pc.binary_length(passages["data"])),
                "owners": collect_list(passages["owner"]),
                "keys": collect_list(passages["key"]),
            }
        )

    def __init__(self, row: pa.Table, parcels: pa.Table | None):
        self.address = row["address"][0].as_py()
        self.data = row["data"][0].as_py()
        self.lengths = row["lengths"][0].values.to_numpy()
        self.owners = row["owners"][0].values.to_numpy()
        self._offsets = lengths_to_offsets(self.lengths)
        self._keys = row["keys"][0].values
        self._parcels = parcels

    def received(self, kind: str, layout: Layout) -> Records:
        return unpack_records(
            self._parcels.filter(pc.equal(self._parcels["kind"], kind)), layout
        )

    def positions(self, level: int, length: int) -> np.ndarray:
        """Return the positions sampled `level` times where `length` bytes fit in the passage."""
        residues = np.arange(3**level)
        sampled = np.all(
            [residues // 3**lower_level % 3 != 0 for lower_level in range(level)],
            axis=0,
        )
        tail_lengths = np.full_like(self.lengths, length - 1)
        run_lengths = np.column_stack([self.lengths - tail_lengths, tail_lengths])
        fits = np.repeat(np.tile([True, False], len(self.lengths)), run_lengths.ravel())
        return np.flatnonzero(
            fits & np.tile(sampled, len(fits) // len(residues) + 1)[: len(fits)]
        )

    def spans(self, length: int) -> pa.Table:
        """Merge consecutive positions reported as repeats into passage-relative spans."""
        is_repeat = np.zeros(len(self.data), bool)
        is_repeat[self.received("repeats", _POSITION_LAYOUT)["position"]] = True
        positions = np.flatnonzero(is_repeat)
        passage_idx = self._offsets.searchsorted(positions, "right") - 1
        run_starts = find_run_starts(positions - np.arange(len(positions)), passage_idx)
        starts = positions[run_starts] - self._offsets[passage_idx[run_starts]]
        ends = starts + np.diff(run_starts, append=len(positions)) + length - 1
        return pa.table(
            {
                "key": self._keys.take(passage_idx[run_starts]),
                "start": starts,
                "end": ends,
            }
        )


@dataclass(frozen=True)
class _SortSpec:
    """A sort of the positions sampled at level `among` by their first `depth` symbols of `level`.

    A rank holds the bucket number in its high bits and counts the bucket's smaller prefixes in its
    low 32 bits. A prefix frequent enough to overfill a bucket (a hot key) is that bucket's
    splitter, so nothing in the bucket is smaller. Blocks compute its rank locally and never
    shuffle it.
    """

    splitters: np.ndarray
    level: int
    depth: int
    among: int
    with_owners: bool = False

    @property
    def merges(self) -> bool:
        return self.depth > _DIRECT_DEPTH

    @property
    def triples(self) -> _SortSpec:
        """The sort spec for the sampled triples, whose ranks become the next level's symbols."""
        return _SortSpec(self.splitters, self.level, 3, self.level + 1)

    @property
    def sample(self) -> _SortSpec:
        """The sort spec for the sampled suffixes, sized to fit in `depth` after a shift of two."""
        return _SortSpec(
            self.splitters, self.level + 1, (self.depth - 2) // 3, self.level + 1
        )

    @cached_property
    def _sent_symbols(self) -> list[int]:
        """Symbol indices to shuffle. A merge omits those the sample rank covers at every shift."""
        covered = range(2, 3 * self.sample.depth) if self.merges else ()
        return [index for index in range(self.depth) if index not in covered]

    @cached_property
    def _layout(self) -> Layout:
        rank_bytes = _RANK_LAYOUT["rank"]
        layout = {"position": 4, "block": 3}
        layout |= {
            f"symbol{index}": min(3**self.level, rank_bytes)
            for index in self._sent_symbols
        }
        layout |= (
            {"residue": 1, "near": rank_bytes, "far": rank_bytes} if self.merges else {}
        )
        return layout | ({"owner": 8} if self.with_owners else {})

    # Map side: runs on each block.

    def suffixes(self, block: _Block) -> pa.Table:
        positions, buckets, is_splitter = self._placed(block)
        return pack_records(
            buckets[~is_splitter],
            self._records(block, positions[~is_splitter]),
            self._layout,
        )

    def owned_suffixes(self, block: _Block) -> pa.Table:
        """Like `suffixes`, but include hot prefixes, since their minimum owner is needed too.

        For each hot prefix, only the occurrences with the block's minimum owner go to its regular
        bucket. To avoid skew, all of the block's occurrences are compared with each other in a
        bucket chosen by block address.
        """
        positions, buckets, is_splitter = self._placed(block)
        owners = np.repeat(block.owners, block.lengths - self.depth + 1)
        min_owners = np.full(len(self.splitters), np.iinfo(np.int64).max)
        np.minimum.at(min_owners, buckets[is_splitter], owners[is_splitter])
        min_owner_idx = np.flatnonzero(is_splitter & (owners == min_owners[buckets]))
        salted_buckets = np.where(
            is_splitter, block.address % len(self.splitters), buckets
        )
        positions, owners = (
            np.append(arr, arr[min_owner_idx]) for arr in (positions, owners)
        )
        records = self._records(block, positions) | {"owner": owners}
        return pack_records(
            np.append(salted_buckets, buckets[min_owner_idx]), records, self._layout
        )

    def _placed(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions to sort, their buckets, and whether each prefix is a splitter."""
        positions = block.positions(self.among, self.depth * 3**self.level)
        return positions, *self._buckets(block, positions)

    def _buckets(
        self, block: _Block, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's bucket and whether its prefix equals that bucket's splitter.

        Comparing the first eight bytes as an integer is enough to assign nearly all prefixes.
        """
        length = self.depth * 3**self.level
        splitters = np.unique(self.splitters.astype(f"S{length}"))
        unused_bits = 8 * max(8 - length, 0)
        boundaries = splitters.astype("S8").view(">u8") >> unused_bits
        prefix_keys = (
            sliding_byte_view(block.data + bytes(8), ">u8")[positions] >> unused_bits
        )
        buckets = boundaries.searchsorted(prefix_keys, "right") - 1
        is_splitter = boundaries[buckets] == prefix_keys
        tied_idx = np.flatnonzero(is_splitter)
        prefixes = sliding_byte_view(block.data, f"S{length}")[positions[tied_idx]]
        buckets[tied_idx] = splitters.searchsorted(prefixes, "right") - 1
        is_splitter[tied_idx] = splitters[buckets[tied_idx]] == prefixes
        return buckets, is_splitter

    def _ranks_in(self, block: _Block, kind: str) -> np.ndarray:
        """Return this sort's ranks by position, once the block has received the bucket results."""
        received = block.received(kind, _RANK_LAYOUT)
        ranks = np.zeros(len(block.data), np.uint64)
        ranks[received["position"]] = received["rank"]
        positions = block.positions(self.among, self.depth * 3**self.level)
        unranked = positions[ranks[positions] == 0]
        ranks[unranked] = self._buckets(block, unranked)[0].astype(np.uint64) << 32
        return ranks

    def _symbols_in(self, block: _Block) -> np.ndarray:
        if self.level == 0:
            return np.frombuffer(block.data, np.uint8)
        if self.level == 1:
            return sliding_byte_view(block.data + b"\0", ">u4") >> 8
        return _SortSpec(self.splitters, self.level - 1, 3, self.level)._ranks_in(
            block, "symbols"
        )

    def _records(self, block: _Block, positions: np.ndarray) -> Records:
        stride = 3**self.level
        symbols = self._symbols_in(block)
        records = {
            f"symbol{i}": symbols[i * stride :].take(positions)
            for i in self._sent_symbols
        }
        if self.merges:
            # Two of any three consecutive positions are sampled: first "near", then "far".
            ranks = self.sample._ranks_in(block, "sample")
            records["residue"] = residue = positions.astype(np.uint32) // stride % 3
            records["near"] = ranks.take(positions + stride * (residue == 0))
            records["far"] = ranks[stride:].take(positions + stride * (residue != 1))
        source_block = np.full(len(positions), block.address, np.uint32)
        return records | {"position": positions, "block": source_block}

    # Reduce side: runs on each bucket.

    def rank(self, parcels: pa.Table) -> pa.Table:
        records = unpack_records(parcels, self._layout)
        records["rank"] = (
            (parcels["address"][0].as_py() << 32) + 1 + self._smaller(records)
        )
        return pack_records(records["block"], records, _RANK_LAYOUT)

    def find_repeats(self, parcels: pa.Table) -> pa.Table:
        """Find duplicates among adjacent suffix array entries. In each run of equal prefixes,
        report the positions whose owner is greater than the run's minimum."""
        records = unpack_records(parcels, self._layout)
        ranks = self._smaller(records)
        suffix_array = np.argsort(ranks)
        run_starts = find_run_starts(ranks[suffix_array])
        owners = records["owner"].view("i8")[suffix_array]
        min_owners = np.repeat(
            np.minimum.reduceat(owners, run_starts),
            np.diff(run_starts, append=len(owners)),
        )
        repeat_idx = np.sort(suffix_array[owners > min_owners])
        repeats = {"position": records["position"][repeat_idx]}
        return pack_records(records["block"][repeat_idx], repeats, _POSITION_LAYOUT)

    def _smaller(self, records: Records) -> np.ndarray:
        """Return each suffix's rank within `records`: the number that have a smaller prefix."""
        if not self.merges:
            return rank_rows(*(records[f"symbol{i}"] for i in self._sent_symbols))
        residue = records["residue"]
        ranks = np.zeros(len(records["residue"]), np.int64)
        for shift in range(3):
            # After this shift, two of the three residue classes are sampled and can be compared.
            subset = np.flatnonzero(residue != -shift % 3)
            use_near = residue[subset] == 0 if shift == 1 else shift == 0
            sample_ranks = np.where(
                use_near, records["near"][subset], records["far"][subset]
            )
            tail_range = range(shift + 3 * self.sample.depth, self.depth)
            head = [records[f"symbol{i}"][subset] for i in range(shift)]
            tail = [records[f"symbol{i}"][subset] for i in tail_range]
            subset_ranks = rank_rows(*head, sample_ranks, *tail)
            # Each residue class appears in two passes, so subtract its within-class counts once.
            in_class = residue[subset] == (1 - shift) % 3
            class_counts = np.bincount(subset_ranks[in_class], minlength=len(subset))
            ranks[subset] += (
                subset_ranks
                - in_class * (class_counts.cumsum() - class_counts)[subset_ranks]
            )
        return ranks


def rank_rows(*columns: np.ndarray) -> np.ndarray:
    """Rank the rows of unsigned `columns` by the number of smaller rows. Equal rows share a rank.

    Rows are first sorted by their leading 64 bits, which resolves most of them. Only runs of equal
    keys whose rows differ in the remaining bits are sorted again, by those bits.
    """
    key, used_bits, remaining = np.zeros(len(columns[0]), np.uint64), 0, list(columns)
    while (
        remaining
        and used_bits + (width := int(remaining[0].max(initial=0)).bit_length()) <= 64
    ):
        key = key << width | remaining.pop(0)
        used_bits = used_bits + width
    if remaining:
        low_bits = used_bits + width - 64
        key, remaining[0] = (
            key << 64 - used_bits | remaining[0] >> low_bits,
            remaining[0] & (1 << low_bits) - 1,
        )

    order = np.argsort(key)
    run_starts = find_run_starts(key.take(order))
    sorted_ranks = np.repeat(run_starts, np.diff(run_starts, append=len(key)))
    if remaining:
        remaining = [column.take(order) for column in remaining]
        change_idx = find_run_starts(*remaining)
        needs_sort = np.zeros(len(key), bool)
        needs_sort[sorted_ranks[change_idx[sorted_ranks[change_idx] != change_idx]]] = (
            True
        )
        if len(rows := np.flatnonzero(needs_sort[sorted_ranks])):
            run_ids = sorted_ranks[rows]
            refined = rank_rows(
                run_ids.view(np.uint64), *(column[rows] for column in remaining)
            )
            sorted_ranks[rows] += refined - run_ids.searchsorted(run_ids)
    ranks = np.empty_like(sorted_ranks)
    ranks[order] = sorted_ranks
    return ranks
