"""Benchmark contamination detection using a word-level Wu-Manber search.

Tasks split the benchmark into size-bounded blocks and write each block's search index to the
shared folder through `pyarrow.fs`. The corpus is scanned once per block, and each scan outputs
only the match results.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    sort_array,
)

from deskmart.llm.arrays import (
    iter_texts,
    iter_text_batches,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from deskmart.llm.frames import (
    doc_id,
    select_ids_and_bytes,
    text_key,
    utf8,
    left_join_lookup,
)
from deskmart.llm.token_files import _resolve_filesystem
from deskmart.llm.wu_manber import WuManber
from deskmart.operators.joins import union_all
from deskmart.sources import scratch

# Lower-cases A-Z and maps every non-alphanumeric ASCII byte to a space.
_WORD_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_UNKNOWN_WORD = 0
_BATCH_TEXT_BYTES = 1 << 20

# Size each partition slightly below one block so that a task rarely needs a second block.
_BLOCK_FILL_RATIO = 0.9

Item = tuple[str | None, bytes]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Search `docs` for any `window` consecutive words of a `benchmark` item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Items
    shorter than `window` must match in full, and items with no words never match.

    Adds `n_words`, `hit_words` (sorted positions of the matched words) and `item_ids` (ids of the
    matched items, sorted as strings). An item with a null id contributes to `hit_words` but is
    omitted from `item_ids`.
    """
    texts = select_ids_and_bytes(docs).withColumn("text_key", text_key())
    with scratch.temporary(docs.sparkSession) as persist:
        block_paths = _write_index_blocks(benchmark, window, block_bytes)
        hits = union_all(
            persist(_search_block(texts, block_path)) for block_path in block_paths
        )
    hits_by_doc = hits.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        *(
            sort_array(array_distinct(flatten(collect_set(name)))).alias(name)
            for name in ("hit_words", "item_ids")
        ),
    )
    contamination = hits_by_doc.withColumn("item_ids", array_compact("item_ids"))
    return left_join_lookup(docs, contamination, doc_id=doc_id(), text_key=text_key())


def _write_index_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> list[str]:
    """Write a `_WindowIndex` per block on the executors and return the paths (at least one)."""
    spark = benchmark.sparkSession
    folder = scratch.new_scratch_path(spark)

    def write_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(folder)
        fs.create_dir(path)
        rows = (
            zip(batch["item_id"].to_pylist(), iter_texts(batch["text"]))
            for batch in batches
        )
        for block in _iter_blocks(chain.from_iterable(rows), block_bytes):
            # File names are unique per task attempt, so a failed attempt's output is never read.
            name = uuid.uuid4().hex
            with fs.open_output_stream(f"{path}/{name}") as sink:
                cloudpickle.dump(_WindowIndex(block, window), sink)
            yield pa.record_batch({"name": [name]})

    # Add a placeholder item that never matches, so words are counted even for an empty benchmark.
    items = benchmark.select(col("item_id").cast("string"), utf8().alias("text")).union(
        spark.range(1, numPartitions=1).select(lit(None), lit(b""))
    )
    total_bytes = items.agg(F.sum(octet_length("text") + 1)).first()[0]
    partitioned = items.repartition(
        math.ceil(total_bytes / (_BLOCK_FILL_RATIO * block_bytes))
    )
    return [
        f"{folder}/{row.name}"
        for row in partitioned.mapInArrow(write_indexes, "name string").collect()
    ]


def _search_block(texts: DataFrame, block_path: str) -> DataFrame:
    """Match each text against the index block stored at `block_path`."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(block_path)
        with fs.open_input_file(path) as source:
            index = cloudpickle.load(source)
        for batch in batches:
            remaining_keys = batch.select(["doc_id", "text_key"])
            for text_batch in iter_text_batches(
                iter_texts(batch["text"]), _BATCH_TEXT_BYTES
            ):
                keys = remaining_keys[: len(text_batch)]
                remaining_keys = remaining_keys[len(text_batch) :]
                yield pa.record_batch(
                    dict(zip(keys.column_names, keys.columns)) | index.hits(text_batch)
                )

    hits_schema = "n_words bigint, hit_words array<bigint>, item_ids array<string>"
    return texts.mapInArrow(
        scan_partition, f"doc_id bigint, text_key bigint, {hits_schema}"
    )


def _iter_blocks(items: Iterable[Item], max_bytes: int) -> Iterator[list[Item]]:
    """Yield blocks of at most `max_bytes` of text. An oversized item gets its own block."""
    block, total_bytes = [], 0
    for item_id, text in items:
        if block and total_bytes + len(text) >= max_bytes:
            yield block
            block, total_bytes = [], 0
        block.append((item_id, text))
        total_bytes += len(text) + 1
    if block:
        yield block


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_NORMALISATION_TABLE).split()


class _WindowIndex:
    """Search index over the distinct word windows of benchmark items. Each word is one symbol."""

    def __init__(self, items: Sequence[Item], window: int):
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        self._symbols: dict[bytes, int] = {}
        windows_by_length = defaultdict(list)
        for item_idx, (_, text) in enumerate(items):
            symbols = [
                self._symbols.setdefault(w, len(self._symbols) + 1)
                for w in _words(text)
            ]
            if length := min(window, len(symbols)):
                windows = sliding_window_view(np.array(symbols, np.int32), length)
                windows_by_length[length].append(
                    (windows, np.full(len(windows), item_idx, np.int32))
                )

        # Short items get separate matchers, since the shortest pattern limits every shift.
        self._searches = []
        for group in windows_by_length.values():
            windows, owners = map(np.concatenate, zip(*group))
            order = np.lexsort(windows.T)
            run_starts = find_run_starts(*windows[order].T)
            self._searches.append(
                (
                    WuManber(windows[order[run_starts]]),
                    np.append(run_starts, len(order)),
                    owners[order],
                )
            )

    def hits(self, texts: Sequence[bytes]) -> dict[str, pa.Array]:
        # Append an unknown word to each text as a separator so that no match spans two texts.
        get_symbol = self._symbols.get
        encoded = [
            [*map(get_symbol, _words(text), repeat(_UNKNOWN_WORD)), _UNKNOWN_WORD]
            for text in texts
        ]
        text_offsets = lengths_to_offsets(list(map(len, encoded)))
        symbols = np.fromiter(chain.from_iterable(encoded), np.int32, text_offsets[-1])

        hit_mask = np.zeros(len(symbols), bool)
        text_item_pairs = [np.empty(0, np.int64)]
        for matcher, owner_offsets, owners in self._searches:
            starts, patterns = matcher.search(symbols)
            for offset in range(matcher.length):
                hit_mask[starts + offset] = True
            text_idx = text_offsets.searchsorted(starts, "right") - 1
            text_idx, pattern_idx = _unpack_distinct_pairs(text_idx << 32 | patterns)
            counts = owner_offsets[pattern_idx + 1] - owner_offsets[pattern_idx]
            matched_items = owners[concat_ranges(owner_offsets[pattern_idx], counts)]
            text_item_pairs.append(np.repeat(text_idx, counts) << 32 | matched_items)

        hit_positions = np.flatnonzero(hit_mask)
        hit_offsets = hit_positions.searchsorted(text_offsets)
        text_idx, item_idx = _unpack_distinct_pairs(np.concatenate(text_item_pairs))
        return {
            "n_words": pa.array(np.diff(text_offsets) - 1),
            "hit_words": pa.ListArray.from_arrays(
                hit_offsets,
                hit_positions - np.repeat(text_offsets[:-1], np.diff(hit_offsets)),
            ),
            "item_ids": pa.ListArray.from_arrays(
                text_idx.searchsorted(np.arange(len(text_offsets))),
                self._item_ids.take(item_idx),
            ),
        }


def _unpack_distinct_pairs(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the packed values, then split them into their high and low 32 bits."""
    return np.divmod(np.unique(packed), 1 << 32)
