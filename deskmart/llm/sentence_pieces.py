"""SentencePiece encoding and decoding of a corpus.

Texts are split into words at boundaries that no piece can span, so each distinct word needs only
one lattice. To avoid shuffling every word occurrence, documents are partitioned into blocks. Each
block emits its distinct words once, then encodes its documents with the resulting token ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, expr, make_valid_utf8, pmod
from pyspark.sql.types import StructType

from deskmart.llm.arrays import iter_texts, lengths_to_offsets
from deskmart.llm.frames import num_partitions_for_texts, text_key, utf8
from deskmart.llm.lattice import with_best_path_ids
from deskmart.llm.parcels import (
    PARCEL_SCHEMA,
    Records,
    group_by_address,
    pack_records,
    unpack_records,
)
from deskmart.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from deskmart.llm.words import LongWordSplitter, Words, binary_array

T = TypeVar("T")

# One record per token id; `slot` is the word's index in the block's vocabulary.
_ENCODED_WORD_LAYOUT = {"slot": 4, "id": 3}

# Number of blocks that share a word's lattice. A word found in every block gets one per group.
_BLOCKS_PER_GROUP = 1024
_LATTICE_TASKS_PER_BLOCK = 3
_ENCODED_WORD_BATCH_SIZE = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

# The seed used by Spark's xxhash64.
_SEED = 42


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    block_bytes: int = 24 << 20,
    max_word_bytes: int = 4096,
) -> DataFrame:
    """Replace `text` with token `ids` and a `round_trip` flag, true if they decode to the text.

    The ids match the SentencePiece library's output, with one exception: if the model has no byte
    fallback, consecutive unknown characters each get an unknown id instead of sharing one.
    Null or empty text produces no ids. Words longer than `max_word_bytes` are split into chunks
    of about that size, each with its own lattice, at boundaries that leave the ids unchanged.

    Sets a low Arrow batch byte limit on the session unless one is already configured.
    """
    conf = docs.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, None) or _BATCH_BYTES)
    num_blocks = num_partitions_for_texts(docs, block_bytes)
    word_boundaries = model.word_borders()
    decoder = _Decoder(model)
    splitter = LongWordSplitter(max_word_bytes, model.piece_borders)

    @arrow_udf("binary")
    def normalise_and_compress(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalise = model.processor().normalize
        compress = zstandard.ZstdCompressor(1).compress
        for batch in texts:
            normalised = map(normalise, iter_texts(batch))
            with_spaces = (
                text.replace(WORD_BOUNDARY_MARKER.encode(), b" ") for text in normalised
            )
            yield pa.array(map(compress, with_spaces), pa.binary())

    def split_into_words(block: pa.Table) -> tuple[pa.Table, Words]:
        """Split a block's texts into words, sorting first so the vocabulary is deterministic."""
        order = _release_unused_memory(pc.sort_indices(block["text"]))
        compressed = iter_texts(map(block["text"].__getitem__, order.to_pylist()))
        texts = map(zstandard.ZstdDecompressor().decompress, compressed)
        return block.drop_columns("text").take(order), Words(
            texts, word_boundaries, splitter
        )

    def extract_vocabulary(block: pa.Table) -> pa.Table:
        words = split_into_words(block)[1].vocabulary.cast(pa.string())
        slot_keys = (block["address"][0].as_py() << 32) + np.arange(len(words))
        return pa.table({"word": words, "place": slot_keys})

    def encode_block(block: pa.Table, packed: pa.Table) -> pa.Table:
        block, words = split_into_words(block)
        ids = list(
            map(
                _to_list_array,
                words.spelt(
                    _group_ids_by_slot(unpack_records(packed, _ENCODED_WORD_LAYOUT))
                ),
            )
        )
        digests = [
            xxhash.xxh64_intdigest(text, _SEED)
            for chunk in ids
            for text in decoder(chunk)
        ]
        round_trip = (
            np.array(digests, np.uint64).view(np.int64) == block["digest"].to_numpy()
        )
        return pa.table(
            [block["row"], pa.chunked_array(ids), round_trip], output_schema.names
        )

    normalised_docs = docs.drop("ids", "round_trip").select(
        expr("struct(* EXCEPT (text)) AS row"),
        normalise_and_compress(utf8()).alias("text"),
        text_key().alias("digest"),
        pmod(F.hash("doc_id", text_key()), num_blocks).alias("address"),
    )
    blocks = group_by_address(normalised_docs, num_blocks, per_task=1)
    words = (
        blocks.applyInArrow(
            lambda block: _release_unused_memory(extract_vocabulary(block)),
            "word string, place bigint",
        )
        .withColumn("group", expr(f"shiftright(place, 32) div {_BLOCKS_PER_GROUP}"))
        .repartition(_LATTICE_TASKS_PER_BLOCK * num_blocks, "word", "group")
        .groupBy("word", "group")
        .agg(collect_list("place").alias("places"))
    )
    encoded_words = with_best_path_ids(words, model, keys=["group"]).select(
        "places", "ids"
    )
    ids_by_block = group_by_address(
        encoded_words.mapInArrow(_route_word_ids, PARCEL_SCHEMA), num_blocks, per_task=1
    )
    added_fields = StructType.fromDDL("ids array<int>, round_trip boolean")
    output_schema = StructType([normalised_docs.schema["row"], *added_fields])
    return (
        blocks.cogroup(ids_by_block)
        .applyInArrow(
            lambda block, packed: _release_unused_memory(encode_block(block, packed)),
            output_schema,
        )
        .select("row.*", *added_fields.names)
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode `ids` to text, preserving nulls. Invalid UTF-8 is replaced with U+FFFD."""
    decoder = _Decoder(model)

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(decoder(id_lists), pa.binary())

    return make_valid_utf8(decode_batch(ids).cast("string"))


class _Decoder:
    """Decodes lists of token ids and strips the leading space added by normalisation."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces())
        self._prefix = b" " * model.processor().normalize("a").startswith(
            WORD_BOUNDARY_MARKER
        )

    def __call__(self, id_lists: pa.ListArray) -> list[bytes | None]:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        pieces = self._surfaces.take(id_lists.flatten())
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
        )
        return [text and text.removeprefix(self._prefix) for text in texts.to_pylist()]


def _route_word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Route each word's `ids` to all its `places`, which each encode a block and vocabulary slot."""

    def pack_pending(
        pending: list[tuple[np.ndarray, np.ndarray]],
    ) -> list[pa.RecordBatch]:
        slot_keys, ids = map(np.concatenate, zip(*pending))
        order = np.argsort(slot_keys, kind="stable")
        slot_keys, ids = slot_keys[order], ids[order]
        return pack_records(
            slot_keys >> 32, {"slot": slot_keys, "id": ids}, _ENCODED_WORD_LAYOUT
        ).to_batches()

    pending = _release_unused_memory([])
    for batch in batches:
        ids = batch["ids"].take(batch["places"].value_parent_indices())
        slot_keys = batch["places"].flatten().take(ids.value_parent_indices())
        pending.append((slot_keys.to_numpy(), ids.flatten().to_numpy()))
        if sum(len(keys) for keys, _ in pending) >= _ENCODED_WORD_BATCH_SIZE:
            yield from pack_pending(pending)
            pending = []
    if pending:
        yield from pack_pending(pending)


def _group_ids_by_slot(records: Records) -> pa.Array:
    """Return the token ids of each word in a block's vocabulary as one binary value."""
    order = np.argsort(records["slot"], kind="stable")
    return binary_array(
        records["id"][order], 4 * lengths_to_offsets(np.bincount(records["slot"]))
    )


def _to_list_array(ids: pa.Array) -> pa.ListArray:
    offsets, values = (np.frombuffer(buffer, np.int32) for buffer in ids.buffers()[1:])
    return pa.ListArray.from_arrays(offsets // 4, values)


def _release_unused_memory(value: T) -> T:
    """Release unused Arrow memory and return `value`.

    The Python worker would otherwise hold that memory while the JVM needs it for the lattices.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return value
