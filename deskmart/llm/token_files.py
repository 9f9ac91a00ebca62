"""Token ids stored as Arrow stream files, with zero-copy random access to training sequences.

Documents are ordered by id, terminated with an end token, and packed into fixed-length sequences.
Only the last sequence of a file is padded. Each file has these columns:

- `input_ids`, a fixed-size list of 16-bit or 32-bit ids;
- `attention_mask`, a fixed-size list of bits that are false for padding;
- `doc_ids` and `doc_lengths`, lists of the documents that end in the sequence.

The `manifest` Parquet table in the same folder is written last and lists the committed files. Tasks
access the folder through `pyarrow.fs`, so it may be a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, ifnull, lit, xxhash64

from deskmart.llm.arrays import iter_texts, iter_text_batches, lengths_to_offsets
from deskmart.llm.frames import select_ids_and_bytes, num_partitions_for_texts
from deskmart.llm.token_ids import Encoder
from deskmart.llm.words import binary_array
from deskmart.sources.files import Folder

_MANIFEST = "manifest"
_BATCH_TEXT_BYTES = 8 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    pad_id: int = 0,
    sequence_length: int = 2048,
    text_bytes_per_file: int = 96 << 20,
) -> None:
    """Tokenize `docs` into a new `folder`, range-partitioned by id with one file per task.

    An empty text is encoded as just `end_id`. Null ids sort first, and ties between equal ids are
    broken by a hash of the text. Other columns are not stored.
    """
    target = Folder(docs.sparkSession, folder)
    if target.exists(_MANIFEST):
        raise FileExistsError(f"{target.location} already holds token files")
    location = target.location
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = Encoder(tokenizer_json)
        packer = _SequencePacker(encoder.dtype, sequence_length, end_id, pad_id)
        part_id = TaskContext.get().partitionId()
        # Use a unique file name per task attempt so an abandoned attempt cannot corrupt its retry.
        name = f"part-{part_id:07d}-{uuid.uuid4().hex}.arrows"
        filesystem, path = _resolve_filesystem(location)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{name}") as sink:
            with pa.ipc.new_stream(sink, packer.schema) as writer:
                for batch in chain([first_batch], batches):
                    doc_ids = iter(batch["doc_id"].to_pylist())
                    for texts in iter_text_batches(
                        iter_texts(batch["text"]), _BATCH_TEXT_BYTES
                    ):
                        packer.add(
                            list(islice(doc_ids, len(texts))), encoder.encode(texts)
                        )
                        writer.write_batch(packer.take())
                writer.write_batch(packer.take(padded=True))
        yield pa.record_batch(
            {"part": [part_id], "file": [name], "n_tokens": [packer.n_tokens]}
        )

    preceding_files = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (
        select_ids_and_bytes(docs)
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(
            num_partitions_for_texts(docs, text_bytes_per_file), "doc_id", "tie"
        )
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(write_partition, "part bigint, file string, n_tokens bigint")
        .withColumn("start", ifnull(F.sum("n_tokens").over(preceding_files), lit(0)))
        .write.parquet(target.path(_MANIFEST))
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's partition id (`part`), `path`, `n_tokens` and global offset (`start`)."""
    source = Folder(spark, folder)
    manifest_df = spark.read.parquet(source.path(_MANIFEST))
    return manifest_df.withColumn("path", concat(lit(source.path("")), "file"))


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`), `n_tokens` and token `ids`.

    The ids are little-endian unsigned 32-bit integers, regardless of their width in the files.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from TokenFile(entry["path"]).documents(entry["start"])

    manifest_df = read_manifest(spark, folder)
    num_partitions = manifest_df.agg(F.max("part") + 1).first()[0] or 1
    return manifest_df.repartitionById(
        num_partitions, col("part").cast("int")
    ).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile(Sequence):
    """Zero-copy views of the sequences in one token file. Local files are memory-mapped."""

    def __init__(self, location: str):
        filesystem, path = _resolve_filesystem(location)
        if isinstance(filesystem, fs.LocalFileSystem):
            self.buffer = pa.memory_map(path).read_buffer()
        else:
            with filesystem.open_input_file(path) as source:
                self.buffer = source.read_buffer()
        self._batches = [
            batch for batch in pa.ipc.open_stream(self.buffer) if len(batch)
        ]
        self._offsets = lengths_to_offsets([len(batch) for batch in self._batches])

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at `index`."""
        index = range(len(self))[index]
        batch_index = self._offsets.searchsorted(index, "right") - 1
        batch = self._batches[batch_index]
        row = int(index - self._offsets[batch_index])
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of documents in order, with token offsets beginning at `start`."""
        remainder = np.empty(0, "<u4")
        for batch in self._batches:
            ids = np.concatenate([remainder, batch["input_ids"].flatten().to_numpy()])
            lengths = batch["doc_lengths"].flatten().to_numpy()
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": binary_array(ids, 4 * offsets),
                }
            )
            remainder = ids[offsets[-1] :]
            start = start + offsets[-1]


class _SequencePacker:
    """Packs a stream of documents into fixed-length sequences, buffering any remainder."""

    def __init__(self, dtype: np.dtype, sequence_length: int, end_id: int, pad_id: int):
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(dtype), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_lengths": pa.list_(pa.int64()),
            }
        )
        self.n_tokens = 0
        self._length = sequence_length
        self._pad_id = pad_id
        self._end = np.array([end_id], dtype)
        self._ids = np.empty(0, dtype)
        self._doc_ids: list[int | None] = []
        self._doc_lengths: list[int] = []

    def add(self, doc_ids: list[int | None], encoded_docs: list[bytes]) -> None:
        ids = np.frombuffer(
            self._end.tobytes().join([*encoded_docs, b""]), self._end.dtype
        )
        self._ids = np.concatenate([self._ids, ids])
        self._doc_ids += doc_ids
        self._doc_lengths += [len(doc) // ids.itemsize + 1 for doc in encoded_docs]
        self.n_tokens += len(ids)

    def take(self, padded: bool = False) -> pa.RecordBatch:
        """Flush all complete sequences. If `padded`, also pad and flush the remainder."""
        pending = len(self._ids)
        size = (
            pending + -pending % self._length
            if padded
            else pending - pending % self._length
        )
        ids = np.full(size, self._pad_id, self._ids.dtype)
        ids[:pending] = self._ids[:size]
        doc_ends = (
            lengths_to_offsets(self._doc_lengths)[1:] - sum(self._doc_lengths) + pending
        )
        offsets = doc_ends.searchsorted(np.arange(0, size + 1, self._length), "right")
        num_docs = offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(np.arange(size) < pending, self._length),
            pa.ListArray.from_arrays(
                offsets, pa.array(self._doc_ids[:num_docs], pa.int64())
            ),
            pa.ListArray.from_arrays(
                offsets, pa.array(self._doc_lengths[:num_docs], pa.int64())
            ),
        ]
        self._ids = self._ids[size:]
        del self._doc_ids[:num_docs], self._doc_lengths[:num_docs]
        return pa.record_batch(columns, self.schema)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for `location`. Hadoop does not URI-escape local paths."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location)
