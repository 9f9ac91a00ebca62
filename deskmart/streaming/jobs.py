"""Base classes for streaming jobs: triggers, checkpointing and exactly-once batch processing."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from deskmart.defaults import XML_FEED
from deskmart.operators.figures import collect_metrics
from deskmart.operators.sizing import held, ensure_parallelism
from deskmart.schemas import STREAM_MESSAGES, TableSpec
from deskmart.session import lent_settings
from deskmart.sources import scratch
from deskmart.sources.table import StoredTable
from deskmart.sources.topic import require_single_partition, stream_table
from deskmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_INTERVAL = "10 seconds"
COMMIT_MESSAGES_SETTING = "spark.deskmart.messagesPerCommit"
_BATCH_BYTES_PER_CORE = 256 << 20
_COMMIT_MESSAGES_PER_CORE = 1_000_000

# How long a table version remains available to readers after a stream replaces it.
_READER_GRACE_SECONDS = 3600


class StreamStateError(RuntimeError):
    """Raised when continuing would double-count messages or apply them out of order."""


class StreamJob(ABC):
    """A streaming query that stores its checkpoint in the target warehouse.

    Jobs that set `compares_offsets` reject topics with multiple partitions.
    """

    name: ClassVar[str]
    source_table: ClassVar[TableSpec] = STREAM_MESSAGES
    result_table: ClassVar[TableSpec]
    output_mode: ClassVar[str] = "append"
    needs_order: ClassVar[bool] = False
    compares_offsets: ClassVar[bool] = True

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def start(
        self, stream: DataFrame | None = None, every: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start consuming `stream`, or the job's raw table, from the last checkpoint.

        If `every` is None, the query processes the available data and stops. A failed write also
        stops the query.
        """
        if stream is None:
            stream = self.table_stream()
        if not stream.isStreaming or self.source_table.types.items() - set(
            stream.dtypes
        ):
            raise ValueError(
                f"{self.name} needs a stream with {self.source_table.types}"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(
                require_single_partition(stream) if self.compares_offsets else stream
            )
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.folder.path(self._checkpoint))
            .trigger(**trigger)
            .foreachBatch(self._process_and_tidy)
            .start()
        )

    def catch_up(self, stream: DataFrame | None = None) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, every=None).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the current contents of the job's result table."""
        return self.warehouse.table(self.result_table).read()

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def process(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure, Spark replays the same batch."""

    def table_stream(self, bytes_per_batch: int | None = None) -> DataFrame:
        """Read the job's raw table as a stream.

        Files arrive in any order, so jobs that need ordering have no default batch size limit.
        """
        if bytes_per_batch is None and not self.needs_order:
            bytes_per_batch = _BATCH_BYTES_PER_CORE * self._cores
        return stream_table(self.warehouse, self.source_table, bytes_per_batch)

    def _process_and_tidy(self, df: DataFrame, batch_id: int) -> None:
        with scratch.temporary(df.sparkSession):
            self.process(df, batch_id)
        self.warehouse.clean_up(_READER_GRACE_SECONDS)

    @property
    def _cores(self) -> int:
        return self.warehouse.spark.sparkContext.defaultParallelism

    @property
    def _checkpoint(self) -> str:
        return f"checkpoints/{self.name}"


class AggregateJob(StreamJob):
    """A streaming aggregation that uses Spark's state store and upserts the changed rows."""

    output_mode = "update"

    def start(
        self, stream: DataFrame | None = None, every: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the query, defaulting to off-heap RocksDB state because state is never evicted."""
        spark = self.warehouse.spark
        conf_prefix = "spark.sql.streaming.stateStore"
        defaults = {
            f"{conf_prefix}.providerClass": (
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
            ),
            f"{conf_prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        }
        with lent_settings(spark, defaults):
            return super().start(stream, every)

    def table_stream(self, bytes_per_batch: int | None = None) -> DataFrame:
        stream = super().table_stream(bytes_per_batch)
        spec = self.source_table
        return ensure_parallelism(
            stream, spec.key, as_large_as=self.warehouse.read(spec)
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the batch, materializing it first because each evaluation also updates state."""
        self.warehouse.table(self.result_table).commit(upserted=scratch.materialize(df))


@dataclass(frozen=True)
class MessageBatch:
    """Parsed messages that are committed together, with summary metrics (None if undefined).

    `place` is the micro-batch ID and the index of the offset range within that micro-batch.
    """

    messages: DataFrame
    stream_id: str
    place: tuple[int, int]
    first_offset: int | None
    last_offset: int | None
    highest_serial: int | None
    unreadable: int

    @classmethod
    def of(
        cls, messages: DataFrame, stream_id: str, position: tuple[int, int]
    ) -> MessageBatch:
        metrics = collect_metrics(
            messages.select("msg_offset", "serial", "fault"),
            first_offset="min(msg_offset)",
            last_offset="max(msg_offset)",
            highest_serial="max(if(fault IS NULL, serial, NULL))",
            unreadable="count(fault)",
        )
        return cls(messages, stream_id, position, **metrics)

    @property
    def records(self) -> DataFrame:
        return self.messages.where("fault IS NULL").drop("fault")


class TopicJob(StreamJob):
    """A job that merges each batch of XML messages into stored tables.

    Spark's stateful operators send all rows for a key to one task. These jobs keep their state in
    tables instead, so that a hot key can be pre-aggregated or split as in any batch job.

    `columns` lists the SQL expressions to select from each parsed message. Jobs that set
    `survives_rereading` can replay the topic from a new checkpoint; the others raise an error.
    """

    columns: ClassVar[tuple[str, ...]]
    survives_rereading: ClassVar[bool] = False

    @abstractmethod
    def apply(self, batch: MessageBatch) -> None:
        """Write the batch. Implementations must be idempotent."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def process(self, df: DataFrame, batch_id: int) -> None:
        stream_id = self.warehouse.folder.read_json(f"{self._checkpoint}/metadata")[
            "id"
        ]
        columns = ("msg_offset", "serial", "fault", *self.columns)
        for range_index, raw in enumerate(
            self._in_ranges(df, batch_id) if self.needs_order else [df]
        ):
            parsed = XML_FEED.messages(raw).selectExpr(*columns)
            with scratch.temporary(df.sparkSession), held(parsed) as parsed:
                batch = MessageBatch.of(parsed, stream_id, (batch_id, range_index))
                if batch.unreadable:
                    logger.warning(
                        "%s: %d unreadable messages", self.name, batch.unreadable
                    )
                if batch.first_offset is not None:
                    self.apply(batch)

    def holds(self, table: StoredTable, batch: MessageBatch) -> bool:
        """Return whether the commit marker in `table` shows the batch is already committed."""
        stream_id, *position = table.notes.get(self.name, (batch.stream_id, -1))
        if stream_id != batch.stream_id and not self.survives_rereading:
            raise StreamStateError(
                f"{table.spec.name} was written from a checkpoint that is gone"
            )
        return stream_id == batch.stream_id and tuple(position) >= batch.place

    def receipt(self, batch: MessageBatch) -> dict[str, Any]:
        """Return the batch's commit marker, to store as metadata in the same commit as its rows."""
        return {self.name: (batch.stream_id, *batch.place)}

    def commit_once(
        self, table: StoredTable, batch: MessageBatch, **changes: DataFrame
    ) -> None:
        """Commit changes unless a previous attempt already committed this batch."""
        if not self.holds(table, batch):
            table.commit(**changes, notes=self.receipt(batch))

    def _in_ranges(self, df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Split a micro-batch into ascending offset ranges to commit a backlog incrementally."""
        starts = self._range_starts(df, batch_id)
        if not starts:
            yield df
            return
        staging_dir = scratch.new_scratch_path(df.sparkSession)
        preceding_starts = F.filter(
            lit(starts), lambda start: start <= col("msg_offset")
        )
        df.withColumn("turn", size(preceding_starts)).write.partitionBy("turn").parquet(
            staging_dir
        )
        staged = df.sparkSession.read.parquet(staging_dir)
        for range_index in range(len(starts) + 1):
            yield staged.where(f"turn = {range_index}").drop("turn")

    def _range_starts(self, df: DataFrame, batch_id: int) -> list[int]:
        """Return the start offset of each range after the first.

        The boundaries are checkpointed so that a retry splits the batch the same way. Rows may be
        unordered within a batch, but their offsets must exceed those of all earlier batches.
        """
        folder = self.warehouse.folder
        ranges_path = f"{self._checkpoint}/ranges/{{}}.json".format
        if not folder.exists(ranges_path(batch_id)):
            max_offset = (
                folder.read_json(ranges_path(batch_id - 1))["reached"]
                if batch_id
                else None
            )
            offsets = df.select("msg_offset")
            count, first, last = collect_metrics(
                offsets,
                count="count(*)",
                first="min(msg_offset)",
                last="max(msg_offset)",
            ).values()
            if count and max_offset is not None and first <= max_offset:
                raise StreamStateError(
                    f"{self.name} got offset {first} after offset {max_offset}"
                )
            default_size = _COMMIT_MESSAGES_PER_CORE * self._cores
            range_size = int(
                df.sparkSession.conf.get(COMMIT_MESSAGES_SETTING, str(default_size))
            )
            fractions = [rank / count for rank in range(range_size, count, range_size)]
            quantiles = percentile_approx("msg_offset", fractions, 100 * len(fractions))
            starts = offsets.agg(quantiles).first()[0] if fractions else []
            max_offset = last if count else max_offset
            folder.create_json(
                ranges_path(batch_id), {"reached": max_offset, "starts": starts}
            )
            folder.remove_own(ranges_path(batch_id - 2))
        return folder.read_json(ranges_path(batch_id))["starts"]
