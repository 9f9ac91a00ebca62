"""Streaming sources for raw feeds: Kafka topics and incoming Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from deskmart.functions import times
from deskmart.operators.joins import union_all
from deskmart.schemas import TableSpec
from deskmart.sources.warehouse import Warehouse


def stream_files(
    spark: SparkSession, path: str, spec: TableSpec, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or a folder of incoming Parquet files, oldest first."""
    # By default, Spark ignores late-arriving files more than a week older than the newest file.
    reader = _build_stream_reader(spark, spec, bytes_per_batch).option(
        "maxFileAge", "36500d"
    )
    # The file source only accepts a single file as a glob, so bracket the last character.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_table(
    warehouse: Warehouse, spec: TableSpec, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream a raw warehouse table, including its seed data and all landed files.

    Landed files are timestamped in arrival order, so Spark can safely stop tracking old ones.
    """
    spark, folder = warehouse.spark, warehouse.folder
    if warehouse.existing_table(spec).version:
        raise ValueError(
            f"{spec.name} has been rewritten; give the job a stream of its own"
        )
    seed_paths = [folder.path(entry.path) for entry in warehouse.seed(spec).folders]
    seed_dfs = [stream_files(spark, path, spec, bytes_per_batch) for path in seed_paths]
    landed_df = _build_stream_reader(spark, spec, bytes_per_batch).parquet(
        folder.path(f"{spec.name}/landed/*")
    )
    return union_all([landed_df, *seed_dfs])


def stream_kafka(
    spark: SparkSession, servers: str, topic: str, messages_per_batch: int | None = None
) -> DataFrame:
    """Stream a Kafka topic from the earliest offset. Requires the spark-sql-kafka package."""
    missing = [
        name for name, value in (("servers", servers), ("topic", topic)) if not value
    ]
    if missing:
        raise ValueError(f"missing Kafka settings: {', '.join(missing)}")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .options(subscribe=topic, startingOffsets="earliest")
        .option("minPartitions", spark.sparkContext.defaultParallelism)
    )
    if messages_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", messages_per_batch)
    return convert_kafka_rows(reader.load())


def convert_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the stream_messages schema, plus a `topic_partition` column."""
    return kafka_df.select(
        expr("partition AS topic_partition"),
        expr("offset AS msg_offset"),
        times.to_utc_ntz("timestamp").alias("received_at"),
        expr("make_valid_utf8(CAST(value AS string)) AS payload"),
    )


def require_single_partition(messages_df: DataFrame) -> DataFrame:
    """Fail the query on messages outside partition 0, as offsets are only ordered per partition."""
    if "topic_partition" not in messages_df.columns:
        return messages_df
    error_expr = "raise_error('this job needs a topic with a single partition')"
    offset = expr(f"if(topic_partition = 0, msg_offset, {error_expr})")
    return messages_df.withColumn("msg_offset", offset)


def _build_stream_reader(
    spark: SparkSession, spec: TableSpec, bytes_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(spec.ddl)
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )
