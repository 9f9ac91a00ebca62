"""Batched shuffles for large numbers of small records.

With one Spark row per corpus suffix, row overhead would far exceed the payload. Instead, each task
packs all records for a destination into a single row (a parcel), with the columns split into byte
planes and compressed. Destination addresses are zero-based and distributed evenly across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from deskmart.llm.arrays import find_run_starts

PARCEL_SCHEMA = "address int, count int, records binary"

# Records map column names to integer arrays. A layout sets how many low-order bytes each sends.
Records = dict[str, np.ndarray]
Layout = Mapping[str, int]


def pack_records(addresses: np.ndarray, records: Records, layout: Layout) -> pa.Table:
    """Pack `records` into one compressed row per address, preserving their order within it."""
    downcast_addresses = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(downcast_addresses, kind="stable")
    planes = np.empty((sum(layout.values()), len(order)), np.uint8)
    plane_offset = 0
    for name, num_bytes in layout.items():
        column = (
            records[name].astype(_unsigned_dtype(num_bytes), copy=False).take(order)
        )
        planes[plane_offset : plane_offset + num_bytes] = _byte_planes(column)[
            :num_bytes
        ]
        plane_offset += num_bytes

    group_starts = find_run_starts(downcast_addresses[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = (
        compress(chunk.copy()) for chunk in np.split(planes, group_starts, axis=1)[1:]
    )
    return pa.table(
        {
            "address": pa.array(downcast_addresses[order[group_starts]], pa.int32()),
            "count": pa.array(np.diff(group_starts, append=len(order)), pa.int32()),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(packed: pa.Table, layout: Layout) -> Records:
    """Unpack all rows of `packed` into unsigned integer columns."""
    counts = packed["count"].to_pylist()
    record_bytes = sum(layout.values())
    planes = np.empty((record_bytes, sum(counts)), np.uint8)
    offset = 0
    decompress = zstandard.ZstdDecompressor().decompress
    for count, payload in zip(counts, packed["records"]):
        chunk = np.frombuffer(decompress(payload.as_buffer()), np.uint8)
        planes[:, offset : offset + count] = chunk.reshape(record_bytes, count)
        offset += count

    records, plane_iter = {}, iter(planes)
    for name, num_bytes in layout.items():
        records[name] = np.zeros(offset, _unsigned_dtype(num_bytes))
        for target, plane in zip(_byte_planes(records[name])[:num_bytes], plane_iter):
            target[:] = plane
    return records


def take_records(records: Records, indices: np.ndarray) -> Records:
    """Return the records at the given indices."""
    return {name: column.take(indices) for name, column in records.items()}


def group_by_address(
    df: DataFrame, num_addresses: int, per_task: int = 3
) -> GroupedData:
    """Repartition and group by `address`. Tasks get multiple groups once all cores are in use."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(num_addresses, num_cores), num_addresses // per_task)
    return df.repartitionById(num_partitions, "address").groupBy("address")


def shuffle_and_apply(
    packed: DataFrame, num_addresses: int, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Shuffle packed rows by address and apply `func` to each group to produce new packed rows."""
    return group_by_address(packed, num_addresses).applyInArrow(
        lambda group: func(group), PARCEL_SCHEMA
    )


def _unsigned_dtype(num_bytes: int) -> str:
    return f"<u{1 << (num_bytes - 1).bit_length()}"


def _byte_planes(column: np.ndarray) -> np.ndarray:
    """Return a view with one row per byte position, least significant byte first."""
    return column.view(np.uint8).reshape(-1, column.itemsize).T
