"""Repartitioning helpers whose shuffle cost per row does not grow with the number of devices.

The device ID accounts for half of a reading's size. Spark compresses shuffled rows a few hundred at a time, so the
ID compresses to almost nothing when a partition receives few devices at once, but not when it receives all of them.
"""

from collections.abc import Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.scratch import create_small_df
from gaugecast.session import estimate_task_count

PARTITION_ID_COLUMN = "_task"

_BATCHES_PER_PAYLOAD = 10


class PartitionAssignment(NamedTuple):
    """The rows with PARTITION_ID_COLUMN added, the partition count, and the row count of the largest (bucket, hash) group."""

    rows: DataFrame
    tasks: int
    largest_unit: int


def assign_partitions(
    df: DataFrame, bucket: Column, key_hash: Column
) -> PartitionAssignment:
    """Assign rows to evenly sized partitions that each cover one `bucket` or a few consecutive ones. Scans `df` once.

    Rows with the same `bucket` and `key_hash` are assigned to the same partition.
    """
    spark = df.sparkSession
    key_counts_df = df.groupBy(bucket.alias("part"), key_hash.alias("unit")).count()
    bucket_sizes = sorted(
        key_counts_df.groupBy("part").agg(F.sum("count"), F.max("count")).collect()
    )
    *offsets, total_rows = accumulate((size for _, size, _ in bucket_sizes), initial=0)
    bucket_ranges = [
        (bucket_id, offset, size)
        for (bucket_id, size, _), offset in zip(bucket_sizes, offsets)
    ]
    ranges_df = create_small_df(
        spark, bucket_ranges, "_number int, _start bigint, _size bigint"
    )
    num_partitions = estimate_task_count(spark, total_rows)
    position = F.coalesce(F.col("_start") + F.pmod(key_hash, F.col("_size")), F.lit(0))
    joined_df = df.join(F.broadcast(ranges_df), bucket == F.col("_number"), "left")
    assigned_df = joined_df.withColumn(
        PARTITION_ID_COLUMN,
        (position * num_partitions / max(total_rows, 1)).cast("int"),
    ).drop(*ranges_df.columns)
    return PartitionAssignment(
        assigned_df,
        num_partitions,
        max((max_count for _, _, max_count in bucket_sizes), default=0),
    )


def repartition_by_device(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition by device into enough partitions to sort `n_rows` rows. Each device's series must fit in one task."""
    return df.repartition(estimate_task_count(df.sparkSession, n_rows), "deviceid")


def repartition_compressed(
    df: DataFrame, key_column: str, num_partitions: int
) -> DataFrame:
    """Repartition by the integer column `key_column`, assigning its values to partitions round-robin.

    Rows are shuffled as large compressed columnar payloads. Intended for groups that span all devices.
    """
    renamed_df = df.toDF(*(f"column{index}" for index in range(len(df.columns))))
    renamed_key = renamed_df.columns[df.columns.index(key_column)]
    batches_per_payload = _BATCHES_PER_PAYLOAD

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        while chunk := list(islice(batches, batches_per_payload)):
            table = pa.Table.from_batches(chunk).sort_by(renamed_key)
            for key_value, start, size in zip(
                *np.unique(
                    table[renamed_key].to_numpy(), return_index=True, return_counts=True
                )
            ):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                    writer.write_table(table.slice(start, size))
                yield pa.record_batch(
                    {
                        "number": pa.array([key_value], pa.int32()),
                        "rows": [sink.getvalue().to_pybytes()],
                    }
                )

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["rows"]:
                yield from pa.ipc.open_stream(payload.as_py())

    payloads_df = renamed_df.mapInArrow(
        compress_batches, "number int, rows binary"
    ).repartitionById(num_partitions, "number")
    return payloads_df.mapInArrow(decompress_batches, renamed_df.schema).toDF(
        *df.columns
    )
