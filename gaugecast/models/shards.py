"""Hash partitioning of training data into balanced shards, and distributed sums across them."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.scratch import checkpoint

# Each shard must fit in a single task's memory, so larger datasets need more shards.
MAX_SHARD_ROWS = 1_000_000

_TREE_REDUCE_FAN_IN = 32


def compute_shard_count(
    n_rows: int, min_shard_rows: int, target_shards: int = 8
) -> int:
    """Return `target_shards`, reduced if the shards would be too small or increased if they would be too large.

    The count is independent of cluster size, so the same data produces the same model on any cluster.
    """
    return max(
        1,
        min(target_shards, math.ceil(n_rows / min_shard_rows)),
        math.ceil(n_rows / MAX_SHARD_ROWS),
    )


def hash_partition(df: DataFrame, keys: Sequence[str], n_shards: int) -> DataFrame:
    """Hash-partition rows into shards by `keys`.

    Each shard is a representative sample of the fleet regardless of device skew. Its contents and row order
    are deterministic across runs and after executor loss.
    """
    return df.repartition(n_shards, *keys).sortWithinPartitions(F.xxhash64(*keys))


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    n_partitions: int,
) -> np.ndarray:
    """Sum the vectors `partition_fn` yields per partition, using a tree reduction to limit what the driver collects."""
    partial_sums_df = df.mapInArrow(
        lambda batches: _sum_vectors(partition_fn(batches)), "numbers binary"
    )
    while n_partitions > _TREE_REDUCE_FAN_IN:
        n_partitions = math.ceil(n_partitions / _TREE_REDUCE_FAN_IN)
        partial_sums_df = partial_sums_df.repartition(n_partitions).mapInArrow(
            lambda batches: _sum_vectors(_deserialize_arrays(batches)), "numbers binary"
        )
    return sum(np.frombuffer(row.numbers) for row in partial_sums_df.collect())


class Shards:
    """Cached shards of numeric rows, serialized as NumPy buffers to avoid conversion on each pass."""

    def __init__(self, partitioned_df: DataFrame, n_shards: int, dtype: type):
        self._count = n_shards
        self._width = len(partitioned_df.columns)
        self._dtype = dtype
        serialized_df = partitioned_df.mapInArrow(
            lambda batches: (
                _serialize_array(np.column_stack(batch.columns).astype(dtype))
                for batch in batches
            ),
            "numbers binary",
        )
        # Checkpoint to truncate the lineage, which would otherwise be planned and sent to executors on up to 1,000 passes.
        self._packed = checkpoint(serialized_df)

    def __enter__(self) -> "Shards":
        self._packed.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._packed.unpersist()

    def sum(self, shard_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum `shard_fn(matrix)` over all non-empty shards."""
        n_cols, dtype = self._width, self._dtype

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            if arrays := list(_deserialize_arrays(batches, dtype)):
                yield shard_fn(np.concatenate(arrays).reshape(-1, n_cols))

        return sum_over_partitions(self._packed, process_partition, self._count)


def _serialize_array(array: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"numbers": [array.tobytes()]})


def _deserialize_arrays(
    batches: Iterator[pa.RecordBatch], dtype: type = np.float64
) -> Iterator[np.ndarray]:
    for batch in batches:
        for payload in batch["numbers"]:
            yield np.frombuffer(payload.as_buffer(), dtype)


def _sum_vectors(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for vector in vectors:
        total = vector.astype(np.float64) if total is None else total + vector
    if total is not None:
        yield _serialize_array(total)
