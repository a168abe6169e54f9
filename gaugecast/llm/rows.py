"""DataFrame utilities shared by the corpus operators."""

import string
import uuid
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.scratch import materialize, create_small_df

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    By default a batch holds up to 10,000 documents, and several copies of it are kept off-heap on the executor.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def temp_column_name(prefix: str) -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:8]}"


def sanitize_text(text_col: str = "text") -> Column:
    """Make a text column safe for Python workers: convert nulls to empty strings and replace invalid UTF-8."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII strings use `lower`, which is equivalent for them and many times faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def fingerprint(*cols: Column) -> Column:
    """Return a 128-bit hash as two longs, `high` and `low`. A 64-bit hash would collide on a trillion lines."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def deterministic_uniform(key: Column, salt: str, seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the arguments, so that task retries reproduce it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), key), 11) / 2**53


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Drop rows with a null id and deterministically keep one row per id.

    Finding duplicate ids scans only the id column, and only rows with a duplicate id are ranked.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    duplicate_ids_df = (
        non_null_df.groupBy(id_col).count().filter(F.col("count") > 1).select(id_col)
    )
    if not duplicate_ids_df.count():
        return non_null_df
    duplicate_ids_df = broadcast_if_small(duplicate_ids_df)
    hash_col = temp_column_name("content")
    rank_col = temp_column_name("rank")
    deduplicated_df = (
        non_null_df.join(duplicate_ids_df, id_col, "left_semi")
        .withColumn(hash_col, F.xxhash64(F.struct("*").cast("string")))
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(id_col).orderBy(hash_col))
        )
        .filter(F.col(rank_col) == 1)
        .drop(hash_col, rank_col)
    )
    return (
        non_null_df.join(duplicate_ids_df, id_col, "left_anti")
        .unionByName(deduplicated_df)
        .to(non_null_df.schema)
    )


def sample_at_most(df: DataFrame, id_col: str, max_rows: int, seed: int) -> DataFrame:
    """Sample at most `max_rows` rows by id hash. A prefilter limits the sort to slightly more than `max_rows` rows."""
    sample_key = deterministic_uniform(F.col(id_col), "sample", seed)
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key, id_col).limit(max_rows)


def add_exclusive_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the global sum of `value` over all preceding rows, ordered by `order_cols`, which must have no ties.

    The data is range-partitioned and summed within each partition. Only partition totals are collected and broadcast.
    """
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums_df = materialize(
        df.repartitionByRange(*order_cols)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            output_col, F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
        )
    )
    partition_totals = dict(
        sorted(local_sums_df.groupBy("_range").agg(F.sum(value)).collect())
    )
    partition_offsets = zip(
        partition_totals, accumulate(partition_totals.values(), initial=0)
    )
    offsets_df = create_small_df(
        df.sparkSession, partition_offsets, "_range int, _base long"
    )
    joined_df = local_sums_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_base")).drop(
        "_range", "_base"
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Regroup batches sorted by a numeric key so that all rows with the same key are in the same table."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        keys = table[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending_batches = table.slice(last_group_start).to_batches()
        if last_group_start:
            yield table.slice(0, last_group_start)
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
