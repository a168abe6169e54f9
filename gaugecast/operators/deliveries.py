"""Deduplication and upsert of incoming batches of readings against existing data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.functions.clock import to_calendar_date
from gaugecast.functions.values import column, replace_nan_with_null
from gaugecast.operators.gathering import PARTITION_ID_COLUMN, assign_partitions
from gaugecast.operators.lookup import null_safe_join, broadcast_if_small
from gaugecast.schema import READING_KEY, get_existing_columns, filter_has_reading_key
from gaugecast.scratch import materialize
from gaugecast.session import get_setting


def filter_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming rows whose `seq` is not in `existing_df`, deduplicated by `seq`.

    Duplicates are detected from the `seq` column alone, so unique rows need no shuffle. Only existing rows within
    the incoming `seq` range are joined. The result is stable across repeated evaluations.
    """
    min_seq, max_seq = incoming_df.agg(F.min("seq"), F.max("seq")).first()
    existing_keys_df = broadcast_if_small(
        existing_df.select("seq").filter(F.col("seq").between(min_seq, max_seq))
    )
    duplicate_keys_df = broadcast_if_small(
        incoming_df.groupBy("seq").count().filter("count > 1").select("seq")
    )
    if not duplicate_keys_df.isEmpty():
        unique_df, duplicates_df = (
            null_safe_join(incoming_df, duplicate_keys_df, ["seq"], how)
            for how in ("left_anti", "left_semi")
        )
        incoming_df = unique_df.unionByName(
            materialize(duplicates_df.dropDuplicates(["seq"]), compact=True)
        )
    return incoming_df.join(existing_keys_df, "seq", "left_anti")


def device_day_hash() -> Column:
    """Return a hash of the device ID and calendar date."""
    return F.xxhash64("deviceid", to_calendar_date())


def get_latest_readings(
    readings: DataFrame, partition_expr: Column | None = None
) -> DataFrame:
    """Deduplicate by device and timestamp, keeping the entire row with the highest `seq`.

    `n_copies` is the number of input rows per key, or the sum of `n_copies` if the input already has that column.
    Given a store's `partition_expr`, the output is partitioned so that the store can write it without another shuffle.
    """
    readings = replace_nan_with_null(filter_has_reading_key(readings))
    if partition_expr is None:
        return _keep_latest_per_key(readings)
    assigned_df, n_partitions, max_rows_per_day = assign_partitions(
        readings, partition_expr, device_day_hash()
    )
    if max_rows_per_day > get_setting(readings.sparkSession, "taskRows"):
        # A stuck device clock can put unbounded rows on one day, so deduplicate before repartitioning to limit skew.
        return (
            _keep_latest_per_key(readings)
            .withColumn(PARTITION_ID_COLUMN, partition_expr)
            .hint("rebalance", PARTITION_ID_COLUMN)
            .drop(PARTITION_ID_COLUMN)
        )
    return _keep_latest_per_key(
        assigned_df.repartitionById(n_partitions, PARTITION_ID_COLUMN)
    )


def upsert_readings(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert deduplicated readings. An incoming row replaces an existing one only if its `seq` is higher.

    Both inputs have an `action` column. It is set to `updated` for rows that replace an existing row, and is otherwise unchanged.
    """
    combined_df = existing_df.withColumn("_stored", F.lit(True)).unionByName(
        incoming_df.withColumn("_stored", F.lit(False))
    )
    precedence = F.struct("seq", "_stored")
    latest_df = combined_df.groupBy(*READING_KEY).agg(
        F.max_by(_non_key_struct(existing_df), precedence).alias("_latest"),
        (F.bool_or("_stored") & ~F.max_by("_stored", precedence)).alias("_displaced"),
    )
    action = F.when(F.col("_displaced"), "updated").otherwise(F.col("action"))
    return (
        latest_df.select("*", "_latest.*")
        .withColumn("action", action)
        .select(*map(column, existing_df.columns))
    )


def _keep_latest_per_key(readings: DataFrame) -> DataFrame:
    n_copies = F.sum("n_copies") if "n_copies" in readings.columns else F.count("*")
    data_df = readings.drop("n_copies", PARTITION_ID_COLUMN)
    latest_df = readings.groupBy(
        *get_existing_columns(readings, [*READING_KEY, PARTITION_ID_COLUMN])
    ).agg(
        F.max_by(_non_key_struct(data_df), "seq").alias("_latest"),
        n_copies.alias("n_copies"),
    )
    return latest_df.select("*", "_latest.*").select(
        *map(column, data_df.columns), "n_copies"
    )


def _non_key_struct(readings: DataFrame) -> Column:
    return F.struct(
        *(column(name) for name in readings.columns if name not in READING_KEY)
    )
