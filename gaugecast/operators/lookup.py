"""Join helpers for lookup tables that are derived per key and therefore grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gaugecast import files
from gaugecast.scratch import new_scratch_path
from gaugecast.session import get_setting


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialise a lookup table and add a broadcast hint only if it is within the row and byte limits.

    Larger tables use a shuffle join. Because the table is then a plain scan, adaptive query execution can split
    skewed partitions on the other side of the join, which it cannot do when joining directly to an aggregate.
    """
    return materialize_lookup(lookup_df)[0]


def materialize_lookup(lookup_df: DataFrame) -> tuple[DataFrame, bool]:
    """Like `broadcast_if_small`, but also return whether the table is broadcast, so joins will not shuffle the other side."""
    spark = lookup_df.sparkSession
    path = new_scratch_path(spark, "lookup")
    observation = Observation()
    lookup_df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    materialized_df = spark.read.schema(lookup_df.schema).parquet(path)
    within_row_limit = observation.get["rows"] <= get_setting(spark, "broadcastRows")
    within_byte_limit = files.get_total_bytes(spark, path) <= get_setting(
        spark, "broadcastBytes"
    )
    return (
        (F.broadcast(materialized_df), True)
        if within_row_limit and within_byte_limit
        else (materialized_df, False)
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, so null keys match each other."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def semi_join_devices(df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Keep the rows whose device ID appears in `devices_df`."""
    return null_safe_join(
        df,
        broadcast_if_small(devices_df.select("deviceid").distinct()),
        ["deviceid"],
        "left_semi",
    )


def anti_join_devices(df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Drop the rows whose device ID appears in `devices_df`."""
    return null_safe_join(
        df,
        broadcast_if_small(devices_df.select("deviceid").distinct()),
        ["deviceid"],
        "left_anti",
    )
