"""Restore missing timestamp and calendar columns in per-device output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.functions.clock import calendar_parts
from gaugecast.functions.values import column
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.operators.series import add_series_row_number
from gaugecast.schema import TIME_ORDER, conform_to_schema


def restore_timestamps(undated_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Copy the timestamp and calendar parts of a device's n-th reading in time order to its n-th row by `row_pos`.

    The positional join is only trusted for devices with the same row count on both sides, which get the `status`
    `restored`. Rows of other devices keep their existing values and get `no_raw` or `count_differs`.
    """
    undated_df = conform_to_schema(undated_df, required=("deviceid", "row_pos"))
    timestamps_df = conform_to_schema(
        readings_df, required=("deviceid", *TIME_ORDER)
    ).select("deviceid", *TIME_ORDER)

    undated_counts_df = undated_df.groupBy("deviceid").agg(F.count("*").alias("n_rows"))
    raw_counts_df = timestamps_df.groupBy("deviceid").agg(F.count("*").alias("n_raw"))
    status = (
        F.when(F.col("n_raw").isNull(), "no_raw")
        .when(F.col("n_raw") == F.col("n_rows"), "restored")
        .otherwise("count_differs")
    )
    status_df = broadcast_if_small(
        undated_counts_df.join(raw_counts_df, "deviceid", "left").select(
            "deviceid", status.alias("status")
        )
    )
    is_restorable = F.col("status") == "restored"

    timestamps_df = add_series_row_number(
        timestamps_df.join(status_df.filter(is_restorable), "deviceid", "left_semi"),
        TIME_ORDER,
        "_position",
    )
    timestamps_df = timestamps_df.select(
        "deviceid", "_position", F.col("timedate").alias("_time")
    )
    joined_df = (
        add_series_row_number(undated_df.drop("status"), ["row_pos"], "_position")
        .join(status_df, "deviceid")
        .join(timestamps_df, ["deviceid", "_position"], "left")
    )
    restored_exprs = {"timedate": F.col("_time"), **calendar_parts("_time")}
    for name in restored_exprs.keys() & undated_df.columns:
        restored_exprs[name] = F.when(is_restorable, restored_exprs[name]).otherwise(
            F.col(name)
        )
    output_columns = dict.fromkeys([*undated_df.columns, *restored_exprs, "status"])
    return joined_df.withColumns(restored_exprs).select(*map(column, output_columns))
