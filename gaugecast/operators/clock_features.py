"""Time-based window features and resampling. Unlike row-based windows, these are not shifted by gaps or duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.functions.clock import epoch_seconds, seconds_between, slot_of
from gaugecast.functions.values import finite_or_null
from gaugecast.operators.gathering import repartition_by_device
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.operators.series import (
    block_window,
    split_into_blocks,
    drop_block_context,
)
from gaugecast.schema import (
    MEASURES,
    READING_KEY,
    SLOT_MINUTES,
    TARGET,
    filter_has_reading_key,
)
from gaugecast.session import get_setting

# Each timestamp contributes to its own hour bucket, the next one, and the same hour on the following day.
_OWN_HOUR, _NEXT_HOUR, _NEXT_DAY = 0, 1, 24
_TIME_SHIFTS = [_OWN_HOUR, _NEXT_HOUR, _NEXT_DAY]


def add_time_window_features(readings: DataFrame) -> DataFrame:
    """Compute the trailing one-hour mean and the exact 24-hour lag of each measure for every reading.

    Features are computed once per device and timestamp. A series that fits in one task is shuffled once, before
    aggregation, and processed there. Larger series are partitioned by hour and their features joined back to the readings.
    """
    readings = filter_has_reading_key(readings).select(
        "seq", *READING_KEY, *(finite_or_null(name).alias(name) for name in MEASURES)
    )
    exceeds_task_limit = F.col("count") * len(_TIME_SHIFTS) > get_setting(
        readings.sparkSession, "taskRows"
    )
    skewed_devices_df = broadcast_if_small(
        readings.groupBy("deviceid")
        .count()
        .filter(exceeds_task_limit)
        .select("deviceid")
    )
    regular_df, skewed_df = (
        readings.join(skewed_devices_df, "deviceid", how)
        for how in ("left_anti", "left_semi")
    )

    aggregated_df = _aggregate_by_timestamp(
        repartition_by_device(regular_df, readings.count() * len(_TIME_SHIFTS)),
        F.collect_list("seq").alias("seq"),
    )
    regular_features_df = _compute_time_window_features(
        aggregated_df, "seq"
    ).withColumn("seq", F.explode("seq"))
    skewed_features_df = skewed_df.select("seq", *READING_KEY).join(
        _compute_time_window_features(_aggregate_by_timestamp(skewed_df)),
        READING_KEY,
        "left",
    )
    return regular_features_df.unionByName(skewed_features_df)


def resample(readings: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Resample each device's readings to five-minute averages and fill gaps of up to `max_gap_minutes`.

    Filled slots have `n_readings` 0 and are linearly interpolated between their neighbours. The target
    is never interpolated.
    """
    slotted_df = filter_has_reading_key(readings).withColumn("slot", slot_of())
    slot_means_df = slotted_df.groupBy("deviceid", "slot").agg(
        F.count("*").alias("n_readings"),
        *(F.avg(finite_or_null(name)).alias(name) for name in MEASURES),
    )
    input_cols = [name for name in MEASURES if name != TARGET]
    blocks_df = split_into_blocks(
        slot_means_df,
        ["slot"],
        look_back=1,
        sized_by=slotted_df.select("deviceid", "slot"),
    )
    lag_cols = {
        f"previous_{name}": F.lag(name).over(block_window(["slot"]))
        for name in ("slot", *input_cols)
    }

    gap_minutes = seconds_between("previous_slot", "slot") / 60
    steps = F.when(
        gap_minutes <= max_gap_minutes, (gap_minutes / SLOT_MINUTES).cast("int")
    ).otherwise(1)
    slots_back = F.col("slots_back")
    grid_df = (
        drop_block_context(blocks_df.withColumns(lag_cols))
        .withColumn("steps", steps)
        .withColumn("slots_back", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
    )

    def interpolate(name: str) -> Column:
        interpolated = F.col(name) + (
            F.col(f"previous_{name}") - F.col(name)
        ) * slots_back / F.col("steps")
        return F.when(slots_back == 0, F.col(name)).otherwise(interpolated).alias(name)

    return grid_df.select(
        "deviceid",
        (F.col("slot") - F.make_dt_interval(mins=slots_back * SLOT_MINUTES)).alias(
            "slot"
        ),
        F.when(slots_back == 0, F.col("n_readings")).otherwise(0).alias("n_readings"),
        *map(interpolate, input_cols),
        F.when(slots_back == 0, F.col(TARGET)).alias(TARGET),
    )


def _aggregate_by_timestamp(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each measure's latest value, sum and count per device and timestamp, plus any `extra_aggs`."""
    return readings.groupBy(*READING_KEY).agg(
        *(F.max_by(name, "seq").alias(name) for name in MEASURES),
        *(F.sum(name).alias(f"{name}_sum") for name in MEASURES),
        *(F.count(name).alias(f"{name}_count") for name in MEASURES),
        *extra_aggs,
    )


def _compute_time_window_features(
    aggregated_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return `passthrough_cols`, the key and the window features for each row from `_aggregate_by_timestamp`.

    Each row is replicated one hour and one day ahead. A timestamp's trailing hour consists of the rows up to it in its
    hour bucket plus the previous hour's copies that fall after it, so two running sums per device-hour give every mean.
    """
    hours_ahead = F.col("hours_ahead")
    shifted_df = (
        aggregated_df.withColumn("hours_ahead", F.explode(F.lit(_TIME_SHIFTS)))
        .withColumn(
            "timedate", F.col("timedate") + F.make_dt_interval(hours=hours_ahead)
        )
        .withColumn("clock_hour", F.floor(epoch_seconds() / 3600))
    )
    device_hour_window = Window.partitionBy("clock_hour", "deviceid")
    asc_window = device_hour_window.orderBy("timedate", hours_ahead.desc())
    desc_window = device_hour_window.orderBy(F.desc("timedate"), hours_ahead)

    def sum_trailing_hour(name: str) -> Column:
        current_hour_sum = F.sum(F.when(hours_ahead == _OWN_HOUR, F.col(name))).over(
            asc_window
        )
        previous_hour_sum = F.sum(F.when(hours_ahead == _NEXT_HOUR, F.col(name))).over(
            desc_window
        )
        return F.coalesce(current_hour_sum, F.lit(0)) + F.coalesce(
            previous_hour_sum, F.lit(0)
        )

    window_cols = {
        "yesterday": F.max(
            F.when(hours_ahead == _NEXT_DAY, F.struct("timedate", *MEASURES))
        ).over(asc_window)
    }
    has_exact_lag = F.col("yesterday.timedate") == F.col("timedate")
    features = []
    for name in MEASURES:
        window_cols[f"{name}_mean_1h"] = F.try_divide(
            sum_trailing_hour(f"{name}_sum"), sum_trailing_hour(f"{name}_count")
        )
        features += [
            f"{name}_mean_1h",
            F.when(has_exact_lag, F.col("yesterday")[name]).alias(f"{name}_day_before"),
        ]
    return (
        shifted_df.withColumns(window_cols)
        .filter(hours_ahead == _OWN_HOUR)
        .select(*passthrough_cols, *READING_KEY, *features)
    )
