"""Fleet profiling: observed target statistics, measure distributions and device activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.functions.clock import (
    DAY_PARTS,
    to_calendar_date,
    day_part,
    weekend_flag,
    year_and_month,
)
from gaugecast.functions.values import is_finite
from gaugecast.operators.examples import is_training_period
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.schema import MEASURES, TARGET, filter_has_reading_key
from gaugecast.scratch import materialize

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Quantiles have a rank error of at most 0.1%, and distinct counts a relative error of about 1%.
_QUANTILE_ACCURACY = 1_000
_SKETCH_BITS = 14


def hourly_target_by_type(readings_df: DataFrame) -> DataFrame:
    """Return the reading-weighted and device-weighted mean target per device type, weekend flag and hour."""
    group_keys = ["devicetype", "is_weekend", "hour"]
    device_totals_df = (
        _filter_valid_target(readings_df)
        .withColumns({"is_weekend": weekend_flag(), "hour": F.hour("timedate")})
        .groupBy(*group_keys, "deviceid")
        .agg(*_target_total_aggs())
    )
    return device_totals_df.groupBy(*group_keys).agg(
        day_part("hour").alias("day_part"),
        F.sum("n_readings").alias("n_readings"),
        F.count("*").alias("n_devices"),
        _pooled_mean().alias("x2_mean"),
        _mean_of_means().alias("x2_device_mean"),
    )


def monthly_target(readings_df: DataFrame) -> DataFrame:
    """Return the mean observed target per device and month, with the previous month's mean and the fleet mean."""
    daily_df = (
        _filter_valid_target(readings_df)
        .groupBy("deviceid", to_calendar_date().alias("date"))
        .agg(*_target_total_aggs())
    )
    monthly_df = materialize(
        daily_df.groupBy("deviceid", *year_and_month("date")).agg(
            F.sum("n_readings").alias("n_readings"),
            F.count("*").alias("n_days"),
            _pooled_mean().alias("reading_mean"),
            _mean_of_means().alias("day_mean"),
        )
    )
    previous_month_window = (
        Window.partitionBy("deviceid")
        .orderBy(F.col("year") * 12 + F.col("month"))
        .rangeBetween(-1, -1)
    )
    fleet_means_df = broadcast_if_small(
        monthly_df.groupBy("year", "month").agg(
            F.avg("reading_mean").alias("fleet_mean")
        )
    )
    return (
        monthly_df.withColumn(
            "previous_month_mean", F.first("reading_mean").over(previous_month_window)
        )
        .join(fleet_means_df, ["year", "month"])
        .select(*monthly_df.columns, "previous_month_mean", "fleet_mean")
    )


def day_part_profiles(readings_df: DataFrame) -> DataFrame:
    """Return each device's mean training target per day part, for devices with readings in all four parts."""
    day_part_expr = day_part(F.hour("timedate"))
    mean_aggs = (
        F.avg(F.when(F.col("part") == name, F.col(TARGET))).alias(f"{TARGET}_{name}")
        for name in DAY_PARTS
    )
    training_df = _filter_valid_target(readings_df).filter(is_training_period())
    return (
        training_df.withColumn("part", day_part_expr)
        .groupBy("deviceid")
        .agg(*mean_aggs)
        .dropna()
    )


def measure_quantiles(readings_df: DataFrame) -> DataFrame:
    """Estimate five quantiles of each measure's finite values per device type and month."""
    unpivoted_df = (
        readings_df.filter(F.col("timedate").isNotNull())
        .select("devicetype", *year_and_month(), *MEASURES)
        .unpivot(["devicetype", "year", "month"], list(MEASURES), "measure", "value")
        .filter(is_finite("value"))
    )
    approx_quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return unpivoted_df.groupBy("devicetype", "year", "month", "measure").agg(
        F.count("*").alias("n_values"),
        *(approx_quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def daily_activity_sketches(readings_df: DataFrame) -> DataFrame:
    """Return each date's reading count and mergeable HyperLogLog sketches of its devices and (device, timestamp) pairs."""
    return (
        filter_has_reading_key(readings_df)
        .groupBy(to_calendar_date().alias("date"))
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_agg(F.xxhash64("deviceid"), _SKETCH_BITS).alias("devices"),
            F.hll_sketch_agg(F.xxhash64("deviceid", "timedate"), _SKETCH_BITS).alias(
                "device_times"
            ),
        )
    )


def estimate_activity(sketches_df: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Estimate distinct device and reading counts per group by merging the daily sketches."""
    return sketches_df.groupBy(*group_keys).agg(
        F.min("date").alias("first_date"),
        F.sum("n_readings").alias("n_readings"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("approx_devices"),
        F.hll_sketch_estimate(F.hll_union_agg("device_times")).alias(
            "approx_distinct_readings"
        ),
    )


def activity_by_level(sketches_df: DataFrame) -> DataFrame:
    """Apply `estimate_activity` at daily, monthly and overall granularity."""
    period_starts = {
        "day": F.col("date"),
        "month": F.trunc("date", "month"),
        "all": F.lit(None).cast("date"),
    }
    levels = F.array(
        *(
            F.struct(F.lit(name).alias("level"), start.alias("start"))
            for name, start in period_starts.items()
        )
    )
    estimates_df = estimate_activity(
        sketches_df.select("*", F.inline(levels)), "level", "start"
    )
    return estimates_df.withColumn(
        "first_date", F.coalesce("start", "first_date")
    ).drop("start")


def _filter_valid_target(readings_df: DataFrame) -> DataFrame:
    return filter_has_reading_key(readings_df).filter(is_finite(TARGET))


def _target_total_aggs() -> list[Column]:
    return [F.count("*").alias("n_readings"), F.sum(TARGET).alias("total")]


def _pooled_mean() -> Column:
    return F.sum("total") / F.sum("n_readings")


def _mean_of_means() -> Column:
    return F.avg(F.col("total") / F.col("n_readings"))
