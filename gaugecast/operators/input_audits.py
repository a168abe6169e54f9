"""Data quality audits of the forecast inputs: split labels, targets, weather matches and coverage."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.functions.clock import (
    VALIDATION_START,
    date_literal,
    to_calendar_date,
    split_by_date,
    year_and_month,
)
from gaugecast.functions.values import finite_or_null, is_finite, nan_to_null
from gaugecast.operators.examples import is_scoring_period
from gaugecast.operators.weather import (
    STATION_DAY_KEY,
    add_station_key,
    get_latest_weather,
)
from gaugecast.schema import (
    TARGET,
    WEATHER_MEASURES,
    filter_has_device_id,
    filter_has_reading_key,
)


def audit_cleaning_losses(readings_df: DataFrame) -> DataFrame:
    """Count, per date split, readings dropped for a missing device ID or timestamp and device-days with an invalid target.

    A day's mean target is invalid if the day has no finite value or any infinite one. Only training drops such days.
    """
    n_finite = F.count(finite_or_null(TARGET))
    device_days_df = readings_df.groupBy(
        "deviceid", to_calendar_date().alias("date")
    ).agg(
        F.count("*").alias("n_readings"),
        ((n_finite == 0) | (n_finite < F.count(nan_to_null(TARGET)))).alias(
            "bad_target"
        ),
    )
    has_device = F.col("deviceid").isNotNull()
    has_time = F.col("date").isNotNull()
    split_counts_df = device_days_df.groupBy(
        split_by_date("date").alias("split_group")
    ).agg(
        F.sum("n_readings").alias("n_readings"),
        _count_readings_where(~has_device).alias("n_missing_device"),
        _count_readings_where(has_device & ~has_time).alias("n_missing_time"),
        F.count_if(has_device & has_time).alias("n_days"),
        F.count_if(has_device & has_time & F.col("bad_target")).alias(
            "n_days_bad_target"
        ),
    )
    n_days_dropped = F.when(
        F.col("split_group") == "train", F.col("n_days_bad_target")
    ).otherwise(0)
    return split_counts_df.withColumn("n_days_kept", F.col("n_days") - n_days_dropped)


def audit_label_agreement(readings_df: DataFrame) -> DataFrame:
    """Cross-tabulate the period labels used by per-reading models against the date splits used by daily models."""
    device_counts_df = readings_df.groupBy(
        "period", split_by_date("timedate").alias("split_group"), "deviceid"
    ).agg(
        F.count("*").alias("n_readings"),
        F.count(finite_or_null(TARGET)).alias("n_with_target"),
    )
    return device_counts_df.groupBy("period", "split_group").agg(
        F.col("period").eqNullSafe(F.col("split_group")).alias("agrees"),
        F.sum("n_readings").alias("n_readings"),
        F.count("deviceid").alias("n_devices"),
        F.sum("n_with_target").alias("n_with_target"),
    )


def audit_weather_join(
    readings_df: DataFrame, stations_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Count readings and joined rows per device and weather join outcome, including unmatched and duplicate matches."""
    device_days_df = (
        filter_has_device_id(readings_df)
        .groupBy("deviceid", to_calendar_date().alias("date"))
        .agg(F.count("*").alias("n_readings"))
    )
    is_complete = F.bool_and(F.least(*map(is_finite, WEATHER_MEASURES))).alias(
        "complete"
    )
    station_days_df = (
        add_station_key(weather_df)
        .groupBy(*STATION_DAY_KEY)
        .agg(F.count("*").alias("matches"), is_complete)
    )
    outcome = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(F.col("w_lat").isNull(), "no_station")
        .when(F.col("date").isNull(), "no_time")
        .when(F.col("matches").isNull(), "no_weather_day")
        .when(F.col("matches") > 1, "repeated_day")
        .when(~F.col("complete"), "missing_measure")
        .otherwise("matched")
    )
    return (
        device_days_df.join(
            stations_df.withColumn("registered", F.lit(True)), "deviceid", "left"
        )
        .join(station_days_df, STATION_DAY_KEY, "left")
        .groupBy("deviceid", outcome.alias("outcome"))
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum(F.col("n_readings") * F.coalesce("matches", F.lit(1))).alias(
                "n_enriched"
            ),
        )
    )


def audit_sensor_bias(
    readings_df: DataFrame, stations_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Compare each device's daily mean outdoor temperature with its station's. All days are weighted equally."""
    device_days_df = (
        filter_has_reading_key(readings_df)
        .groupBy("deviceid", to_calendar_date().alias("date"))
        .agg(F.avg(finite_or_null("t1")).alias("t1_mean"))
    )
    difference = F.col("t1_mean") - finite_or_null("temperature_2m_mean")
    return (
        device_days_df.join(stations_df, "deviceid")
        .join(add_station_key(get_latest_weather(weather_df)), STATION_DAY_KEY)
        .filter(difference.isNotNull())
        .groupBy("deviceid")
        .agg(
            F.count("*").alias("n_days"),
            F.avg(difference).alias("bias"),
            F.avg(F.abs(difference)).alias("mean_abs_difference"),
            F.max(F.abs(difference)).alias("max_abs_difference"),
        )
    )


def audit_horizon_coverage(
    readings_df: DataFrame,
    devices_df: DataFrame,
    first_month: datetime.date = VALIDATION_START,
    n_months: int = 6,
) -> DataFrame:
    """Report which forecasts will cover each known device in each month of the forecast horizon.

    Per-reading forecasts require a reading labelled for scoring. Daily forecasts require any reading in the month.
    """
    monthly_counts_df = (
        filter_has_device_id(readings_df)
        .groupBy("deviceid", to_calendar_date().alias("date"))
        .agg(F.count_if(is_scoring_period()).alias("n_labelled"))
        .groupBy("deviceid", F.trunc("date", "month").alias("first_day"))
        .agg(F.sum("n_labelled").alias("n_labelled"), F.count("*").alias("n_days"))
    )
    device_ids_df = devices_df.select(
        "deviceid", F.lit(True).alias("registered")
    ).unionByName(readings_df.select("deviceid", F.lit(False).alias("registered")))
    known_devices_df = (
        filter_has_device_id(device_ids_df)
        .groupBy("deviceid")
        .agg(F.bool_or("registered").alias("registered"))
    )
    horizon_months = F.array(
        *(
            F.add_months(date_literal(first_month.replace(day=1)), offset)
            for offset in range(n_months)
        )
    )
    covered_by = (
        F.when(F.col("n_labelled") > 0, "both")
        .when(F.col("n_days") > 0, "daily_only")
        .otherwise("none")
    )
    return (
        known_devices_df.withColumn("first_day", F.explode(horizon_months))
        .join(monthly_counts_df, ["deviceid", "first_day"], "left")
        .fillna(0, subset=["n_labelled", "n_days"])
        .withColumn("covered_by", covered_by)
        .select(
            "deviceid",
            *year_and_month("first_day"),
            "registered",
            "n_labelled",
            "n_days",
            "covered_by"
        )
    )


def _count_readings_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n_readings")).otherwise(0))
