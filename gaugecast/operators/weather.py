"""Map devices to weather stations and join readings to daily weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.functions.clock import to_calendar_date
from gaugecast.functions.values import column, is_finite, replace_nan_with_null
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.operators.nearest import (
    COORDINATES,
    has_valid_coordinates,
    add_nearest_station,
)
from gaugecast.schema import (
    DAY_KEY,
    WEATHER_MEASURES,
    filter_has_device_id,
    filter_has_reading_key,
)
from gaugecast.scratch import materialize

# The station-day key, using the column names of the weather table and the station map respectively.
WEATHER_KEY = [*COORDINATES, "date"]
STATION_DAY_KEY = ["w_lat", "w_lon", "date"]


def get_latest_device_locations(devices_df: DataFrame) -> DataFrame:
    """Return the coordinates from each registered device's latest record, even if they are null."""
    latest_location = F.max_by(F.struct(*COORDINATES), "device_row")
    return (
        filter_has_device_id(devices_df)
        .groupBy("deviceid")
        .agg(latest_location.alias("place"))
        .select("deviceid", "place.*")
    )


def build_station_map(devices_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Map every registered device to its nearest station: `w_lat`, `w_lon` and `distance`."""
    return add_nearest_station(
        get_latest_device_locations(devices_df), weather_df
    ).drop(*COORDINATES)


def add_station_key(weather_df: DataFrame) -> DataFrame:
    """Copy the coordinates to the station map's column names, for joins on STATION_DAY_KEY."""
    return weather_df.withColumns(
        {"w_lat": F.col("latitude"), "w_lon": F.col("longitude")}
    )


def get_device_days(readings_df: DataFrame) -> DataFrame:
    """Return the distinct (device, date) pairs that have readings."""
    return (
        filter_has_reading_key(readings_df)
        .select("deviceid", to_calendar_date().alias("date"))
        .distinct()
    )


def join_weather_to_days(
    device_days_df: DataFrame, stations_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Join distinct device-days to all weather rows for the device's station and date."""
    return (
        device_days_df.select("deviceid", "date")
        .join(stations_df.select("deviceid", "w_lat", "w_lon"), "deviceid")
        .join(add_station_key(replace_nan_with_null(weather_df)), STATION_DAY_KEY)
    )


def build_weather_lookup(
    readings_df: DataFrame,
    device_days_df: DataFrame,
    stations_df: DataFrame,
    weather_df: DataFrame,
) -> DataFrame:
    """Build a weather lookup table for the given device-days, to join to the readings on DAY_KEY.

    Weather columns whose names collide with reading columns get the suffix `_weather`.
    """
    existing_cols = {name.lower() for name in ("date", *readings_df.columns)}
    aliases = {
        name: f"{name}_weather" if name.lower() in existing_cols else name
        for name in weather_df.columns
        if name != "date"
    }
    return join_weather_to_days(device_days_df, stations_df, weather_df).select(
        *DAY_KEY, *(column(name).alias(new_name) for name, new_name in aliases.items())
    )


def attach_weather(
    readings_df: DataFrame,
    stations_df: DataFrame,
    weather_df: DataFrame,
    device_days_df: DataFrame | None = None,
) -> DataFrame:
    """Add `date` and the station's daily weather to each reading, with column names as in `build_weather_lookup`.

    A reading appears once per matching weather row, or once with null weather if there is no match.

    Stations and weather are first resolved per device-day, so the readings are joined once instead of twice
    and a skewed device is distributed across its dates. Pass `device_days_df` to reuse precomputed device-days.
    """
    dated_df = readings_df.withColumn("date", to_calendar_date())
    lookup_df = build_weather_lookup(
        readings_df,
        get_device_days(readings_df) if device_days_df is None else device_days_df,
        stations_df,
        weather_df,
    )
    joined_df = dated_df.join(broadcast_if_small(lookup_df), DAY_KEY, "left")
    return joined_df.select(
        *map(column, dict.fromkeys([*dated_df.columns, *lookup_df.columns]))
    )


def get_latest_weather(weather_df: DataFrame) -> DataFrame:
    """Deduplicate weather by station and date, taking all measures from the last row received.

    `n_versions` counts the rows received, and `revised` is true if their measures differ.
    """
    measures = F.struct(*WEATHER_MEASURES)
    return (
        replace_nan_with_null(weather_df)
        .filter(has_valid_coordinates() & F.col("date").isNotNull())
        .groupBy(*WEATHER_KEY)
        .agg(
            F.max("weather_row").alias("weather_row"),
            *(F.max_by(name, "weather_row").alias(name) for name in WEATHER_MEASURES),
            F.count("*").alias("n_versions"),
            (F.min(measures) != F.max(measures)).alias("revised"),
        )
    )


def join_nearest_reporting_weather(
    readings_df: DataFrame, devices_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Join each device-day to the weather of the nearest station that reported a temperature that day.

    The device's nearest station overall is used whenever it reported, so only the remaining days need a search.
    """
    valid_weather_df = materialize(
        get_latest_weather(weather_df)
        .filter(is_finite("temperature_2m_mean"))
        .drop("revised")
    )
    measures_df = add_station_key(valid_weather_df).select(
        *STATION_DAY_KEY, *WEATHER_MEASURES
    )
    primary_stations_df = add_nearest_station(
        get_latest_device_locations(devices_df), valid_weather_df
    )
    device_days_df = materialize(
        get_device_days(readings_df)
        .join(primary_stations_df, "deviceid", "left")
        .join(measures_df, STATION_DAY_KEY, "left")
    )

    is_missing_weather = (
        F.col("w_lat").isNotNull() & F.col("temperature_2m_mean").isNull()
    )
    unmatched_df = device_days_df.filter(is_missing_weather).select(
        "deviceid", "date", *COORDINATES
    )
    fallback_df = add_nearest_station(
        unmatched_df, valid_weather_df, within=["date"]
    ).join(measures_df, STATION_DAY_KEY, "left")
    all_days_df = device_days_df.filter(~is_missing_weather).unionByName(fallback_df)
    return all_days_df.select(
        "deviceid", "date", "w_lat", "w_lon", "distance", *WEATHER_MEASURES
    )
