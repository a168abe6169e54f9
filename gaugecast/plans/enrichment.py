"""Jobs that build, refresh and repair the enriched readings table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.files import CheckpointLog
from gaugecast.functions import csv_text
from gaugecast.operators.features import enrich_readings
from gaugecast.operators.lookup import semi_join_devices, anti_join_devices
from gaugecast.operators.repair import restore_timestamps
from gaugecast.operators.weather import (
    WEATHER_KEY,
    build_station_map,
    join_weather_to_days,
)
from gaugecast.plans.raw_tables import read_readings
from gaugecast.schema import (
    DAY_KEY,
    WEATHER_MEASURES,
    conform_to_schema,
    filter_has_device_id,
    get_existing_columns,
)
from gaugecast.scratch import materialize
from gaugecast.sources.stores import DeviceStore
from gaugecast.sources.tables import (
    MAX_LOGGED_EXAMPLES,
    ReadableInput,
    read_table,
    run_skipping_corrupt_files,
)

log = logging.getLogger(__name__)


def read_stations_and_weather(
    spark: SparkSession, devices: str, weather: str
) -> tuple[DataFrame, DataFrame]:
    """Read the device and weather tables, and return the station map and the weather data."""
    devices_df = conform_to_schema(
        read_table(spark, devices, arrival="device_row"),
        required=("deviceid", "latitude", "longitude"),
    )
    weather_df = conform_to_schema(
        read_table(spark, weather, arrival="weather_row"), required=WEATHER_KEY
    )
    return build_station_map(devices_df, weather_df), weather_df


def enrich_new_devices(
    spark: SparkSession, readings: str, devices: str, weather: str, output: str
) -> DataFrame:
    """Enrich the devices that have no output yet, and append them to the store at `output` as one batch.

    Already enriched devices are not reprocessed, even if they have new readings; use `refresh_devices` for those.
    Devices whose input is or may be unreadable are deferred to a later run and returned as `file_name` and
    `deviceid`. If a corrupt file's devices cannot be identified, the batch is provisional and the next run redoes it.
    """
    target = DeviceStore.sized_for(spark, output, readings)
    provisional_log = CheckpointLog(spark, f"{output}/_provisional_batches")
    provisional_batches = provisional_log.latest() or []

    def enrich_readable_input(source: ReadableInput) -> DataFrame:
        readings_df, skipped_df = _parse_input_timestamps(source)
        is_complete = skipped_df.isEmpty()
        if not is_complete:
            readings_df = anti_join_devices(readings_df, skipped_df)
        if target.batches:
            readings_df = anti_join_devices(
                readings_df,
                target.read("_run").filter(~F.col("_run").isin(provisional_batches)),
            )
            if readings_df.isEmpty():
                log.info("All devices are already enriched")
                return skipped_df
        if source.all_in_doubt:
            provisional_log.append([*provisional_batches, target.last_batch + 1])
        stations_df, weather_df = read_stations_and_weather(spark, devices, weather)
        if provisional_batches:
            target.upsert(
                enrich_readings(readings_df, stations_df, weather_df), ["deviceid"]
            )
            if is_complete:
                provisional_log.append([])
        else:
            applied_batch = raw_batch if is_complete and not target.batches else None
            device_folders = target.device_folders()
            enriched_df = enrich_readings(
                readings_df,
                stations_df,
                weather_df,
                target.device_place(),
                device_folders,
            )
            target.append(
                enriched_df, applied_batch, gathered=True, in_order=bool(device_folders)
            )
        return skipped_df

    raw_batch = DeviceStore(spark, readings).last_batch
    return run_skipping_corrupt_files(spark, readings, enrich_readable_input)


def refresh_devices(
    spark: SparkSession, raw: str, devices: str, weather: str, output: str
) -> None:
    """Re-enrich and upsert only the devices with new rows since the last applied raw batch.

    Any number of batches can be appended to `raw` between runs. Rewritten rows are flagged as `refreshed`.
    """
    source = DeviceStore(spark, raw)
    target = DeviceStore.sized_for(spark, output, raw)
    if source.batches and target.has_applied(source.last_batch):
        log.info("%s is up to date", output)
        return
    readings_df = source.read_devices(source.devices_after(target.last_change))
    enriched_df = enrich_readings(
        readings_df,
        *read_stations_and_weather(spark, devices, weather),
        target.device_place(),
    )
    enriched_df = enriched_df.withColumn("refreshed", F.lit(bool(target.batches)))
    target.upsert(enriched_df, ["deviceid"], change=source.last_batch, gathered=True)


def apply_weather_updates(
    spark: SparkSession, readings: str, devices: str, weather: str, table: str
) -> None:
    """Re-enrich stored devices whose station has changed, or whose weather has changed on a day with readings.

    `devices` and `weather` must be full snapshots, and `readings` must match the store's contents. Changes are
    detected by comparing them with the store per device-day. Rewritten rows are flagged as `changed`.
    """
    target = DeviceStore(spark, table)
    stations_df, weather_df = read_stations_and_weather(spark, devices, weather)
    stored_df = target.read()
    compare_cols = [
        *DAY_KEY,
        "weather_row",
        *get_existing_columns(
            stored_df, get_existing_columns(weather_df, WEATHER_MEASURES)
        ),
    ]
    stored_weather_df = materialize(stored_df.select(compare_cols).distinct())
    expected_weather_df = join_weather_to_days(
        stored_weather_df.select(DAY_KEY).distinct(), stations_df, weather_df
    ).select(compare_cols)
    diff_df = (
        stored_weather_df.dropna(subset="weather_row")
        .union(expected_weather_df)
        .groupBy(compare_cols)
        .count()
        .filter("count = 1")
    )
    affected_readings_df = materialize(
        semi_join_devices(read_readings(spark, readings), diff_df), compact=True
    )
    if affected_readings_df.isEmpty():
        log.info("%s is up to date", table)
        return
    enriched_df = enrich_readings(
        affected_readings_df, stations_df, weather_df, target.device_place()
    )
    target.upsert(
        enriched_df.withColumn("changed", F.lit(True)), ["deviceid"], gathered=True
    )


def restore_dates(spark: SparkSession, table: str, readings: str) -> DataFrame:
    """Restore missing timestamps in place in a device store whose rows have a `row_pos`.

    Returns the skipped devices, with the reason in `status`.
    """
    target = DeviceStore(spark, table)
    raw_df = read_readings(spark, readings)
    target.update(lambda undated_df: restore_timestamps(undated_df, raw_df))
    skipped_df = (
        target.read()
        .filter(F.col("status") != "restored")
        .select("deviceid", "status")
        .distinct()
    )
    if examples := skipped_df.take(MAX_LOGGED_EXAMPLES):
        examples_text = "; ".join(f"{row.deviceid} ({row.status})" for row in examples)
        log.warning(
            "Left %d device(s) unrepaired, among them: %s",
            skipped_df.count(),
            examples_text,
        )
    return skipped_df


def import_device_files(spark: SparkSession, source: str, table: str) -> None:
    """Load legacy per-device output into a device store, recording the original row order in `row_pos`."""
    legacy_df = conform_to_schema(
        read_table(spark, source, arrival="row_pos"), required=["deviceid"]
    )
    DeviceStore.sized_for(spark, table, source).upsert(legacy_df, ["deviceid"])


def _parse_input_timestamps(source: ReadableInput) -> tuple[DataFrame, DataFrame]:
    """Parse string timestamps, adding any device with a malformed timestamp to the skipped devices."""
    readings_df = filter_has_device_id(
        conform_to_schema(source.rows, required=("deviceid", "timedate"))
    )
    timestamp = F.col("timedate")
    if dict(readings_df.dtypes)["timedate"] != "string":
        return (
            readings_df.withColumn("timedate", timestamp.cast("timestamp_ntz")),
            source.skipped,
        )
    invalid_devices_df = materialize(
        readings_df.filter(csv_text.is_misspelt(timestamp, "timestamp_ntz"))
        .select("deviceid")
        .distinct()
    )
    for row in invalid_devices_df.take(MAX_LOGGED_EXAMPLES):
        log.warning(
            "Skipped device %s: it has a time that cannot be read", row.deviceid
        )
    skipped_df = source.skipped.unionByName(
        invalid_devices_df, allowMissingColumns=True
    )
    return (
        readings_df.withColumn("timedate", csv_text.parse(timestamp, "timestamp_ntz")),
        skipped_df,
    )
