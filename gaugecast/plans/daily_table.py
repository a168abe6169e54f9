"""Jobs that build and incrementally update the daily table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.functions.clock import to_calendar_date
from gaugecast.operators.daily import aggregate_daily
from gaugecast.operators.features import READING_NUMBER, enrich_readings
from gaugecast.plans.enrichment import read_stations_and_weather
from gaugecast.plans.raw_tables import read_readings
from gaugecast.schema import DAY_KEY
from gaugecast.scratch import materialize
from gaugecast.sources.exports import read_csv, write_csv
from gaugecast.sources.stores import DeviceStore
from gaugecast.sources.tables import ReadableInput, run_skipping_corrupt_files

log = logging.getLogger(__name__)

# Approximate size of the daily table relative to its source readings.
_DAILY_TO_READINGS_RATIO = 0.05


def write_daily_table(spark: SparkSession, enriched: str, output: str) -> DataFrame:
    """Aggregate stored enriched readings by device and day, write the result as CSV and return it.

    Unreadable files are reported and skipped. Nothing is written if the result is empty.
    """
    daily_df = run_skipping_corrupt_files(spark, enriched, _aggregate_readable_input)
    if n_days := daily_df.count():
        write_csv(daily_df, output)
        log.info(
            "Wrote the daily table to %s: %d rows, %d columns",
            output,
            n_days,
            len(daily_df.columns),
        )
    else:
        log.warning("%s has no dated readings, so no daily table is written", enriched)
    return daily_df


def read_daily_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a daily table from a device store or CSV. CSV input is materialized so it is parsed only once."""
    store = DeviceStore(spark, location)
    return store.read() if store.batches else materialize(read_csv(spark, location))


def build_daily_store(
    spark: SparkSession, readings: str, devices: str, weather: str, table: str
) -> None:
    """Build the daily table directly from raw readings, as a device store that supports incremental merges."""
    raw_batch = DeviceStore(spark, readings).last_batch or None
    daily_df = _build_daily_features(read_readings(spark, readings), devices, weather)
    merge_defaults = {"n_new": F.lit(0).cast("long"), "inserted": F.lit(False)}
    target = DeviceStore.sized_for(spark, table, readings, _DAILY_TO_READINGS_RATIO)
    target.upsert(
        daily_df.withColumns(merge_defaults),
        DAY_KEY,
        change=None if target.batches else raw_batch,
    )


def merge_into_daily_store(
    spark: SparkSession, raw: str, devices: str, weather: str, table: str
) -> None:
    """Incrementally update the daily store from the raw store, recomputing only devices with new rows.

    Any number of batches can be appended to `raw` between runs. Each recomputed day gets `n_new`, its count of
    new rows, and `inserted`, which is true if the day previously had no readings.
    """
    source = DeviceStore(spark, raw)
    target = DeviceStore.sized_for(spark, table, raw, _DAILY_TO_READINGS_RATIO)
    if source.batches and target.has_applied(source.last_batch):
        log.info("%s is up to date", table)
        return
    readings_df = source.read_devices(source.devices_after(target.last_change))
    group_cols = "deviceid", to_calendar_date().alias("date")
    new_counts_df = (
        source.rows_after(target.last_change)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_new"))
    )
    counts_df = (
        readings_df.groupBy(*group_cols)
        .count()
        .join(new_counts_df, DAY_KEY, "left")
        .fillna({"n_new": 0})
    )
    changes_df = counts_df.select(
        *DAY_KEY, "n_new", (F.col("n_new") == F.col("count")).alias("inserted")
    )
    target.upsert(
        _build_daily_features(readings_df, devices, weather).join(changes_df, DAY_KEY),
        DAY_KEY,
        change=source.last_batch,
    )


def _aggregate_readable_input(source: ReadableInput) -> DataFrame:
    # Skipped files leave gaps in the stored reading numbers, so drop the column in that case.
    enriched_df = (
        source.rows if source.skipped.isEmpty() else source.rows.drop(READING_NUMBER)
    )
    return materialize(aggregate_daily(enriched_df, periods_of=enriched_df))


def _build_daily_features(readings: DataFrame, devices: str, weather: str) -> DataFrame:
    stations_df, weather_df = read_stations_and_weather(
        readings.sparkSession, devices, weather
    )
    return aggregate_daily(
        enrich_readings(readings, stations_df, weather_df), periods_of=readings
    )
