"""Tests for stored tables under incremental, replayed and interrupted loads, and under compaction."""

import pytest

from gaugecast.operators.features import READING_NUMBER
from gaugecast.plans import enrichment
from gaugecast.queries import fleet_sql
from gaugecast.queries.fleet import FleetTables
from gaugecast.sources.stores import DeviceStore, Store
from tests.helpers import (
    assert_same_rows,
    parse_timestamp,
    crashing,
    list_parquet_files,
    make_readings,
    run_sql,
)


def write_scoring_readings(spark, output_dir, *rows):
    """Write (seq, device ID, timestamp) tuples as scoring readings and return the output path."""
    records = (
        {
            "seq": seq,
            "deviceid": device_id,
            "timedate": parse_timestamp(timestamp),
            "period": "val",
        }
        for seq, device_id, timestamp in rows
    )
    make_readings(spark, *records).write.parquet(str(output_dir))
    return str(output_dir)


def test_weather_update_recovers_from_crash_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    fleet = FleetTables(spark, awkward_dir)
    table_path = tmp_path / "enriched"
    fleet.table("weather").filter("day(date) % 2 = 0").write.parquet(
        f"{tmp_path}/weather"
    )
    enrichment.enrich_new_devices(
        spark,
        *fleet.paths("readings", "devices"),
        f"{tmp_path}/weather",
        str(table_path),
    )
    paths = *fleet.paths("readings", "devices", "weather"), str(table_path)
    with crashing(Store, "_commit"):
        enrichment.apply_weather_updates(spark, *paths)
    enrichment.apply_weather_updates(spark, *paths)
    files_before_rerun = list_parquet_files(table_path)
    enrichment.apply_weather_updates(spark, *paths)
    assert list_parquet_files(table_path) == files_before_rerun
    stored_df = (
        DeviceStore(spark, str(table_path)).read().drop(READING_NUMBER, "changed")
    )
    assert_same_rows(stored_df, run_sql(awkward_dir, fleet_sql.ENRICHED_READINGS))
