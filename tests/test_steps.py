"""Tests for individual pipeline steps on small hand-written datasets."""

import pytest

from gaugecast.plans.activity import activity_between, store_activity
from gaugecast.queries import steps
from gaugecast.scratch import create_small_df
from tests.helpers import parse_timestamp, make_readings, values


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("steps")
    readings = [
        {"period": "train", "x2": 1.0, "timedate": parse_timestamp("2025-01-01 05:59")},
        {"period": "train", "timedate": parse_timestamp("2025-01-02 06:00")},
        {
            "period": "val",
            "deviceid": None,
            "timedate": parse_timestamp("2025-01-02 12:00"),
        },
        {
            "period": "Train",
            "deviceid": "b",
            "timedate": parse_timestamp("2025-02-01 18:00"),
        },
        {"period": "test"},
    ]
    late_readings = [
        {"seq": 4},
        {"seq": 5},
        {"seq": 6, "deviceid": "new"},
        {"seq": 6, "deviceid": "new"},
    ]
    lines = [
        ("data_chunk_0.csv", 1, "Timedate,x2"),
        ("data_chunk_0.csv", 2, "2025-01-01T08:00:00Z,1"),
    ]
    make_readings(spark, *readings).write.parquet(f"{data_dir}/readings.parquet")
    make_readings(spark, *late_readings).write.parquet(
        f"{data_dir}/late_readings.parquet"
    )
    chunk_lines = create_small_df(
        spark, lines, "file_name string, line_no long, line string"
    )
    chunk_lines.write.parquet(f"{data_dir}/chunk_lines.parquet")
    return str(data_dir)


def test_role_depends_only_on_period(spark, folder):
    roles = {row.seq: row.role for row in steps.split_by_label(spark, folder).collect()}
    assert roles == {0: "train", 1: "train", 2: "score", 4: "score"}


def test_null_hour_defaults_to_evening(spark, folder):
    assert values(steps.day_part(spark, folder), "day_part") == [
        "night",
        "morning",
        "noon",
        "evening",
        "evening",
    ]


def test_timestamps_are_parsed_in_files_without_device_column(spark, folder):
    assert values(steps.parse_timestamp(spark, folder), "timedate", "line_no") == [
        parse_timestamp("2025-01-01 08:00")
    ]


def test_pending_readings_for_new_device_are_deduplicated(spark, folder):
    assert values(steps.pending_devices_anti_join(spark, folder), "seq") == [6]


def test_forecast_is_sorted_by_device_year_and_month(spark, medium_dir):
    keys = [
        tuple(row[:3]) for row in steps.sorted_forecast(spark, medium_dir).collect()
    ]
    assert len(keys) > 20
    assert keys == sorted(keys)


def test_date_range_activity_is_estimated_from_stored_sketches(spark, folder, tmp_path):
    for _ in range(2):
        store_activity(spark, f"{folder}/readings.parquet", str(tmp_path))
    assert activity_between(spark, str(tmp_path), "2025-01-01", "2025-02-01").first()[
        1:
    ] == (2, 1, 2)
    assert activity_between(spark, str(tmp_path), "2025-01-02", "2025-03-01").first()[
        1:
    ] == (2, 2, 2)
