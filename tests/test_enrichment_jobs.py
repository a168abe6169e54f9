"""File-based tests for the enrichment, repair and daily jobs. All data corruption is synthetic."""

import logging

import pyarrow.parquet as pq
import pytest

from gaugecast.errors import MissingInputError, UnreadableInputError
from gaugecast.plans import daily_table, enrichment
from gaugecast.queries import steps
from gaugecast.scratch import create_small_df
from gaugecast.sources.exports import read_csv
from gaugecast.sources.stores import DeviceStore
from gaugecast.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    parse_timestamp,
    list_parquet_files,
    make_readings,
    run_sql,
    write_csv_files,
)


@pytest.fixture
def register_and_weather(tmp_path):
    reference_dir = write_csv_files(
        tmp_path / "standing",
        devices="deviceId,latitude,longitude\n007,0,0\n007,52,21\n",
        weather="latitude,longitude,date,temperature_2m_mean,wind\n0,0,2025-01-01,30,1\n52,21,2025-01-01,-5,9\n",
    )
    return f"{reference_dir}/devices.csv", f"{reference_dir}/weather.csv"


def make_csv_chunk(*rows):
    return "\n".join(["deviceId,Timedate,period,t1,t2,x2", *rows])


def test_csv_enrichment_skips_device_with_malformed_rows_and_retries_next_run(
    spark, tmp_path, register_and_weather
):
    input_dir = write_csv_files(
        tmp_path / "raw",
        first="DEVICEID,timedate,t1,t3\n007,2025-01-01 00:05:00,4,1\n007,2025-01-01 00:00:00,2,\n",
        second="t1,Timedate,deviceId\n1,2025-01-01 00:00:00,b\n1,never,b\n",
    )
    paths = input_dir, *register_and_weather, str(tmp_path / "enriched")
    (skipped_row,) = enrichment.enrich_new_devices(spark, *paths).collect()
    assert skipped_row.deviceid == "b"
    assert skipped_row.file_name.endswith("second.csv")
    first_run_files = list_parquet_files(tmp_path / "enriched")

    write_csv_files(
        tmp_path / "raw", second="t1,Timedate,deviceId\n1,2025-01-01 00:00:00,b\n"
    )
    enrichment.enrich_new_devices(spark, *paths)
    enriched_df = (
        DeviceStore(spark, paths[-1]).read("run").orderBy("deviceid", "timedate")
    )
    assert [
        tuple(row)
        for row in enriched_df.select(
            "deviceid", "t3", "wind", "t1_roll_mean_1h", "run"
        ).collect()
    ] == [
        ("007", None, 9, 2, 1),
        ("007", 1, 9, 3, 1),
        ("b", None, None, 1, 2),
    ]
    assert first_run_files < list_parquet_files(tmp_path / "enriched")


def test_device_with_invalid_timestamp_is_skipped_and_logged(
    spark, tmp_path, register_and_weather, caplog
):
    rows = [
        ("a", "2025-01-01 00:00:00"),
        ("b", "2025-01-01 00:00:00"),
        ("b", "2025-02-30 00:00:00"),
    ]
    create_small_df(spark, rows, "deviceId string, Timedate string").write.parquet(
        f"{tmp_path}/raw"
    )
    enrichment.enrich_new_devices(
        spark, f"{tmp_path}/raw", *register_and_weather, f"{tmp_path}/enriched"
    )
    assert [
        row.deviceid
        for row in DeviceStore(spark, f"{tmp_path}/enriched").read().collect()
    ] == ["a"]
    assert "Skipped device b" in caplog.text


def test_corrupt_parquet_files_are_skipped_entirely_and_logged(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "gaugecast")
    input_dir = tmp_path / "in put"
    input_dir.mkdir()
    for name in ("cut", "intact", "scrambled"):
        records = (
            {"deviceid": name, "timedate": parse_timestamp("2025-01-01"), "x2": i}
            for i in range(2_000)
        )
        pq.write_table(
            make_readings(spark, *records).toArrow(),
            input_dir / f"{name}.parquet",
            row_group_size=1_000,
        )
    (input_dir / "cut.parquet").write_bytes(
        (input_dir / "cut.parquet").read_bytes()[:500]
    )
    page_offset = (
        pq.read_metadata(input_dir / "scrambled.parquet")
        .row_group(1)
        .column(8)
        .dictionary_page_offset
    )
    with open(input_dir / "scrambled.parquet", "r+b") as file:
        file.seek(page_offset)
        file.write(b"\xff" * 100)

    daily_df = daily_table.write_daily_table(spark, str(input_dir), f"{tmp_path}/daily")
    assert [(row.deviceid, row.x2_mean) for row in daily_df.collect()] == [
        ("intact", 999.5)
    ]
    assert_same_rows(read_csv(spark, f"{tmp_path}/daily"), daily_df)
    assert "Skipped 2 unreadable file(s)" in caplog.text
    assert "1 rows, 17 columns" in caplog.text


def test_enrichment_skips_corrupt_store_file(spark, tmp_path, register_and_weather):
    store = DeviceStore(spark, f"{tmp_path}/raw")
    store.append(make_readings(spark, {"deviceid": "lost"}))
    (corrupt_file,) = list_parquet_files(tmp_path / "raw")
    store.append(
        make_readings(
            spark, {"deviceid": "007", "timedate": parse_timestamp("2025-01-01")}
        )
    )
    corrupt_file.write_bytes(b"not Parquet")

    skipped_df = enrichment.enrich_new_devices(
        spark, store.path, *register_and_weather, f"{tmp_path}/enriched"
    )
    assert [row.file_name for row in skipped_df.collect()] == [str(corrupt_file)]
    assert [
        row.deviceid
        for row in DeviceStore(spark, f"{tmp_path}/enriched").read().collect()
    ] == ["007"]


@pytest.mark.parametrize("in_store", [True, False], ids=["store", "plain files"])
def test_device_split_across_valid_and_corrupt_files_is_complete_after_repair(
    spark, tmp_path, register_and_weather, in_store
):
    def append_readings(*rows):
        readings_df = make_readings(
            spark,
            *(
                {"seq": seq, "deviceid": device_id, "t1": seq}
                for seq, device_id in rows
            ),
        )
        if in_store:
            DeviceStore(spark, f"{tmp_path}/raw").append(readings_df)
        else:
            readings_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/raw")

    def run_enrichment():
        enrichment.enrich_new_devices(
            spark, f"{tmp_path}/raw", *register_and_weather, f"{tmp_path}/enriched"
        )
        return {
            row.seq: row.t1_roll_mean_1h
            for row in DeviceStore(spark, f"{tmp_path}/enriched").read().collect()
        }

    append_readings((1, "a"), (2, "a"))
    (corrupt_file,) = tmp_path.glob("raw/**/*.parquet")
    append_readings((3, "a"), (4, "b"))
    original_bytes = corrupt_file.read_bytes()
    corrupt_file.write_bytes(b"not Parquet")
    assert run_enrichment() == ({4: 4} if in_store else {3: 3, 4: 4})
    corrupt_file.write_bytes(original_bytes)
    assert run_enrichment() == {1: 1, 2: 1.5, 3: 2, 4: 4}
    append_readings((5, "b"))
    assert 5 not in run_enrichment()


def test_device_type_defaults_to_zero_only_when_file_lacks_column(spark, tmp_path):
    csv_with_device_type = (
        "deviceId,Timedate,deviceType\na,2025-01-01 00:00:00,7\nb,2025-01-01 00:00:00,"
    )
    input_dir = write_csv_files(
        tmp_path / "in",
        typed=csv_with_device_type,
        untyped=make_csv_chunk("c,2025-01-01 00:00:00,train,1,1,1"),
    )
    daily_df = daily_table.write_daily_table(spark, input_dir, f"{tmp_path}/daily")
    assert {row.deviceid: row.devicetype for row in daily_df.collect()} == {
        "a": 7,
        "b": None,
        "c": 0,
    }


def test_daily_table_is_not_written_without_timestamped_readings(spark, tmp_path):
    make_readings(spark, {}).write.parquet(f"{tmp_path}/in")
    assert daily_table.write_daily_table(
        spark, f"{tmp_path}/in", f"{tmp_path}/daily"
    ).isEmpty()
    assert not (tmp_path / "daily").exists()


def test_read_table_raises_on_missing_or_unreadable_input(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_table(spark, f"{tmp_path}/absent")
    with pytest.raises(UnreadableInputError, match="line 3"):
        read_table(
            spark,
            write_csv_files(tmp_path, devices="deviceId,latitude\na,1\nb,north\n"),
        )


def test_tolerant_scan_skips_only_malformed_file(spark, awkward_dir):
    valid_count_sql = """
        SELECT count(*) - count(DISTINCT file_name) AS n FROM chunk_lines
        WHERE line <> '' AND file_name LIKE '%.csv' AND file_name <> 'data_chunk_0004.csv'
    """
    assert (
        steps.csv_tolerant_scan(spark, awkward_dir).count()
        == run_sql(awkward_dir, valid_count_sql)["n"][0].as_py()
    )


def test_restore_dates_preserves_skipped_devices_and_is_idempotent(spark, tmp_path):
    legacy_dir = write_csv_files(
        tmp_path / "old", a="deviceId,hour\na,\na,\n", b="deviceId,hour\nb,23\n"
    )
    make_readings(
        spark,
        {"timedate": parse_timestamp("2025-01-01 09:00")},
        {"timedate": parse_timestamp("2025-01-01 08:00")},
    ).write.parquet(f"{tmp_path}/raw")
    enrichment.import_device_files(spark, legacy_dir, f"{tmp_path}/table")
    for _ in range(2):
        skipped_df = enrichment.restore_dates(
            spark, f"{tmp_path}/table", f"{tmp_path}/raw"
        )
        assert [tuple(row) for row in skipped_df.collect()] == [("b", "no_raw")]
        rows = (
            DeviceStore(spark, f"{tmp_path}/table").read().orderBy("row_pos").collect()
        )
        assert [row.hour for row in rows] == [8, 9, 23]
