"""Tests that force large-table query plans on small inputs and check for identical results with less data movement."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugecast import files
from gaugecast.operators.clock_features import add_time_window_features
from gaugecast.operators.deliveries import get_latest_readings, filter_new_rows
from gaugecast.operators.features import READING_NUMBER
from gaugecast.plans import enrichment
from gaugecast.queries import features, features_sql, fleet_sql
from gaugecast.queries.fleet import FleetTables
from gaugecast.scratch import new_scratch_path, scratch_scope
from gaugecast.session import small_splits
from gaugecast.sources.stores import DeviceStore, Store
from gaugecast.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    parse_timestamp,
    list_parquet_files,
    get_final_plan,
    make_readings,
    run_sql,
    values,
    write_csv_files,
)


@pytest.fixture
def small_tasks(configure):
    configure("spark.gaugecast.taskRows", 400)
    configure("spark.gaugecast.smallFileBytes", 0)
    configure("spark.gaugecast.minBuckets", 3)


@pytest.fixture
def shuffled_by_stores(monkeypatch):
    """Record the number of rows shuffled by each store write."""
    counts, original_clustered = [], Store._clustered

    def clustered_spy(store, rows, folders, shuffle=True):
        counts.append(rows.count() if shuffle else 0)
        return original_clustered(store, rows, folders, shuffle)

    monkeypatch.setattr(Store, "_clustered", clustered_spy)
    return counts


def get_compression_codecs(paths):
    return {path.split(".")[-2] for path in paths}


def find_exchanges(df):
    return re.findall(r"\bExchange .*", get_final_plan(df))


def test_time_window_features_shuffle_unskewed_series_once(spark):
    timestamps = [
        "2025-01-01 08:00",
        "2025-01-01 08:00",
        "2025-01-01 08:30",
        "2025-01-01 09:00",
        "2025-01-02 08:00",
    ]
    features_df = add_time_window_features(
        make_readings(
            spark,
            *(
                {"timedate": parse_timestamp(timestamp), "t1": t1}
                for t1, timestamp in enumerate(timestamps)
            ),
        )
    )
    assert len(find_exchanges(features_df)) == 1
    assert values(features_df, "t1_mean_1h") == [0.5, 0.5, 1, 2.5, 4]
    assert values(features_df, "t1_day_before") == [None, None, None, None, 1]


def test_time_window_features_handle_series_exceeding_task_row_limit(
    spark, small_tasks, awkward_dir
):
    features_df = features.clock_time_features(spark, awkward_dir)
    assert_same_rows(features_df, run_sql(awkward_dir, features_sql.CLOCK_FEATURES))


def test_filter_new_rows_does_not_shuffle_incoming_batch(spark):
    batch_df = make_readings(
        spark, *({"seq": seq} for seq in (1, 2, 2, 3, 3, 4, None, None))
    )
    new_df = filter_new_rows(
        batch_df, make_readings(spark, {"seq": 1}, {"seq": 3}, {"seq": None})
    )
    assert find_exchanges(new_df) == []
    assert values(new_df, "seq") == [None, 2, 4]


def test_csv_read_keeps_only_parsed_rows_in_scratch(spark, tmp_path):
    with scratch_scope(spark):
        df = read_table(spark, write_csv_files(tmp_path, a="deviceId,x2\na,1\n"))
        scratch_dir = df.inputFiles()[0].rsplit("/", 2)[0]
        assert len(files.find(spark, scratch_dir, "*")) == 1
        assert df.collect() == [("a", 1)]


@pytest.mark.parametrize(("small_file_bytes", "shuffled"), [(0, 1), (1_000_000, 3)])
def test_upsert_shuffles_unchanged_rows_only_from_small_files(
    spark, configure, shuffled_by_stores, tmp_path, small_file_bytes, shuffled
):
    configure("spark.gaugecast.smallFileBytes", small_file_bytes)
    store = DeviceStore(spark, str(tmp_path), buckets=1)
    store.append(
        make_readings(spark, *({"deviceid": device_id, "x1": 1} for device_id in "abc"))
    )
    store.upsert(make_readings(spark, {"deviceid": "b", "x1": 2}), ["deviceid"])
    assert shuffled_by_stores == [3, shuffled]
    assert values(store.read(), "x1", order="deviceid") == [1, 2, 1]


def test_weather_too_large_to_broadcast_uses_shuffled_hash_join(
    spark, configure, small_tasks, awkward_dir
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    enriched_df = FleetTables(spark, awkward_dir).enriched()
    plan_above_join, plan_below_join = get_final_plan(enriched_df).split(
        "ShuffledHashJoin", 1
    )
    assert "Window" in plan_above_join
    assert "Exchange" not in plan_above_join
    assert "REPARTITION_BY_NUM" in re.search(r"Exchange .*", plan_below_join)[0]
    assert_same_rows(
        enriched_df.drop(READING_NUMBER),
        run_sql(awkward_dir, fleet_sql.ENRICHED_READINGS),
    )


def test_duplicates_with_skewed_timestamp_are_preaggregated(spark, small_tasks):
    latest_df = get_latest_readings(
        make_readings(spark, *[{"timedate": parse_timestamp("1970-01-01")}] * 1_000),
        F.lit(0),
    )
    assert any("timedate" in exchange for exchange in find_exchanges(latest_df))
    assert latest_df.select("seq", "n_copies").collect() == [(999, 1_000)]


def test_enriched_table_uses_bounded_tasks_zstd_and_delta_encoding(
    spark, small_tasks, awkward_dir, tmp_path
):
    fleet = FleetTables(spark, awkward_dir)
    assert (
        fleet.enriched().rdd.getNumPartitions()
        >= fleet.readings().dropna(subset="deviceid").count() / 400
    )
    enrichment.enrich_new_devices(
        spark, *fleet.paths("readings", "devices", "weather"), str(tmp_path)
    )
    seq_column_chunks = [
        pq.ParquetFile(path).metadata.row_group(0).column(0)
        for path in list_parquet_files(tmp_path)
    ]
    assert {
        (chunk.compression, "DELTA_BINARY_PACKED" in chunk.encodings)
        for chunk in seq_column_chunks
    } == {("ZSTD", True)}


def test_small_splits_restores_session_config_and_respects_explicit_size(
    spark, configure
):
    config_key = "spark.sql.files.maxPartitionBytes"
    with small_splits(spark):
        assert spark.conf.get(config_key) == "16m"
    assert spark.conf.get(config_key, None) is None
    configure(config_key, "1g")
    with small_splits(spark):
        assert spark.conf.get(config_key) == "1g"
    assert spark.conf.get(config_key) == "1g"


def test_standardize_per_device_materializes_rows_with_zstd(spark, awkward_dir):
    paths = features.standardize_per_device(spark, awkward_dir).inputFiles()
    assert get_compression_codecs(path for path in paths if "/table-" in path) == {
        "zstd"
    }
