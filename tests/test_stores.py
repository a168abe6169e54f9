"""Tests that stores preserve IDs, rewrite only changed data, and recover from a crash at any step."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugecast import files
from gaugecast.errors import ColumnTypeError, MissingInputError
from gaugecast.sources.stores import DeviceStore, Store
from tests.helpers import crashing, list_parquet_files, make_readings


def levels(spark, **x1_by_device):
    return make_readings(
        spark,
        *({"deviceid": deviceid, "x1": x1} for deviceid, x1 in x1_by_device.items()),
    )


def read_stored_x1_values(spark, path):
    return sorted(
        (row.deviceid, row.x1) for row in DeviceStore(spark, str(path)).read().collect()
    )


def add_up(stored, incoming):
    return stored.unionByName(incoming).groupBy("deviceid").agg(F.sum("x1").alias("x1"))


def test_interrupted_append_is_not_visible_and_retry_is_idempotent(spark, tmp_path):
    with crashing(Store, "_commit"):
        DeviceStore(spark, str(tmp_path)).append(levels(spark, a=1, b=2), change=0)
    with pytest.raises(MissingInputError):
        DeviceStore(spark, str(tmp_path)).read()
    for _ in range(2):
        DeviceStore(spark, str(tmp_path)).append(levels(spark, a=1), change=0)
    assert read_stored_x1_values(spark, tmp_path) == [("a", 1)]


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    store = DeviceStore(spark, str(tmp_path), buckets=64)
    store.append(levels(spark, a=1, b=2))
    store.append(levels(spark, c=3))
    files_before = list_parquet_files(tmp_path)
    store.upsert(levels(spark, a=10, d=4), ["deviceid"])
    assert read_stored_x1_values(spark, tmp_path) == [
        ("a", 10),
        ("b", 2),
        ("c", 3),
        ("d", 4),
    ]
    assert len(files_before - list_parquet_files(tmp_path)) == 1
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_upsert_of_new_keys_does_not_rewrite_existing_files(spark, tmp_path):
    store = DeviceStore(spark, str(tmp_path), buckets=1)
    store.append(levels(spark, a=1))
    files_before = list_parquet_files(tmp_path)
    store.upsert(levels(spark, b=2), ["deviceid"])
    assert read_stored_x1_values(spark, tmp_path) == [("a", 1), ("b", 2)]
    assert files_before < list_parquet_files(tmp_path)


def test_upsert_does_not_expose_uncommitted_append(spark, tmp_path):
    DeviceStore(spark, str(tmp_path), buckets=64).append(levels(spark, a=1))
    with crashing(Store, "_commit"):
        DeviceStore(spark, str(tmp_path)).append(levels(spark, b=2))
    DeviceStore(spark, str(tmp_path)).upsert(levels(spark, c=3), ["deviceid"])
    assert read_stored_x1_values(spark, tmp_path) == [("a", 1), ("c", 3)]


def test_append_rejects_column_type_change(spark, tmp_path):
    store = DeviceStore(spark, str(tmp_path))
    store.append(levels(spark, a=1))
    with pytest.raises(ColumnTypeError, match="x1"):
        store.append(levels(spark, b=2).withColumn("x1", F.lit("high")))
    assert read_stored_x1_values(spark, tmp_path) == [("a", 1)]


@pytest.mark.parametrize(
    ("method", "on_call", "visible"),
    [("_commit", 1, 1), ("_publish", 2, 11), ("_commit", 2, 11)],
    ids=["while staging", "before publishing", "after publishing"],
)
def test_interrupted_merge_is_applied_exactly_once_after_retry(
    spark, tmp_path, method, on_call, visible
):
    def merge():
        DeviceStore(spark, str(tmp_path)).upsert(
            levels(spark, a=10), ["deviceid"], add_up, change=1
        )

    DeviceStore(spark, str(tmp_path), buckets=1).append(levels(spark, a=1, b=2))
    with crashing(Store, method, on_call):
        merge()
    assert read_stored_x1_values(spark, tmp_path) == [("a", visible), ("b", 2)]
    merge()
    assert read_stored_x1_values(spark, tmp_path) == [("a", 11), ("b", 2)]


def test_skewed_device_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id AS seq", "'gateway' AS deviceid"
    )
    DeviceStore(spark, str(tmp_path)).append(skewed_df)
    assert len(list_parquet_files(tmp_path)) >= 4


def test_reopened_store_keeps_original_partition_layout(spark, tmp_path):
    DeviceStore(spark, str(tmp_path)).append(levels(spark, a=1, b=2))
    reopened_store = DeviceStore(spark, str(tmp_path), buckets=3, months_of="timedate")
    reopened_store.upsert(levels(spark, a=10), ["deviceid"])
    assert reopened_store.is_kept_by_device
    assert read_stored_x1_values(spark, tmp_path) == [("a", 10), ("b", 2)]


def test_latest_checkpoint_entry_is_found_without_listing_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(files, "find")
    checkpoint_log = files.CheckpointLog(spark, str(tmp_path / "journal"))
    assert checkpoint_log.latest_without_gaps() is None
    for version in range(1, 19):
        checkpoint_log.write(version, {"version": version})
        assert checkpoint_log.latest_without_gaps() == {"version": version}
    assert not DeviceStore(spark, str(tmp_path / "store")).batches
