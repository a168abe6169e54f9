"""Tests for physical plan properties that determine whether jobs scale on a cluster."""

import re
from unittest import mock

import pytest

from gaugecast import files, scratch
from gaugecast.operators.daily import aggregate_daily
from gaugecast.operators.features import enrich_readings
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.queries import features
from gaugecast.queries.fleet import FleetTables
from gaugecast.session import run_concurrently
from gaugecast.sources.tables import read_table
from tests.helpers import get_final_plan


def test_daily_features_shuffles_readings_once_without_python_udfs(spark, small_dir):
    plan = get_final_plan(features.daily_features(spark, small_dir))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(deviceid#\d+, _block", plan)) == 1
    )
    assert "partial_avg" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert "x1#" not in plan


def test_enrichment_scans_readings_twice(spark, medium_dir):
    fleet = FleetTables(spark, medium_dir)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    readings = fleet.readings()
    enriched = enrich_readings(
        readings.mapInArrow(count_rows, readings.schema),
        fleet.stations(),
        fleet.table("weather"),
    )
    enriched.write.format("noop").mode("overwrite").save()
    assert rows_scanned.value == 2 * readings.count()


def test_stored_enriched_readings_aggregate_without_extra_shuffle_or_window(
    spark, small_dir
):
    plan = get_final_plan(
        aggregate_daily(
            read_table(spark, FleetTables(spark, small_dir).store_enriched())
        )
    )
    assert "Window" not in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_avg")


def test_lookup_uses_broadcast_join_when_small_and_skew_join_otherwise(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 10 < 9, 0, id) AS key", "id"
    )
    lookup_df = skewed_df.groupBy("key").count()
    assert "BroadcastHashJoin" in get_final_plan(
        skewed_df.join(broadcast_if_small(lookup_df), "key", "left")
    )

    configure("spark.gaugecast.broadcastRows", 1_000)
    assert "ShuffledHashJoin(skew=true)" in get_final_plan(
        skewed_df.join(broadcast_if_small(lookup_df), "key", "left")
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    (path,) = scratch.materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_cleans_up_files_from_all_threads(spark):
    with scratch.scratch_scope(spark):
        (df,) = run_concurrently(spark, lambda: scratch.materialize(spark.range(1)))
        path = df.inputFiles()[0]
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_spark, "table")
