"""Tests that writing enriched rows reuses the sort order produced by the window functions."""

import re
from unittest import mock

import pyarrow.parquet as pq
import pytest

from gaugecast.plans.enrichment import enrich_new_devices
from gaugecast.queries.fleet import FleetTables
from gaugecast.sources.stores import PARTITION_COL, Store
from tests.helpers import list_parquet_files, get_final_plan


@pytest.mark.parametrize("task_rows", [2_000, 500_000])
def test_enriched_rows_are_written_in_time_order_without_extra_sort(
    spark, configure, awkward_dir, tmp_path, task_rows
):
    configure("spark.gaugecast.taskRows", task_rows)
    configure("spark.gaugecast.minBuckets", 3)
    with mock.patch.object(
        Store, "_start_next_batch", autospec=True, side_effect=Store._start_next_batch
    ) as write_spy:
        enrich_new_devices(
            spark,
            *FleetTables(spark, awkward_dir).paths("readings", "devices", "weather"),
            str(tmp_path),
        )
    written_df = write_spy.call_args.args[1].sortWithinPartitions(PARTITION_COL)
    assert re.search(r"\b(Sort|Window) \[", get_final_plan(written_df))[1] == "Window"

    sort_cols = ["deviceid", "timedate", "seq", "weather_row"]
    parts = [
        pq.read_table(path, columns=sort_cols, partitioning=None)
        for path in list_parquet_files(tmp_path)
    ]
    assert len(parts) > 1
    assert all(
        part == part.sort_by([(name, "ascending") for name in sort_cols])
        for part in parts
    )
