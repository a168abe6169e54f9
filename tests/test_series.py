"""Tests that per-block windows match a window over the full series and that blocks stay small under skew."""

import datetime
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from gaugecast.operators.rolling import find_columns_with_extremes, trailing_mean
from gaugecast.operators.series import (
    BLOCK_COL,
    OFFSET_COL,
    block_window,
    split_into_blocks,
    add_global_row_index,
    drop_block_context,
)
from gaugecast.schema import TIME_ORDER
from gaugecast.scratch import create_small_df
from tests.helpers import parse_timestamp, make_readings, values

MINUTES = st.one_of(st.none(), st.integers(0, 3), st.integers(-(10**7), 10**7))


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.tuples(st.sampled_from("aaab"), MINUTES), min_size=60, max_size=120),
    st.integers(1, 30),
)
def test_block_windows_match_sorted_series(spark, configure, samples, look_back):
    configure("spark.gaugecast.minBlockRows", 8)
    start = parse_timestamp("2025-01-01")
    rows = [
        {
            "deviceid": deviceid,
            "timedate": (
                None if minutes is None else start + datetime.timedelta(minutes=minutes)
            ),
        }
        for deviceid, minutes in samples
    ]
    expected = {}
    for deviceid in "ab":
        series = [seq for seq, row in enumerate(rows) if row["deviceid"] == deviceid]
        series.sort(key=lambda seq: rows[seq]["timedate"] or datetime.datetime.max)
        for index, seq in enumerate(series):
            expected[seq] = (
                index + 1,
                series[index - look_back] if index >= look_back else None,
            )

    window = block_window(TIME_ORDER)
    blocks = split_into_blocks(
        make_readings(spark, *rows), TIME_ORDER, look_back
    ).withColumns(
        {
            "position": F.col(OFFSET_COL) + F.row_number().over(window),
            "earlier": F.lag("seq", look_back).over(window),
        }
    )
    actual = sorted(
        (row.seq, (row.position, row.earlier))
        for row in drop_block_context(blocks).collect()
    )
    assert actual == sorted(expected.items())


@pytest.mark.parametrize("hot_seconds", ["id", "0", "NULL", "if(id = 0, -1e9, id % 5)"])
def test_block_size_is_bounded_under_device_skew(spark, hot_seconds):
    readings = spark.range(96_000).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, 'gateway', string(id % 500)) AS deviceid",
        f"timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, 0, if(id % 3 = 0, {hot_seconds}, id)) AS timedate",
    )
    block_sizes = (
        split_into_blocks(readings, TIME_ORDER, look_back=100)
        .groupBy("deviceid", BLOCK_COL)
        .count()
    )
    max_block_rows, total_rows = block_sizes.agg(F.max("count"), F.sum("count")).first()
    assert max_block_rows < 4_000
    assert total_rows < 96_000 * 1.05


def test_global_row_index_follows_sort_order(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = [f"{i * 7919 % 1000}ż" for i in range(1000)]
    indexed_df = add_global_row_index(
        create_small_df(spark, zip(names), "name string"), ["name"], "place"
    )
    assert sorted((row.place, row.name) for row in indexed_df.collect()) == list(
        enumerate(sorted(names))
    )


def compute_rolling_means(spark, t1_values, window_size):
    readings = make_readings(spark, *({"t1": value} for value in t1_values))
    window = Window.partitionBy("deviceid").orderBy("seq")
    totals, mean = trailing_mean(
        "t1", window_size, window, find_columns_with_extremes(readings, ["t1"])
    )
    return values(readings.withColumns(totals).withColumn("mean", mean), "mean")


def test_trailing_mean_skips_missing_and_infinite_values(spark):
    assert compute_rolling_means(
        spark, [None, 1, math.inf, 3, math.nan, None, 8, 2], 2
    ) == [None, 1, 1, 3, 3, None, 8, 5]


def test_trailing_mean_is_unaffected_by_extreme_value_outside_frame(spark):
    means = compute_rolling_means(spark, [1e300, *[0.1] * 900], 864)
    assert means[863] == pytest.approx(1e300 / 864)
    assert means[864:] == pytest.approx([0.1] * 37)
