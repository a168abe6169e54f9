"""Tests for enrichment, daily aggregation and model inputs against hand-computed expected values."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from gaugecast.operators.daily import aggregate_daily
from gaugecast.operators.examples import (
    STANDARD_FEATURES,
    one_hot_encode,
    reading_examples,
)
from gaugecast.operators.features import enrich_readings
from gaugecast.operators.scaling import Scaler
from gaugecast.scratch import create_small_df
from tests.helpers import parse_timestamp, make_readings, values


def enrich_with_single_station(spark, readings_df, temperatures):
    stations_df = create_small_df(
        spark, [("a", 1.0, 2.0)], "deviceid string, w_lat double, w_lon double"
    )
    weather_df = create_small_df(
        spark,
        [
            (row_id, 1.0, 2.0, datetime.date(2025, 1, day), temperature, 0.0)
            for row_id, (day, temperature) in enumerate(temperatures)
        ],
        "weather_row long, latitude double, longitude double, date date, "
        "temperature_2m_mean double, precipitation_sum double",
    )
    return enrich_readings(readings_df, stations_df, weather_df)


def compute_single_day_features(spark, *rows):
    records = (
        {"timedate": parse_timestamp(f"2025-01-01 {time}"), "t1": t1, "t2": t2}
        for time, t1, t2 in rows
    )
    (daily_row,) = aggregate_daily(make_readings(spark, *records)).collect()
    return daily_row


def test_rolling_weather_mean_weights_days_by_row_count(spark):
    timestamps = (
        parse_timestamp("2025-01-01") + datetime.timedelta(minutes=5 * i)
        for i in range(865)
    )
    readings_df = make_readings(
        spark,
        *({"timedate": timestamp, "t1": i} for i, timestamp in enumerate(timestamps)),
    )
    enriched_df = enrich_with_single_station(
        spark, readings_df, [(1, 10), (2, 20), (3, 30), (4, 40)]
    )
    rows = enriched_df.orderBy("seq").collect()
    assert rows[-1].weather_temperature_2m_mean_roll_3d == pytest.approx(17_310 / 864)
    assert [row.t1_lag_24h for row in rows[286:290]] == [None, None, 0, 1]
    assert reading_examples(enriched_df).features == STANDARD_FEATURES


def test_unknown_columns_pass_through_and_missing_measures_get_no_features(spark):
    readings_df = (
        make_readings(
            spark, {"timedate": parse_timestamp("2025-01-01"), "period": "val"}
        )
        .drop("x1")
        .withColumnsRenamed({"deviceid": "DEVICEID", "timedate": "Timedate"})
        .withColumns(
            {"flow.rate": F.lit(3), "latitude": F.lit(9.0), "remark": F.lit("text")}
        )
    )
    enriched_df = enrich_with_single_station(spark, readings_df, [(1, 10)])
    row = enriched_df.first().asDict()
    assert (
        row["flow.rate"],
        row["latitude"],
        row["latitude_weather"],
        row["deviceid"],
    ) == (3, 9, 1, "a")
    assert not [name for name in row if name.startswith("x1")]
    features = reading_examples(enriched_df).features
    assert "flow.rate" in features
    assert not {"remark", "x2_lag_24h", "x2_roll_mean_1h"} & set(features)


def test_slopes_use_row_position_within_hour_range(spark):
    daily_row = compute_single_day_features(
        spark,
        ("06:00", 2, 4),
        ("06:05", 4, 4),
        ("10:55", 9, 4),
        ("11:00", 100, 4),
        ("19:00", 5, 7),
    )
    assert (daily_row.t1_morning_rise_slope, daily_row.t1_evening_fall_slope) == (
        pytest.approx(3.5),
        0,
    )
    assert (
        daily_row.t1_daily_range,
        daily_row.t2_daily_drift,
        daily_row.t1_night_mean,
    ) == (98, 3, None)


def test_missing_value_propagates_to_slope_and_drift_but_not_range(spark):
    daily_row = compute_single_day_features(
        spark, ("18:00", 5, None), ("18:05", math.nan, 4), ("18:10", 2, 7)
    )
    assert (
        daily_row.t1_evening_fall_slope,
        daily_row.t2_daily_drift,
        daily_row.t1_daily_range,
    ) == (None, None, 3)


def test_opposite_infinities_average_to_null_and_arrival_order_breaks_ties(spark):
    daily_row = compute_single_day_features(
        spark, ("01:00", math.inf, 4), ("01:00", -math.inf, 7)
    )
    assert (
        daily_row.t1_night_mean,
        daily_row.t1_daily_range,
        daily_row.t2_daily_drift,
    ) == (None, math.inf, 3)


def test_missing_device_type_column_defaults_to_zero(spark):
    readings_df = make_readings(
        spark, {"timedate": parse_timestamp("2025-01-01")}
    ).drop("devicetype")
    assert aggregate_daily(readings_df).first().devicetype == 0


def test_one_hot_encoding_sorts_numerically_and_drops_first_category(spark):
    readings_df = make_readings(
        spark, *({"devicetype": device_type} for device_type in (10, 2, 7, None))
    )
    one_hot_cols = one_hot_encode(readings_df, "devicetype")
    assert list(one_hot_cols) == ["devicetype_7", "devicetype_10"]
    assert values(
        readings_df.withColumn("flags", F.array(*one_hot_cols.values())), "flags"
    ) == [[0, 1], [0, 0], [1, 0], [0, 0]]


def test_scaler_uses_population_stddev_and_only_centres_constant_columns(spark):
    readings_df = make_readings(
        spark, *({"t1": t1, "t2": t2} for t1, t2 in [(1, 5), (2, 5), (3, 5), (2, 7)])
    )
    scaled_df = Scaler.fit(readings_df.filter("seq < 3"), ["t1", "t2"]).transform(
        readings_df
    )
    assert values(scaled_df, "t1") == pytest.approx(
        [-1.224745, 0, 1.224745, 0], abs=1e-6
    )
    assert values(scaled_df, "t2") == [0, 0, 0, 2]


def test_merged_scalers_match_scaler_fitted_on_all_rows(spark):
    readings_df = make_readings(spark, *({"t1": i**2} for i in range(10)))
    full_scaler, left_scaler, right_scaler = (
        Scaler.fit(readings_df.filter(predicate), ["t1"])
        for predicate in ("true", "seq < 3", "seq >= 3")
    )
    merged = left_scaler.merge(right_scaler)
    assert (merged.n_rows, *merged.means, *merged.scales) == pytest.approx(
        (10, *full_scaler.means, *full_scaler.scales)
    )
