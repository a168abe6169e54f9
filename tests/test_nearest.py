"""Tests comparing both nearest-station search strategies with brute-force results."""

import math
import random

import pytest

from gaugecast.operators.nearest import add_nearest_station
from gaugecast.scratch import create_small_df

LOCATION_SCHEMA = "latitude double, longitude double"


def collect_nearest_stations(spark, locations, stations):
    matched_df = add_nearest_station(
        create_small_df(spark, locations, LOCATION_SCHEMA),
        create_small_df(spark, stations, LOCATION_SCHEMA),
    )
    return {
        (row.latitude, row.longitude): (row.w_lat, row.w_lon)
        for row in matched_df.collect()
    }


@pytest.fixture(params=[0, 10_000], ids=["grid search", "short list"])
def either_way(request, configure):
    configure("spark.gaugecast.stationScanLimit", request.param)


@pytest.mark.usefixtures("either_way")
def test_matches_brute_force_with_clusters_outliers_and_ties(spark):
    rng = random.Random(1)
    stations = [
        (50 + lat_step / 4, 20 + lon_step / 4)
        for lat_step in range(20)
        for lon_step in range(20)
    ]
    stations += [(rng.gauss(52, 1e-4), rng.gauss(21, 1e-4)) for _ in range(300)] + [
        (1e6, -1e6)
    ]
    locations = [
        (50 + rng.randrange(40) / 8, 20 + rng.randrange(40) / 8) for _ in range(100)
    ]
    locations += [(rng.gauss(52, 1e-3), rng.gauss(21, 1e-3)) for _ in range(50)] + [
        (0, 0),
        (21, 52.125),
        (9e5, 0),
    ]

    def brute_force_nearest(lat, lon):
        return min(
            stations,
            key=lambda station: (
                (lat - station[0]) ** 2 + (lon - station[1]) ** 2,
                station,
            ),
        )

    assert collect_nearest_stations(spark, locations, stations) == {
        location: brute_force_nearest(*location) for location in locations
    }


@pytest.mark.usefixtures("either_way")
def test_distance_is_euclidean_in_degrees_and_requires_finite_coordinates(spark):
    actual = collect_nearest_stations(
        spark,
        [(60, 0), (None, 0), (math.inf, 0)],
        [(61, 0), (60, 1.5), (math.nan, 0), (60, None)],
    )
    assert actual == {
        (60, 0): (61, 0),
        (None, 0): (None, None),
        (math.inf, 0): (None, None),
    }


def test_empty_station_table_yields_null_matches(spark):
    assert collect_nearest_stations(spark, [(1, 2)], []) == {(1, 2): (None, None)}


def test_matches_only_stations_in_same_group(spark):
    schema = f"day int, {LOCATION_SCHEMA}"
    stations = [
        (day, float(lat), 0.0)
        for day in (1, 2)
        for lat in range(200)
        if lat % 2 == day % 2
    ]
    locations_df = create_small_df(
        spark, [(day, 100.2, 5.0) for day in (1, 2, 3)], schema
    )
    matched_df = add_nearest_station(
        locations_df, create_small_df(spark, stations, schema), within=["day"]
    )
    assert {row.day: row.w_lat for row in matched_df.collect()} == {
        1: 101,
        2: 100,
        3: None,
    }
