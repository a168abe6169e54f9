"""Exact nearest-station search by Euclidean distance in degrees, without cross joining locations and stations."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gaugecast.functions.values import with_optimizer_barrier, is_finite
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.scratch import materialize
from gaugecast.session import get_setting

COORDINATES = ("latitude", "longitude")

_GRID_SIDE = 8
_STATIONS_PER_CELL = 96


def has_valid_coordinates() -> Column:
    """Return a condition that is true when both latitude and longitude are finite."""
    return is_finite("latitude") & is_finite("longitude")


def distinct_stations(weather_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the distinct finite coordinate pairs as `w_lat` and `w_lon`, per group of the `within` columns."""
    return (
        weather_df.filter(has_valid_coordinates())
        .select(*within, *COORDINATES)
        .toDF(*within, "w_lat", "w_lon")
        .distinct()
    )


def add_nearest_station(
    locations_df: DataFrame, stations_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add the `w_lat`, `w_lon` and `distance` of each location's nearest station, with no distance limit.

    Both DataFrames must have latitude and longitude columns. Only stations that match the location on the `within`
    columns are candidates. Ties are broken by lowest latitude, then longitude. The new columns are null for
    locations without finite coordinates or without a candidate station.
    """
    stations_df = distinct_stations(stations_df, within)
    scan_limit = get_setting(locations_df.sparkSession, "stationScanLimit")
    if (
        not within
        and 0
        < len(station_rows := stations_df.limit(scan_limit + 1).collect())
        <= scan_limit
    ):
        matched_df = locations_df.withColumn(
            "_best",
            with_optimizer_barrier(
                F.when(has_valid_coordinates(), _pick_nearest_station(station_rows))
            ),
        )
    else:
        location_keys = [*within, *COORDINATES]
        nearest_df = _search_grid(
            locations_df.filter(has_valid_coordinates())
            .select(*location_keys)
            .distinct(),
            stations_df,
            list(within),
        )
        matched_df = locations_df.join(
            broadcast_if_small(nearest_df), location_keys, "left"
        )
    return matched_df.select(
        *locations_df.columns,
        "_best.w_lat",
        "_best.w_lon",
        F.sqrt("_best.squared").alias("distance"),
    )


def _squared_distance(latitude: Column, longitude: Column) -> Column:
    delta_lat = F.col("latitude") - latitude
    delta_lon = F.col("longitude") - longitude
    return delta_lat * delta_lat + delta_lon * delta_lon


def _station_sort_key(latitude: Column, longitude: Column) -> Column:
    """Build a struct that orders stations by distance, breaking ties by latitude, then longitude."""
    squared_distance = _squared_distance(latitude, longitude)
    return F.struct(
        squared_distance.alias("squared"),
        latitude.alias("w_lat"),
        longitude.alias("w_lon"),
    )


def _pick_nearest_station(stations: list[Row]) -> Column:
    """Select each row's nearest station from a small literal array, avoiding a join or shuffle."""
    station_array = F.from_json(F.lit(json.dumps(stations)), "array<array<double>>")
    return F.array_min(
        F.transform(
            station_array, lambda station: _station_sort_key(station[0], station[1])
        )
    )


def _search_grid(
    locations_df: DataFrame, stations_df: DataFrame, within: list[str]
) -> DataFrame:
    """Find each location's nearest station by branch and bound over successively finer grids.

    Each location starts at a root cell containing all stations. Cells over capacity are subdivided, and each location
    keeps only the child cells that could still contain its nearest station. The number of iterations is
    logarithmic in the number of stations, and distant locations cost no more than nearby ones.
    """
    location_keys = locations_df.columns
    cell_keys = [*within, "_cell"]
    stations_df = materialize(stations_df.withColumn("_cell", F.lit("")))
    candidates_df = materialize(locations_df.withColumn("_cell", F.lit("")))
    boxes_df = broadcast_if_small(_bounding_boxes(stations_df, cell_keys))
    while not boxes_df.filter(F.col("_stations") > _STATIONS_PER_CELL).isEmpty():
        stations_df = materialize(
            stations_df.join(boxes_df, cell_keys).select(
                *within,
                "w_lat",
                "w_lon",
                F.col("_cell").alias("_parent"),
                _subdivide_cell().alias("_cell"),
            )
        )
        boxes_df = broadcast_if_small(
            _bounding_boxes(stations_df, [*cell_keys, "_parent"])
        )
        child_cells_df = candidates_df.withColumnRenamed("_cell", "_parent").join(
            boxes_df, [*within, "_parent"]
        )
        candidates_df = _prune_cells(child_cells_df, location_keys)
    nearest_station = F.min(_station_sort_key(F.col("w_lat"), F.col("w_lon")))
    return (
        candidates_df.join(stations_df, cell_keys)
        .groupBy(*location_keys)
        .agg(nearest_station.alias("_best"))
    )


def _bounding_boxes(stations_df: DataFrame, cell_keys: list[str]) -> DataFrame:
    return stations_df.groupBy(*cell_keys).agg(
        F.count("*").alias("_stations"),
        F.min("w_lat").alias("_south"),
        F.max("w_lat").alias("_north"),
        F.min("w_lon").alias("_west"),
        F.max("w_lon").alias("_east"),
    )


def _subdivide_cell() -> Column:
    """Return a station's child cell in a grid over its cell's bounding box, or the same cell if within capacity."""

    def grid_index(value_col: str, min_col: str, max_col: str) -> Column:
        # Halve before subtracting so that the bounding box width cannot overflow.
        fraction = F.try_divide(
            F.col(value_col) / 2 - F.col(min_col) / 2,
            F.col(max_col) / 2 - F.col(min_col) / 2,
        )
        is_max = F.col(value_col) == F.col(max_col)
        return F.when(is_max, _GRID_SIDE - 1).otherwise(
            F.floor(F.coalesce(fraction, F.lit(0)) * _GRID_SIDE)
        )

    child_cell = F.concat_ws(
        ".",
        "_cell",
        grid_index("w_lat", "_south", "_north"),
        grid_index("w_lon", "_west", "_east"),
    )
    return F.when(F.col("_stations") > _STATIONS_PER_CELL, child_cell).otherwise(
        F.col("_cell")
    )


def _prune_cells(cells_df: DataFrame, location_keys: list[str]) -> DataFrame:
    """Drop cells whose minimum distance exceeds the upper bound on the distance to the location's nearest station."""
    south, north, west, east = (
        F.col(side) for side in ("_south", "_north", "_west", "_east")
    )
    lower_bound = _squared_distance(
        F.greatest(south, F.least(north, "latitude")),
        F.greatest(west, F.least(east, "longitude")),
    )
    # Every side of a bounding box touches a station, which is no farther away than that side's far corner.
    corner_distances = [
        _squared_distance(*corner)
        for corner in ((south, west), (south, east), (north, east), (north, west))
    ]
    upper_bound = F.least(
        *(
            F.greatest(corner_distances[side - 1], corner_distances[side])
            for side in range(4)
        )
    )
    bounds_df = cells_df.select(
        *location_keys,
        "_cell",
        lower_bound.alias("_at_least"),
        upper_bound.alias("_at_most"),
    )
    bounds_df = bounds_df.withColumn(
        "_sure", F.min("_at_most").over(Window.partitionBy(*location_keys))
    )
    return bounds_df.filter(F.col("_at_least") <= F.col("_sure")).select(
        *location_keys, "_cell"
    )
