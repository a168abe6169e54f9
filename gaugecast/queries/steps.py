"""Individual pipeline steps, each run on the full tables so that it can be inspected in isolation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.functions import clock, csv_text
from gaugecast.functions.values import (
    finite_or_zero,
    replace_nan_with_null,
    nan_to_null,
)
from gaugecast.models.boosting import DAILY_TREES, fit_trees
from gaugecast.models.linear import forecast_from_temperature
from gaugecast.models.network_training import READING_NETWORK, fit_network
from gaugecast.models.scoring import monthly_forecast, row_predictions
from gaugecast.operators import nearest
from gaugecast.operators.daily import aggregate_daily
from gaugecast.operators.deliveries import filter_new_rows
from gaugecast.operators.examples import one_hot_encode, period_role, reading_examples
from gaugecast.operators.features import add_measure_history
from gaugecast.operators.lookup import (
    broadcast_if_small,
    semi_join_devices,
    anti_join_devices,
)
from gaugecast.operators.series import add_series_row_number
from gaugecast.operators.weather import attach_weather
from gaugecast.plans.file_exports import device_label
from gaugecast.plans.forecasts import export_forecast
from gaugecast.queries.fleet import FleetTables
from gaugecast.schema import (
    DAY_KEY,
    MEASURES,
    MONTH_KEY,
    READING_FIELDS,
    TIME_ORDER,
    conform_to_schema,
    filter_has_device_id,
)
from gaugecast.scratch import new_scratch_path
from gaugecast.sources.chunks import read_chunks
from gaugecast.sources.csv_files import LINE_KEY, get_field, is_malformed
from gaugecast.sources.exports import read_csv, write_csv
from gaugecast.sources.tables import read_table, run_skipping_corrupt_files


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather table to CSV and read it back, resolving column types from the header."""
    output_dir = new_scratch_path(spark, "weather")
    write_csv(FleetTables(spark, data_dir).table("weather"), output_dir)
    return read_table(spark, output_dir)


def csv_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines of files matching the chunk name pattern, with file name and line number."""
    return read_chunks(
        spark, FleetTables(spark, data_dir).lay_out_chunks()
    ).records.select(*LINE_KEY, "line")


def csv_tolerant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings from all delivered CSV files, skipping an entire file if any of its lines is corrupt."""
    readings_df = run_skipping_corrupt_files(
        spark,
        FleetTables(spark, data_dir).lay_out_chunks(),
        lambda source: source.rows,
        arrival=None,
    )
    return conform_to_schema(
        readings_df, required=(), defaults=dict.fromkeys(READING_FIELDS)
    ).select(*READING_FIELDS)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the linear forecast to a single sorted CSV file and read it back."""
    path = f"{new_scratch_path(spark, 'export')}/forecast.csv"
    export_forecast(
        forecast_from_temperature(FleetTables(spark, data_dir).readings()), path
    )
    return read_csv(spark, path).fillna({"deviceid": ""})


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk file's column names, with the case of the two key columns normalized."""
    return read_chunks(spark, FleetTables(spark, data_dir).lay_out_chunks()).headers


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of every well-formed chunk line."""
    records_df = read_chunks(
        spark, FleetTables(spark, data_dir).lay_out_chunks()
    ).records
    raw_df = records_df.filter(~is_malformed()).select(
        *LINE_KEY, get_field("Timedate").alias("written")
    )
    return raw_df.withColumn(
        "timedate", csv_text.parse(F.col("written"), "timestamp_ntz")
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the undated rows have their key column, and add any missing optional columns."""
    undated_df = FleetTables(spark, data_dir).table("undated_rows")
    return conform_to_schema(
        undated_df, required=["deviceid"], defaults={"devicetype": 0, "timedate": None}
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the initial and late-arriving readings, keeping duplicates."""
    fleet = FleetTables(spark, data_dir)
    return replace_nan_with_null(
        fleet.readings().unionByName(fleet.table("late_readings"))
    )


def union_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the readings and undated rows by name, filling missing columns with null."""
    fleet = FleetTables(spark, data_dir)
    return replace_nan_with_null(
        fleet.readings().unionByName(
            fleet.table("undated_rows"), allowMissingColumns=True
        )
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a non-null device ID."""
    return replace_nan_with_null(
        filter_has_device_id(FleetTables(spark, data_dir).readings())
    )


def raw_present_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undated rows that are eligible for repair because their device has raw readings."""
    fleet = FleetTables(spark, data_dir)
    return replace_nan_with_null(
        semi_join_devices(fleet.table("undated_rows"), fleet.readings())
    )


def pending_devices_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated late readings from new devices, which a resumed enrichment would process."""
    fleet = FleetTables(spark, data_dir)
    new_readings_df = filter_has_device_id(
        filter_new_rows(fleet.table("late_readings"), fleet.readings())
    )
    return replace_nan_with_null(anti_join_devices(new_readings_df, fleet.readings()))


def distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct weather station coordinates."""
    return nearest.distinct_stations(FleetTables(spark, data_dir).table("weather"))


def station_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each reading's weather station, returning null for unknown devices."""
    fleet = FleetTables(spark, data_dir)
    return (
        fleet.readings()
        .select("deviceid", "seq")
        .join(broadcast_if_small(fleet.stations()), "deviceid", "left")
    )


def weather_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join readings to weather on station and date."""
    fleet = FleetTables(spark, data_dir)
    return attach_weather(
        drop_null_keys(spark, data_dir), fleet.stations(), fleet.table("weather")
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's calendar date."""
    return _select_reading_columns(spark, data_dir, date=clock.to_calendar_date())


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's year, month, day and hour."""
    return _select_reading_columns(spark, data_dir, **clock.calendar_parts())


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's day of the week (Monday = 0)."""
    return _select_reading_columns(spark, data_dir, **clock.calendar_features()).select(
        "seq", "dayofweek"
    )


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings taken on a weekend."""
    return _select_reading_columns(spark, data_dir, is_weekend=clock.weekend_flag())


def cyclic_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each reading's hour as sine and cosine, so that hour 23 is adjacent to hour 0."""
    return _select_reading_columns(spark, data_dir, **clock.calendar_features()).select(
        "seq", "hour_sin", "hour_cos"
    )


def day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's day part: night, morning, noon or evening."""
    return _select_reading_columns(
        spark, data_dir, day_part=clock.day_part(F.hour("timedate"))
    )


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading's timestamp for the per-device export."""
    return _select_reading_columns(spark, data_dir, written=clock.format_time())


def sanitize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's sanitized device ID, used as its export label."""
    return _select_reading_columns(spark, data_dir, label=device_label())


def split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to a dataset split using the date cutoffs."""
    return _select_reading_columns(
        spark, data_dir, split_group=clock.split_by_date("timedate")
    )


def replace_infinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace infinite measure values with 0, leaving missing values as null."""
    measures = {
        name: F.when(nan_to_null(name).isNotNull(), finite_or_zero(name))
        for name in MEASURES
    }
    return _select_reading_columns(spark, data_dir, **measures)


def cast_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the measures to float32, the precision used for neural network training."""
    return _select_reading_columns(
        spark, data_dir, **{name: nan_to_null(name).cast("float") for name in MEASURES}
    )


def reading_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's row number within its device's time series."""
    return add_series_row_number(
        drop_null_keys(spark, data_dir), TIME_ORDER, "position"
    ).select("seq", "deviceid", "position")


def rolling_mean_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's rolling mean over the device's last 12 readings."""
    return _select_by_regex(
        add_measure_history(FleetTables(spark, data_dir).readings()),
        ["seq"],
        ".*_roll_mean_1h",
    )


def lag_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure lagged by 288 readings."""
    return _select_by_regex(
        add_measure_history(FleetTables(spark, data_dir).readings()),
        ["seq"],
        ".*_lag_24h",
    )


def weather_rolling_mean_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather measure's rolling mean over the device's last 864 rows."""
    return _select_by_regex(
        FleetTables(spark, data_dir).enriched(), ["seq", "weather_row"], ".*_roll_3d"
    )


def daily_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean target per device-day."""
    return _select_daily_columns(spark, data_dir, "x2_mean")


def daily_first_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device type and period label of the first reading per device-day."""
    return _select_daily_columns(spark, data_dir, "devicetype|period_info")


def daypart_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean outdoor and internal temperatures for the four day parts of each device-day."""
    return _select_daily_columns(spark, data_dir, "t[12]_.*_mean")


def morning_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the morning outdoor temperature slope (change per reading) for each device-day."""
    return _select_daily_columns(spark, data_dir, "t1_morning_rise_slope")


def evening_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evening outdoor temperature slope (change per reading) for each device-day."""
    return _select_daily_columns(spark, data_dir, "t1_evening_fall_slope")


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outdoor temperature range (max minus min) per device-day."""
    return _select_daily_columns(spark, data_dir, "t1_daily_range")


def daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the internal temperature drift (last minus first) per device-day."""
    return _select_daily_columns(spark, data_dir, "t2_daily_drift")


def daily_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of every weather column per device-day."""
    return _select_by_regex(
        FleetTables(spark, data_dir).daily(),
        DAY_KEY,
        "temperature_2m_mean|precipitation_sum|weather_.*",
    )


def split_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a train or score role from its period label, dropping readings with neither."""
    return _select_reading_columns(
        spark, data_dir, deviceid=F.col("deviceid"), role=period_role()
    ).dropna(subset="role")


def finite_target_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training readings with a finite target."""
    return reading_examples(FleetTables(spark, data_dir).readings()).train.select(
        "seq", "deviceid", "x2"
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw measures used as model features, with missing values filled with 0."""
    examples = reading_examples(FleetTables(spark, data_dir).readings())
    return examples.rows.select("seq", *examples.features)


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the keys, label and all non-excluded features, including the target's lag and rolling mean."""
    examples = reading_examples(
        FleetTables(spark, data_dir).enriched(), target_history=True
    )
    return examples.rows.select(*examples.keys, examples.label, *examples.features)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each per-reading example's features into the input array for the tree learner."""
    examples = FleetTables(spark, data_dir).reading_examples()
    return examples.rows.select(*examples.keys, examples.inputs().alias("inputs"))


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each reading's device type, dropping the lowest category."""
    return _select_reading_columns(
        spark,
        data_dir,
        **one_hot_encode(FleetTables(spark, data_dir).readings(), "devicetype"),
    )


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the daily gradient-boosted trees and return them in the `stored_trees` table schema."""
    return fit_trees(
        FleetTables(spark, data_dir).daily_examples(), DAILY_TREES
    ).to_table(spark)


def mlp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the per-reading neural network and return it in the `stored_network` table schema."""
    examples = FleetTables(spark, data_dir).reading_examples()
    return fit_network(
        examples.with_rows(examples.train).materialized(), READING_NETWORK
    ).to_table(spark)


def monthly_prediction_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the saved network's predictions per device and month."""
    fleet = FleetTables(spark, data_dir)
    return monthly_forecast(
        row_predictions(fleet.reading_examples(), fleet.stored_network())
    )


def sorted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear forecast in export order: device, year and month."""
    return (
        forecast_from_temperature(FleetTables(spark, data_dir).readings())
        .select(*MONTH_KEY, "prediction")
        .orderBy(*MONTH_KEY)
    )


def _select_reading_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        FleetTables(spark, data_dir)
        .readings()
        .select("seq", *(expr.alias(name) for name, expr in columns.items()))
    )


def _select_daily_columns(
    spark: SparkSession, data_dir: str, pattern: str
) -> DataFrame:
    return _select_by_regex(
        aggregate_daily(FleetTables(spark, data_dir).readings()), DAY_KEY, pattern
    )


def _select_by_regex(rows: DataFrame, key_cols: list[str], pattern: str) -> DataFrame:
    return rows.select(*key_cols, rows.colRegex(f"`{pattern}`"))
