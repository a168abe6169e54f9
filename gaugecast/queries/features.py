"""Queries that derive features and model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.errors import NoTrainingRowsError
from gaugecast.functions.values import column, replace_nan_with_null
from gaugecast.operators import clock_features, scaling
from gaugecast.operators.examples import get_first_devices
from gaugecast.operators.features import READING_NUMBER
from gaugecast.operators.weather import join_nearest_reporting_weather
from gaugecast.plans.daily_table import write_daily_table
from gaugecast.plans.end_to_end import daily_table_from_chunks
from gaugecast.queries.fleet import FleetTables
from gaugecast.schema import DAY_KEY
from gaugecast.scratch import materialize, new_scratch_path
from gaugecast.sources.stores import DeviceStore

SUBSET_DEVICE_COUNT = 50
SCALER_DEVICE_COUNT = 20


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered device's nearest weather station and its distance in degrees."""
    return FleetTables(spark, data_dir).stations()


def nearest_reporting_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each device-day to the weather from the nearest station that reported that day."""
    fleet = FleetTables(spark, data_dir)
    return join_nearest_reporting_weather(
        fleet.readings(), fleet.table("devices"), fleet.table("weather")
    )


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich readings with weather, calendar, rolling and lag columns and return the stored table."""
    return (
        DeviceStore(spark, FleetTables(spark, data_dir).store_enriched())
        .read()
        .drop(READING_NUMBER)
    )


def collapse_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored enriched readings into the daily table and write it as CSV."""
    return write_daily_table(
        spark,
        FleetTables(spark, data_dir).store_enriched(),
        new_scratch_path(spark, "daily"),
    )


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table directly from the raw readings, shuffling them once with no intermediate writes."""
    return FleetTables(spark, data_dir).daily()


def chunks_to_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table from the chunk files using the restartable end-to-end job."""
    fleet = FleetTables(spark, data_dir)
    workspace_dir = new_scratch_path(spark, "workspace")
    output_path = new_scratch_path(spark, "daily")
    return daily_table_from_chunks(
        spark,
        fleet.lay_out_chunks(),
        *fleet.paths("devices", "weather"),
        workspace_dir,
        output_path,
    )


def clock_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's one-hour rolling means and 24-hour lags using time-based windows."""
    return clock_features.add_time_window_features(
        FleetTables(spark, data_dir).readings()
    )


def resample_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's time series to five-minute intervals, interpolating gaps of up to an hour."""
    return clock_features.resample(FleetTables(spark, data_dir).readings())


def device_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings for the 50 devices with the lowest IDs, for quick experiments."""
    readings = replace_nan_with_null(FleetTables(spark, data_dir).readings())
    return readings.join(
        get_first_devices(readings, SUBSET_DEVICE_COUNT), "deviceid"
    ).select("device_rank", *readings.columns)


def reading_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned training and scoring rows for the per-reading models."""
    return FleetTables(spark, data_dir).reading_examples().rows


def daily_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned training and scoring rows for the daily models, with one-hot device types in an array."""
    examples = FleetTables(spark, data_dir).daily_examples()
    one_hot_cols = [
        name for name in examples.features if name.startswith("devicetype_")
    ]
    type_flags = F.array(*map(column, one_hot_cols)).cast("array<int>")
    return examples.rows.withColumn("type_flags", type_flags).drop(
        "year", "month", "role", *one_hot_cols
    )


def standardize_daily_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the daily features using training set statistics, then unpivot and cast them to float."""
    examples = FleetTables(spark, data_dir).daily_examples()
    try:
        scaled_df = scaling.Scaler.fit(examples.train, examples.features).transform(
            examples.rows
        )
    except NoTrainingRowsError:
        scaled_df = examples.rows.limit(0)
    unpivoted_df = scaled_df.unpivot(
        [*DAY_KEY, "split_group"],
        list(map(column, examples.features)),
        "feature",
        "scaled",
    )
    return unpivoted_df.withColumn("scaled", F.col("scaled").cast("float"))


def scaler_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-reading scaler statistics for the whole fleet and for the 20 devices with the lowest IDs."""
    fleet = FleetTables(spark, data_dir)
    examples = fleet.reading_examples()
    ranked_df = examples.train.join(
        get_first_devices(fleet.readings(), SCALER_DEVICE_COUNT), "deviceid", "left"
    )
    basis_labels = F.when(F.col("device_rank").isNull(), F.lit(["all"])).otherwise(
        F.lit(["all", f"first_{SCALER_DEVICE_COUNT}"])
    )
    return scaling.compute_feature_moments(
        ranked_df.withColumn("basis", F.explode(basis_labels)),
        examples.features,
        by=["basis"],
    )


def standardize_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the per-reading training rows using each device's mean and standard deviation."""
    examples = FleetTables(spark, data_dir).reading_examples()
    train_df = materialize(examples.train.drop("year", "month", "role"), compact=True)
    return scaling.standardize_by_device(train_df, examples.features)
