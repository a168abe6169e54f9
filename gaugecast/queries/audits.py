"""Data quality queries for readings, weather joins and features."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.operators import feature_audits, input_audits, series_audits
from gaugecast.queries.fleet import FleetTables
from gaugecast.scratch import materialize


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped from each date split because of missing keys or invalid targets."""
    return input_audits.audit_cleaning_losses(FleetTables(spark, data_dir).readings())


def split_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the period labels with the splits defined by the date cutoffs."""
    return input_audits.audit_label_agreement(FleetTables(spark, data_dir).readings())


def weather_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings with missing or duplicate weather matches per device, and the causes."""
    fleet = FleetTables(spark, data_dir)
    return input_audits.audit_weather_join(
        fleet.readings(), fleet.stations(), fleet.table("weather")
    )


def outdoor_sensor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias of each device's outdoor temperature relative to its weather station."""
    fleet = FleetTables(spark, data_dir)
    return input_audits.audit_sensor_bias(
        fleet.readings(), fleet.stations(), fleet.table("weather")
    )


def forecast_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the device-months in the forecast horizon and the forecast types that will cover them."""
    fleet = FleetTables(spark, data_dir)
    return input_audits.audit_horizon_coverage(fleet.readings(), fleet.table("devices"))


def device_coverage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly completeness of each device's time series."""
    return series_audits.compute_monthly_coverage(
        FleetTables(spark, data_dir).readings()
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving, out-of-order readings per device."""
    return series_audits.profile_late_arrivals(FleetTables(spark, data_dir).readings())


def frame_span_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the row-based window features span their nominal hour, day or three days."""
    return series_audits.audit_frame_spans(FleetTables(spark, data_dir).readings())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a temperature sensor repeats the same value for at least an hour's worth of rows."""
    return series_audits.find_stuck_runs(FleetTables(spark, data_dir).readings())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each per-reading feature between training and scoring rows."""
    return feature_audits.compute_feature_drift(FleetTables(spark, data_dir).enriched())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the per-reading features and the target on the training set."""
    examples = FleetTables(spark, data_dir).reading_examples()
    columns = [*examples.features, examples.label]
    return feature_audits.compute_correlations(
        materialize(examples.train.select(*columns)), columns
    )
