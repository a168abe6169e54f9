"""Queries that profile the fleet and the target variable."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.models.clusters import assign_clusters
from gaugecast.operators import profiles
from gaugecast.plans.activity import store_activity
from gaugecast.queries.fleet import FleetTables
from gaugecast.scratch import new_scratch_path
from gaugecast.sources.stores import MonthlyStore


def target_profile_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean target by device type and hour of day, separately for weekdays and weekends."""
    return profiles.hourly_target_by_type(FleetTables(spark, data_dir).readings())


def monthly_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the observed target by device and month, at the same grain as the forecast."""
    return profiles.monthly_target(FleetTables(spark, data_dir).readings())


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each measure by device type and month."""
    return profiles.measure_quantiles(FleetTables(spark, data_dir).readings())


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices and readings per day, per month and overall from stored daily sketches."""
    activity_path = new_scratch_path(spark, "activity")
    store_activity(spark, FleetTables(spark, data_dir).path("readings"), activity_path)
    return profiles.activity_by_level(MonthlyStore(spark, activity_path).read())


def device_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into five clusters by target level and intraday profile."""
    profiles_df = profiles.day_part_profiles(FleetTables(spark, data_dir).readings())
    return assign_clusters(profiles_df, profiles_df.columns[1:])
