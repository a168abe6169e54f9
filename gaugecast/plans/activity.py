"""Jobs that maintain compact daily sketches for estimating fleet activity over any date range."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.operators.profiles import daily_activity_sketches, estimate_activity
from gaugecast.plans.raw_tables import read_readings
from gaugecast.sources.stores import MonthlyStore


def store_activity(spark: SparkSession, readings: str, table: str) -> None:
    """Upsert daily sketches of devices and readings, keyed by date."""
    MonthlyStore(spark, table).upsert(
        daily_activity_sketches(read_readings(spark, readings)), ["date"]
    )


def activity_between(
    spark: SparkSession, table: str, start_date: str, end_date: str
) -> DataFrame:
    """Estimate distinct devices and readings between ISO dates `start_date` (inclusive) and `end_date` (exclusive)."""
    return estimate_activity(
        MonthlyStore(spark, table).read_dates(start_date, end_date)
    )
