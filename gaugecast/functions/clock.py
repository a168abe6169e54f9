"""Date and time expressions for wall-clock timestamps. All are independent of the session time zone."""

import datetime
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugecast.functions.values import column
from gaugecast.schema import SLOT_MINUTES

# Inclusive hour range for each part of the day.
DAY_PARTS = {"night": (0, 5), "morning": (6, 11), "noon": (12, 17), "evening": (18, 23)}

# Start dates of the validation and test splits.
VALIDATION_START = datetime.date(2025, 5, 1)
TEST_START = datetime.date(2025, 7, 1)


def to_calendar_date(time: Column | str = "timedate") -> Column:
    """Cast a timestamp to a date."""
    return column(time).cast("date")


def date_literal(date: datetime.date) -> Column:
    """Return a literal date column."""
    return F.lit(date.isoformat()).cast("date")


def year_and_month(time: Column | str = "timedate") -> list[Column]:
    """Extract `year` and `month` columns from a timestamp or date."""
    return [F.year(time).alias("year"), F.month(time).alias("month")]


def calendar_parts(time: Column | str = "timedate") -> dict[str, Column]:
    """Return year, month, day-of-month and hour expressions, keyed by column name."""
    return {
        "year": F.year(time),
        "month": F.month(time),
        "day": F.dayofmonth(time),
        "hour": F.hour(time),
    }


def weekend_flag(time: Column | str = "timedate") -> Column:
    """Return 1 for Saturday and Sunday, and 0 for weekdays and null timestamps."""
    return F.when(F.weekday(time) >= 5, 1).otherwise(0)


def calendar_features(time: Column | str = "timedate") -> dict[str, Column]:
    """Return the calendar parts, day of week (Monday is 0), weekend flag and cyclical encoding of the hour."""
    angle = F.hour(time) * math.tau / 24
    return {
        **calendar_parts(time),
        "dayofweek": F.weekday(time),
        "is_weekend": weekend_flag(time),
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
    }


def day_part(hour: Column | str) -> Column:
    """Map an hour to its `DAY_PARTS` label. Null and out-of-range hours default to `evening`."""
    cases = (
        F.when(column(hour).between(*hour_range), name)
        for name, hour_range in DAY_PARTS.items()
    )
    return F.coalesce(*cases, F.lit("evening"))


def split_by_date(
    time: Column | str,
    validation_start: datetime.date = VALIDATION_START,
    test_start: datetime.date = TEST_START,
) -> Column:
    """Assign a `train`, `val` or `test` split based on the two cutoff dates. Null timestamps map to `test`."""
    date = to_calendar_date(time)
    return (
        F.when(date < date_literal(validation_start), "train")
        .when(date < date_literal(test_start), "val")
        .otherwise("test")
    )


def slot_of(time: Column | str = "timedate") -> Column:
    """Round a timestamp down to the start of its five-minute slot."""
    minute = F.minute(time)
    since_midnight = F.make_dt_interval(
        hours=F.hour(time), mins=minute - minute % SLOT_MINUTES
    )
    return to_calendar_date(time).cast("timestamp_ntz") + since_midnight


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock seconds from `start` to `end`, ignoring daylight saving time."""
    return interval_to_seconds(column(end) - column(start))


def epoch_seconds(time: Column | str = "timedate") -> Column:
    """Return the wall-clock seconds since 1970-01-01."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), time)


def format_time(time: Column | str = "timedate") -> Column:
    """Format a timestamp as a string, truncating fractional seconds.

    Avoids `date_format`, which converts through the session time zone and shifts timestamps that fall in a DST gap.
    """
    return F.substring_index(column(time).cast("string"), ".", 1)
