"""Column names and types of the fleet tables, and helpers that conform input to that schema."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.errors import MissingColumnError
from gaugecast.functions.values import replace_nan_with_null

MEASURES = ("t1", "t2", "x1", "x2")
TARGET = "x2"
WEATHER_MEASURES = ("temperature_2m_mean", "precipitation_sum")

READING_KEY = ["deviceid", "timedate"]
DAY_KEY = ["deviceid", "date"]
MONTH_KEY = ["deviceid", "year", "month"]
CALENDAR_PARTS = ("year", "month", "day", "hour")

# Sort order of a device's time series. Null timestamps sort last and arrival order breaks ties.
TIME_ORDER = ("timedate", "seq")
# Duplicate station-days fan out the weather join, so enriched rows need an extra tie-breaker.
ENRICHED_ORDER = (*TIME_ORDER, "weather_row")

# Devices report every five minutes. Feature windows are row-based, regardless of the actual time span.
SLOT_MINUTES = 5
ROWS_PER_HOUR = 12
ROWS_PER_DAY = 288
ROWS_PER_THREE_DAYS = 864

COLUMN_TYPES = {
    "seq": "bigint",
    "deviceid": "string",
    "timedate": "timestamp_ntz",
    "period": "string",
    "devicetype": "int",
    **dict.fromkeys((*MEASURES, *WEATHER_MEASURES, "latitude", "longitude"), "double"),
    **dict.fromkeys(("device_row", "weather_row", "row_pos"), "bigint"),
    **dict.fromkeys((*CALENDAR_PARTS, "dayofweek", "is_weekend"), "int"),
    "date": "date",
    "period_info": "string",
    "period_type": "string",
    "export_label": "string",
}
READING_FIELDS = ("deviceid", "timedate", "period", "devicetype", *MEASURES)
READING_COLUMNS = ("seq", *READING_FIELDS)
READING_SCHEMA = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in READING_COLUMNS)

# A chunk column of unknown type is stored twice: as a number, and as raw text in a column with this suffix.
RAW_TEXT_COL = "_as_written"

# Maps lowercase table column names to their CSV header names.
CSV_COLUMN_NAMES = {
    "deviceid": "deviceId",
    "timedate": "Timedate",
    "devicetype": "deviceType",
}


def canonical_name(name: str) -> str:
    """Return a column's canonical name. Only the two key columns are matched case-insensitively."""
    lower_name = name.lower()
    if (
        lower_name in ("deviceid", "timedate")
        or CSV_COLUMN_NAMES.get(lower_name) == name
    ):
        return lower_name
    return name


def with_canonical_names(df: DataFrame) -> DataFrame:
    """Rename CSV header names to canonical names, leaving other columns unchanged."""
    return df.toDF(*map(canonical_name, df.columns))


def with_csv_names(df: DataFrame) -> DataFrame:
    """Rename canonical columns to their CSV header names."""
    return df.toDF(*(CSV_COLUMN_NAMES.get(name, name) for name in df.columns))


def conform_to_schema(
    df: DataFrame, required: Iterable[str], defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Normalize column names, check `required` columns exist, add missing `defaults` and replace NaN with null."""
    df = with_canonical_names(df)
    missing_cols = [name for name in required if name not in df.columns]
    if missing_cols:
        raise MissingColumnError(
            f"missing column(s) {', '.join(missing_cols)}; found {', '.join(df.columns)}"
        )
    for name, value in (defaults or {}).items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(value).cast(COLUMN_TYPES[name]))
    return replace_nan_with_null(df)


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns in `names` that exist in `df`, in the order given."""
    return [name for name in names if name in df.columns]


def filter_has_device_id(readings_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null device ID."""
    return readings_df.filter(F.col("deviceid").isNotNull())


def filter_has_reading_key(readings_df: DataFrame) -> DataFrame:
    """Keep rows where both the device ID and timestamp are non-null."""
    return filter_has_device_id(readings_df).filter(F.col("timedate").isNotNull())
