"""Aggregation of readings to one row per device and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.functions.clock import DAY_PARTS, to_calendar_date
from gaugecast.functions.values import (
    column,
    finite_or_null,
    nan_to_null,
    numeric_columns,
)
from gaugecast.operators.features import READING_NUMBER
from gaugecast.operators.series import add_series_row_number
from gaugecast.schema import (
    ENRICHED_ORDER,
    WEATHER_MEASURES,
    conform_to_schema,
    get_existing_columns,
    filter_has_reading_key,
)

# Inclusive hour range over which each outdoor temperature slope is fitted.
SLOPE_HOURS = {"t1_morning_rise_slope": (6, 10), "t1_evening_fall_slope": (18, 22)}

_MAX_ENCODED_PERIODS = 32


def aggregate_daily(
    df: DataFrame, counted: bool = False, periods_of: DataFrame | None = None
) -> DataFrame:
    """Aggregate each device-day: mean target, day-part temperatures, slopes, range, drift and weather.

    Accepts raw or enriched readings and drops rows with no device ID or timestamp. The device type and period
    label come from the day's first row. If `counted` is set, the row count is included as `n_readings`.
    Enriched readings already have a row number, so only partial aggregates are shuffled. Other inputs are numbered first.

    `periods_of` is a DataFrame that is cheap to scan and contains every period label in `df`, such as its source
    table. Providing it lets Spark avoid a sort-based aggregation.
    """
    defaults = {"devicetype": 0, "period": None}
    df = filter_has_reading_key(
        conform_to_schema(
            df, required=("deviceid", "timedate", "t1", "t2", "x2"), defaults=defaults
        )
    )
    if READING_NUMBER not in df.columns:
        df = add_series_row_number(
            df, get_existing_columns(df, ENRICHED_ORDER), READING_NUMBER
        )

    hour = F.col("hour")
    aggs = {"x2_mean": F.avg("x2")}
    for day_part, hours in DAY_PARTS.items():
        for name in ("t1", "t2"):
            aggs[f"{name}_{day_part}_mean"] = F.avg(
                F.when(hour.between(*hours), F.col(name))
            )
    for name, hours in SLOPE_HOURS.items():
        aggs[name] = _slope_by_row(F.col("t1"), hour.between(*hours))
    aggs["t1_daily_range"] = F.max("t1") - F.min("t1")
    aggs["t2_daily_drift"] = F.max_by("t2", READING_NUMBER) - F.min_by(
        "t2", READING_NUMBER
    )
    for name in _weather_columns(df):
        aggs[name] = F.avg(column(name))

    daily_df = (
        df.withColumns({"date": to_calendar_date(), "hour": F.hour("timedate")})
        .groupBy("deviceid", "date")
        .agg(
            F.min_by("devicetype", READING_NUMBER).alias("devicetype"),
            _first_period_label(periods_of).alias("period_info"),
            *(nan_to_null(agg).alias(name) for name, agg in aggs.items()),
            F.count("*").alias("n_readings"),
        )
    )
    return daily_df if counted else daily_df.drop("n_readings")


def _first_period_label(periods_of: DataFrame | None) -> Column:
    """Return a day's first period label. String aggregates force a sort, so low-cardinality labels are integer-encoded."""
    if periods_of is not None and ("period", "string") in periods_of.dtypes:
        distinct_periods = (
            periods_of.select("period")
            .dropna()
            .distinct()
            .limit(_MAX_ENCODED_PERIODS + 1)
            .collect()
        )
        if len(distinct_periods) <= _MAX_ENCODED_PERIODS:
            labels = F.lit([row.period for row in distinct_periods]).cast(
                "array<string>"
            )
            return F.element_at(
                labels,
                F.min_by(
                    F.array_position(labels, F.col("period")).cast("int"),
                    READING_NUMBER,
                ),
            )
    return F.min_by("period", READING_NUMBER)


def _weather_columns(df: DataFrame) -> list[str]:
    numeric_cols = numeric_columns(df)
    return [
        name
        for name in numeric_cols
        if name in WEATHER_MEASURES or ("weather_" in name and name != "weather_row")
    ]


def _slope_by_row(value: Column, in_range: Column) -> Column:
    """Return the least-squares slope against row position: 0 for fewer than two rows, null if any value is not finite.

    Rows in the range are consecutive, so the variance of their positions can be derived from the row count.
    When a duplicate station-day has fanned out the readings in the weather join, positions advance faster
    than reading numbers by the duplication factor.
    """
    reading_number = F.when(in_range, F.col(READING_NUMBER))
    n_rows = F.count(reading_number).cast("double")
    duplication_factor = n_rows / (F.max(reading_number) - F.min(reading_number) + 1)
    slope = (
        F.covar_pop(reading_number, value)
        * duplication_factor
        / ((n_rows * n_rows - 1) / 12)
    )
    return F.when(n_rows < 2, 0.0).when(
        F.count(F.when(in_range, finite_or_null(value))) == n_rows, slope
    )
