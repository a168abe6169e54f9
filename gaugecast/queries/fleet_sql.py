"""DuckDB reference SQL for the tables shared by many queries, written for clarity rather than scalability."""

MEASURES = ("t1", "t2", "x1", "x2")
WEATHER_COLS = ("temperature_2m_mean", "precipitation_sum")
WEATHER_ROLLING_COLS = tuple(f"weather_{name}_roll_3d" for name in WEATHER_COLS)
DAY_PARTS = ("night", "morning", "noon", "evening")

READING_FEATURES = (
    *(
        "t1",
        "t2",
        "x1",
        *WEATHER_COLS,
        "dayofweek",
        "is_weekend",
        "hour_sin",
        "hour_cos",
    ),
    *(
        f"{name}_{suffix}"
        for name in ("t1", "t2", "x1")
        for suffix in ("roll_mean_1h", "lag_24h")
    ),
    *WEATHER_ROLLING_COLS,
)
DAILY_FEATURES = (
    *(f"{name}_{day_part}_mean" for day_part in DAY_PARTS for name in ("t1", "t2")),
    *(
        "t1_morning_rise_slope",
        "t1_evening_fall_slope",
        "t1_daily_range",
        "t2_daily_drift",
    ),
    *WEATHER_COLS,
    *WEATHER_ROLLING_COLS,
)


def expand_template(template: str, columns: tuple[str, ...]) -> str:
    """Substitute each column name for `#` in `template` and join the results with commas."""
    return ", ".join(template.replace("#", name) for name in columns)


def finite_or_null(expr: str) -> str:
    """Return a SQL expression that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def nan_to_null(expr: str) -> str:
    """Return a SQL expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def with_nans_as_null(table: str, columns: tuple[str, ...] = MEASURES) -> str:
    """Return a subquery over `table` that replaces NaN with null in the given columns."""
    return f"(SELECT * REPLACE ({expand_template(nan_to_null('#') + ' AS #', columns)}) FROM {table})"


def split_group_expr(time_col: str) -> str:
    """Return a SQL expression that assigns the train, val or test split by date."""
    return f"if({time_col} < DATE '2025-05-01', 'train', if({time_col} < DATE '2025-07-01', 'val', 'test'))"


READINGS_WITH_DEVICE_ID = (
    f"(FROM {with_nans_as_null('readings')} WHERE deviceid IS NOT NULL)"
)
TIMESTAMPED_READINGS = f"(FROM {READINGS_WITH_DEVICE_ID} WHERE timedate IS NOT NULL)"

LATEST_DEVICE_LOCATIONS = """(
    FROM devices WHERE deviceid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deviceid ORDER BY device_row DESC) = 1
)"""

STATIONS = "SELECT DISTINCT latitude, longitude FROM weather WHERE isfinite(latitude) AND isfinite(longitude)"

SQUARED_DISTANCE = """(d.latitude - s.latitude) * (d.latitude - s.latitude)
    + (d.longitude - s.longitude) * (d.longitude - s.longitude)"""

STATION_MAP = f"""
SELECT d.deviceid, s.latitude AS w_lat, s.longitude AS w_lon, sqrt({SQUARED_DISTANCE}) AS distance
FROM {LATEST_DEVICE_LOCATIONS} d LEFT JOIN ({STATIONS}) s ON isfinite(d.latitude) AND isfinite(d.longitude)
QUALIFY row_number() OVER (PARTITION BY d.deviceid ORDER BY {SQUARED_DISTANCE}, w_lat, w_lon) = 1
"""

LATEST_WEATHER = f"""(
    FROM {with_nans_as_null("weather", WEATHER_COLS)} WHERE isfinite(latitude) AND isfinite(longitude) AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, date ORDER BY weather_row DESC) = 1
)"""

MEASURE_WINDOW_EXPRS = expand_template(
    f"avg({finite_or_null('#')}) OVER (series ROWS 11 PRECEDING) AS #_roll_mean_1h, lag(#, 288) OVER series AS #_lag_24h",
    MEASURES,
)


def join_weather_sql(readings_table: str) -> str:
    """Return SQL that left-joins readings to weather on nearest station and date."""
    return f"""
    SELECT r.*, r.timedate::DATE AS date, w.weather_row, w.latitude, w.longitude, {expand_template("w.#", WEATHER_COLS)}
    FROM {with_nans_as_null(readings_table)} r
    LEFT JOIN ({STATION_MAP}) m ON m.deviceid = r.deviceid
    LEFT JOIN {with_nans_as_null("weather", WEATHER_COLS)} w
        ON w.latitude = m.w_lat AND w.longitude = m.w_lon AND w.date = r.timedate::DATE
    WHERE r.deviceid IS NOT NULL
    """


def enriched(readings_table: str) -> str:
    """Return SQL that adds weather, calendar, rolling and lag columns to the readings."""
    return f"""
    SELECT *, year(timedate) AS year, month(timedate) AS month, day(timedate) AS day, hour(timedate) AS hour,
        isodow(timedate) - 1 AS dayofweek, CASE WHEN isodow(timedate) >= 6 THEN 1 ELSE 0 END AS is_weekend,
        sin(2 * pi() * hour(timedate) / 24) AS hour_sin, cos(2 * pi() * hour(timedate) / 24) AS hour_cos,
        {MEASURE_WINDOW_EXPRS},
        {expand_template(f"avg({finite_or_null('#')}) OVER (series ROWS 863 PRECEDING) AS weather_#_roll_3d", WEATHER_COLS)}
    FROM ({join_weather_sql(readings_table)})
    WINDOW series AS (PARTITION BY deviceid ORDER BY timedate NULLS LAST, seq, weather_row)
    """


def aggregate_daily_sql(source_sql: str, order_by: str, extra_aggs: str) -> str:
    """Return SQL that aggregates the rows of `source_sql` by device and day."""

    def slope_expr(hour_range: str) -> str:
        hour_filter = f"FILTER (hour(timedate) BETWEEN {hour_range})"
        return f"""CASE WHEN count(*) {hour_filter} < 2 THEN 0
            WHEN count({finite_or_null("t1")}) {hour_filter} = count(*) {hour_filter} THEN regr_slope({finite_or_null("t1")}, place) {hour_filter} END"""

    day_part_means = ", ".join(
        nan_to_null(f"avg({name}) FILTER (hour(timedate) // 6 = {index})")
        + f" AS {name}_{day_part}_mean"
        for index, day_part in enumerate(DAY_PARTS)
        for name in ("t1", "t2")
    )
    return f"""
    SELECT deviceid, timedate::DATE AS date,
        first(devicetype ORDER BY place) AS devicetype, first(period ORDER BY place) AS period_info,
        {nan_to_null("avg(x2)")} AS x2_mean, {day_part_means},
        {slope_expr("6 AND 10")} AS t1_morning_rise_slope, {slope_expr("18 AND 22")} AS t1_evening_fall_slope,
        {nan_to_null("max(t1) - min(t1)")} AS t1_daily_range,
        {nan_to_null("last(t2 ORDER BY place) - first(t2 ORDER BY place)")} AS t2_daily_drift,
        {extra_aggs}
    FROM (SELECT *, row_number() OVER (PARTITION BY deviceid ORDER BY {order_by}) AS place FROM ({source_sql}))
    WHERE timedate IS NOT NULL GROUP BY 1, 2
    """


def daily(readings_table: str) -> str:
    """Return SQL that builds the daily table from the given readings."""
    weather_means = expand_template(
        nan_to_null("avg(#)") + " AS #", (*WEATHER_COLS, *WEATHER_ROLLING_COLS)
    )
    return aggregate_daily_sql(
        enriched(readings_table), "timedate, seq, weather_row", weather_means
    )


ENRICHED_READINGS = enriched("readings")
DAILY_TABLE = daily("readings")

READING_EXAMPLES = f"""
SELECT seq, weather_row, deviceid, year, month, if(period = 'train', 'train', 'score') AS role, {finite_or_null("x2")} AS x2,
    {expand_template(f"coalesce({finite_or_null('#::DOUBLE')}, 0) AS #", READING_FEATURES)}
FROM ({ENRICHED_READINGS}) WHERE period = 'train' AND isfinite(x2) OR period IN ('val', 'test')
"""
