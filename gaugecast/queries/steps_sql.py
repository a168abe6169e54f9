"""DuckDB reference SQL for the queries in `steps`."""

from gaugecast.queries.fleet_sql import (
    DAILY_TABLE,
    ENRICHED_READINGS,
    READINGS_WITH_DEVICE_ID,
    MEASURES,
    READING_EXAMPLES,
    READING_FEATURES,
    STATION_MAP,
    STATIONS,
    WEATHER_COLS,
    WEATHER_ROLLING_COLS,
    with_nans_as_null,
    expand_template,
    finite_or_null,
    nan_to_null,
    split_group_expr,
)
from gaugecast.queries.forecasts_sql import TEMPERATURE_RESPONSE
from gaugecast.queries.loading_sql import ALL_VALIDATED_LINES, HEADERS
from gaugecast.queries.maintenance_sql import NEW_ROWS, READINGS_WITH_POSITION
from gaugecast.queries.streams_sql import DAILY_SUMMARIES, ROLLING_FEATURES

_HAS_ROLE_PREDICATE = "period = 'train' AND isfinite(x2) OR period IN ('val', 'test')"
_FILL_ZERO_TEMPLATE = f"coalesce({finite_or_null('#::DOUBLE')}, 0) AS #"

TYPED_WEATHER = (
    f"FROM {with_nans_as_null('weather', ('latitude', 'longitude', *WEATHER_COLS))}"
)

CHUNK_DATA_LINES = """
FROM chunk_lines WHERE line <> '' AND file_name GLOB 'data_chunk_*.csv'
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
"""

CHUNK_HEADERS = f'SELECT file_name, names AS "columns" FROM {HEADERS}'

PARSED_TIMESTAMPS = f"""
SELECT file_name, line_no, lines.Timedate AS written,
    if(reason = 'timedate', NULL, try_cast(lines.Timedate[:19] AS TIMESTAMP)) AS timedate
FROM {ALL_VALIDATED_LINES} lines WHERE reason IS DISTINCT FROM 'structure'
"""

LINEAR_FORECAST = f"SELECT deviceid, year, month, prediction FROM ({TEMPERATURE_RESPONSE}) ORDER BY 1, 2, 3"

CONFORMED_UNDATED_ROWS = (
    f"SELECT *, NULL::TIMESTAMP AS timedate FROM {with_nans_as_null('undated_rows')}"
)
UNIONED_DELIVERIES = f"FROM {with_nans_as_null('readings')} UNION ALL FROM {with_nans_as_null('late_readings')}"
READINGS_AND_UNDATED_ROWS = f"FROM {with_nans_as_null('readings')} UNION ALL BY NAME FROM {with_nans_as_null('undated_rows')}"
NON_NULL_KEY_READINGS = f"FROM {READINGS_WITH_DEVICE_ID}"
REPAIRABLE_ROWS = (
    f"FROM {with_nans_as_null('undated_rows')} SEMI JOIN readings USING (deviceid)"
)
NEW_DEVICES_READINGS = (
    f"FROM {with_nans_as_null(NEW_ROWS)} ANTI JOIN readings USING (deviceid)"
)

STATION_LOCATIONS = f"SELECT latitude AS w_lat, longitude AS w_lon FROM ({STATIONS})"
READING_STATIONS = f"FROM (SELECT deviceid, seq FROM readings) LEFT JOIN ({STATION_MAP}) USING (deviceid)"

READING_DATES = "SELECT seq, timedate::DATE AS date FROM readings"
CALENDAR_PARTS = f"SELECT seq, {expand_template('#(timedate) AS #', ('year', 'month', 'day', 'hour'))} FROM readings"
DAYS_OF_WEEK = "SELECT seq, isodow(timedate) - 1 AS dayofweek FROM readings"
WEEKEND_FLAGS = (
    "SELECT seq, if(isodow(timedate) >= 6, 1, 0) AS is_weekend FROM readings"
)
CYCLIC_HOURS = f"SELECT seq, {expand_template('#(radians(15 * hour(timedate))) AS hour_#', ('sin', 'cos'))} FROM readings"
PARTS_OF_DAY = """
SELECT seq, coalesce(['night', 'morning', 'noon'][hour(timedate) // 6 + 1], 'evening') AS day_part FROM readings
"""
FORMATTED_TIMESTAMPS = (
    "SELECT seq, strftime(timedate, '%Y-%m-%d %H:%M:%S') AS written FROM readings"
)
DEVICE_LABELS = (
    r"SELECT seq, replace(replace(deviceid, '/', '_'), '\', '_') AS label FROM readings"
)
DATE_SPLITS = f"SELECT seq, {split_group_expr('timedate')} AS split_group FROM readings"
MEASURES_WITHOUT_INFINITIES = f"SELECT seq, {expand_template('if(isinf(#), 0, #) AS #', MEASURES)} FROM {with_nans_as_null('readings')}"
SINGLE_PRECISION_MEASURES = f"SELECT seq, {expand_template(nan_to_null('#::FLOAT') + ' AS #', MEASURES)} FROM readings"

READING_POSITIONS = f"SELECT seq, deviceid, position FROM ({READINGS_WITH_POSITION})"
ROLLING_MEANS = f"SELECT seq, {expand_template('#_roll_mean_1h', MEASURES)} FROM ({ROLLING_FEATURES})"
LAGS = f"SELECT seq, {expand_template('#_lag_24h', MEASURES)} FROM ({ROLLING_FEATURES})"
ROLLING_WEATHER = f"SELECT seq, weather_row, {expand_template('#', WEATHER_ROLLING_COLS)} FROM ({ENRICHED_READINGS})"

DAILY_TARGETS = f"SELECT deviceid, date, x2_mean FROM ({DAILY_SUMMARIES})"
DAILY_ATTRIBUTES = (
    f"SELECT deviceid, date, devicetype, period_info FROM ({DAILY_SUMMARIES})"
)
DAY_PART_MEANS = (
    f"SELECT deviceid, date, COLUMNS('t[12]_.*_mean') FROM ({DAILY_SUMMARIES})"
)
MORNING_SLOPES = (
    f"SELECT deviceid, date, t1_morning_rise_slope FROM ({DAILY_SUMMARIES})"
)
EVENING_SLOPES = (
    f"SELECT deviceid, date, t1_evening_fall_slope FROM ({DAILY_SUMMARIES})"
)
DAILY_RANGES = f"SELECT deviceid, date, t1_daily_range FROM ({DAILY_SUMMARIES})"
DAILY_DRIFTS = f"SELECT deviceid, date, t2_daily_drift FROM ({DAILY_SUMMARIES})"
DAILY_WEATHER = f"SELECT deviceid, date, {expand_template('#', (*WEATHER_COLS, *WEATHER_ROLLING_COLS))} FROM ({DAILY_TABLE})"

READING_ROLES = f"""
SELECT seq, deviceid, if(period = 'train', 'train', 'score') AS role
FROM readings WHERE period IN ('train', 'val', 'test')
"""
TRAINING_TARGETS = f"SELECT seq, deviceid, x2 FROM {READINGS_WITH_DEVICE_ID} WHERE period = 'train' AND isfinite(x2)"
FILLED_MEASURES = f"SELECT seq, {expand_template(_FILL_ZERO_TEMPLATE, ('t1', 't2', 'x1'))} FROM {READINGS_WITH_DEVICE_ID} WHERE {_HAS_ROLE_PREDICATE}"

FEATURES_WITH_TARGET_HISTORY = f"""
SELECT seq, weather_row, deviceid, {finite_or_null("x2")} AS x2,
    {expand_template(_FILL_ZERO_TEMPLATE, (*READING_FEATURES[:-2], "x2_roll_mean_1h", "x2_lag_24h", *WEATHER_ROLLING_COLS))}
FROM ({ENRICHED_READINGS}) WHERE {_HAS_ROLE_PREDICATE}
"""

FEATURE_ARRAYS = f"""
SELECT seq, weather_row, deviceid, [{expand_template("#", READING_FEATURES)}] AS inputs FROM ({READING_EXAMPLES})
"""
