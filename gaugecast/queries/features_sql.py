"""DuckDB reference SQL for the queries in `features`."""

from gaugecast.queries.fleet_sql import (
    DAILY_FEATURES,
    DAILY_TABLE,
    LATEST_DEVICE_LOCATIONS,
    READINGS_WITH_DEVICE_ID,
    LATEST_WEATHER,
    MEASURES,
    READING_EXAMPLES,
    READING_FEATURES,
    SQUARED_DISTANCE,
    TIMESTAMPED_READINGS,
    daily,
    expand_template,
    finite_or_null,
    split_group_expr,
)
from gaugecast.queries.loading_sql import CHUNK_READINGS

NEAREST_REPORTING_WEATHER = f"""
SELECT days.deviceid, days.date, s.latitude AS w_lat, s.longitude AS w_lon, sqrt({SQUARED_DISTANCE}) AS distance,
    s.temperature_2m_mean, s.precipitation_sum
FROM (SELECT DISTINCT deviceid, timedate::DATE AS date FROM {TIMESTAMPED_READINGS}) days
LEFT JOIN {LATEST_DEVICE_LOCATIONS} d ON d.deviceid = days.deviceid AND isfinite(d.latitude) AND isfinite(d.longitude)
LEFT JOIN {LATEST_WEATHER} s ON s.date = days.date AND isfinite(s.temperature_2m_mean) AND d.deviceid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY days.deviceid, days.date ORDER BY {SQUARED_DISTANCE}, w_lat, w_lon) = 1
"""

DAILY_TABLE_FROM_CHUNKS = daily(
    f"(SELECT row_number() OVER (ORDER BY file_name, line_no) AS seq, * FROM ({CHUNK_READINGS}))"
)

CLOCK_FEATURES = f"""
SELECT r.seq, r.deviceid, r.timedate,
    {expand_template(f"avg({finite_or_null('r.#')}) OVER past_hour AS #_mean_1h, {finite_or_null('y.#')} AS #_day_before", MEASURES)}
FROM {TIMESTAMPED_READINGS} r
LEFT JOIN (FROM {TIMESTAMPED_READINGS} QUALIFY seq = max(seq) OVER (PARTITION BY deviceid, timedate)) y
    ON y.deviceid = r.deviceid AND y.timedate = r.timedate - INTERVAL 24 HOURS
WINDOW past_hour AS (PARTITION BY r.deviceid ORDER BY epoch_us(r.timedate) RANGE 3599999999 PRECEDING)
"""

RESAMPLED_SERIES = f"""
WITH slots AS (
    SELECT deviceid, time_bucket(INTERVAL 5 MINUTES, timedate) AS slot, count(*) AS n_readings,
        {expand_template(f"avg({finite_or_null('#')}) AS #", MEASURES)}
    FROM {TIMESTAMPED_READINGS} GROUP BY 1, 2
), gaps AS (
    SELECT *, {expand_template("lead(#) OVER (PARTITION BY deviceid ORDER BY slot) AS next_#", ("slot", "t1", "t2", "x1"))}
    FROM slots
), added AS (
    SELECT *, unnest(range(slot + INTERVAL 5 MINUTES, next_slot, INTERVAL 5 MINUTES)) AS new_slot
    FROM gaps WHERE next_slot <= slot + INTERVAL 60 MINUTES
)
FROM slots UNION ALL
SELECT deviceid, new_slot, 0,
    {expand_template("# + (next_# - #) * epoch(new_slot - slot) / epoch(next_slot - slot)", ("t1", "t2", "x1"))}, NULL
FROM added
"""

DEVICE_SUBSET_READINGS = f"""
SELECT dense_rank() OVER (ORDER BY deviceid) AS device_rank, * FROM {READINGS_WITH_DEVICE_ID} QUALIFY device_rank <= 50
"""

_DAILY_EXAMPLES_WITH_TYPES = f"""
WITH days AS ({DAILY_TABLE}),
types AS (SELECT coalesce(list_sort(list_distinct(list(devicetype)))[2:], []) AS flagged FROM days)
SELECT deviceid, date, {split_group_expr("date")} AS split_group, {finite_or_null("x2_mean")} AS x2_mean,
    {expand_template(f"coalesce({finite_or_null('#')}, 0) AS #", DAILY_FEATURES)},
    [if(devicetype = kind, 1, 0) FOR kind IN flagged] AS type_flags, flagged
FROM days, types WHERE split_group <> 'train' OR isfinite(x2_mean)
"""

DAILY_EXAMPLES = f"SELECT * EXCLUDE (flagged) FROM ({_DAILY_EXAMPLES_WITH_TYPES})"

STANDARDIZED_DAILY_FEATURES = f"""
WITH cells AS (
    SELECT deviceid, date, split_group,
        unnest([{expand_template("'#'", DAILY_FEATURES)}] || ['devicetype_' || kind FOR kind IN flagged]) AS feature,
        unnest([{expand_template("#", DAILY_FEATURES)}] || type_flags::DOUBLE[]) AS value
    FROM ({_DAILY_EXAMPLES_WITH_TYPES})
), moments AS (
    SELECT feature, avg(value) AS mean, stddev_pop(value) AS deviation FROM cells WHERE split_group = 'train' GROUP BY 1
)
SELECT deviceid, date, split_group, feature, ((value - mean) / if(deviation < 1e-6, 1, deviation))::FLOAT AS scaled
FROM cells JOIN moments USING (feature)
"""

SCALER_MOMENTS = f"""
WITH cells AS (
    UNPIVOT (FROM ({READING_EXAMPLES}) WHERE role = 'train') ON {expand_template("#", READING_FEATURES)} INTO NAME feature VALUE v
), bases AS (
    SELECT 'all' AS basis, * FROM cells UNION ALL
    SELECT 'first_20', * FROM cells WHERE deviceid IN (SELECT DISTINCT deviceid FROM {READINGS_WITH_DEVICE_ID} ORDER BY 1 LIMIT 20)
)
SELECT basis, feature, count(*) AS n_rows, avg(v) AS mean, if(stddev_pop(v) < 1e-6, 1, stddev_pop(v)) AS scale
FROM bases GROUP BY 1, 2
"""

_SCALE_BY_DEVICE_TEMPLATE = "(# - avg(#) OVER own) / if(stddev_pop(#) OVER own < 1e-6, 1, stddev_pop(#) OVER own) AS #"

STANDARDIZED_BY_DEVICE = f"""
SELECT seq, weather_row, deviceid, x2, {expand_template(_SCALE_BY_DEVICE_TEMPLATE, READING_FEATURES)}
FROM ({READING_EXAMPLES}) WHERE role = 'train' WINDOW own AS (PARTITION BY deviceid)
"""
