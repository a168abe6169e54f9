"""DuckDB reference SQL for the queries in `audits`."""

from gaugecast.queries.fleet_sql import (
    ENRICHED_READINGS,
    LATEST_WEATHER,
    READING_EXAMPLES,
    READING_FEATURES,
    STATION_MAP,
    TIMESTAMPED_READINGS,
    expand_template,
    finite_or_null,
    split_group_expr,
    join_weather_sql,
)

CLEANING_LOSSES = f"""
WITH days AS (
    SELECT {split_group_expr("timedate")} AS split_group, count({finite_or_null("x2")}) = 0 OR bool_or(isinf(x2)) AS bad
    FROM {TIMESTAMPED_READINGS} GROUP BY 1, deviceid, timedate::DATE
), splits AS (
    SELECT {split_group_expr("timedate")} AS split_group, count(*) AS n_readings,
        count(*) FILTER (deviceid IS NULL) AS n_missing_device,
        count(deviceid) FILTER (timedate IS NULL) AS n_missing_time
    FROM readings GROUP BY 1
)
SELECT splits.*, count(bad) AS n_days, count(*) FILTER (bad) AS n_days_bad_target,
    count(bad) FILTER (NOT bad OR split_group <> 'train') AS n_days_kept
FROM splits LEFT JOIN days USING (split_group) GROUP BY ALL
"""

LABEL_AGREEMENT = f"""
SELECT period, split_group, period IS NOT DISTINCT FROM split_group AS agrees, count(*) AS n_readings,
    count(DISTINCT deviceid) AS n_devices, count({finite_or_null("x2")}) AS n_with_target
FROM (SELECT *, {split_group_expr("timedate")} AS split_group FROM readings) GROUP BY 1, 2
"""

WEATHER_MATCH_OUTCOMES = f"""
WITH matches AS (
    SELECT seq, deviceid, timedate, count(weather_row) AS n,
        count(*) FILTER (isfinite(temperature_2m_mean) AND isfinite(precipitation_sum)) AS n_complete
    FROM ({join_weather_sql("readings")}) GROUP BY ALL
)
SELECT matches.deviceid,
    CASE WHEN m.deviceid IS NULL THEN 'unregistered' WHEN w_lat IS NULL THEN 'no_station'
        WHEN timedate IS NULL THEN 'no_time' WHEN n = 0 THEN 'no_weather_day' WHEN n > 1 THEN 'repeated_day'
        WHEN n_complete = 0 THEN 'missing_measure' ELSE 'matched' END AS outcome,
    count(*) AS n_readings, sum(greatest(n, 1))::BIGINT AS n_enriched
FROM matches LEFT JOIN ({STATION_MAP}) m ON m.deviceid = matches.deviceid GROUP BY 1, 2
"""

SENSOR_BIAS = f"""
SELECT deviceid, count(*) AS n_days, avg(gap) AS bias, avg(abs(gap)) AS mean_abs_difference,
    max(abs(gap)) AS max_abs_difference
FROM (
    SELECT deviceid, t1_mean - {finite_or_null("temperature_2m_mean")} AS gap
    FROM (SELECT deviceid, timedate::DATE AS day, avg({finite_or_null("t1")}) AS t1_mean FROM {TIMESTAMPED_READINGS} GROUP BY ALL)
    JOIN ({STATION_MAP}) USING (deviceid)
    JOIN {LATEST_WEATHER} ON latitude = w_lat AND longitude = w_lon AND date = day
) WHERE gap IS NOT NULL GROUP BY 1
"""

HORIZON_COVERAGE = """
SELECT fleet.deviceid, 2025 AS year, month,
    fleet.deviceid IN (SELECT deviceid FROM devices WHERE deviceid IS NOT NULL) AS registered,
    count(*) FILTER (period IN ('val', 'test')) AS n_labelled, count(DISTINCT timedate::DATE) AS n_days,
    CASE WHEN n_labelled > 0 THEN 'both' WHEN n_days > 0 THEN 'daily_only' ELSE 'none' END AS covered_by
FROM (
    SELECT deviceid, unnest(range(5, 11)) AS month
    FROM (SELECT deviceid FROM devices UNION SELECT deviceid FROM readings) WHERE deviceid IS NOT NULL
) fleet
LEFT JOIN readings r ON r.deviceid = fleet.deviceid AND year(timedate) = 2025 AND month(timedate) = month
GROUP BY fleet.deviceid, month
"""

MONTHLY_COVERAGE = f"""
SELECT deviceid, year(timedate) AS year, month(timedate) AS month, sum(n)::BIGINT AS n_readings,
    sum(n - 1)::BIGINT AS n_repeats, count(DISTINCT time_bucket(INTERVAL 5 MINUTES, timedate)) AS n_slots,
    n_slots / (288 * day(last_day(min(timedate)))) AS coverage, max(gap) AS longest_gap_seconds
FROM (
    SELECT deviceid, timedate, count(*) AS n,
        epoch(timedate - lag(timedate) OVER (PARTITION BY deviceid ORDER BY timedate)) AS gap
    FROM {TIMESTAMPED_READINGS} GROUP BY 1, 2
) GROUP BY 1, 2, 3
"""

LATENESS_PROFILE = f"""
SELECT deviceid, count(*) AS n_readings, count(late) AS n_late, max(late) AS max_late_seconds,
    avg(late) AS mean_late_seconds, count(*) FILTER (displaced) AS n_displaced
FROM (
    SELECT deviceid, nullif(epoch(max(timedate) OVER arrival - timedate), 0) AS late,
        row_number() OVER arrival <> row_number() OVER (PARTITION BY deviceid ORDER BY timedate, seq) AS displaced
    FROM {TIMESTAMPED_READINGS} WINDOW arrival AS (PARTITION BY deviceid ORDER BY seq)
) GROUP BY 1
"""

FRAME_SPANS = f"""
SELECT deviceid, frame, count(span) AS n_full, count(*) FILTER (span = back * 5) AS n_exact,
    count(*) FILTER (span < back * 5) AS n_shorter, count(*) FILTER (span > back * 5) AS n_longer,
    max(span) AS max_span_minutes
FROM (
    SELECT deviceid, frame, back,
        epoch(timedate - lag(timedate, back) OVER (PARTITION BY deviceid, frame ORDER BY timedate, seq)) / 60 AS span
    FROM {TIMESTAMPED_READINGS}, (VALUES ('1h', 11), ('24h', 288), ('3d', 863)) frames(frame, back)
) GROUP BY 1, 2
"""

STUCK_RUNS = f"""
WITH latest AS (FROM {TIMESTAMPED_READINGS} QUALIFY seq = max(seq) OVER (PARTITION BY deviceid, timedate)),
sensors AS (SELECT deviceid, timedate, unnest(['t1', 't2']) AS measure, unnest([t1, t2]) AS value FROM latest),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY deviceid, measure ORDER BY timedate)
        - row_number() OVER (PARTITION BY deviceid, measure, value ORDER BY timedate) AS run
    FROM sensors
)
SELECT deviceid, measure, min(timedate) AS start_time, max(timedate) AS end_time, count(*) AS n_rows,
    value AS stuck_value
FROM runs WHERE isfinite(value) GROUP BY deviceid, measure, value, run HAVING count(*) >= 12
"""

_DRIFT_FEATURES = (*READING_FEATURES, "x2_roll_mean_1h", "x2_lag_24h")

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT period = 'train' AS trains, period IN ('val', 'test') AS scores,
        unnest([{expand_template("'#'", _DRIFT_FEATURES)}]) AS feature, unnest([{expand_template(finite_or_null("#::DOUBLE"), _DRIFT_FEATURES)}]) AS v
    FROM ({ENRICHED_READINGS})
)
SELECT feature, avg((v IS NULL)::INT) FILTER (trains) AS train_missing_share,
    avg((v IS NULL)::INT) FILTER (scores) AS score_missing_share,
    avg(v) FILTER (trains) AS train_mean, avg(v) FILTER (scores) AS score_mean,
    stddev_pop(v) FILTER (trains) AS train_deviation,
    CASE WHEN train_deviation >= 1e-6 THEN (score_mean - train_mean) / train_deviation END AS shift
FROM cells GROUP BY 1
"""

_CORRELATION_COLS = (*READING_FEATURES, "x2")

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT seq, coalesce(weather_row, 0) AS weather_row,
        unnest([{expand_template("'#'", _CORRELATION_COLS)}]) AS name, unnest([{expand_template("#", _CORRELATION_COLS)}]) AS v
    FROM ({READING_EXAMPLES}) WHERE role = 'train'
)
SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_rows,
    CASE WHEN least(stddev_pop(a.v), stddev_pop(b.v)) >= 1e-6 THEN corr(a.v, b.v) END AS correlation
FROM cells a JOIN cells b USING (seq, weather_row) WHERE a.name < b.name GROUP BY 1, 2
"""
