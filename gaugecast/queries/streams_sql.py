"""DuckDB reference SQL that computes the final results of the queries in `streams` in a single batch."""

from gaugecast.queries.fleet_sql import (
    READINGS_WITH_DEVICE_ID,
    MEASURE_WINDOW_EXPRS,
    TIMESTAMPED_READINGS,
    aggregate_daily_sql,
    finite_or_null,
    join_weather_sql,
)
from gaugecast.queries.forecasts_sql import NETWORK_PREDICTIONS
from gaugecast.queries.loading_sql import CHUNK_READINGS

INGESTED_READINGS = (
    f"SELECT * EXCLUDE (line_no) FROM ({CHUNK_READINGS}) WHERE deviceid IS NOT NULL"
)

LATEST_READINGS = f"""
SELECT *, count(*) OVER copies AS n_copies FROM {TIMESTAMPED_READINGS}
WINDOW copies AS (PARTITION BY deviceid, timedate) QUALIFY seq = max(seq) OVER copies
"""

READINGS_WITH_WEATHER = join_weather_sql("readings")

ROLLING_FEATURES = f"""
SELECT seq, deviceid, timedate, {MEASURE_WINDOW_EXPRS} FROM {READINGS_WITH_DEVICE_ID}
WINDOW series AS (PARTITION BY deviceid ORDER BY timedate NULLS LAST, seq)
"""

DAILY_SUMMARIES = aggregate_daily_sql(
    TIMESTAMPED_READINGS, "timedate, seq", "count(*) AS n_readings"
)

REPORTING_SESSIONS = f"""
WITH starts AS (
    SELECT *, timedate > lag(timedate) OVER (PARTITION BY deviceid ORDER BY timedate) + INTERVAL 60 MINUTES AS anew
    FROM {TIMESTAMPED_READINGS}
)
SELECT deviceid, min(timedate) AS start_time, max(timedate) AS end_time, count(*) AS n_readings
FROM (SELECT *, count(*) FILTER (anew) OVER (PARTITION BY deviceid ORDER BY timedate) AS spell FROM starts)
GROUP BY deviceid, spell
"""

MEASURE_MOMENTS = f"""
WITH cells AS (
    SELECT unnest(['t1', 't2', 'x1']) AS feature, unnest([t1, t2, x1]) AS raw
    FROM {READINGS_WITH_DEVICE_ID} WHERE period = 'train' AND isfinite(x2)
)
SELECT feature, count(*) AS n_rows, avg(v) AS mean, if(stddev_pop(v) < 1e-6, 1, stddev_pop(v)) AS scale
FROM (SELECT feature, coalesce({finite_or_null("raw")}, 0) AS v FROM cells) GROUP BY 1
"""

MONTHLY_NETWORK_FORECAST = f"""
SELECT deviceid, year, month, count(*) AS n_scored, avg(prediction) AS prediction
FROM ({NETWORK_PREDICTIONS}) WHERE month IS NOT NULL GROUP BY ALL
"""
