"""DuckDB reference SQL for the queries in `profiles`."""

from gaugecast.queries.fleet_sql import TIMESTAMPED_READINGS

HOURLY_TARGET_BY_TYPE = f"""
SELECT devicetype, is_weekend, hour, ['night', 'morning', 'noon', 'evening'][hour // 6 + 1] AS day_part,
    count(*) AS n_readings, count(DISTINCT deviceid) AS n_devices, avg(x2) AS x2_mean,
    sum(x2 / n_of_device) / n_devices AS x2_device_mean
FROM (
    SELECT *, (isodow(timedate) >= 6)::INT AS is_weekend, hour(timedate) AS hour,
        count(*) OVER (PARTITION BY devicetype, is_weekend, hour, deviceid) AS n_of_device
    FROM {TIMESTAMPED_READINGS} WHERE isfinite(x2)
) GROUP BY 1, 2, 3
"""

MONTHLY_TARGET = f"""
WITH months AS (
    SELECT deviceid, date_trunc('month', timedate) AS start, count(*) AS n_readings,
        count(DISTINCT timedate::DATE) AS n_days, avg(x2) AS reading_mean, sum(x2 / n_of_day) / n_days AS day_mean
    FROM (SELECT *, count(*) OVER (PARTITION BY deviceid, timedate::DATE) AS n_of_day FROM {TIMESTAMPED_READINGS} WHERE isfinite(x2))
    GROUP BY 1, 2
)
SELECT m.deviceid, year(m.start) AS year, month(m.start) AS month, m.n_readings, m.n_days, m.reading_mean, m.day_mean,
    before.reading_mean AS previous_month_mean, avg(m.reading_mean) OVER (PARTITION BY m.start) AS fleet_mean
FROM months m LEFT JOIN months before ON before.deviceid = m.deviceid AND before.start = m.start - INTERVAL 1 MONTH
"""
