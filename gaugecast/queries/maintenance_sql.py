"""DuckDB reference SQL for the queries in `maintenance`."""

from gaugecast.queries.fleet_sql import (
    DAILY_TABLE,
    ENRICHED_READINGS,
    READINGS_WITH_DEVICE_ID,
    LATEST_WEATHER,
    WEATHER_COLS,
    with_nans_as_null,
    daily,
    expand_template,
    enriched,
    join_weather_sql,
)
from gaugecast.queries.streams_sql import MONTHLY_NETWORK_FORECAST

NEW_ROWS = """(
    SELECT DISTINCT * FROM late_readings WHERE seq NOT IN (SELECT seq FROM readings) AND deviceid IS NOT NULL
)"""
_ALL_ROWS = f"(FROM readings UNION ALL FROM {NEW_ROWS})"

READINGS_WITH_POSITION = f"""
SELECT *, row_number() OVER (PARTITION BY deviceid ORDER BY timedate NULLS LAST, seq) AS position FROM {READINGS_WITH_DEVICE_ID}
"""

READINGS_BY_DELIVERY = f"SELECT *, 1 AS delivery FROM {READINGS_WITH_DEVICE_ID} UNION ALL SELECT *, 2 FROM {with_nans_as_null(NEW_ROWS)}"

CORRECTED_READINGS = f"""
SELECT * EXCLUDE (late), CASE WHEN NOT late THEN 'kept' WHEN bool_and(late) OVER same THEN 'inserted' ELSE 'updated' END
    AS action
FROM (SELECT *, false AS late FROM {with_nans_as_null("readings")} UNION ALL SELECT *, true FROM {with_nans_as_null("late_readings")})
WHERE deviceid IS NOT NULL AND timedate IS NOT NULL
WINDOW same AS (PARTITION BY deviceid, timedate)
QUALIFY row_number() OVER (same ORDER BY seq DESC, late) = 1
"""

MERGED_WEATHER = f"""
SELECT latitude, longitude, date, w.weather_row, {expand_template("w.#", WEATHER_COLS)}, count(*) AS n_versions,
    bool_or(true IN ({expand_template("v.# IS DISTINCT FROM w.#", WEATHER_COLS)})) AS revised
FROM {LATEST_WEATHER} w JOIN {with_nans_as_null("weather", WEATHER_COLS)} v USING (latitude, longitude, date) GROUP BY ALL
"""

RESUMED_ENRICHMENT = f"""
SELECT *, 1 AS run FROM ({ENRICHED_READINGS})
UNION ALL SELECT *, 2 FROM ({enriched(NEW_ROWS)}) WHERE deviceid NOT IN (SELECT deviceid FROM {READINGS_WITH_DEVICE_ID})
"""

REFRESHED_ENRICHMENT = f"""
SELECT *, deviceid IN (SELECT deviceid FROM {NEW_ROWS}) AS refreshed FROM ({enriched(_ALL_ROWS)})
"""

MERGED_DAILY_TABLE = f"""
SELECT days.*, coalesce(n_new, 0) AS n_new, existed IS NULL AS inserted
FROM ({daily(_ALL_ROWS)}) days
LEFT JOIN (SELECT deviceid, timedate::DATE AS date, count(*) AS n_new FROM {NEW_ROWS} GROUP BY ALL)
    USING (deviceid, date)
LEFT JOIN (SELECT deviceid, date, true AS existed FROM ({DAILY_TABLE})) USING (deviceid, date)
"""


def _override_tables(query: str, **overrides: str) -> str:
    """Wrap `query` in CTEs that shadow each named table with the given subquery."""
    override_ctes = ", ".join(
        f"other_{name} AS ({subquery})" for name, subquery in overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM other_{name})" for name in overrides)
    return f"(WITH {override_ctes} FROM (WITH {alias_ctes} FROM ({query})))"


def _forecast_version_sql(number: int) -> str:
    readings_with_delivery = f"(SELECT *, 0 AS delivery FROM readings UNION ALL SELECT *, (seq % 3 + 3) % 3 + 1 FROM {NEW_ROWS})"
    cumulative_readings = f"SELECT * EXCLUDE (delivery) FROM {readings_with_delivery} WHERE delivery <= {number}"
    return f"""
    SELECT {number} AS delivery, * FROM {_override_tables(MONTHLY_NETWORK_FORECAST, readings=cumulative_readings)}
    WHERE deviceid IN (SELECT deviceid FROM {readings_with_delivery} WHERE delivery = {number})
    """


FORECAST_VERSIONS = " UNION ALL ".join(map(_forecast_version_sql, range(4)))

_WEATHER_MATCHES = f"""
SELECT deviceid, list([seq, weather_row] ORDER BY seq, weather_row) AS matches
FROM ({join_weather_sql("readings")}) GROUP BY deviceid
"""
_PREVIOUS_WEATHER_MATCHES = _override_tables(
    _WEATHER_MATCHES,
    devices="FROM devices QUALIFY device_row = min(device_row) OVER (PARTITION BY deviceid)",
    weather="""FROM weather WHERE date < DATE '2025-10-01'
        QUALIFY weather_row = min(weather_row) OVER (PARTITION BY latitude, longitude, date)""",
)

ENRICHMENT_AFTER_WEATHER_UPDATES = f"""
FROM ({ENRICHED_READINGS}) JOIN (
    SELECT deviceid, later.matches IS DISTINCT FROM earlier.matches AS changed
    FROM ({_WEATHER_MATCHES}) later JOIN {_PREVIOUS_WEATHER_MATCHES} earlier USING (deviceid)
) USING (deviceid)
"""

READINGS_BY_BATCH = (
    f"SELECT *, (seq % 16 + 16) % 16 AS batch FROM {READINGS_WITH_DEVICE_ID}"
)

RESTORED_ROWS = f"""
WITH undated AS (
    SELECT *, row_number() OVER (PARTITION BY deviceid ORDER BY row_pos) AS position,
        count(*) OVER (PARTITION BY deviceid) AS n
    FROM {with_nans_as_null("undated_rows")}
), raw AS (
    SELECT deviceid, position, seq, timedate, count(*) OVER (PARTITION BY deviceid) AS n FROM ({READINGS_WITH_POSITION})
)
SELECT undated.* EXCLUDE (position, n), timedate, {expand_template("#(timedate) AS #", ("year", "month", "day", "hour"))},
    CASE WHEN seq IS NOT NULL THEN 'restored' WHEN deviceid IN (SELECT deviceid FROM raw) THEN 'count_differs'
        ELSE 'no_raw' END AS status
FROM undated LEFT JOIN raw USING (deviceid, position, n)
"""
