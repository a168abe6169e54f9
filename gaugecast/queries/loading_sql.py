"""DuckDB reference SQL for the queries in `loading`."""

from gaugecast.queries.fleet_sql import (
    READINGS_WITH_DEVICE_ID,
    MEASURES,
    with_nans_as_null,
    expand_template,
    nan_to_null,
)

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?"
)
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:-?inf|nan)"
_EXPECTED_HEADERS = ("deviceId", "Timedate", "period", "deviceType", *MEASURES)

_SPLIT_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)
    ] END AS fields, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM chunk_lines WHERE line <> '' AND file_name GLOB 'data_chunk_*.csv'
)"""

HEADERS = f"""(
    SELECT file_name, [
        CASE lower(name) WHEN 'deviceid' THEN 'deviceId' WHEN 'timedate' THEN 'Timedate' ELSE coalesce(name, '') END
        FOR name IN coalesce(fields, [])
    ] AS names, list_contains(names, 'deviceId') AS loadable
    FROM {_SPLIT_LINES} WHERE is_header
)"""

ALL_VALIDATED_LINES = rf"""(
    SELECT *, CASE
        WHEN fields IS NULL OR len(fields) <> len(names) THEN 'structure'
        WHEN Timedate IS NOT NULL
            AND (NOT regexp_full_match(Timedate, '{_TIMESTAMP_PATTERN}') OR try_cast(Timedate[:10] AS DATE) IS NULL) THEN 'timedate'
        WHEN deviceType IS NOT NULL
            AND (NOT regexp_full_match(deviceType, '[+-]?\d+(\.0*)?') OR try_cast(deviceType AS INT) IS NULL)
            THEN 'devicetype'
        WHEN false IN ({expand_template(f"regexp_full_match(#, '{_NUMBER_PATTERN}')", MEASURES)}) THEN 'measure'
    END AS reason
    FROM (
        SELECT *, {expand_template("fields[list_position(names, '#')] AS #", _EXPECTED_HEADERS)}
        FROM {_SPLIT_LINES} JOIN {HEADERS} USING (file_name) WHERE NOT is_header
    )
)"""
VALIDATED_LINES = f"(FROM {ALL_VALIDATED_LINES} WHERE loadable)"

CHUNK_READINGS = f"""
SELECT file_name, line_no, deviceId AS deviceid, try_cast(Timedate[:19] AS TIMESTAMP) AS timedate, period,
    if(list_contains(names, 'deviceType'), try_cast(deviceType AS INT), 0) AS devicetype,
    {expand_template(nan_to_null("try_cast(# AS DOUBLE)") + " AS #", MEASURES)}
FROM {VALIDATED_LINES} WHERE reason IS NULL
"""

BAD_LINES = f"SELECT file_name, line_no, reason, line FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"

FILE_STATUSES = f"""
WITH counts AS (
    SELECT file_name, count(*) AS n_lines, count(reason) AS n_bad,
        count(*) FILTER (reason IS NULL AND deviceId IS NULL) AS n_without_device,
        count(DISTINCT deviceId) FILTER (reason IS NULL) AS n_devices
    FROM {VALIDATED_LINES} GROUP BY 1
)
SELECT file_name,
    CASE WHEN NOT file_name GLOB 'data_chunk_*.csv' THEN 'ignored' WHEN names IS NULL THEN 'empty'
        WHEN NOT loadable THEN 'no_device_column' WHEN n_lines IS NULL THEN 'no_rows'
        WHEN n_bad > 0 THEN 'damaged' ELSE 'ok' END AS status,
    {expand_template("if(loadable, coalesce(#, 0), NULL) AS #", ("n_lines", "n_bad", "n_without_device", "n_devices"))},
    if(loadable, concat_ws(',', {expand_template("if(list_contains(names, '#'), NULL, '#')", _EXPECTED_HEADERS)}), NULL) AS absent_columns
FROM (SELECT DISTINCT file_name FROM chunk_lines)
LEFT JOIN {HEADERS} USING (file_name) LEFT JOIN counts USING (file_name)
"""

COLUMN_COMPLETENESS = f"""
WITH good AS (FROM {VALIDATED_LINES} WHERE reason IS NULL),
listed AS (SELECT file_name, unnest(list_distinct(names)) AS column_name FROM {HEADERS} WHERE loadable)
SELECT column_name, count(DISTINCT file_name) AS n_files, count(fields[list_position(names, column_name)]) AS n_values,
    (SELECT count(*) FROM good) - n_values AS n_null
FROM listed LEFT JOIN good USING (file_name) GROUP BY 1
"""

STRICTLY_LOADED_READINGS = f"""
WITH unreadable AS (SELECT file_name FROM ({FILE_STATUSES}) WHERE status IN ('empty', 'damaged'))
SELECT *, if(file_name > (SELECT min(file_name) FROM unreadable), 2, 1) AS run
FROM ({CHUNK_READINGS}) WHERE deviceid IS NOT NULL AND file_name NOT IN (FROM unreadable)
"""

READINGS_BY_CHUNK = f"""
SELECT (row_number() OVER (ORDER BY seq) - 1) // 500000 AS chunk_no,
    * REPLACE (nullif(deviceid, '') AS deviceid, nullif(period, '') AS period)
FROM {with_nans_as_null("readings")}
"""

EXPORTED_DEVICES = rf"""
SELECT *, count(*) OVER (PARTITION BY label) > 1 AS shares_label
FROM (
    SELECT deviceid, translate(deviceid, '/\', '__') AS label, count(*) AS n_rows,
        strftime(min(timedate), '%Y-%m-%d %H:%M:%S') AS first_time,
        strftime(max(timedate), '%Y-%m-%d %H:%M:%S') AS last_time
    FROM {READINGS_WITH_DEVICE_ID} GROUP BY 1
)
"""
