"""DuckDB reference SQL for the queries in `forecasts` that involve no stochastic training."""

from gaugecast.queries.fleet_sql import (
    READING_EXAMPLES,
    READING_FEATURES,
    TIMESTAMPED_READINGS,
    expand_template,
)

TEMPERATURE_RESPONSE = f"""
WITH training AS (FROM {TIMESTAMPED_READINGS} WHERE period = 'train' AND isfinite(t1) AND isfinite(x2)),
lines AS (
    SELECT deviceid, regr_slope(x2, t1) AS slope, regr_intercept(x2, t1) AS intercept
    FROM training GROUP BY ROLLUP (deviceid) HAVING count(DISTINCT t1) > 1
), months AS (
    SELECT deviceid, year(timedate) AS year, month(timedate) AS month, count(*) AS n_scored, avg(t1) AS t1_mean
    FROM {TIMESTAMPED_READINGS} WHERE period IN ('val', 'test') AND isfinite(t1) GROUP BY ALL
)
SELECT months.* EXCLUDE (t1_mean), if(own.deviceid IS NULL, 'fleet', 'device') AS basis,
    coalesce(own.slope, fleet.slope) AS slope, coalesce(own.intercept, fleet.intercept) AS intercept,
    coalesce(own.intercept + own.slope * t1_mean, fleet.intercept + fleet.slope * t1_mean) AS prediction
FROM months LEFT JOIN lines own ON own.deviceid = months.deviceid LEFT JOIN lines fleet ON fleet.deviceid IS NULL
"""


def _dense_layer_sql(
    layer_number: int, input_table: str, activation_template: str
) -> str:
    output_expr = activation_template.format("bias + list_dot_product(weights, inputs)")
    return f"""(
        SELECT seq, weather_row, deviceid, year, month, role, x2, list({output_expr} ORDER BY unit_id) AS inputs
        FROM {input_table}, stored_network WHERE layer = {layer_number} GROUP BY ALL
    )"""


_INPUTS = f"(SELECT *, [{expand_template('#', READING_FEATURES)}] AS inputs FROM ({READING_EXAMPLES}))"
_OUTPUT = _dense_layer_sql(
    3,
    _dense_layer_sql(
        2, _dense_layer_sql(1, _INPUTS, "greatest({}, 0)"), "greatest({}, 0)"
    ),
    "{}",
)

NETWORK_OUTPUTS = f"(SELECT * EXCLUDE (inputs), inputs[1] AS prediction FROM {_OUTPUT})"

NETWORK_PREDICTIONS = (
    f"SELECT * EXCLUDE (role, x2) FROM {NETWORK_OUTPUTS} WHERE role = 'score'"
)
