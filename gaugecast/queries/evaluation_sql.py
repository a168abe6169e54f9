"""DuckDB reference SQL for the queries in `evaluation` that can be expressed in SQL."""

from gaugecast.queries.forecasts_sql import NETWORK_OUTPUTS

TRAINING_ERROR_BY_DEVICE = f"""
WITH errors AS (SELECT deviceid, abs(prediction - x2) AS miss FROM {NETWORK_OUTPUTS} WHERE role = 'train')
SELECT deviceid, count(*) AS n_rows, avg(miss) AS mae, avg(avg(miss)) OVER () AS mean_device_mae,
    (SELECT avg(miss) FROM errors) AS pooled_mae
FROM errors GROUP BY 1
"""
