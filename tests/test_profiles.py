"""Tests that compare approximate aggregates and cluster assignments with exact results."""

import numpy as np

from gaugecast.operators.profiles import QUANTILES
from gaugecast.queries import profiles
from gaugecast.queries.fleet_sql import TIMESTAMPED_READINGS
from tests.helpers import run_sql


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    exact_sql = """
        SELECT devicetype, year(timedate) AS year, month(timedate) AS month, measure, list_sort(list(value)) AS sorted
        FROM (UNPIVOT readings ON t1, t2, x1, x2 INTO NAME measure VALUE value)
        WHERE timedate IS NOT NULL AND isfinite(value) GROUP BY ALL
    """
    groups = {
        tuple(row.values())[:4]: row["sorted"]
        for row in run_sql(medium_dir, exact_sql).to_pylist()
    }
    estimates = profiles.approx_measure_quantiles(spark, medium_dir).collect()
    assert {row[:4]: row.n_values for row in estimates} == {
        key: len(group) for key, group in groups.items()
    }
    for row in estimates:
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(np.array(groups[row[:4]]) == row[name]) + 1
            assert (
                np.abs(ranks - quantile * row.n_values).min()
                <= 0.005 * row.n_values + 1
            )


def test_approx_distinct_counts_are_within_five_percent(spark, medium_dir):
    exact_sql = f"""
        SELECT level, first_date, count(*), count(DISTINCT deviceid), count(DISTINCT (deviceid, timedate))
        FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS level,
                unnest([timedate, date_trunc('month', timedate), min(timedate) OVER ()])::DATE AS first_date
            FROM {TIMESTAMPED_READINGS}
        ) GROUP BY ALL
    """
    expected = sorted(
        tuple(row.values()) for row in run_sql(medium_dir, exact_sql).to_pylist()
    )
    estimates = sorted(profiles.approx_active_devices(spark, medium_dir).collect())
    assert [row[:3] for row in estimates] == [row[:3] for row in expected]
    for approx_row, exact_row in zip(estimates, expected):
        assert all(
            abs(approx_row[i] - exact_row[i]) <= max(2, 0.05 * exact_row[i])
            for i in (3, 4)
        )


def test_each_device_is_assigned_to_nearest_centroid(spark, medium_dir):
    devices = (
        profiles.device_profile_clusters(spark, medium_dir)
        .toPandas()
        .set_index(["deviceid", "cluster"])
    )
    centroids = devices.groupby("cluster").mean()
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        devices.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        distances.argmin(axis=1).tolist()
        == devices.index.get_level_values("cluster").tolist()
    )
