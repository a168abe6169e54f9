"""Tests for splitting, loading and exporting CSV files. The malformed lines are synthetic."""

import csv
import gzip
import math
from unittest import mock

import pytest
from pyspark.errors import UnsupportedOperationException

from gaugecast import files
from gaugecast.files import CheckpointLog
from gaugecast.sources.exports import write_sorted_csv
from gaugecast.sources.stores import DeviceStore
from tests.helpers import parse_timestamp

VALID_CSV = "deviceId,x2\na,1\nb,2\n"
MALFORMED_CSV = "deviceId,x2\nc,3\nd,oops\n"


def read_stored_lines(spark, store_path, *extra_cols):
    return sorted(
        map(
            tuple,
            DeviceStore(spark, store_path)
            .read()
            .select("file_name", "line_no", *extra_cols)
            .collect(),
        )
    )


def test_report_is_single_sorted_file_regardless_of_task_count(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    for n_rows in (7, 50_000, 0):
        write_sorted_csv(spark.range(n_rows, 0, -1), f"{tmp_path}/report.csv", ["id"])
        assert (tmp_path / "report.csv").read_text().split() == [
            "id",
            *map(str, range(1, n_rows + 1)),
        ]
    assert [path.name for path in tmp_path.iterdir()] == ["report.csv"]


@pytest.mark.parametrize(
    "offered, refused", [(True, False), (True, True), (False, False)]
)
def test_report_falls_back_to_copy_only_when_concat_is_unsupported(
    spark, configure, tmp_path, offered, refused
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    original_resolve = files._resolve_raw
    mock_fs = mock.Mock(wraps=original_resolve(spark, str(tmp_path))[0])
    mock_fs.hasPathCapability.return_value = offered
    if refused:
        mock_fs.concat.side_effect = UnsupportedOperationException("concat")
    with mock.patch.object(
        files, "_resolve_raw", lambda *args: (mock_fs, original_resolve(*args)[1])
    ):
        write_sorted_csv(spark.range(500, 0, -1), f"{tmp_path}/report.csv", ["id"])
    assert (tmp_path / "report.csv").read_text().split() == [
        "id",
        *map(str, range(1, 501)),
    ]
    assert mock_fs.concat.called == offered
    assert mock_fs.open.called == (refused or not offered)
