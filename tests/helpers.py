"""Test helpers for building small tables, running DuckDB queries and comparing results."""

import datetime
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from gaugecast.schema import READING_COLUMNS, READING_SCHEMA
from gaugecast.scratch import create_small_df

TOLERANCE = 1e-7
SINGLE_PRECISION_TOLERANCE = 1e-6


def parse_timestamp(text: str) -> datetime.datetime:
    """Parse an ISO 8601 string as a wall-clock timestamp."""
    return datetime.datetime.fromisoformat(text)


def make_readings(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a readings DataFrame. By default, `seq` is the row index, `deviceid` is `a` and other columns are null."""
    records = [{"seq": seq, "deviceid": "a", **row} for seq, row in enumerate(rows)]
    return create_small_df(
        spark,
        [[row.get(name) for name in READING_COLUMNS] for row in records],
        READING_SCHEMA,
    )


def values(df: DataFrame, column_name: str, order: str = "seq") -> list:
    """Collect one column into a list, sorted by the `order` column."""
    return [row[column_name] for row in df.orderBy(order).collect()]


def write_csv_files(output_dir: Path, **contents: str) -> str:
    """Write each keyword argument to `<name>.csv` and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for name, text in contents.items():
        (output_dir / f"{name}.csv").write_text(text)
    return str(output_dir)


def list_parquet_files(store_dir: Path) -> set[Path]:
    """Return the paths of a store's Parquet files."""
    return set(store_dir.glob("_batch=*/_part=*/*.parquet"))


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def crashing(owner: object, method: str, on_call: int = 1) -> Iterator[None]:
    """Simulate a crash on call number `on_call` of a method and assert that the block raises it."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def crash_once(*args, **kwargs):
        if next(call_counter) == on_call:
            raise RuntimeError("simulated crash")
        return original_method(*args, **kwargs)

    with mock.patch.object(owner, method, crash_once), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables match, ignoring row order. Float tolerance is relative, but absolute below 1."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} against {expected.column_names}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"
    expected = pa.table(
        {field.name: expected[field.name].cast(field.type) for field in actual.schema}
    )

    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        mismatch_indices = np.flatnonzero(
            ~_compare_with_tolerance(actual[name], expected[name])
        )
        if len(mismatch_indices):
            row_index = int(mismatch_indices[0])
            raise AssertionError(
                f"{name} differs on {len(mismatch_indices)} row(s): expected {expected[name][row_index]}, got {actual[name][row_index]} "
                f"in {actual.slice(row_index, 1).to_pylist()[0]}"
            )


def _compare_with_tolerance(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> np.ndarray:
    if pa.types.is_list(actual.type) and pa.types.is_floating(actual.type.value_type):
        return (
            _compare_with_tolerance(pc.list_flatten(actual), pc.list_flatten(expected))
            .reshape(len(actual), -1)
            .all(axis=1)
        )
    if not pa.types.is_floating(actual.type):
        return np.array(
            [a == b for a, b in zip(actual.to_pylist(), expected.to_pylist())], bool
        )
    tolerance = SINGLE_PRECISION_TOLERANCE if actual.type == pa.float32() else TOLERANCE
    is_close = np.isclose(
        actual.to_numpy(),
        expected.to_numpy(),
        rtol=tolerance,
        atol=tolerance,
        equal_nan=True,
    )
    return is_close & pc.equal(actual.is_null(), expected.is_null()).to_numpy()
