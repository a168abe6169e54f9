"""Readers for job input, which may be a store, plain Parquet, a CSV file or a directory of CSV files."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast import files
from gaugecast.errors import MissingInputError, UnreadableInputError
from gaugecast.functions.values import column, replace_nan_with_null
from gaugecast.schema import COLUMN_TYPES, canonical_name, with_canonical_names
from gaugecast.scratch import materialize, materialize_with_cleanup, create_small_df
from gaugecast.sources.csv_files import (
    LINE_KEY,
    CsvFiles,
    TypedRecords,
    add_file_metadata,
    has_column,
    infer_types,
    is_malformed,
    make_unique_name,
    with_arrival_order,
)
from gaugecast.sources.stores import LAYOUT_COLS, PARTITION_COL, UnpartitionedStore

log = logging.getLogger(__name__)

T = TypeVar("T")

_FILE, _LINE, _BAD = "_file", "_line", "_bad"
_SKIPPED_SCHEMA = "file_name string, deviceid string"
MAX_LOGGED_EXAMPLES = 20


@dataclass(frozen=True)
class ReadableInput:
    """A table's readable rows, plus the skipped files and the devices that have, or may have, rows in them.

    `all_in_doubt` is True when the devices affected by a skipped file cannot be determined.
    """

    rows: DataFrame
    skipped: DataFrame
    all_in_doubt: bool = False


def read_table(spark: SparkSession, path: str, arrival: str | None = None) -> DataFrame:
    """Read a whole table, failing if any file is corrupt.

    If the table lacks the column named by `arrival`, it is derived from file and row order.
    """
    if not _contains_csv(spark, path):
        return _ensure_arrival_order(_scan_parquet(spark, path), arrival)
    df = _scan_csv(spark, path)
    if malformed_row := df.filter(_BAD).select(_FILE, _LINE).first():
        raise UnreadableInputError(
            f"cannot read line {malformed_row[_LINE]} of {malformed_row[_FILE]}"
        )
    return _ensure_arrival_order(df.drop(_BAD), arrival)


def run_skipping_corrupt_files(
    spark: SparkSession,
    path: str,
    job: Callable[[ReadableInput], T],
    arrival: str | None = "seq",
) -> T:
    """Run `job` on a table, reporting corrupt files and skipping them entirely.

    CSV files are validated up front. Parquet is rarely corrupt and expensive to validate, so it is checked
    only after the job fails on a file read. `job` must therefore be safe to run twice.
    """
    if _contains_csv(spark, path):
        df = _scan_csv(spark, path)
        is_corrupt, skipped_df = _report_corrupt_files(df, df.filter(_BAD))
        return job(
            ReadableInput(
                _ensure_arrival_order(df.filter(~is_corrupt).drop(_BAD), arrival),
                skipped_df,
            )
        )
    try:
        return job(
            ReadableInput(
                _ensure_arrival_order(_scan_parquet(spark, path), arrival),
                create_small_df(spark, [], _SKIPPED_SCHEMA),
            )
        )
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
    recovered_df = _scan_parquet(
        spark, path, has_damage=True, ignoreCorruptFiles="true"
    )
    is_bucketed = UnpartitionedStore(spark, path).is_kept_by_device
    is_corrupt, skipped_df = _report_corrupt_files(
        recovered_df, _find_corrupt_parquet_files(recovered_df), by_bucket=is_bucketed
    )
    # Re-read in strict mode so that a transient error in another file fails the job instead of dropping rows.
    valid_df = _scan_parquet(spark, path, has_damage=True).filter(~is_corrupt)
    return job(
        ReadableInput(
            _ensure_arrival_order(valid_df, arrival),
            skipped_df,
            all_in_doubt=not is_bucketed,
        )
    )


def _contains_csv(spark: SparkSession, path: str) -> bool:
    if not (files.is_file(spark, path) or files.find(spark, path, "*")):
        raise MissingInputError(f"there is no table at {path}")
    return path.endswith(".csv") or bool(files.find(spark, path, "*.csv"))


def _scan_parquet(
    spark: SparkSession, path: str, has_damage: bool = False, **options: str
) -> DataFrame:
    metadata_cols = _strip_file_scheme(F.col("_metadata.file_path")).alias(
        _FILE
    ), F.col("_metadata.row_index").alias(_LINE)
    if (store := UnpartitionedStore(spark, path)).batches:
        return store.scan(*metadata_cols, **options).drop(*LAYOUT_COLS)
    reader = spark.read.options(**options)
    if has_damage:
        reader = reader.schema(
            spark.read.options(ignoreCorruptFiles=True, mergeSchema=True)
            .parquet(path)
            .schema
        )
    return with_canonical_names(reader.parquet(path).select("*", *metadata_cols))


def _scan_csv(spark: SparkSession, path: str) -> DataFrame:
    return materialize_with_cleanup(spark, lambda: _parse_csv_files(spark, path))


def _parse_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Union CSV files by header name. Known columns use their declared types; other types are inferred.

    If only some files have a device type column, it defaults to 0 for the rest.
    """
    lines = spark.read.text(files.escape_glob(path), pathGlobFilter="*.csv")
    csv_files = CsvFiles.from_lines(add_file_metadata(lines, identify_by="file_path"))
    headers = csv_files.column_names()
    undeclared_cols = [
        header for header in headers if canonical_name(header) not in COLUMN_TYPES
    ]
    inferred_types = infer_types(
        csv_files.records.filter(~is_malformed()), undeclared_cols
    )
    dtypes = {
        header: inferred_types.get(header) or COLUMN_TYPES[canonical_name(header)]
        for header in headers
    }
    typed = TypedRecords(csv_files.records, dtypes, lenient=True)

    columns, is_invalid = {}, is_malformed()
    for header in headers:
        name = (
            make_unique_name(header, [*COLUMN_TYPES, *columns])
            if header in inferred_types
            else canonical_name(header)
        )
        columns[name] = (
            F.coalesce(columns[name], typed.value(header))
            if name in columns
            else typed.value(header)
        )
        is_invalid |= typed.is_misspelt(header)
    if "devicetype" in columns:
        has_device_type = has_column("deviceType") | has_column("devicetype")
        columns["devicetype"] = F.when(
            has_device_type, columns["devicetype"]
        ).otherwise(0)
    columns |= {_FILE: F.col("file_name"), _LINE: F.col("line_no"), _BAD: is_invalid}
    return replace_nan_with_null(
        typed.rows.select(*(expr.alias(name) for name, expr in columns.items()))
    )


def _find_corrupt_parquet_files(df: DataFrame) -> DataFrame:
    """Find files that yield no rows, or fewer rows than their footer reports when all columns are decoded."""
    input_files = create_small_df(
        df.sparkSession, [(path,) for path in df.inputFiles()], "path string"
    )
    footer_counts = df.groupBy(_FILE).count()
    row_json = F.to_json(F.struct(*map(column, df.columns)))
    decoded_counts = df.filter(F.length(row_json) > 0).groupBy(_FILE).count()
    valid_files = footer_counts.join(decoded_counts, [_FILE, "count"])
    return input_files.select(_strip_file_scheme(F.col("path")).alias(_FILE)).join(
        valid_files, _FILE, "left_anti"
    )


def _report_corrupt_files(
    df: DataFrame, corrupt_df: DataFrame, by_bucket: bool = False
) -> tuple[Column, DataFrame]:
    """Log corrupt files and return a filter matching them (applied before files are opened) and the affected devices.

    With `by_bucket`, every device in a corrupt file's bucket is reported, since any of them may have lost rows.
    """
    paths = [row[_FILE] for row in corrupt_df.select(_FILE).distinct().collect()]
    is_corrupt = F.col(_FILE).isin(paths)
    device = (
        F.col("deviceid") if "deviceid" in df.columns else F.lit(None).cast("string")
    )
    join_key = (
        F.regexp_extract(_FILE, rf"{PARTITION_COL}=(\d+)/[^/]*$", 1)
        if by_bucket
        else F.col(_FILE)
    )
    devices = (df if by_bucket else df.filter(is_corrupt)).select(
        join_key.alias("place"), device.alias("deviceid")
    )
    corrupt_files = create_small_df(
        df.sparkSession, zip(paths), f"{_FILE} string"
    ).withColumn("place", join_key)
    affected_df = corrupt_files.join(devices.distinct(), "place", "left")
    skipped_df = materialize(
        affected_df.select(F.col(_FILE).alias("file_name"), "deviceid")
    )
    if paths:
        examples = (
            f"{row.file_name} (device {row.deviceid or 'unknown'})"
            for row in skipped_df.take(MAX_LOGGED_EXAMPLES)
        )
        log.warning(
            "Skipped %d unreadable file(s), among them: %s",
            len(paths),
            "; ".join(examples),
        )
    return is_corrupt, skipped_df


def _ensure_arrival_order(df: DataFrame, arrival: str | None) -> DataFrame:
    if arrival is None or arrival in df.columns:
        return df.drop(_FILE, _LINE)
    # Rows ingested from chunks retain their source file and line number, which give the true arrival order.
    if set(LINE_KEY) <= set(df.columns):
        return with_arrival_order(df.drop(_FILE, _LINE), arrival)
    return with_arrival_order(
        df.withColumnsRenamed(dict(zip((_FILE, _LINE), LINE_KEY))), arrival
    )


def _strip_file_scheme(uri: Column) -> Column:
    return F.regexp_replace(uri, "^file:/+", "/")
