"""CSV export helpers that preserve values across a write/read round trip."""

import csv
import io
import math
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast import files
from gaugecast.errors import MissingInputError
from gaugecast.functions.values import column, nan_to_null, quote_identifier
from gaugecast.schema import (
    COLUMN_TYPES,
    canonical_name,
    with_canonical_names,
    with_csv_names,
)
from gaugecast.session import get_shuffle_partitions, get_task_slots

# RFC 4180 quoting without trimming. By default, Spark escapes with a backslash and trims whitespace on write.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Gzip files are not splittable, so cap the number of records per file.
GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}
_RECURSIVE_CSV_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{csv,csv.gz}",
}
_SINGLE_PART_OPTIONS = {
    "maxRecordsPerFile": "0",
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def format_for_csv(df: DataFrame) -> DataFrame:
    """Format column names and values to match deliveries: `deviceId`, `inf`, and an empty field for NaN."""

    def format_column(name: str, dtype: str) -> Column:
        value = column(name)
        if dtype in ("double", "float"):
            text = nan_to_null(value).cast("string")
            return (
                F.when(value == math.inf, "inf")
                .when(value == -math.inf, "-inf")
                .otherwise(text)
            )
        return value.cast("string") if dtype == "timestamp_ntz" else value

    return with_csv_names(
        df.select(
            *(format_column(name, dtype).alias(name) for name, dtype in df.dtypes)
        )
    )


def write_csv(
    df: DataFrame, output_dir: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write a directory of CSV part files, each with a header, overwriting any previous export.

    Fails if the directory contains anything other than a previous export.
    """
    part_pattern = (
        r"part-.*\.csv\.gz" if options.get("compression") == "gzip" else r"part-.*\.csv"
    )
    data_pattern = f"{partition_by[0]}=.*" if partition_by else part_pattern
    files.validate_output_dir(
        df.sparkSession, output_dir, f"{data_pattern}|_SUCCESS|_temporary"
    )
    writer = format_for_csv(df).write.options(
        **CSV_DIALECT, **options, partitionOverwriteMode="static"
    )
    writer.mode("overwrite").partitionBy(*partition_by).csv(output_dir)


def has_multiline_records(spark: SparkSession, path: str, **options: str) -> bool:
    """Return whether any quoted value spans multiple lines. Only then must each file be read by a single task."""
    lines = spark.read.options(**options).text(path)
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return lines.filter(quote_count % 2 == 1).count() > 0


def read_csv(
    spark: SparkSession, path: str, schema_if_empty: str | None = None
) -> DataFrame:
    """Read a plain or gzipped CSV export. Known columns use their declared types; all others are read as doubles.

    An empty export may have no file to read the header from. In that case `schema_if_empty` is used, if given.
    """
    options = {**CSV_DIALECT, **_RECURSIVE_CSV_OPTIONS}
    sample_file = (
        files.find_first_file(spark, path, (".csv", ".csv.gz"))
        if files.exists(spark, path)
        else None
    )
    if sample_file is None:
        if schema_if_empty is None:
            raise MissingInputError(f"there is no CSV table at {path}")
        return spark.read.schema(schema_if_empty).options(**options).csv(path)
    options["multiLine"] = has_multiline_records(spark, path, **_RECURSIVE_CSV_OPTIONS)
    header = spark.read.options(**options).csv(files.escape_glob(sample_file)).columns
    schema = ", ".join(
        f"{quote_identifier(name)} {COLUMN_TYPES.get(canonical_name(name), 'double')}"
        for name in header
    )
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "positiveInf": "inf",
        "negativeInf": "-inf",
    }
    return with_canonical_names(
        spark.read.schema(schema).options(**options, **strict_options).csv(path)
    )


def write_named_files(
    df: DataFrame,
    output_dir: str,
    file_format: str,
    overwrite_pattern: str | None = None,
    prepartitioned: bool = False,
    **options: str,
) -> list[str]:
    """Write each row to the file named in its `_file` column, ordered by `_row`, and return the file names.

    Neither column is written. Files are moved to their final names only once complete.
    `output_dir` must be new, or contain only previous output whose names match `overwrite_pattern`.
    Set `prepartitioned` to skip the shuffle when each file's rows are already in a single partition.
    """
    spark = df.sparkSession
    if overwrite_pattern:
        files.validate_output_dir(
            spark, output_dir, f"{overwrite_pattern}|_file=.*|_SUCCESS|_temporary"
        )
    num_partitions = max(get_task_slots(spark), get_shuffle_partitions(spark))
    partitioned_df = df if prepartitioned else df.repartition(num_partitions, "_file")
    sorted_df = partitioned_df.sortWithinPartitions("_file", "_row").drop("_row")
    writer = sorted_df.write.format(file_format).options(
        **options, **_SINGLE_PART_OPTIONS
    )
    writer.mode("overwrite" if overwrite_pattern else "error").partitionBy(
        "_file"
    ).save(output_dir)

    part_files = files.find(spark, output_dir, "_file=*/part-*")
    target_names = {
        part: unquote(part.split("/")[0].removeprefix("_file=")) for part in part_files
    }
    files.move_all(
        spark,
        {
            f"{output_dir}/{part}": f"{output_dir}/{name}"
            for part, name in target_names.items()
        },
    )
    for part in part_files:
        files.OwnFolder.just_written(
            spark, f"{output_dir}/{part.split('/')[0]}"
        ).remove()
    return sorted(target_names.values())


def write_sorted_csv(df: DataFrame, path: str, sort_cols: Sequence[str]) -> None:
    """Write a single sorted CSV file by sorting and writing part files in parallel, then concatenating them."""
    spark = df.sparkSession
    staging = files.OwnFolder(spark, f"{path}.staging-{uuid.uuid4().hex}")
    try:
        formatted_df = format_for_csv(df.orderBy(*sort_cols))
        header = io.StringIO()
        csv.writer(header, lineterminator="\n").writerow(formatted_df.columns)
        files.write_text(spark, f"{staging.path}/header", header.getvalue())
        formatted_df.write.mode("append").options(
            **CSV_DIALECT, maxRecordsPerFile="0"
        ).csv(staging.path, header=False)
        part_files = sorted(
            files.find(spark, staging.path, "part-*"),
            key=lambda name: int(name.split("-")[1]),
        )
        files.concatenate(spark, staging, ["header", *part_files], "whole")
        files.move(spark, f"{staging.path}/whole", path)
    finally:
        staging.remove()
