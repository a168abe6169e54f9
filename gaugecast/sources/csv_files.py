"""Read multiple CSV files with per-file headers, tracking each record's source file and line number.

Files are read as splittable text, so even a single large file is processed in parallel.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.functions import csv_text
from gaugecast.functions.values import with_optimizer_barrier
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.operators.series import add_global_row_index
from gaugecast.schema import CSV_COLUMN_NAMES
from gaugecast.scratch import materialize

LINE_KEY = ("file_name", "line_no")

_MAX_COLUMN_NAMES = 2_000
_LINE_NUMBER_BITS = 38


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files, split into headers and untyped records.

    `headers` has file_name and columns for each file with a non-empty line. `records` has file_name,
    line_no, line, columns and fields for each non-empty line after a header.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> "CsvFiles":
        """Assign line numbers to the output of `add_file_metadata` and split each line into fields."""
        # Materialize first, because two scans of the same files may produce different input splits.
        lines_df = materialize(
            lines_df.withColumn("_id", F.monotonically_increasing_id()), compact=True
        )
        splits_df = broadcast_if_small(_describe_splits(lines_df))
        records_df = (
            lines_df.join(splits_df, ["file_name", "split_start"])
            .filter((F.col("line") != "") & (F.col("_id") != F.col("_header_id")))
            .withColumn("line_no", F.col("_id") + F.col("_shift"))
            .select(
                *LINE_KEY,
                "line",
                "columns",
                with_optimizer_barrier(csv_text.split_fields(F.col("line"))).alias(
                    "fields"
                ),
            )
        )
        headers_df = (
            splits_df.filter(F.col("_header_id").isNotNull())
            .select("file_name", "columns")
            .distinct()
        )
        return cls(headers_df, records_df)

    def having(self, name: str) -> "CsvFiles":
        """Keep the files whose header has the named column."""
        return self._where(has_column(name))

    def column_names(self) -> list[str]:
        """Return the distinct column names across all headers, ordered by their leftmost position."""
        positions_df = self.headers.select(
            F.posexplode("columns").alias("place", "name")
        ).filter(F.col("name") != "")
        min_positions = (
            positions_df.groupBy("name")
            .agg(F.min("place").alias("place"))
            .limit(_MAX_COLUMN_NAMES + 1)
            .collect()
        )
        if len(min_positions) > _MAX_COLUMN_NAMES:
            raise ValueError(
                f"the headers name over {_MAX_COLUMN_NAMES} columns; do all files have a header?"
            )
        return [
            row.name
            for row in sorted(min_positions, key=lambda row: (row.place, row.name))
        ]

    def _where(self, condition: Column) -> "CsvFiles":
        return CsvFiles(self.headers.filter(condition), self.records.filter(condition))


def source_file(identify_by: str = "file_name") -> Column:
    """Return the URL-decoded `file_name` or `file_path` of a row's source file."""
    return F.url_decode(
        F.replace(F.col(f"_metadata.{identify_by}"), F.lit("+"), F.lit("%2B"))
    )


def add_file_metadata(text_df: DataFrame, identify_by: str = "file_name") -> DataFrame:
    """Return each line of a text source with its source file and input split offset."""
    return text_df.select(
        source_file(identify_by).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def has_column(name: str) -> Column:
    """Return whether the file's header has the named column."""
    return F.array_contains("columns", name)


def get_field(name: str | Column) -> Column:
    """Return the unquoted text of the first column with this name, or null if it is empty or absent from the file."""
    return csv_text.unquote(_get_raw_field(name))


class TypedRecords:
    """CSV records with selected columns parsed into the given types.

    Fields are extracted, unquoted and parsed in separate steps. A single expression would duplicate
    subexpressions until the generated code became too large for the JVM to compile.

    `lenient` is for files written by other tools: it accepts their value formats and treats common
    null tokens as null in non-string columns.
    """

    def __init__(
        self,
        records_df: DataFrame,
        column_types: Mapping[str, str],
        lenient: bool = False,
    ):
        def extract_text(name: str) -> Column:
            unquoted = csv_text.unquote(self._get("_raw", name))
            has_value = ~unquoted.isin(*csv_text.NULL_TOKENS)
            return (
                F.when(has_value, unquoted)
                if lenient and column_types[name] != "string"
                else unquoted
            )

        parse = csv_text.parse_leniently if lenient else csv_text.parse
        self._slots = {name: f"field{index}" for index, name in enumerate(column_types)}
        self.rows = (
            records_df.withColumn("_raw", self._step(_get_raw_field))
            .withColumn("_texts", self._step(extract_text))
            .withColumn(
                "_values",
                self._step(
                    lambda name: parse(self._get("_texts", name), column_types[name])
                ),
            )
        )

    def value(self, name: str) -> Column:
        """Return the column's parsed value in `rows`, or null if it is empty, unparseable or absent from the file."""
        return self._get("_values", name)

    def is_misspelt(self, name: str) -> Column:
        """Return whether the column holds text that cannot be parsed as its type."""
        return self._get("_texts", name).isNotNull() & self.value(name).isNull()

    def _step(self, build_expr: Callable[[str], Column]) -> Column:
        return with_optimizer_barrier(
            F.struct(
                *(
                    build_expr(name).alias(field_name)
                    for name, field_name in self._slots.items()
                )
            )
        )

    def _get(self, struct_col: str, name: str) -> Column:
        return F.col(struct_col)[self._slots[name]]


def is_malformed() -> Column:
    """Return whether a record has invalid quoting or a field count that differs from its header."""
    return F.col("fields").isNull() | (F.size("fields") != F.size("columns"))


def infer_types(records_df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Infer types for undeclared columns: double if all values are numeric or missing, otherwise string."""
    if not names:
        return {}
    numeric_records = TypedRecords(
        records_df, dict.fromkeys(names, "double"), lenient=True
    )
    (parse_error_flags,) = numeric_records.rows.agg(
        *(F.bool_or(numeric_records.is_misspelt(name)) for name in names)
    ).collect()
    return {
        name: "string" if has_parse_error else "double"
        for name, has_parse_error in zip(names, parse_error_flags)
    }


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return `name`, suffixed on collision. Spark column names are case-insensitive, so `X1` becomes `X1_2` if `x1` exists."""
    lower_names = {existing.lower() for existing in existing_names}
    candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
    return next(
        candidate for candidate in candidates if candidate.lower() not in lower_names
    )


def with_arrival_order(df: DataFrame, name: str) -> DataFrame:
    """Replace file_name and line_no with a leading sequence number column that preserves their sort order."""
    file_ranks_df = broadcast_if_small(
        add_global_row_index(
            df.select("file_name").distinct(), ["file_name"], "_file_rank"
        )
    )
    arrival_seq = F.shiftleft("_file_rank", _LINE_NUMBER_BITS) + F.col("line_no")
    return (
        df.join(file_ranks_df, "file_name")
        .select(arrival_seq.alias(name), "*")
        .drop("_file_rank", *LINE_KEY)
    )


def _get_raw_field(name: str | Column) -> Column:
    return F.get("fields", (F.array_position("columns", name) - 1).cast("int"))


def _describe_splits(lines_df: DataFrame) -> DataFrame:
    """Return each input split's offset from row IDs to line numbers, along with its file's header."""
    non_empty_line_id = F.when(F.col("line") != "", F.col("_id"))
    splits_df = lines_df.groupBy("file_name", "split_start").agg(
        F.count("*").alias("n_lines"),
        F.max("_id").alias("last_id"),
        F.min(non_empty_line_id).alias("first_text_id"),
        F.min_by("line", non_empty_line_id).alias("first_text"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    return splits_df.select(
        "file_name",
        "split_start",
        (F.sum("n_lines").over(file_window) - F.col("last_id")).alias("_shift"),
        F.first("first_text_id", ignorenulls=True)
        .over(file_window)
        .alias("_header_id"),
        _parse_header_names(
            F.first("first_text", ignorenulls=True).over(file_window)
        ).alias("columns"),
    )


def _parse_header_names(header: Column) -> Column:
    def normalize_name(raw_name: Column) -> Column:
        name = F.coalesce(csv_text.unquote(raw_name), F.lit(""))
        key_matches = (
            F.when(name.rlike(rf"(?i)\A{key}\z"), CSV_COLUMN_NAMES[key])
            for key in ("deviceid", "timedate")
        )
        return F.coalesce(*key_matches, name)

    return F.coalesce(
        F.transform(csv_text.split_fields(header), normalize_name), F.array()
    )
