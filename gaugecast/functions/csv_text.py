"""Column expressions for parsing CSV lines and fields.

Spark's CSV source binds columns by position across all files, tolerates malformed quoting and does not expose
line numbers. Incoming files are therefore read as text and parsed with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one RFC 4180 field. Possessive quantifiers keep matching linear on long malformed input.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2})?"
_INTEGER_PATTERN = r"[+-]?\d++(?:\.0*+)?"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:-?inf|nan)"

# Null markers that spreadsheets, R, pandas and databases write for missing numbers and timestamps.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "NaT",
)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = _matches(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty. Whitespace is not trimmed."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def is_misspelt(text: Column, kind: str) -> Column:
    """Return whether the text is non-null but cannot be parsed as the given data type."""
    return text.isNotNull() & parse(text, kind).isNull()


def parse(text: Column, kind: str) -> Column:
    """Parse the text as the given data type, returning null if it is malformed.

    Timestamps are parsed as wall-clock time: a trailing time zone offset is ignored.
    """
    match kind:
        case "string":
            return text
        case "double":
            pattern, value = _DECIMAL_PATTERN, text
        case "int" | "bigint":
            pattern = _INTEGER_PATTERN
            value = F.substring_index(text, ".", 1)
        case "timestamp_ntz":
            pattern = _DATE_PATTERN + _TIME_PATTERN
            value = F.substring(text, 1, 19)
        case "date":
            pattern = f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?"
            value = F.substring(text, 1, 10)
        case _:
            raise ValueError(f"cannot read CSV text as {kind}")
    return F.when(_matches(text, pattern), value.try_cast(kind))


def parse_leniently(text: Column, kind: str) -> Column:
    """Like `parse`, but also accept other tools' formats, such as timestamps with minute or sub-second precision."""
    if kind in ("timestamp_ntz", "date"):
        return F.when(
            text.rlike(rf"\A\s*{_DATE_PATTERN}"), text.try_cast("timestamp_ntz")
        ).cast(kind)
    if kind in ("int", "bigint"):
        return F.regexp_replace(text, r"\.0*\z", "").try_cast(kind)
    return text.try_cast(kind)


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
