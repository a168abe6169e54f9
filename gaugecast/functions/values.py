"""Helpers for referencing columns and handling null, NaN and infinite values.

NaN is treated as missing, like null. A value is finite if it is not null, NaN or infinite.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Reference a column by its exact name, or return a Column expression unchanged."""
    return value if isinstance(value, Column) else F.col(quote_identifier(value))


def with_optimizer_barrier(value: Column) -> Column:
    """Evaluate an expensive expression in its own plan node.

    This blocks predicate pushdown, which would re-evaluate the expression at every reference. It also starts a new
    method in the generated code, and the JVM JIT-compiles short methods much sooner.
    """
    return F.explode(F.array(value))


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null. Relies on Spark ordering NaN above infinity."""
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite. The result is never null."""
    value = column(value)
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_zero(value: Column | str) -> Column:
    """Cast the value to double, replacing null, NaN and infinite values with 0."""
    return finite_or_null(column(value).cast("double")).otherwise(0.0)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return F.nanvl(column(value), F.lit(None))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column so that aggregations ignore it."""
    return df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
