"""Trailing means over a fixed number of rows, at a cost nearly independent of the window size.

Spark recomputes a sliding frame's sum for every row, which is slow for three days of readings. Subtracting two
cumulative sums costs the same for any frame size, but a single extreme value causes precision loss in every
later sum. Columns that contain such values are summed in short segments instead.
"""

import math
from collections.abc import Collection, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugecast.functions.values import finite_or_null, finite_or_zero

# Up to this magnitude, cumulative sums give accurate means even over the longest blocks.
_EXTREME_VALUE_THRESHOLD = 10_000.0


class TrailingMean(NamedTuple):
    """Expressions for a two-step trailing mean: add the `totals` columns first, then compute `mean` from them.

    Spark runs one window operator per step, regardless of how many means share it.
    """

    totals: dict[str, Column]
    mean: Column


def find_columns_with_extremes(df: DataFrame, columns: Sequence[str]) -> set[str]:
    """Return the `columns` that contain a finite value too large in magnitude for accurate cumulative sums."""
    if not columns:
        return set()
    (max_abs_values,) = df.agg(
        *(F.max(F.abs(finite_or_null(name))) for name in columns)
    ).collect()
    return {
        name
        for name, value in zip(columns, max_abs_values)
        if (value or 0) > _EXTREME_VALUE_THRESHOLD
    }


def trailing_mean(
    input_col: str,
    window_size: int,
    window: WindowSpec,
    extreme_columns: Collection[str],
) -> TrailingMean:
    """Build the mean of the finite values of `input_col` over the last `window_size` rows, including the current row.

    The mean is null if the frame has no finite values. `extreme_columns` is the result of `find_columns_with_extremes`.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    sum_col = f"_sum_{input_col}"
    count_col = f"_count_{input_col}"
    if input_col in extreme_columns:
        segment_size = _optimal_segment_size(window_size)
        sum_window = window.rowsBetween(1 - segment_size, 0)
        frame_sum = reduce(
            add,
            (
                F.lag(sum_col, offset, 0.0).over(window)
                for offset in range(0, window_size, segment_size)
            ),
        )
    else:
        sum_window = cumulative_window
        frame_sum = _diff_cumulative_sum(sum_col, window_size, window)
    totals = {
        sum_col: F.sum(finite_or_zero(input_col)).over(sum_window),
        count_col: F.count(finite_or_null(input_col)).over(cumulative_window),
    }
    return TrailingMean(
        totals,
        F.try_divide(frame_sum, _diff_cumulative_sum(count_col, window_size, window)),
    )


def _diff_cumulative_sum(
    cumulative_col: str, window_size: int, window: WindowSpec
) -> Column:
    return F.col(cumulative_col) - F.lag(cumulative_col, window_size, 0).over(window)


def _optimal_segment_size(window_size: int) -> int:
    """Return the divisor of `window_size` that minimises the work of summing one segment and combining the segment sums."""
    return next(
        length
        for length in range(math.isqrt(window_size), window_size + 1)
        if window_size % length == 0
    )
