"""Skew-resistant window operations over each device's time series.

A window partitioned by device alone stalls on a gateway that sends a third of all rows. `split_into_blocks`
splits such series into consecutive blocks and duplicates the rows just before each block as context, so a
window partitioned by device and block gives the same result as one over the whole series, in one shuffle.

Blocks are planned from row counts. An oversized series is split into equal-width cells along its first
ordering column. Cells that are still oversized are split again, along the next column once the first is
constant, so rows are distributed evenly even when their timestamps are all identical or null.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugecast.functions.clock import to_calendar_date, epoch_seconds
from gaugecast.functions.values import column, with_optimizer_barrier
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.scratch import materialize, materialize_and_count, create_small_df
from gaugecast.session import get_setting, get_shuffle_partitions, get_task_slots

BLOCK_COL = "_block"
OFFSET_COL = "_offset"
CONTEXT_COL = "_context"

_DAY_CELL_COL = "_cell1"
_BLOCKS_PER_TASK = 4
_CELLS_PER_BLOCK = 16
# Caps the size of the block plan: beyond this limit, blocks grow in size rather than in number.
_MAX_BLOCKS = 32_768
_SPLIT_RULE_COLS = ("_axis", "_low", "_width", "_parts")


@dataclass(frozen=True)
class BlockPlan:
    """Plan for splitting a table's oversized series into blocks.

    `divisions` holds the split rules for the oversized cells at each level, and `blocks` maps the final
    cells to blocks. Both cover only oversized series. With `by_day`, the initial cells are device-days.
    """

    axes: dict[str, str]
    n_rows: int
    divisions: Sequence[DataFrame] = ()
    blocks: DataFrame | None = None
    by_day: bool = False

    @classmethod
    def measure(
        cls, df: DataFrame, order_cols: Sequence[str], look_back: int = 0
    ) -> Self:
        """Build a plan from row counts over the device ID and the `order_cols` present in `df`."""
        axes = _get_split_axes(df, order_cols)
        total_rows = df.count()
        block_rows = _target_block_rows(df, total_rows)
        if total_rows <= block_rows:
            return cls(axes, total_rows)
        splits_df = _plan_cell_splits(
            _compute_cell_ranges(df, ["deviceid"], axes), ["deviceid"], block_rows
        )
        oversized_df, n_oversized = materialize_and_count(
            splits_df.filter(_is_oversized()), _is_oversized()
        )
        return (
            cls(axes, total_rows)._refined(
                df, oversized_df, True, block_rows, look_back
            )
            if n_oversized
            else cls(axes, total_rows)
        )

    @classmethod
    def from_days(
        cls,
        df: DataFrame,
        day_stats_df: DataFrame,
        order_cols: Sequence[str],
        look_back: int = 0,
    ) -> Self:
        """Build a plan from `compute_day_stats` output. `df` is scanned only if a single day exceeds the block size."""
        device_stats_df = day_stats_df.groupBy("deviceid").agg(
            F.sum("_rows").alias("rows"), F.max("_rows").alias("fullest")
        )
        total_rows, max_device_rows, max_day_rows = device_stats_df.agg(
            F.sum("rows"), F.max("rows"), F.max("fullest")
        ).first()
        plan = cls(_get_split_axes(df, order_cols), total_rows or 0, by_day=True)
        block_rows = _target_block_rows(df, total_rows or 0)
        if (max_device_rows or 0) <= block_rows:
            return plan
        skewed_device_days_df = day_stats_df.join(
            device_stats_df.filter(F.col("rows") > block_rows), "deviceid", "left_semi"
        )
        cells_df = _plan_cell_splits(
            skewed_device_days_df, ["deviceid", _DAY_CELL_COL], block_rows
        )
        return plan._refined(
            df, cells_df, max_day_rows > block_rows, block_rows, look_back
        )

    def cut(self, df: DataFrame) -> DataFrame:
        """Apply the plan, adding the block columns described in `split_into_blocks`."""
        if self.blocks is None:
            zero = F.lit(0).cast("long")
            return df.withColumns(
                {BLOCK_COL: zero, OFFSET_COL: zero, CONTEXT_COL: F.lit(False)}
            )
        assigned_df, cell_key = self._in_first_cells(df)
        for split_rules_df in self.divisions:
            assigned_df, cell_key = _split_cells(
                assigned_df.join(split_rules_df, cell_key, "left"), cell_key, self.axes
            )
        assigned_df = assigned_df.join(self.blocks, cell_key, "left").fillna(
            {BLOCK_COL: 0, OFFSET_COL: 0, CONTEXT_COL: False}
        )
        return assigned_df.select(
            *map(column, df.columns), BLOCK_COL, OFFSET_COL, CONTEXT_COL
        )

    def blocks_of_days(self, day_stats_df: DataFrame) -> DataFrame:
        """Map each device-day the plan was built from to every block containing its rows, including as context."""
        if self.blocks is None:
            return day_stats_df.select("deviceid", "date", F.lit(0).alias(BLOCK_COL))
        return (
            day_stats_df.join(self.blocks, ["deviceid", _DAY_CELL_COL], "left")
            .select("deviceid", "date", BLOCK_COL)
            .fillna({BLOCK_COL: 0})
        )

    def _in_first_cells(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        return (
            (df.withColumn(_DAY_CELL_COL, _day_number()), ["deviceid", _DAY_CELL_COL])
            if self.by_day
            else (df, ["deviceid"])
        )

    def _refined(
        self,
        df: DataFrame,
        cells_df: DataFrame,
        has_oversized: bool,
        block_rows: int,
        look_back: int,
    ) -> Self:
        """Split oversized cells until none remain, then assign all cells to blocks."""
        (df, cell_key), split_rules = self._in_first_cells(df), []
        while has_oversized:
            split_rules.append(
                broadcast_if_small(cells_df.filter(_is_oversized()).drop("_rows"))
            )
            df, cell_key = _split_cells(
                df.join(split_rules[-1], cell_key), cell_key, self.axes
            )
            subcells_df = _plan_cell_splits(
                _compute_cell_ranges(df, cell_key, self.axes), cell_key, block_rows
            )
            subcells_df, has_oversized = materialize_and_count(
                subcells_df, _is_oversized()
            )
            cells_df = (
                cells_df.filter(~_is_oversized())
                .withColumn(cell_key[-1], F.lit(0))
                .unionByName(subcells_df)
            )
        return replace(
            self,
            divisions=split_rules,
            blocks=broadcast_if_small(
                _assign_cells_to_blocks(cells_df, cell_key, block_rows, look_back)
            ),
        )


def compute_day_stats(
    readings_df: DataFrame, order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Materialize the device-day statistics for `BlockPlan.from_days`, plus any `extra_aggs`, in one pass.

    `order_cols` must start with the timestamp. Readings with a null timestamp count as the device's last day.
    """
    dated_df = readings_df.withColumns(
        {"date": to_calendar_date(), _DAY_CELL_COL: _day_number()}
    )
    return materialize(
        _compute_cell_ranges(
            dated_df,
            ["deviceid", "date", _DAY_CELL_COL],
            _get_split_axes(readings_df, order_cols),
            *extra_aggs,
        )
    )


def split_into_blocks(
    df: DataFrame,
    order_cols: Sequence[str],
    look_back: int = 0,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Assign each device's rows to blocks, for use with `block_window`.

    Adds BLOCK_COL; OFFSET_COL, the number of rows in the series before the block and its context; and
    CONTEXT_COL, true for rows duplicated as context for a later block. Each block gets at least `look_back`
    context rows. `order_cols` must be numeric or timestamp columns, and nulls sort last.

    Planning scans the input several times. If `df` is expensive to compute, pass its source table as
    `sized_by`. That table must have the same devices, and the same values in whichever ordering columns it
    contains. Offsets and `look_back` are then measured in rows of `sized_by`.
    """
    return BlockPlan.measure(
        df if sized_by is None else sized_by, order_cols, look_back
    ).cut(df)


def block_window(
    order_cols: Sequence[str], within: Sequence[str] = (), leading: Sequence[str] = ()
) -> WindowSpec:
    """Return a window partitioned by device and block.

    If the data is already partitioned by columns derived from the device and BLOCK_COL, pass them as `within`
    to avoid another shuffle. `leading` columns must be determined by the device, and come first in the sort order.
    """
    return Window.partitionBy(*leading, "deviceid", BLOCK_COL, *within).orderBy(
        *map(F.asc_nulls_last, order_cols)
    )


def drop_block_context(blocks_df: DataFrame) -> DataFrame:
    """Drop the context rows and block columns added by `split_into_blocks`."""
    return blocks_df.filter(~F.col(CONTEXT_COL)).drop(
        BLOCK_COL, OFFSET_COL, CONTEXT_COL
    )


def add_series_row_number(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per device, ordered by `order_cols`."""
    row_number = F.col(OFFSET_COL) + F.row_number().over(block_window(order_cols))
    return drop_block_context(
        split_into_blocks(df, order_cols, sized_by=sized_by).withColumn(
            output_col, row_number
        )
    )


def add_global_row_index(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based global row index ordered by `order_cols`, using a distributed sort."""
    sorted_df = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        ),
        compact=True,
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min(output_col)).collect()
    )
    start_indices = accumulate((size for _, size, _ in partition_stats), initial=0)
    offsets = [
        (partition_id, start - first_id)
        for (partition_id, _, first_id), start in zip(partition_stats, start_indices)
    ]
    offsets_df = F.broadcast(
        create_small_df(df.sparkSession, offsets, "_range int, _shift bigint")
    )
    indexed_df = sorted_df.join(offsets_df, "_range").withColumn(
        output_col, F.col(output_col) + F.col("_shift")
    )
    return indexed_df.drop("_range", "_shift")


def _target_block_rows(df: DataFrame, total_rows: int) -> int:
    spark = df.sparkSession
    n_tasks = max(get_task_slots(spark), get_shuffle_partitions(spark))
    preferred_rows = min(
        total_rows // (_BLOCKS_PER_TASK * n_tasks) + 1,
        get_setting(spark, "taskRows") // 2,
    )
    return max(
        get_setting(spark, "minBlockRows"),
        preferred_rows,
        total_rows // _MAX_BLOCKS + 1,
    )


def _to_numeric(value: Column, dtype: str) -> Column:
    return epoch_seconds(value) if dtype == "timestamp_ntz" else value.cast("double")


def _get_split_axes(df: DataFrame, order_cols: Sequence[str]) -> dict[str, str]:
    dtypes = dict(df.dtypes)
    return {name: dtypes[name] for name in order_cols if name in dtypes}


def _day_number() -> Column:
    return F.coalesce(F.unix_date(to_calendar_date()), F.lit(2**31 - 1))


def _is_oversized() -> Column:
    return F.col("_parts").isNotNull()


def _compute_cell_ranges(
    df: DataFrame, cell_key: list[str], axes: dict[str, str], *extra_aggs: Column
) -> DataFrame:
    """Compute each cell's row count and its value range on the first non-constant axis."""
    row_count = F.count("*")
    axis_ranges = []
    for name, dtype in axes.items():
        low = F.min(name)
        high = F.max(name)
        non_null_count = F.count(name)
        is_partly_null = non_null_count.between(1, row_count - 1)
        axis_range = F.struct(
            F.lit(name).alias("_axis"),
            _to_numeric(low, dtype).alias("_low"),
            (_to_numeric(high, dtype) - _to_numeric(low, dtype)).alias("_width"),
            is_partly_null.alias("some_missing"),
        )
        axis_ranges.append(F.when((low < high) | is_partly_null, axis_range))
    return df.groupBy(*cell_key).agg(
        row_count.alias("_rows"), F.coalesce(*axis_ranges).alias("_span"), *extra_aggs
    )


def _plan_cell_splits(
    ranges_df: DataFrame, cell_key: list[str], block_rows: int
) -> DataFrame:
    """Choose the split axis and number of parts for each oversized cell."""
    is_splittable = (F.col("_span._width") > 0) | F.col("_span.some_missing")
    n_parts = F.when(
        (F.col("_rows") > block_rows) & is_splittable,
        F.ceil(F.col("_rows") * _CELLS_PER_BLOCK / block_rows),
    )
    return ranges_df.select(
        *cell_key,
        "_rows",
        "_span._axis",
        "_span._low",
        "_span._width",
        n_parts.alias("_parts"),
    )


def _split_cells(
    df: DataFrame, cell_key: list[str], axes: dict[str, str]
) -> tuple[DataFrame, list[str]]:
    """Replace the joined split rule columns with a subcell index. Return the result and the extended cell key."""
    split_axis, low, width, n_parts = map(F.col, _SPLIT_RULE_COLS)
    value = F.coalesce(
        *(
            F.when(split_axis == axis, _to_numeric(F.col(axis), dtype))
            for axis, dtype in axes.items()
        )
    )
    subcell_index = (
        F.when(n_parts.isNull(), 0)
        .when(value.isNull(), n_parts + 1)
        .when(width > 0, F.floor((value - low) / width * n_parts))
        .otherwise(0)
    )
    subcell_col = f"_cell{len(cell_key)}"
    return df.withColumn(subcell_col, with_optimizer_barrier(subcell_index)).drop(
        *_SPLIT_RULE_COLS
    ), [*cell_key, subcell_col]


def _assign_cells_to_blocks(
    cells_df: DataFrame, cell_key: list[str], block_rows: int, look_back: int
) -> DataFrame:
    """Map each cell to the block it starts in and to every later block that needs it as context."""
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy("deviceid").orderBy(*cell_key[1:])
    )
    first_block = F.floor(F.col("_start") / block_rows)
    last_block = (
        F.floor((F.col("_start") + F.col("_rows") - 1 + look_back) / block_rows)
        if look_back
        else first_block
    )
    return (
        cells_df.withColumn("_start", cumulative_rows - F.col("_rows"))
        .withColumn(BLOCK_COL, F.explode(F.sequence(first_block, last_block)))
        .withColumn(
            OFFSET_COL, F.min("_start").over(Window.partitionBy("deviceid", BLOCK_COL))
        )
        .select(
            *cell_key,
            BLOCK_COL,
            OFFSET_COL,
            (F.col(BLOCK_COL) != first_block).alias(CONTEXT_COL),
        )
    )
