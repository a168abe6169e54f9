"""Per-reading features: weather, calendar columns, and row-based rolling means and lags."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugecast.functions.clock import calendar_features, to_calendar_date
from gaugecast.functions.values import column, finite_or_null
from gaugecast.operators.gathering import PARTITION_ID_COLUMN
from gaugecast.operators.rolling import find_columns_with_extremes, trailing_mean
from gaugecast.operators.series import (
    BLOCK_COL,
    OFFSET_COL,
    BlockPlan,
    block_window,
    compute_day_stats,
    drop_block_context,
)
from gaugecast.operators.weather import build_weather_lookup
from gaugecast.schema import (
    DAY_KEY,
    ENRICHED_ORDER,
    MEASURES,
    ROWS_PER_DAY,
    ROWS_PER_HOUR,
    ROWS_PER_THREE_DAYS,
    TIME_ORDER,
    WEATHER_MEASURES,
    conform_to_schema,
    filter_has_device_id,
    get_existing_columns,
)
from gaugecast.scratch import materialize
from gaugecast.session import run_concurrently, estimate_task_count

# Position of a reading in its device's time series. Rows fanned out by a duplicate station-day share the same number.
READING_NUMBER = "reading_no"

# Number of preceding rows that can affect a row's features.
MEASURE_LOOKBACK_ROWS = ROWS_PER_DAY
ENRICHED_LOOKBACK_ROWS = ROWS_PER_THREE_DAYS - 1


def history_columns(measure: str) -> tuple[str, str]:
    """Return the names of a measure's rolling mean and lag columns."""
    return f"{measure}_roll_mean_1h", f"{measure}_lag_24h"


def enrich_readings(
    readings_df: DataFrame,
    stations_df: DataFrame,
    weather_df: DataFrame,
    device_position: Column | None = None,
    partition_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add weather, calendar, rolling and lag columns and READING_NUMBER to every reading with a device ID.

    `stations_df` maps devices to stations. Unknown columns pass through, and missing measures get no features.
    Devices without a station keep their rows, with null weather. If `device_position` is a store's `device_place`,
    the output is partitioned so that the store can write it without another shuffle. If `partition_columns` is its
    `device_folders`, the output includes those columns and is sorted by them, device and time, so the store can
    also skip its sort.
    """
    partition_columns = dict(partition_columns or {})
    readings_df = filter_has_device_id(
        conform_to_schema(readings_df, required=("deviceid", *TIME_ORDER))
    )
    # A single scan of the readings provides everything needed for planning: weather join keys, block sizes and maxima.
    max_abs_aggs = (
        F.max(F.abs(finite_or_null(name))).alias(name)
        for name in get_existing_columns(readings_df, (*MEASURES, *WEATHER_MEASURES))
    )
    day_stats_df = compute_day_stats(readings_df, TIME_ORDER, *max_abs_aggs)
    weather_lookup_df, block_plan, extreme_measure_columns, extreme_weather_columns = (
        run_concurrently(
            readings_df.sparkSession,
            lambda: materialize(
                build_weather_lookup(
                    readings_df, day_stats_df, stations_df, weather_df
                ),
                compact=True,
            ),
            lambda: BlockPlan.from_days(
                readings_df, day_stats_df, TIME_ORDER, ENRICHED_LOOKBACK_ROWS
            ),
            lambda: _find_extreme_columns(day_stats_df),
            lambda: _find_extreme_columns(weather_df),
        )
    )
    dated_df = readings_df.withColumn("date", to_calendar_date())
    weather_columns = weather_lookup_df.columns
    df = block_plan.cut(dated_df)
    num_partitions = estimate_task_count(readings_df.sparkSession, block_plan.n_rows)
    if num_partitions > 1:
        # Co-partition the weather with the readings, so the readings are shuffled only once regardless of the weather's size.
        partition_id = _block_partition_id(num_partitions, device_position)
        df = df.withColumn(PARTITION_ID_COLUMN, partition_id).repartitionById(
            num_partitions, PARTITION_ID_COLUMN
        )
        day_partitions_df = (
            block_plan.blocks_of_days(day_stats_df)
            .select(*DAY_KEY, partition_id.alias(PARTITION_ID_COLUMN))
            .distinct()
        )
        weather_lookup_df = (
            weather_lookup_df.join(day_partitions_df, DAY_KEY)
            .repartitionById(num_partitions, PARTITION_ID_COLUMN)
            .hint("shuffle_hash")
        )
    df = df.join(
        weather_lookup_df,
        get_existing_columns(df, [*DAY_KEY, PARTITION_ID_COLUMN]),
        "left",
    ).withColumns(partition_columns)
    window = block_window(
        get_existing_columns(df, ENRICHED_ORDER),
        within=get_existing_columns(df, [PARTITION_ID_COLUMN]),
        leading=list(partition_columns),
    )
    df = drop_block_context(
        _add_history_features(
            df, window, extreme_measure_columns | extreme_weather_columns
        )
    ).drop(PARTITION_ID_COLUMN)

    # Compute the calendar columns last to keep them out of the shuffle.
    calendar_exprs = calendar_features()
    output_columns = dict.fromkeys(
        [*dated_df.columns, *weather_columns, *calendar_exprs, *df.columns]
    )
    return df.withColumns(calendar_exprs).select(*map(column, output_columns))


def add_measure_history(readings_df: DataFrame) -> DataFrame:
    """Add each measure's one-hour rolling mean and 24-hour lag to the readings, without joining weather."""
    readings_df = filter_has_device_id(
        conform_to_schema(readings_df, required=("deviceid", *TIME_ORDER))
    )
    block_plan, extreme_columns = run_concurrently(
        readings_df.sparkSession,
        lambda: BlockPlan.measure(readings_df, TIME_ORDER, MEASURE_LOOKBACK_ROWS),
        lambda: _find_extreme_columns(readings_df),
    )
    df = block_plan.cut(readings_df)
    num_partitions = estimate_task_count(readings_df.sparkSession, block_plan.n_rows)
    if num_partitions > 1:
        df = df.withColumn(
            PARTITION_ID_COLUMN, _block_partition_id(num_partitions)
        ).repartitionById(num_partitions, PARTITION_ID_COLUMN)
    window = block_window(
        TIME_ORDER, within=get_existing_columns(df, [PARTITION_ID_COLUMN])
    )
    return drop_block_context(_add_history_features(df, window, extreme_columns)).drop(
        READING_NUMBER, PARTITION_ID_COLUMN
    )


def _block_partition_id(
    num_partitions: int, device_position: Column | None = None
) -> Column:
    """Assign a device's blocks to partitions round-robin, starting from `device_position` if given, else the device ID's hash."""
    start_partition = (
        F.xxhash64("deviceid") % num_partitions
        if device_position is None
        else F.floor(device_position * num_partitions)
    )
    return F.pmod(start_partition + F.col(BLOCK_COL), F.lit(num_partitions)).cast("int")


def _find_extreme_columns(df: DataFrame) -> set[str]:
    return find_columns_with_extremes(
        df, get_existing_columns(df, (*MEASURES, *WEATHER_MEASURES))
    )


def _add_history_features(
    blocks_df: DataFrame, window: WindowSpec, extreme_columns: Collection[str]
) -> DataFrame:
    """Add all features that depend on preceding rows, in two window passes over the sorted blocks."""
    intermediate_exprs = {"_previous_seq": F.lag("seq").over(window)}
    history_exprs = {}
    for measure in get_existing_columns(blocks_df, MEASURES):
        mean_name, lag_name = history_columns(measure)
        total_exprs, history_exprs[mean_name] = trailing_mean(
            measure, ROWS_PER_HOUR, window, extreme_columns
        )
        history_exprs[lag_name] = F.lag(measure, ROWS_PER_DAY).over(window)
        intermediate_exprs |= total_exprs
    for measure in get_existing_columns(blocks_df, WEATHER_MEASURES):
        total_exprs, history_exprs[f"weather_{measure}_roll_3d"] = trailing_mean(
            measure, ROWS_PER_THREE_DAYS, window, extreme_columns
        )
        intermediate_exprs |= total_exprs
    reading_count = F.count_if(~F.col("seq").eqNullSafe(F.col("_previous_seq")))
    history_exprs[READING_NUMBER] = F.col(OFFSET_COL) + reading_count.over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks_df.withColumns(intermediate_exprs)
        .withColumns(history_exprs)
        .drop(*intermediate_exprs)
    )
