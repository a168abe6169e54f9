"""Data quality checks for device time series: gaps, late arrivals, window frame spans and stuck sensors."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugecast.functions.clock import (
    seconds_between,
    interval_to_seconds,
    slot_of,
    year_and_month,
)
from gaugecast.functions.values import finite_or_null
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.operators.series import (
    BLOCK_COL,
    OFFSET_COL,
    block_window,
    split_into_blocks,
    add_series_row_number,
    drop_block_context,
)
from gaugecast.schema import (
    ROWS_PER_DAY,
    ROWS_PER_HOUR,
    ROWS_PER_THREE_DAYS,
    SLOT_MINUTES,
    TIME_ORDER,
    filter_has_reading_key,
)

# Lookback, in rows, of each row-based window feature.
FRAME_LOOKBACK_ROWS = {
    "1h": ROWS_PER_HOUR - 1,
    "24h": ROWS_PER_DAY,
    "3d": ROWS_PER_THREE_DAYS - 1,
}

TEMPERATURE_COLS = ("t1", "t2")


def compute_monthly_coverage(readings_df: DataFrame) -> DataFrame:
    """Compute the reading count, duplicate timestamp count, slot coverage and longest gap per device and month."""
    blocks_df = split_into_blocks(
        _select_timestamps(readings_df), TIME_ORDER, look_back=1
    )
    lagged_df = drop_block_context(
        blocks_df.withColumn(
            "previous", F.lag("timedate").over(block_window(TIME_ORDER))
        )
    )
    prev_timestamp = F.col("previous")
    timestamp = F.col("timedate")
    monthly_df = lagged_df.groupBy("deviceid", *year_and_month()).agg(
        F.count("*").alias("n_readings"),
        F.count_if(prev_timestamp == timestamp).alias("n_repeats"),
        F.count_if(prev_timestamp.isNull() | (prev_timestamp < slot_of())).alias(
            "n_slots"
        ),
        F.max(
            F.when(
                prev_timestamp < timestamp, seconds_between(prev_timestamp, timestamp)
            )
        ).alias("longest_gap_seconds"),
    )
    days_in_month = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    coverage = F.col("n_slots") / (ROWS_PER_DAY * days_in_month)
    return monthly_df.select(
        *monthly_df.columns[:-1], coverage.alias("coverage"), "longest_gap_seconds"
    )


def profile_late_arrivals(readings_df: DataFrame) -> DataFrame:
    """Report out-of-order readings per device: their count, their lateness and how many rows sorting would move."""
    timestamps_df = _select_timestamps(readings_df)
    blocks_df = split_into_blocks(timestamps_df, ["seq"])
    prior_blocks_window = (
        Window.partitionBy("deviceid")
        .orderBy(BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_df = (
        blocks_df.groupBy("deviceid", BLOCK_COL)
        .agg(F.max("timedate").alias("latest"))
        .select(
            "deviceid",
            BLOCK_COL,
            F.max("latest").over(prior_blocks_window).alias("latest_before_block"),
        )
        .dropna()
    )
    running_window = block_window(["seq"]).rowsBetween(Window.unboundedPreceding, 0)
    max_event_time = F.greatest(
        "latest_before_block", F.max("timedate").over(running_window)
    )
    arrivals_df = blocks_df.join(
        broadcast_if_small(prior_max_df), ["deviceid", BLOCK_COL], "left"
    ).select(
        *timestamps_df.columns,
        (F.col(OFFSET_COL) + F.row_number().over(running_window)).alias(
            "place_by_arrival"
        ),
        seconds_between("timedate", max_event_time).alias("seconds_behind"),
    )
    lateness = F.when(F.col("seconds_behind") > 0, F.col("seconds_behind"))
    return (
        add_series_row_number(
            arrivals_df, TIME_ORDER, "place_by_time", sized_by=timestamps_df
        )
        .groupBy("deviceid")
        .agg(
            F.count("*").alias("n_readings"),
            F.count(lateness).alias("n_late"),
            F.max(lateness).alias("max_late_seconds"),
            F.avg(lateness).alias("mean_late_seconds"),
            F.count_if(F.col("place_by_arrival") != F.col("place_by_time")).alias(
                "n_displaced"
            ),
        )
    )


def audit_frame_spans(readings_df: DataFrame) -> DataFrame:
    """Count, per device, how often each row-based frame spans exactly, less than or more than its nominal duration."""
    blocks_df = split_into_blocks(
        _select_timestamps(readings_df),
        TIME_ORDER,
        look_back=max(FRAME_LOOKBACK_ROWS.values()),
    )
    window = block_window(TIME_ORDER)
    span_exprs = {
        f"span_{frame}": F.col("timedate")
        - F.lag("timedate", lookback_rows).over(window)
        for frame, lookback_rows in FRAME_LOOKBACK_ROWS.items()
    }

    def summarize_frame(frame: str) -> Column:
        span = F.col(f"span_{frame}")
        expected = F.make_dt_interval(
            mins=F.lit(FRAME_LOOKBACK_ROWS[frame] * SLOT_MINUTES)
        )
        return F.struct(
            F.lit(frame).alias("frame"),
            F.count(span).alias("n_full"),
            F.count_if(span == expected).alias("n_exact"),
            F.count_if(span < expected).alias("n_shorter"),
            F.count_if(span > expected).alias("n_longer"),
            (interval_to_seconds(F.max(span)) / 60).alias("max_span_minutes"),
        )

    spans_df = drop_block_context(blocks_df.withColumns(span_exprs))
    device_stats_df = spans_df.groupBy("deviceid").agg(
        F.array(*map(summarize_frame, FRAME_LOOKBACK_ROWS)).alias("frames")
    )
    return device_stats_df.select("deviceid", F.inline("frames"))


def find_stuck_runs(readings_df: DataFrame, min_rows: int = ROWS_PER_HOUR) -> DataFrame:
    """Find runs of at least `min_rows` consecutive timestamps where a temperature has the same finite value.

    Runs are first detected within each block. Only runs at a block boundary can continue into the next
    block, so merging involves at most two runs per block.
    """
    block_runs_df = _find_runs_within_blocks(readings_df).filter(
        (F.col("n_rows") >= min_rows) | F.col("opens") | F.col("closes")
    )
    interior_run_key = F.when(~F.col("opens") & ~F.col("closes"), F.col("start_time"))
    merge_window = Window.partitionBy("deviceid", "measure", "inner_piece").orderBy(
        "start_time"
    )
    is_continuation = F.col("opens") & (
        F.col("value") == F.lag("value").over(merge_window)
    )
    return (
        block_runs_df.withColumn("inner_piece", interior_run_key)
        .withColumn("run", _run_id(is_continuation, merge_window))
        .groupBy("deviceid", "measure", "inner_piece", "run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_rows").alias("n_rows"),
            F.min("value").alias("stuck_value"),
        )
        .filter((F.col("n_rows") >= min_rows) & F.col("stuck_value").isNotNull())
        .drop("inner_piece", "run")
    )


def _find_runs_within_blocks(readings_df: DataFrame) -> DataFrame:
    readings_df = filter_has_reading_key(readings_df)
    deduplicated_df = readings_df.groupBy("deviceid", "timedate").agg(
        *(
            F.max_by(finite_or_null(name), "seq").alias(name)
            for name in TEMPERATURE_COLS
        )
    )
    window = block_window(["timedate"])
    blocks_df = split_into_blocks(
        deduplicated_df,
        ["timedate"],
        sized_by=readings_df.select("deviceid", "timedate"),
    )
    run_ids_df = blocks_df.select(
        "*",
        F.lag("timedate").over(window).isNull().alias("opens"),
        F.lead("timedate").over(window).isNull().alias("closes"),
        *(
            _run_id(F.col(name) == F.lag(name).over(window), window).alias(
                f"{name}_run"
            )
            for name in TEMPERATURE_COLS
        ),
    )
    sensor_structs = (
        F.struct(
            F.lit(name).alias("measure"),
            F.col(f"{name}_run").alias("run"),
            F.col(name).alias("value"),
        )
        for name in TEMPERATURE_COLS
    )
    return (
        run_ids_df.select("*", F.inline(F.array(*sensor_structs)))
        .groupBy("deviceid", BLOCK_COL, "measure", "run")
        .agg(
            F.min("timedate").alias("start_time"),
            F.max("timedate").alias("end_time"),
            F.count("*").alias("n_rows"),
            F.min("value").alias("value"),
            F.bool_or("opens").alias("opens"),
            F.bool_or("closes").alias("closes"),
        )
    )


def _run_id(is_continuation: Column, window: WindowSpec) -> Column:
    """Return a gaps-and-islands run ID: the running count of rows that start a new run."""
    return F.sum(F.when(is_continuation, 0).otherwise(1)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _select_timestamps(readings_df: DataFrame) -> DataFrame:
    return filter_has_reading_key(readings_df).select("deviceid", *TIME_ORDER)
