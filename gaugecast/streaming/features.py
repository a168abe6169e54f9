"""Streaming jobs that incrementally update features and summaries, correcting them when late readings arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugecast.files import CheckpointLog
from gaugecast.functions.clock import to_calendar_date, epoch_seconds, seconds_between
from gaugecast.operators.daily import aggregate_daily
from gaugecast.operators.examples import reading_examples
from gaugecast.operators.features import MEASURE_LOOKBACK_ROWS, add_measure_history
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.operators.scaling import compute_feature_moments
from gaugecast.operators.weather import get_device_days
from gaugecast.schema import DAY_KEY, MEASURES, filter_has_reading_key
from gaugecast.scratch import create_small_df
from gaugecast.sources.stores import DeviceStore, MonthlyStore
from gaugecast.streaming.history import STALE, ReadingHistory
from gaugecast.streaming.runner import for_each_batch


def maintain_rolling_features(readings: DataFrame, table_path: str) -> DataStreamWriter:
    """Maintain rolling means and lags for every reading. Each micro-batch recomputes only the days it can affect."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = ReadingHistory(batch_df.sparkSession, f"{table_path}/_history")
        history.add(batch_df, batch_id)
        features = add_measure_history(
            history.to_recompute(batch_id, MEASURE_LOOKBACK_ROWS)
        ).filter(STALE)
        updates_df = features.drop(STALE, "period", "devicetype", *MEASURES)
        # A micro-batch affects few months, so each task holds rows from only a few partitions.
        MonthlyStore(batch_df.sparkSession, table_path).upsert(
            updates_df, DAY_KEY, change=batch_id, gathered=True
        )

    return for_each_batch(readings, table_path, upsert_batch)


def maintain_daily_summaries(readings: DataFrame, table_path: str) -> DataStreamWriter:
    """Maintain a summary per device-day. Each micro-batch recomputes only the days it has rows for."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = MonthlyStore(batch_df.sparkSession, f"{table_path}/_history")
        history.append(
            filter_has_reading_key(batch_df).withColumn("date", to_calendar_date()),
            batch_id,
        )
        affected_days = broadcast_if_small(get_device_days(batch_df))
        summaries = aggregate_daily(
            history.read_near(affected_days).join(affected_days, DAY_KEY, "left_semi"),
            counted=True,
        )
        MonthlyStore(batch_df.sparkSession, table_path).upsert(
            summaries, DAY_KEY, change=batch_id
        )

    return for_each_batch(readings, table_path, upsert_batch)


def maintain_reporting_sessions(
    readings: DataFrame, table_path: str, max_gap_minutes: int = 60
) -> DataStreamWriter:
    """Maintain each device's sessions: sequences of readings at most `max_gap_minutes` apart.

    A late reading may merge two stored sessions. Earlier readings never need to be reprocessed.
    """
    max_gap_seconds = max_gap_minutes * 60

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Readings in the same gap-sized tumbling window always belong to the same session.
        windows = filter_has_reading_key(batch_df).groupBy(
            "deviceid", F.floor(epoch_seconds() / max_gap_seconds)
        )
        partial_sessions = windows.agg(
            F.min("timedate").alias("start_time"),
            F.max("timedate").alias("end_time"),
            F.count("*").alias("n_readings"),
        )
        DeviceStore(batch_df.sparkSession, table_path).upsert(
            _merge_sessions(partial_sessions, max_gap_seconds),
            ["deviceid"],
            lambda stored, incoming: _merge_sessions(
                stored.unionByName(incoming), max_gap_seconds
            ),
            batch_id,
        )

    return for_each_batch(readings, table_path, upsert_batch)


def maintain_scaler_moments(readings: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain each measure's mean and scale over the training readings, using constant-size streaming state."""
    examples = reading_examples(readings)

    def save_moments(moments: DataFrame, batch_id: int) -> None:
        CheckpointLog(moments.sparkSession, output_dir).write(
            batch_id, moments.collect()
        )

    return for_each_batch(
        compute_feature_moments(examples.train, examples.features),
        output_dir,
        save_moments,
    ).outputMode("complete")


def read_latest_scaler_moments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest statistics saved by `maintain_scaler_moments`."""
    moments = CheckpointLog(spark, output_dir).latest() or []
    return create_small_df(
        spark, moments, "feature string, n_rows bigint, mean double, scale double"
    )


def _merge_sessions(sessions: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge each device's sessions that overlap or are at most `max_gap_seconds` apart."""
    device_window = Window.partitionBy("deviceid").orderBy("start_time")
    prev_max_end = F.max("end_time").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        seconds_between(prev_max_end, "start_time") <= max_gap_seconds, 0
    ).otherwise(1)
    return (
        sessions.withColumn("spell", F.sum(is_new_session).over(device_window))
        .groupBy("deviceid", "spell")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_readings").alias("n_readings"),
        )
        .drop("spell")
    )
