"""Publish each device-day once, after it closes, for consumers that cannot handle updates.

Spark's built-in watermark could close days, but it silently drops late rows and one faulty clock can advance
it. Instead, a day closes for the whole fleet, including inactive devices, once enough devices have reported
past its end plus a grace period. Readings that arrive after that are quarantined.
"""

import datetime
import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugecast.files import CheckpointLog
from gaugecast.functions.clock import to_calendar_date
from gaugecast.operators.daily import aggregate_daily
from gaugecast.schema import DAY_KEY, filter_has_reading_key
from gaugecast.scratch import materialize
from gaugecast.session import run_concurrently
from gaugecast.sources.stores import DeviceStore, MonthlyStore
from gaugecast.streaming.runner import for_each_batch

_INITIAL_WATERMARK = datetime.date.min.isoformat()


@dataclass(frozen=True)
class DayClosePolicy:
    """Thresholds for closing a day.

    A day closes once event time is `grace_hours` past its end for half the devices in the batch, for the `quorum`
    fraction of all known devices, and for at least `min_devices`. The quorum is low because most devices are inactive
    at any time. After the first close, a batch closes at most `max_days` days, limiting the impact of faulty clocks.
    """

    grace_hours: int = 6
    quorum: float = 0.02
    min_devices: int = 3
    max_days: int = 1


class ClosedDayTables:
    """The tables in one output directory: `accepted` readings, `published` summaries and late `set_aside` readings."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self.accepted = MonthlyStore(spark, f"{output_dir}/accepted")
        self.published = MonthlyStore(spark, f"{output_dir}/published")
        self.set_aside = MonthlyStore(spark, f"{output_dir}/set_aside")
        # Per-device watermark date, as of the last batch in which the device reported.
        self._clocks = DeviceStore(spark, f"{output_dir}/_clocks")
        # Global watermark: the earliest day still open after each batch.
        self._first_open = CheckpointLog(spark, f"{output_dir}/_first_open_day")

    def take(self, batch_df: DataFrame, batch_id: int, policy: DayClosePolicy) -> None:
        """Process a micro-batch: accept on-time readings, quarantine late ones and publish newly closed days."""
        readings = filter_has_reading_key(batch_df).withColumn(
            "date", to_calendar_date()
        )
        prev_watermark = self._first_open.latest(before=batch_id) or _INITIAL_WATERMARK
        watermark = max(prev_watermark, self._day_agreed(readings, batch_id, policy))
        if prev_watermark != _INITIAL_WATERMARK:
            max_watermark = datetime.date.fromisoformat(
                prev_watermark
            ) + datetime.timedelta(policy.max_days)
            watermark = min(watermark, max_watermark.isoformat())
        self._first_open.write(batch_id, watermark)

        is_on_time = F.col("date") >= prev_watermark
        run_concurrently(
            self._spark,
            lambda: self.accepted.append(readings.filter(is_on_time), batch_id),
            lambda: self.set_aside.append(readings.filter(~is_on_time), batch_id),
        )
        if watermark > prev_watermark or not self.published.batches:
            closed_readings = self.accepted.read_dates(prev_watermark, watermark)
            self.published.append(
                aggregate_daily(closed_readings, counted=True), batch_id
            )

    def ledger(self) -> DataFrame:
        """Return a reconciliation report of all readings, with one row per device-day.

        `status` is `published` (the row includes the summary), `open`, or `missed` (all readings arrived late).
        `n_readings` counts accepted readings and `n_set_aside` counts late ones.
        """
        open_readings = self.accepted.read().filter(
            F.col("date") >= self._first_open.latest()
        )
        open_days = open_readings.groupBy(*DAY_KEY).agg(
            F.count("*").alias("n_readings"), F.lit("open").alias("status")
        )
        late_counts = (
            self.set_aside.read()
            .groupBy(*DAY_KEY)
            .agg(F.count("*").alias("n_set_aside"))
        )
        return (
            self.published.read()
            .withColumn("status", F.lit("published"))
            .unionByName(open_days, allowMissingColumns=True)
            .join(late_counts, DAY_KEY, "full")
            .fillna({"n_readings": 0, "n_set_aside": 0, "status": "missed"})
        )

    def _day_agreed(
        self, readings: DataFrame, batch_id: int, policy: DayClosePolicy
    ) -> str:
        """Upsert per-device watermarks and return the latest date with a quorum in both the batch and the fleet."""
        watermark = to_calendar_date(
            F.max("timedate") - F.make_dt_interval(hours=F.lit(policy.grace_hours))
        )
        day = F.greatest(watermark, F.lit(_INITIAL_WATERMARK).cast("date"))
        device_watermarks = materialize(
            readings.groupBy("deviceid").agg(day.alias("day"))
        )
        self._clocks.upsert(device_watermarks, ["deviceid"], change=batch_id)
        return min(
            _get_quorum_date(device_watermarks, 0.5, 1),
            _get_quorum_date(self._clocks.read(), policy.quorum, policy.min_devices),
        )


def publish_closed_days(
    readings: DataFrame, output_dir: str, **policy_options: float
) -> DataStreamWriter:
    """Append each day's summaries once the day closes. `policy_options` are passed to `DayClosePolicy`."""
    policy = DayClosePolicy(**policy_options)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ClosedDayTables(batch_df.sparkSession, output_dir).take(
            batch_df, batch_id, policy
        )

    return for_each_batch(readings, output_dir, process_batch)


def _get_quorum_date(
    device_watermarks: DataFrame, min_fraction: float, min_devices: int
) -> str:
    """Return the latest date reached by at least `min_fraction` of the devices and no fewer than `min_devices`."""
    counts = dict(
        sorted(device_watermarks.groupBy("day").count().collect(), reverse=True)
    )
    quorum_size = max(min_devices, math.ceil(min_fraction * sum(counts.values())))
    quorum_dates = (
        day.isoformat()
        for day, total in zip(counts, accumulate(counts.values()))
        if total >= quorum_size
    )
    return next(quorum_dates, _INITIAL_WATERMARK)
