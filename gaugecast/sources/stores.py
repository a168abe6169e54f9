"""Partitioned Parquet tables with crash-safe appends and upserts.

A store is a plain Parquet directory laid out as `_batch=N/_part=P`, written by Spark's built-in writer.
A journal alongside the data records which batches are committed, so an interrupted write is
invisible to readers and can be retried. Concurrent writers are not supported.
"""

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugecast import files
from gaugecast.errors import ColumnTypeError, MissingInputError
from gaugecast.files import CheckpointLog, OwnFolder
from gaugecast.operators.deliveries import device_day_hash
from gaugecast.operators.gathering import (
    PARTITION_ID_COLUMN,
    assign_partitions,
    repartition_compressed,
)
from gaugecast.operators.lookup import (
    null_safe_join,
    broadcast_if_small,
    materialize_lookup,
    semi_join_devices,
)
from gaugecast.schema import get_existing_columns
from gaugecast.scratch import COMPACT_PARQUET_OPTIONS, materialize
from gaugecast.session import get_setting, get_shuffle_partitions, small_splits

BATCH_COL = "_batch"
PARTITION_COL = "_part"
# A row's original batch number, recorded when compaction moves it to another batch.
_ORIGIN_COL = "_origin"
LAYOUT_COLS = (BATCH_COL, PARTITION_COL, _ORIGIN_COL)
# During an upsert, flags rows that are already co-located with many others of their partition and can skip the shuffle.
_SETTLED = "_settled"

_SLOTS_PER_BUCKET = 2**20
_MAX_BUCKETS = 65_536
# The month index wraps around at this value so that partition ids fit in a 32-bit integer.
_MONTH_CYCLE = 2**31 // _MAX_BUCKETS

# Sort order within each file. Columns that the table lacks are skipped.
_FILE_SORT_COLS = (
    "deviceid",
    "row_pos",
    "date",
    "timedate",
    "seq",
    "weather_row",
    "file_name",
    "line_no",
)

# Batch directories that this run created and is therefore allowed to delete.
_own_batches: set[str] = set()


@dataclass(frozen=True)
class CompactionResult:
    """Compaction statistics. `left_behind` lists directories that are no longer read, for their owner to delete."""

    files_before: int
    files_after: int
    rows_before: int
    rows_after: int
    left_behind: list[str]


@dataclass(frozen=True)
class _StoreState:
    version: int = 0
    first_batch: int = 1
    n_batches: int = 0
    columns: list[dict] = field(default_factory=list)
    buckets: int | None = None
    months_of: str | None = None
    last_change: int | None = None
    # Relative path of the staged partition data while it is being copied into place.
    staged: str | None = None


class Store(ABC):
    """Base class for stores. Subclasses define the partitioning scheme."""

    # The columns that `part` is computed from.
    laid_out_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = CheckpointLog(spark, f"{path}/_journal")
        self._state = _StoreState(**(self._journal.latest_without_gaps() or {}))

    @abstractmethod
    def part(self) -> Column:
        """Return the expression that computes a row's partition id."""

    @property
    def batches(self) -> range:
        """The committed batch numbers. Empty until the first write."""
        return range(self._state.first_batch, self.last_batch + 1)

    @property
    def last_batch(self) -> int:
        """The latest batch number, or 0 if there is none."""
        return self._state.n_batches

    @property
    def is_kept_by_device(self) -> bool:
        """Whether the table is partitioned by device only, regardless of which subclass opened it."""
        return self._state.buckets is not None and self._state.months_of is None

    @property
    def last_change(self) -> int | None:
        """The most recently applied change id, if any."""
        return self._state.last_change

    def has_applied(self, change: int) -> bool:
        """Return whether this change id, or a later one, has already been applied."""
        return self.last_change is not None and change <= self.last_change

    def scan(self, *metadata_cols: Column, **options: str) -> DataFrame:
        """Read all committed rows, including BATCH_COL, PARTITION_COL and any columns derived from `_metadata`."""
        if not self.batches:
            raise MissingInputError(f"nothing has been stored at {self.path}")
        reader = self.spark.read.schema(self._schema()).options(
            basePath=self.path, **options
        )
        df = reader.parquet(*map(self._folder, self.batches)).select(
            "*", *metadata_cols
        )
        if self._state.staged is None:
            return df
        staged_df = self._staged_rows().select("*", *metadata_cols)
        return df.join(
            staged_df.select(BATCH_COL, PARTITION_COL).distinct(),
            [BATCH_COL, PARTITION_COL],
            "left_anti",
        ).unionByName(staged_df)

    def read(self, batch_column: str | None = None) -> DataFrame:
        """Read all committed rows, optionally adding each row's original batch number as `batch_column`."""
        df = self.scan()
        return (
            df.withColumn(batch_column, self._added_in(df)) if batch_column else df
        ).drop(*LAYOUT_COLS)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that could share a key with `df`, using partition pruning to skip the rest."""
        return self.scan().filter(self._near(df)).drop(*LAYOUT_COLS)

    def gather(self, df: DataFrame, compress: bool = False) -> DataFrame:
        """Repartition many devices' rows for a `gathered` write. `df` is counted first, so it should be cheap to read.

        Large partitions are split across tasks by device, which moves fewer bytes than the write's own shuffle.
        With `compress`, readings are split by device-day and shuffled as compressed blocks, which are smaller still.
        """
        split_key = device_day_hash() if compress else F.xxhash64("deviceid")
        assigned_df, num_tasks, max_group_rows = assign_partitions(
            df, self.part(), split_key
        )
        # Only a rebalance can split a device-day that exceeds the per-task row limit.
        if (
            compress
            and num_tasks > 1
            and max_group_rows <= get_setting(self.spark, "taskRows")
        ):
            return repartition_compressed(
                assigned_df, PARTITION_ID_COLUMN, num_tasks
            ).drop(PARTITION_ID_COLUMN)
        return assigned_df.hint(
            "rebalance",
            max(num_tasks, get_shuffle_partitions(self.spark)),
            PARTITION_ID_COLUMN,
        ).drop(PARTITION_ID_COLUMN)

    def append(
        self,
        df: DataFrame,
        change: int | None = None,
        gathered: bool = False,
        in_order: bool = False,
    ) -> None:
        """Append `df` as a new batch without modifying existing files.

        `change` is an increasing id, such as a streaming batch id. Changes that were already applied are skipped.
        `gathered` skips the shuffle; set it when each task already holds rows from only a few partitions.
        `in_order` also skips the sort; rows must include PARTITION_COL and be sorted by it, then in file sort order.
        """
        if change is not None and self.has_applied(change):
            return
        batch = self._start_next_batch(
            self._clustered(
                df, [] if in_order else [PARTITION_COL], shuffle=not gathered
            )
        )
        self._commit(df, change, n_batches=batch)

    def upsert(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        change: int | None = None,
        gathered: bool = False,
        span: Column | None = None,
    ) -> None:
        """Upsert on `keys`, replacing matched rows with `source_df` or with `merge_fn(matched rows, source_df)`.

        Only partitions with matched rows are rewritten. Rows with new keys are inserted as the next batch.
        All stored rows for a key must be in one batch and partition. See `append` for `change` and `gathered`.

        `span` is a coarser grouping derived from the keys, such as a device-day. If given, only spans present in both
        source and target are compared by key, so `merge_fn` must leave rows with new keys unchanged.
        """
        self._publish()
        if change is not None and self.has_applied(change):
            return
        if not self.batches:
            self.append(source_df, change, gathered)
            return

        # Reshuffle rows from small files so that repeated upserts do not inflate the file count.
        target_df = self.scan(
            (
                F.col("_metadata.file_size") > get_setting(self.spark, "smallFileBytes")
            ).alias(_SETTLED)
        )
        target_only_df = source_only_df = target_df.limit(0)
        if span is not None:
            (target_df, target_only_df), (source_df, source_only_df) = (
                self._split_by_span(
                    target_df, materialize(source_df, compact=True), span
                )
            )

        # Materialize only the keys; Spark prunes the expensive columns of `source_df` from that plan.
        source_keys, is_small = materialize_lookup(
            source_df.select(*dict.fromkeys([*keys, *self.laid_out_by])).distinct()
        )
        pruning_filter = self._near(source_keys)
        source_keys = source_keys.select(*keys)
        matched_df = null_safe_join(
            target_df.filter(pruning_filter).drop(_SETTLED),
            source_keys,
            keys,
            "left_semi",
        )
        if merge_fn and not is_small:
            matched_df = materialize(matched_df, compact=True)
        key_locations = broadcast_if_small(
            matched_df.select(*keys, BATCH_COL, PARTITION_COL).distinct()
        )
        unmatched_df = null_safe_join(
            target_df, source_keys, keys, "left_anti"
        ).withColumn(_SETTLED, F.col(_SETTLED) & is_small)

        upserts_df = (
            merge_fn(matched_df.drop(*LAYOUT_COLS), source_df)
            if merge_fn
            else source_df
        )
        upserts_df = null_safe_join(
            upserts_df, key_locations.drop(PARTITION_COL), keys, "left"
        )
        upserts_df = upserts_df.withColumn(
            _SETTLED, F.lit(gathered and is_small and merge_fn is None)
        )
        next_batch = self._start_next_batch(target_df.limit(0))
        merged_df = unmatched_df.unionByName(target_only_df).filter(
            _build_partition_filter(key_locations, BATCH_COL, PARTITION_COL)
        )
        for incoming_df in (
            upserts_df,
            source_only_df.withColumn(_SETTLED, F.lit(gathered)),
        ):
            merged_df = merged_df.unionByName(incoming_df, allowMissingColumns=True)
        self._replace_parts(
            merged_df.withColumn(BATCH_COL, F.coalesce(BATCH_COL, F.lit(next_batch))),
            change,
            next_batch,
        )

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Update or add columns on all rows in place. `transform` must preserve every row and BATCH_COL."""
        self._publish()
        self._replace_parts(
            transform(self.scan().drop(PARTITION_COL)).withColumn(
                _SETTLED, F.lit(False)
            ),
            None,
            self.last_batch,
        )

    def compact(self) -> CompactionResult:
        """Compact all batches into one, whose file count depends only on the data volume.

        Original batch numbers and the last change id are preserved. New files become visible only once all are written.
        """
        self._publish()
        df, old_batches = self.scan(), self.batches
        files_before = len(df.inputFiles())
        rows_before = df.count()
        if len(old_batches) > 1:
            compacted_df = df.withColumn(_ORIGIN_COL, self._added_in(df)).drop(
                BATCH_COL
            )
            batch = self._start_next_batch(
                self._sorted(
                    compacted_df.hint("rebalance", PARTITION_COL), [PARTITION_COL]
                )
            )
            self._commit(compacted_df, None, first_batch=batch, n_batches=batch)
        batch_numbers = (
            int(name.split("=")[1])
            for name in files.find(self.spark, self.path, f"{BATCH_COL}=*")
        )
        obsolete_dirs = {
            self._folder(number)
            for number in batch_numbers
            if number < self.batches.start
        }
        for batch_dir in obsolete_dirs & _own_batches:
            OwnFolder.just_written(self.spark, batch_dir).remove()
        orphaned_dirs = sorted(obsolete_dirs - _own_batches)
        df = self.scan()
        _own_batches.difference_update(obsolete_dirs)
        return CompactionResult(
            files_before, len(df.inputFiles()), rows_before, df.count(), orphaned_dirs
        )

    @staticmethod
    def _added_in(df: DataFrame) -> Column:
        return F.coalesce(*get_existing_columns(df, (_ORIGIN_COL, BATCH_COL)))

    def _near(self, df: DataFrame) -> Column:
        return _build_partition_filter(
            df.select(self.part().alias(PARTITION_COL)), PARTITION_COL
        )

    def _split_by_span(
        self, target_df: DataFrame, source_df: DataFrame, span: Column
    ) -> list[tuple[DataFrame, DataFrame]]:
        """Split the target and the source each into rows whose span may occur on the other side, and the rest."""
        target_spans, source_spans = (
            df.select(span.alias("_span")).distinct()
            for df in (target_df.filter(self._near(source_df)), source_df)
        )
        shared_spans, is_small = materialize_lookup(
            target_spans.intersect(source_spans)
        )
        if not is_small:
            return [(df, df.limit(0)) for df in (target_df, source_df)]
        join_condition = span.eqNullSafe(F.col("_span"))
        return [
            (
                df.join(shared_spans, join_condition, "left_semi"),
                df.join(shared_spans, join_condition, "left_anti"),
            )
            for df in (target_df, source_df)
        ]

    def _folder(self, batch: int) -> str:
        return f"{self.path}/{BATCH_COL}={batch}"

    def _start_next_batch(self, df: DataFrame) -> int:
        """Write the next batch directory, overwriting any partial output, and return the batch number."""
        batch = self.last_batch + 1
        writer = df.write.partitionBy(PARTITION_COL)
        self._save(
            writer.mode("overwrite").option("partitionOverwriteMode", "static"),
            self._folder(batch),
        )
        _own_batches.add(self._folder(batch))
        return batch

    def _replace_parts(self, df: DataFrame, change: int | None, n_batches: int) -> None:
        """Overwrite partitions, durably staging the new data first because the overwrite is not atomic."""
        staging_subdir = f"_staged/{uuid.uuid4().hex}"
        staging = OwnFolder(self.spark, f"{self.path}/{staging_subdir}")
        colocated_df = df.filter(F.col(_SETTLED)).withColumn(PARTITION_COL, self.part())
        df = (
            self._clustered(df.filter(~F.col(_SETTLED)), [BATCH_COL, PARTITION_COL])
            .unionByName(colocated_df)
            .drop(_SETTLED)
        )
        self._save(df.write.mode("append"), staging.path)
        self._commit(df, change, staged=staging_subdir, n_batches=n_batches)
        self._publish()
        staging.remove()

    def _publish(self) -> None:
        if self._state.staged is None:
            return
        df = self._sorted(self._staged_rows(), [BATCH_COL, PARTITION_COL])
        writer = df.write.partitionBy(BATCH_COL, PARTITION_COL)
        self._save(
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic"),
            self.path,
        )
        self._commit(df, None, staged=None)

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        with small_splits(self.spark):
            writer.options(**COMPACT_PARQUET_OPTIONS).parquet(path)

    def _staged_rows(self) -> DataFrame:
        return self.spark.read.schema(self._schema()).parquet(
            f"{self.path}/{self._state.staged}"
        )

    def _clustered(
        self, df: DataFrame, partition_cols: list[str], shuffle: bool = True
    ) -> DataFrame:
        """Cluster rows by partition. Unlike a repartition, a rebalance splits skewed partitions across tasks.

        Returns `df` unchanged if `partition_cols` is empty.
        """
        if not partition_cols:
            return df
        df = df.withColumn(PARTITION_COL, self.part())
        return self._sorted(
            df.hint("rebalance", *partition_cols) if shuffle else df, partition_cols
        )

    @staticmethod
    def _sorted(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        return df.sortWithinPartitions(
            *partition_cols,
            *map(F.asc_nulls_last, get_existing_columns(df, _FILE_SORT_COLS)),
        )

    def _schema(self) -> StructType:
        return (
            StructType.fromJson({"fields": self._state.columns})
            .add(BATCH_COL, "integer")
            .add(PARTITION_COL, "integer")
        )

    def _commit(self, df: DataFrame, change: int | None, **state_updates) -> None:
        stored_types = {col.name: col.dataType.simpleString() for col in self._schema()}
        if mismatched_cols := [
            name for name, dtype in df.dtypes if stored_types.get(name, dtype) != dtype
        ]:
            raise ColumnTypeError(
                f"{self.path} already holds other types in {', '.join(mismatched_cols)}"
            )
        state = replace(
            self._state,
            version=self._state.version + 1,
            columns=self._state.columns
            + [col.jsonValue() for col in df.schema if col.name not in stored_types],
            last_change=self._state.last_change if change is None else change,
            **state_updates,
        )
        self._journal.write(state.version, asdict(state))
        self._state = state


class DeviceStore(Store):
    """A table hash-bucketed by device and sorted by time within each file.

    Unlike a directory per device, bucketing limits the file count and works for any id. The bucket count
    is fixed by the first write. Upserts rewrite whole buckets, so it should scale with the data volume.

    If the key includes a time column, pass its name as `months_of` to also partition each bucket by month,
    so that upserts rewrite only the affected months. This is also fixed by the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        months_of: str | None = None,
    ):
        super().__init__(spark, path)
        months_of = self._state.months_of if self.batches else months_of
        buckets = self._state.buckets or buckets or get_setting(spark, "minBuckets")
        self._state = replace(self._state, buckets=buckets, months_of=months_of)
        self.laid_out_by = ("deviceid", months_of) if months_of else ("deviceid",)

    @classmethod
    def sized_for(
        cls,
        spark: SparkSession,
        path: str,
        source_path: str,
        size_ratio: float = 1.0,
        months_of: str | None = None,
    ) -> Self:
        """Open a store. If it is new, derive its bucket count from `size_ratio` times the size of `source_path`."""
        if (store := cls(spark, path, months_of=months_of)).batches or not files.exists(
            spark, source_path
        ):
            return store
        num_buckets = math.ceil(
            size_ratio
            * files.get_total_bytes(spark, source_path)
            / get_setting(spark, "bucketBytes")
        )
        return cls(
            spark,
            path,
            max(get_setting(spark, "minBuckets"), min(num_buckets, _MAX_BUCKETS)),
            months_of,
        )

    def part(self) -> Column:
        bucket = self._bucket(F.col("deviceid"))
        time_col = self._state.months_of
        if time_col is None:
            return bucket
        month = F.coalesce(
            F.pmod(F.year(time_col) * 12 + F.month(time_col), F.lit(_MONTH_CYCLE)),
            F.lit(0),
        )
        return month * self._state.buckets + bucket

    def device_place(self) -> Column:
        """Map each device to a uniformly distributed value in [0, 1) that increases with its bucket."""
        bucket_offset = (
            F.pmod(F.hash("deviceid"), F.lit(_SLOTS_PER_BUCKET)) / _SLOTS_PER_BUCKET
        )
        return (self._bucket(F.col("deviceid")) + bucket_offset) / self._state.buckets

    def device_folders(self) -> dict[str, Column]:
        """Map the partition column to its expression if it depends only on the device; otherwise return `{}`."""
        return {PARTITION_COL: self.part()} if self.is_kept_by_device else {}

    def read_device(self, deviceid: str) -> DataFrame:
        """Read one device's rows in sorted order, scanning only its bucket."""
        bucket_filter = self._stored_bucket() == self._bucket(F.lit(deviceid))
        df = self.scan().filter(bucket_filter & (F.col("deviceid") == deviceid))
        return df.drop(*LAYOUT_COLS).orderBy(
            *map(F.asc_nulls_last, get_existing_columns(df, _FILE_SORT_COLS))
        )

    def read_devices(self, devices: DataFrame) -> DataFrame:
        """Read all rows for the given devices, scanning only their buckets."""
        buckets = [
            row[0]
            for row in devices.select(self._bucket(F.col("deviceid")))
            .distinct()
            .collect()
        ]
        return semi_join_devices(
            self.scan().filter(self._stored_bucket().isin(buckets)).drop(*LAYOUT_COLS),
            devices,
        )

    def rows_after(self, batch: int | None) -> DataFrame:
        """Read the rows added after `batch`, scanning only later batches. Reads all rows if `batch` is None."""
        df = self.scan()
        return df.filter(
            (F.col(BATCH_COL) > (batch or 0)) & (self._added_in(df) > (batch or 0))
        ).drop(*LAYOUT_COLS)

    def devices_after(self, batch: int | None) -> DataFrame:
        """Materialize and return the distinct devices in `rows_after`."""
        return materialize(self.rows_after(batch).select("deviceid").distinct())

    def _bucket(self, deviceid: Column) -> Column:
        return F.pmod(F.xxhash64(deviceid), F.lit(self._state.buckets)).cast("int")

    def _stored_bucket(self) -> Column:
        return F.col(PARTITION_COL) % self._state.buckets


class MonthlyStore(Store):
    """A table partitioned by the month of its `date` column.

    Streaming writes touch every device but few months, so this layout avoids rewriting historical data.
    """

    laid_out_by = ("date",)

    def part(self) -> Column:
        return F.coalesce(self._month(F.col("date")), F.lit(0))

    def read_dates(self, start_date: str, end_date: str) -> DataFrame:
        """Read the rows in the ISO date range [`start_date`, `end_date`), scanning only those months."""
        start = F.lit(start_date).cast("date")
        end = F.lit(end_date).cast("date")
        df = self.scan().filter(
            F.col(PARTITION_COL).between(self._month(start), self._month(end))
        )
        return df.filter((F.col("date") >= start) & (F.col("date") < end)).drop(
            *LAYOUT_COLS
        )

    def _near(self, df: DataFrame) -> Column:
        # Each batch covers few dates, so Parquet min/max statistics let Spark skip most of a month's files.
        date_ranges = (
            df.groupBy(self.part()).agg(F.min("date"), F.max("date")).collect()
        )
        month_filters = (
            (F.col(PARTITION_COL) == month)
            & (
                F.col("date").between(str(min_date), str(max_date))
                if min_date
                else F.lit(True)
            )
            for month, min_date, max_date in date_ranges
        )
        return reduce(or_, month_filters, F.lit(False))

    @staticmethod
    def _month(date: Column) -> Column:
        return F.year(date) * 100 + F.month(date)


class UnpartitionedStore(Store):
    """A single-partition table for data that is always read in full, such as a quarantine table.

    Any store can be opened with this class for reading or compaction.
    """

    def part(self) -> Column:
        return F.lit(0)


def _build_partition_filter(df: DataFrame, *partition_cols: str) -> Column:
    """Build a literal filter on the partitions present in `df`, so Spark can prune the rest before opening files."""
    key = F.concat_ws("/", *partition_cols)
    return key.isin([row[0] for row in df.select(key).distinct().collect()])
