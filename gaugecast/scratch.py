"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugecast.files import OwnFolder

# For tables with one row per reading. Parquet v2 delta-encodes increasing numbers and timestamps.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in ("seq", "timedate", "reading_no")
    },
}

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folders: dict[tuple[str, str | None], OwnFolder] = {}
_scratch_folders_lock = threading.Lock()
_current_scope: ContextVar[OwnFolder | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up when the current scope ends or, outside a scope, at application exit."""
    folder = _current_scope.get() or _get_scratch_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written in this context on exit. Intended for long loops and streaming micro-batches."""
    folder = OwnFolder(spark, new_scratch_path(spark, "scope"))
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write `rows` to a scratch table and read it back. `compact` applies COMPACT_PARQUET_OPTIONS."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.options(**(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn` as a compact scratch table and delete its intermediate scratch data."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build_fn(), compact=True)


def materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching `condition` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(condition).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage like `materialize`, but preserve partitioning and row order within partitions."""
    folder = _get_scratch_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{folder.path}/checkpoints")
    return rows.checkpoint()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a short list of tuples, such as fitted statistics, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _get_scratch_folder(spark: SparkSession) -> OwnFolder:
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    key = (spark.sparkContext.applicationId, configured_dir)
    with _scratch_folders_lock:
        if key not in _scratch_folders:
            shared_dir = (
                configured_dir
                or spark.sparkContext.getCheckpointDir()
                or _get_local_fallback_dir(spark)
            )
            _scratch_folders[key] = OwnFolder(
                spark, f"{shared_dir.rstrip('/')}/gaugecast-{uuid.uuid4().hex}"
            )
            _scratch_folders[key].remove_at_exit()
        return _scratch_folders[key]


def _get_local_fallback_dir(spark: SparkSession) -> str:
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
