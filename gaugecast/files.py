"""Utilities for paths and small metadata files on any Hadoop-compatible file system."""

import json
import math
import re
from bisect import bisect_left
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, suppress
from typing import Any, Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException, UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.errors import OutputConflictError

_CONCURRENT_MOVES = 16
_COPY_BUFFER_BYTES = 1 << 20


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as required for table locations."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `folder`."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = fs.globStatus(glob_path)
    if not statuses:
        return []
    # Join the paths in the JVM, since one Py4J call per file is slow for directories with a million files.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray(
        paths
    ).mkString("\0")
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
    )


def find_first_file(
    spark: SparkSession, path: str, suffix: str | tuple[str, ...]
) -> str | None:
    """Return the first file at or under `path` that ends with `suffix`, or None. Lists recursively and lazily."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        if (file_path := file_iterator.next().getPath().toString()).endswith(suffix):
            return file_path
    return None


def validate_output_dir(spark: SparkSession, folder: str, expected: str) -> None:
    """Raise OutputConflictError if `folder` is a file or has non-hidden entries not matching the `expected` regex."""
    unexpected = [
        name
        for name in find(spark, folder, "*")
        if not re.fullmatch(rf"{expected}|\..*", name, re.DOTALL)
    ]
    if unexpected or is_file(spark, folder):
        raise OutputConflictError(
            f"{folder} holds something other than this job's earlier output"
        )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, overwriting the target if it exists."""
    fs, src = _resolve_raw(spark, source)
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    if not fs.rename(src, hadoop_fs.Path(target)):
        # Most file systems require an explicit OVERWRITE option to rename onto an existing file.
        options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            src, hadoop_fs.Path(target), options
        )


def move_all(spark: SparkSession, targets: dict[str, str]) -> None:
    """Move files concurrently, given a mapping of source paths to target paths."""
    with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
        list(pool.map(lambda source: move(spark, source, targets[source]), targets))


def concatenate(
    spark: SparkSession, folder: "OwnFolder", names: Sequence[str], target: str
) -> None:
    """Concatenate files, in order, into a new file in `folder`. May delete the sources, so this run must own `folder`.

    Uses the file system's native concat if supported, which moves no data on HDFS. Falls back to a streaming copy.
    """
    fs, target_path = _resolve_raw(spark, f"{folder.path}/{target}")
    hadoop = spark._jvm.org.apache.hadoop
    sources = [hadoop.fs.Path(f"{folder.path}/{name}") for name in names]
    if fs.hasPathCapability(target_path, "fs.capability.paths.concat"):
        # HDFS concat requires an existing target and non-empty sources. It still fails inside an encryption zone.
        non_empty_sources = [
            source for source in sources if fs.getFileStatus(source).getLen()
        ]
        paths = spark.sparkContext._gateway.new_array(
            hadoop.fs.Path, len(non_empty_sources)
        )
        for i, source in enumerate(non_empty_sources):
            paths[i] = source
        fs.create(target_path, False).close()
        with suppress(
            Py4JJavaError, IllegalArgumentException, UnsupportedOperationException
        ):
            fs.concat(target_path, paths)
            return
    with closing(fs.create(target_path, True)) as output_stream:
        for source in sources:
            with closing(fs.open(source)) as input_stream:
                hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, _COPY_BUFFER_BYTES
                )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file by writing a temporary file and renaming it."""
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.draft"
    fs, hadoop_path = _resolve_raw(spark, temp_path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a small JSON file."""
    write_text(spark, path, json.dumps(content))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class CheckpointLog:
    """A directory of numbered JSON entries that persists progress across restarts."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def numbers(self) -> list[int]:
        """Return the entry numbers in ascending order."""
        return sorted(
            int(name.removesuffix(".json"))
            for name in find(self._spark, self._folder, "[0-9]*.json")
        )

    def read(self, number: int) -> Any:
        """Return the entry with the given number."""
        return read_json(self._spark, self._path(number))

    def latest(self, before: float = math.inf) -> Any | None:
        """Return the entry with the highest number below `before`, or None if there is none."""
        earlier_numbers = [number for number in self.numbers() if number < before]
        return self.read(earlier_numbers[-1]) if earlier_numbers else None

    def latest_without_gaps(self) -> Any | None:
        """Like `latest`, but assumes that entries are numbered consecutively from 1."""
        last_number = self.count_without_gaps()
        return self.read(last_number) if last_number else None

    def count_without_gaps(self) -> int:
        """Count entries numbered consecutively from 1, using exponential search to avoid listing the directory."""

        def is_missing(number: int) -> bool:
            return not exists(self._spark, self._path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def table(self, schema: str) -> DataFrame:
        """Read all entries as a DataFrame with the given schema plus a `number` column. The log must not be empty."""
        entries_df = self._spark.read.json(
            f"{escape_glob(self._folder)}/[0-9]*.json", schema, mode="FAILFAST"
        )
        return entries_df.withColumn(
            "number", F.substring_index("_metadata.file_name", ".", 1).cast("long")
        )

    def write(self, number: int, entry: Any) -> None:
        """Write an entry with the given number."""
        write_json(self._spark, self._path(number), entry)

    def append(self, entry: Any) -> None:
        """Write an entry with the next sequence number."""
        self.write(max(self.numbers(), default=0) + 1, entry)

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:06d}.json"


class OwnFolder:
    """A directory created and owned by the current run. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    @classmethod
    def just_written(cls, spark: SparkSession, path: str) -> Self:
        """Take ownership of a directory created by a Spark write in the current run."""
        folder = cls.__new__(cls)
        folder.path = path
        folder._system, folder._location = _get_fs_and_path(spark, path)
        return folder

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_raw(spark: SparkSession, path: str):
    """Like `_get_fs_and_path`, but bypass local checksum files, which would make Hadoop reject manual edits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (fs.getRawFileSystem() if fs.getScheme() == "file" else fs), hadoop_path
