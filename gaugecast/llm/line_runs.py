"""Remove lines shared by many documents, counting them incrementally with DataFrame operations only.

State is stored as LSM-style runs: bucketed, sorted tables of line hashes and document counts. Each new batch is
sort-merge anti-joined against the runs to skip lines already known to be common, and the rest is written as a new run.
Once a level has enough runs, they are compacted into a single run at the next level. The runs are therefore never
shuffled, and their number grows logarithmically with the number of batches.
"""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast import files
from gaugecast.llm.rows import (
    ascii_lower,
    fingerprint,
    temp_column_name,
    deduplicate_by_id,
)
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.scratch import materialize, new_scratch_path, create_small_df
from gaugecast.session import get_shuffle_partitions

_HASH_COLUMNS = ["high", "low"]
_RUN_SCHEMA = "high long, low long, documents long"
_WHITESPACE = " \t\n\x0b\x0c\r"


class LineFrequencyStore:
    """The document frequency of each line, persisted at `path` across jobs.

    `min_documents` and `buckets` are fixed by the first batch. Each document should appear in only one batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 10,
        runs_per_level: int = 4,
        buckets: int | None = None,
    ):
        if min_documents < 1 or runs_per_level < 2:
            raise ValueError(
                "min_documents must be at least 1 and runs_per_level at least 2"
            )
        self._spark = spark
        self._path = path
        self._runs_per_level = runs_per_level
        self._journal = files.CheckpointLog(spark, f"{path}/_journal")
        self._own_folders: dict[str, files.OwnFolder] = {}
        buckets = buckets or get_shuffle_partitions(spark)
        initial_state = {
            "min_documents": min_documents,
            "buckets": buckets,
            "batches": [],
            "runs": {},
        }
        self._state = self._journal.latest() or initial_state
        if self._state["min_documents"] != min_documents:
            raise ValueError(
                f"the runs at {path} stop counting at {self._state['min_documents']} documents"
            )

    @property
    def levels(self) -> list[int]:
        """The compaction level of each active run, oldest first."""
        return list(self._state["runs"].values())

    def add(self, batch_id: str, line_hashes: DataFrame) -> None:
        """Count a batch of `hash_lines` output. Batches already added are skipped, so a failed job is safe to retry."""
        if batch_id in self._state["batches"]:
            return
        runs = dict(self._state["runs"])
        doc_counts = line_hashes.groupBy(_HASH_COLUMNS).agg(
            F.count_distinct("doc_id").alias("documents")
        )
        doc_counts = doc_counts.repartition(self._state["buckets"], *_HASH_COLUMNS)
        for run in runs:
            doc_counts = doc_counts.join(
                self._read(run).filter(self._is_common()).hint("merge"),
                _HASH_COLUMNS,
                "left_anti",
            )
        runs[self._write(doc_counts)] = level = 0
        while (
            len(level_runs := [run for run in runs if runs[run] == level])
            >= self._runs_per_level
        ):
            level += 1
            runs = {run: runs[run] for run in runs if run not in level_runs} | {
                self._write(self._merged(level_runs)): level
            }

        state = self._state | {
            "batches": [*self._state["batches"], batch_id],
            "runs": runs,
        }
        self._journal.write(len(state["batches"]), state)
        self._state = state
        for obsolete_run in self._own_folders.keys() - runs.keys():
            self._own_folders.pop(obsolete_run).remove()

    def common_lines(self) -> DataFrame:
        """Return the hashes of lines that occur in at least `min_documents` documents across all batches so far."""
        return (
            self._merged(list(self._state["runs"]))
            .filter(self._is_common())
            .select(_HASH_COLUMNS)
        )

    def _is_common(self) -> Column:
        return F.col("documents") >= self._state["min_documents"]

    def _merged(self, runs: list[str]) -> DataFrame:
        # The no-op filter forces a row-based union. With a columnar union, Spark 4.1 skips the shuffle without
        # co-locating the runs' buckets, so counts from different runs would not be summed.
        run_dfs = [self._read(run).filter("documents > 0") for run in runs] or [
            create_small_df(self._spark, [], _RUN_SCHEMA)
        ]
        return (
            reduce(DataFrame.union, run_dfs)
            .groupBy(_HASH_COLUMNS)
            .agg(F.sum("documents").alias("documents"))
        )

    def _write(self, doc_counts: DataFrame) -> str:
        # Bucketing requires the catalog, so register the run as an external table. Dropping the table keeps its files.
        run = f"run_{uuid.uuid4().hex}"
        folder = self._own_folders[run] = files.OwnFolder(
            self._spark, self._location(run)
        )
        writer = doc_counts.write.bucketBy(
            self._state["buckets"], *_HASH_COLUMNS
        ).sortBy(*_HASH_COLUMNS)
        writer.saveAsTable(run, "parquet", path=folder.path)
        self._spark.sql(f"DROP TABLE {run}")
        return run

    def _read(self, run: str) -> DataFrame:
        location = self._location(run).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {run} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (high, low) "
            f"SORTED BY (high, low) INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
        )
        run_df = self._spark.table(run)
        self._spark.sql(f"DROP TABLE {run}")
        return run_df

    def _location(self, run: str) -> str:
        return files.qualify_path(self._spark, f"{self._path}/{run}")


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `line_no` and the hash of every non-blank line.

    Text is split on line feeds. Before hashing, each line is trimmed of ASCII whitespace and A to Z are lowercased.
    """
    return (
        docs.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("bare", F.btrim("line", F.lit(_WHITESPACE)))
        .filter(F.col("bare") != "")
        .withColumn("key", ascii_lower(F.col("bare")))
        .withColumn("hash", fingerprint(F.col("key")))
        .select("doc_id", "line_no", "hash.*")
    )


def drop_lines(
    docs: DataFrame,
    line_hashes: DataFrame,
    hashes_to_drop: DataFrame,
    counts: bool = True,
) -> DataFrame:
    """Remove lines whose hash is in `hashes_to_drop` from `text`. `line_hashes` is the output of `hash_lines(docs)`.

    If `counts` is true, add or replace the `n_lines` (before removal) and `n_dropped` columns.
    """
    doc_id_col = temp_column_name("owner")
    line_nos_col = temp_column_name("numbers")
    lines_col = temp_column_name("lines")
    dropped = (
        line_hashes.join(broadcast_if_small(hashes_to_drop), _HASH_COLUMNS, "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_list("line_no"))
    )
    joined = docs.join(
        broadcast_if_small(dropped.toDF(doc_id_col, line_nos_col)),
        F.col("doc_id") == F.col(doc_id_col),
        "left",
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), line_nos_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    output_columns = {
        "text": F.when(F.col(line_nos_col).isNull(), F.col("text")).otherwise(
            cleaned_text
        )
    }
    if counts:
        output_columns["n_lines"] = F.size(lines_col).cast("long")
        output_columns["n_dropped"] = F.coalesce(
            F.array_size(line_nos_col), F.lit(0)
        ).cast("long")
    with_lines = joined.withColumn(
        lines_col, F.split(F.coalesce("text", F.lit("")), "\n")
    )
    return with_lines.withColumns(output_columns).drop(
        doc_id_col, line_nos_col, lines_col
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4, counts: bool = True
) -> DataFrame:
    """Remove lines that occur in at least `min_documents` documents, counting them in batches in a new store.

    A line counts once per document, and blank lines are never removed. Null or empty text counts as one blank line and
    is left unchanged. A document whose lines are all removed is kept with empty text. Other columns pass through.
    Rows with a null id are dropped, the rest are deduplicated by id, and empty input gives empty output.
    """
    docs = deduplicate_by_id(docs, "doc_id")
    line_hashes = materialize(hash_lines(docs))
    store = LineFrequencyStore(
        docs.sparkSession,
        new_scratch_path(docs.sparkSession, "line-runs"),
        min_documents,
    )
    for batch_id in range(batches):
        store.add(
            str(batch_id),
            line_hashes.filter(
                F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_id
            ),
        )
    return drop_lines(docs, line_hashes, store.common_lines(), counts)
