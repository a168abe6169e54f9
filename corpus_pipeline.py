"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but the last preserve
the input schema. Every stage accepts nulls, duplicate rows and empty input; see the individual operators for how these
are handled.

`python corpus_pipeline.py TABLES WORKSPACE` checkpoints each stage's output and, when restarted, resumes after the last
completed stage.
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.errors import OutputConflictError
from gaugecast.files import CheckpointLog, qualify_path
from gaugecast.llm.chosen_path import drop_near_duplicates
from gaugecast.llm.line_runs import drop_common_lines
from gaugecast.llm.mixing import MixtureConfig, sample_mixture
from gaugecast.llm.packing import pack_documents
from gaugecast.llm.quality import drop_low_quality_documents
from gaugecast.llm.queries import segment_checksums, train_quality_model
from gaugecast.llm.rows import temp_column_name
from gaugecast.llm.topics import length_and_topic
from gaugecast.scratch import new_scratch_path, scratch_scope
from gaugecast.session import build_session

log = logging.getLogger("gaugecast.corpus_pipeline")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out low-quality documents."""
    return drop_low_quality_documents(docs, train_quality_model(docs, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`."""
    return drop_common_lines(docs, counts=False).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, flattening the distribution across source, language and topic."""
    profile_col = temp_column_name("profile")
    config = MixtureConfig(
        dimensions=("source", "lang", f"{profile_col}.topic"),
        tokens=f"{profile_col}.n_tokens",
    )
    return sample_mixture(
        docs.withColumn(profile_col, length_and_topic(spark)), config
    ).drop(profile_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the segments with their token IDs and checksums."""
    return segment_checksums(pack_documents(docs), "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output in the shared scratch directory."""
    return run_in_workspace(spark, sf_dir, new_scratch_path(spark, "corpus"))


def run_in_workspace(spark: SparkSession, tables: str, workspace: str) -> DataFrame:
    """Like `run`, but checkpoint each stage's output in `workspace` and skip stages that have already completed.

    Each stage attempt writes to a new directory, which is committed by recording it in the checkpoint log. Nothing is
    overwritten. A workspace is tied to one input directory, whose contents must not change between attempts.
    """
    checkpoint_log = CheckpointLog(spark, f"{workspace}/_journal")
    input_path = qualify_path(spark, tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    num_completed = checkpoint_log.count_without_gaps()
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        if stage_number > num_completed:
            output_dir = f"{name}-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, tables).write.parquet(f"{workspace}/{output_dir}")
            checkpoint_log.write(
                stage_number,
                {"tables": input_path, "stage": name, "folder": output_dir},
            )
        checkpoint = checkpoint_log.read(stage_number)
        if (checkpoint["tables"], checkpoint["stage"]) != (input_path, name):
            raise OutputConflictError(
                f"{workspace} holds the stage {checkpoint['stage']} of {checkpoint['tables']}"
            )
        log.info("The result of %s is in %s/%s", name, workspace, checkpoint["folder"])
        docs = spark.read.parquet(f"{workspace}/{checkpoint['folder']}")
    return docs


def main() -> None:
    """Run the pipeline with the input and workspace directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("workspace", help="where the stages' results are kept")
    args = parser.parse_args()
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run_in_workspace(build_session(), args.tables, args.workspace)


if __name__ == "__main__":
    main()
