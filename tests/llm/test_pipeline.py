"""End-to-end tests for the five-stage corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugecast.errors import OutputConflictError
from gaugecast.files import CheckpointLog
from gaugecast.scratch import materialize
from tests.helpers import crashing
from tests.llm.corpora import documents, generate_text, with_conflicting_columns, words


def apply_stages(spark, docs_df, data_dir, labels):
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(data_dir))))
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])
    return results[1:]


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = [
        f"{generate_text(seed, 120)}\nShare this page" for seed in range(100)
    ]
    duplicate_texts = [clean_texts[0], clean_texts[1].replace(" ", " also ", 1)]
    # Synthetic low-quality documents that each repeat a single word.
    low_quality_texts = [" ".join(words(seed, 1) * 90) for seed in range(40)]
    texts = [
        *clean_texts,
        *duplicate_texts,
        *low_quality_texts,
        generate_text(500, 20_000),
        None,
        "",
        clean_texts[2],
        clean_texts[3],
    ]
    docs_df = documents(spark, texts, [*range(145), 2, None]).withColumn(
        "source", F.when(F.col("doc_id") % 3 > 0, "web")
    )
    labels = {doc_id: int(doc_id < 102) for doc_id in range(142)}
    filtered_df, stripped_df, deduplicated_df, mixed_df, packed_df = apply_stages(
        spark, with_conflicting_columns(docs_df), tmp_path, labels
    )

    assert ids(filtered_df) - {143, 144} == {*range(102), 142, None}
    assert ids(stripped_df) == ids(filtered_df) - {None}
    assert stripped_df.filter("doc_id = 2").select("text", "n_chars").collect() == [
        (generate_text(2, 120), len(generate_text(2, 120)))
    ]
    assert ids(deduplicated_df) == ids(stripped_df) - {100, 101}
    assert set() < ids(mixed_df) < ids(deduplicated_df)
    assert ids(packed_df) == ids(mixed_df)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def make_drop_stage(doc_id):
        def stage(spark, docs_df, data_dir):
            executed_stages.append(doc_id)
            return docs_df.filter(F.col("doc_id") != doc_id)

        return f"without_{doc_id}", stage

    def run_pipeline(dataset="first"):
        return corpus_pipeline.run_in_workspace(
            spark, f"{tmp_path}/{dataset}", f"{tmp_path}/workspace"
        )

    executed_stages = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    for dataset in ("first", "other"):
        documents(spark, list("abcde")).write.parquet(
            f"{tmp_path}/{dataset}/documents.parquet"
        )
    with crashing(CheckpointLog, "write", on_call=2):
        run_pipeline()
    assert ids(run_pipeline()) == ids(run_pipeline()) == {3, 4}
    assert executed_stages == [0, 1, 1, 2]
    with pytest.raises(OutputConflictError):
        run_pipeline("other")
