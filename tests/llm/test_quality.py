"""Tests for the quality classifier on held-out labels and edge-case rows."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugecast.llm import queries
from gaugecast.llm.quality import (
    QualityTrainingConfig,
    drop_low_quality_documents,
    fit_quality_model,
    score_quality,
)
from gaugecast.scratch import create_small_df
from tests.llm.corpora import (
    collect_by_key,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

SMALL_TRAINING_CONFIG = QualityTrainingConfig(hash_bits=12, epochs=2)
LABEL_SCHEMA = "doc_id long, quality int"
# Synthetic low-quality data: every third text repeats a single word.
TEXTS = [
    generate_text(i, 60) if i % 3 else " ".join(words(i, 1) * 60) for i in range(150)
]


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)]
    return create_small_df(
        spark, [*rows, rows[0], (None, 1), (150, None), (151, 7)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return fit_quality_model(documents(spark, TEXTS), labels, SMALL_TRAINING_CONFIG)


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scores_df = queries.quality_scores(spark, medium_dir).join(labels_df, "doc_id")
    rows = scores_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    high_quality_preds, low_quality_preds = (
        [row.predicted for row in rows if row.held_out and row.quality == label]
        for label in (1, 0)
    )
    assert np.mean(high_quality_preds) >= 0.95
    assert np.mean(low_quality_preds) <= 0.3


def test_model_is_independent_of_partitioning_and_extra_columns(spark, labels, model):
    refitted_model = fit_quality_model(
        with_conflicting_columns(documents(spark, TEXTS)).repartition(7),
        labels.repartition(3),
        SMALL_TRAINING_CONFIG,
    )
    assert np.array_equal(refitted_model.embeddings, model.embeddings)


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    text_with_junk_suffix = generate_text(900, 300) + " unseen" * 200_000
    texts = [
        None,
        "",
        generate_text(901, 100_000),
        text_with_junk_suffix,
        "x",
        "x",
        generate_text(902, 50),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, 4, None])
    )
    scored_rows = (
        score_quality(docs_df, model)
        .orderBy(F.asc_nulls_last("doc_id"))
        .select("score", "predicted")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert scored_rows[0] == scored_rows[1] and scored_rows[4] == scored_rows[5]
    assert [scored_rows[i].predicted for i in (2, 3, 6)] == [1, 0, 1]
    retained_rows = drop_low_quality_documents(docs_df, model).select("score").collect()
    assert [row.score for row in retained_rows] == ["mine"] * sum(
        row.predicted for row in scored_rows
    )


def test_model_fitted_without_labels_returns_neutral_score(spark):
    untrained_model = fit_quality_model(
        documents(spark, []),
        create_small_df(spark, [], LABEL_SCHEMA),
        SMALL_TRAINING_CONFIG,
    )
    assert collect_by_key(
        score_quality(documents(spark, ["some text"]), untrained_model),
        "doc_id",
        "score",
    ) == {0: (0.5,)}
    assert score_quality(documents(spark, []), untrained_model).collect() == []
