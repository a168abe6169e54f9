"""Tests for one-shot and incremental removal of common lines."""

import pytest

from gaugecast import files
from gaugecast.llm import queries, queries_sql
from gaugecast.llm.line_runs import (
    LineFrequencyStore,
    drop_common_lines,
    drop_lines,
    hash_lines,
)
from tests.helpers import assert_same_rows, crashing, get_final_plan, run_sql
from tests.llm.corpora import collect_by_key, documents, with_conflicting_columns


def test_query_matches_reference_sql_without_python_udfs(spark, medium_dir):
    result_df = queries.documents_without_common_lines(spark, medium_dir)
    assert_same_rows(
        result_df, run_sql(medium_dir, queries_sql.DOCUMENTS_WITHOUT_COMMON_LINES)
    )
    assert not any(
        keyword in get_final_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_line_normalization_thresholds_and_edge_case_rows(spark):
    long_text = "".join(f"line {i}\nmenu\n" for i in range(100_000))
    texts = [
        "Menu\n\nÉté\ntwice",
        " \tMENU\r\n\nété\ntwice\ntwice",
        "menu",
        "\u00a0menu\n\nété",
        None,
        "",
        long_text,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, texts[0], "twice"], [*range(7), 0, None])
    )
    assert collect_by_key(
        drop_common_lines(docs_df, min_documents=3),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
        "line",
    ) == {
        0: ("\nÉté\ntwice", 4, 1, "mine"),
        1: ("\nété\ntwice\ntwice", 5, 1, "mine"),
        2: ("", 1, 1, "mine"),
        3: (texts[3], 3, 0, "mine"),
        4: (None, 1, 0, "mine"),
        5: ("", 1, 0, "mine"),
        6: (long_text.replace("menu\n", ""), 200_001, 100_000, "mine"),
    }


def test_empty_table(spark):
    assert drop_common_lines(documents(spark, []), batches=2).collect() == []


def test_counts_survive_compaction_reopen_crash_and_batch_replay(spark, tmp_path):
    def open_store():
        return LineFrequencyStore(
            spark,
            str(tmp_path / "it's here"),
            min_documents=3,
            runs_per_level=2,
            buckets=2,
        )

    docs_df = documents(
        spark, ["all\nends\npair", "all", "all\nends", "all\npair", "all\nends"]
    )
    lines_df = hash_lines(docs_df)
    store = open_store()
    level_history = []
    for i in range(4):
        store.add(f"day {i}", lines_df.where(f"doc_id = {i}"))
        level_history.append(store.levels)
    assert level_history == [[0], [1], [1, 0], [2]]
    assert len(list(tmp_path.glob("*/run_*"))) == 1

    with crashing(files.CheckpointLog, "write"):
        open_store().add("day 4", lines_df.where("doc_id = 4"))
    open_store().add("day 4", lines_df.where("doc_id = 4"))
    open_store().add("day 0", lines_df.where("doc_id = 0"))
    cleaned_texts = collect_by_key(
        drop_lines(docs_df, lines_df, open_store().common_lines()), "doc_id", "text"
    )
    assert cleaned_texts == {0: ("pair",), 1: ("",), 2: ("",), 3: ("pair",), 4: ("",)}
    with pytest.raises(ValueError):
        LineFrequencyStore(spark, str(tmp_path / "it's here"), min_documents=4)


def test_add_skips_lines_that_are_already_common(spark, tmp_path):
    store = LineFrequencyStore(spark, str(tmp_path), min_documents=2, buckets=2)
    store.add("first", hash_lines(documents(spark, ["footer", "footer"])))
    store.add("second", hash_lines(documents(spark, ["footer\nnew"], [2])))
    assert sorted(
        row.documents
        for row in spark.read.parquet(*map(str, tmp_path.glob("run_*"))).collect()
    ) == [1, 2]
    assert "Exchange" not in get_final_plan(store.common_lines())
