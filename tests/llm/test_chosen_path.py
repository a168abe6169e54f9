"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random

import pytest

from gaugecast.llm import linking
from gaugecast.llm.chosen_path import (
    SearchEffort,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.llm.corpora import (
    brute_force_components,
    collect_by_key,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def brute_force_jaccard_clusters(texts):
    tokenized = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    return brute_force_components(
        len(texts),
        lambda a, b: shingle_sets[a]
        and 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b]),
    )


def apply_random_edits(tokens, n_edits, seed):
    rng = random.Random(seed)
    edited_tokens = list(tokens)
    for _ in range(n_edits):
        edited_tokens[rng.randrange(len(edited_tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(edited_tokens)


def test_clusters_and_link_counts_match_brute_force_with_recursion_and_tiling(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 25)
    dense_cluster = [apply_random_edits(words(1, 150), i % 4, i) for i in range(120)]
    near_threshold = [
        apply_random_edits(words(10 + i // 3, 90), i % 3 + 1, i) for i in range(90)
    ]
    with_shared_prefix = [
        f"{generate_text(2, 50)} {generate_text(100 + i, 60)}" for i in range(100)
    ]
    texts = random.Random(0).sample(
        dense_cluster + near_threshold + with_shared_prefix, 310
    )
    clusters_df = cluster_by_jaccard(
        documents(spark, texts).repartition(5), bucket_size=12
    )
    assert collect_by_key(
        clusters_df, "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_clusters(texts)


def test_links_pairs_at_threshold_but_not_below(spark):
    originals = [[f"w{i}x{position}" for position in range(54)] for i in range(400)]
    # Each original has 50 shingles; its truncated copy keeps 40 or 39.
    truncated = [original[: 44 - i % 2] for i, original in enumerate(originals)]
    docs_df = documents(spark, [" ".join(tokens) for tokens in originals + truncated])
    link_counts = collect_by_key(cluster_by_jaccard(docs_df), "doc_id", "n_links")
    assert link_counts == {doc_id: (1 - doc_id % 2,) for doc_id in range(800)}


def test_handles_edge_case_rows(spark):
    long_text = generate_text(3, 150_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "Two words",
        "two\tWORDS",
        long_text,
        long_text + " more",
        "twice",
        "twice",
        "twice",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, 5, 6, 7, 8, 8, None])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_key(deduplicated_df, "doc_id", "kept") == {
        doc_id: ("mine",) for doc_id in (0, 1, 3, 4, 6, 8)
    }


def test_empty_table(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_higher_recall_requires_more_runs():
    assert (
        SearchEffort.for_recall(0.8, 0.9).runs
        < SearchEffort.for_recall(0.8, 0.9999).runs
    )
    assert SearchEffort.for_recall(1.0, 0.9999) == SearchEffort(
        fan_out=2, runs=1, equal_tokens=128
    )
    with pytest.raises(ValueError):
        SearchEffort.for_recall(0.8, 1.0)
