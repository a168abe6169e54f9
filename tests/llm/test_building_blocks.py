"""Tests for word hashing, Hilbert keys, prefix sums and connected components."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugecast.llm.chosen_path import jaccard_similarity
from gaugecast.llm.components import connected_components
from gaugecast.llm.hilbert import hilbert_keys
from gaugecast.llm.linking import SimilarityMetric, cluster_candidates
from gaugecast.llm.rows import (
    sample_at_most,
    deduplicate_by_id,
    rebatch_by_key,
    add_exclusive_prefix_sum,
)
from gaugecast.llm.sorted_projections import cosine_similarity
from gaugecast.llm.words import chunk_by_bytes, split_words
from gaugecast.scratch import create_small_df
from tests.llm.corpora import collect_by_key


@settings(deadline=None)
@given(
    st.lists(st.text("ab é\n\0", max_size=40), min_size=1, max_size=8),
    st.integers(1, 5),
)
def test_shingle_hashes_match_iff_words_match(texts, shingle_size):
    hashes, offsets = split_words(pa.array(["skipped", *texts])[1:]).shingles(
        shingle_size
    )
    tokenized = [text.split() for text in texts]
    expected = [
        [
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        ]
        for tokens in tokenized
    ]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert (
        len(set(zip(all_shingles, hashes.tolist())))
        == len(set(all_shingles))
        == len(set(hashes.tolist()))
    )


def test_chunk_by_bytes_does_not_split_texts():
    texts = ["a" * 7, "", "b" * 30, "c", "d"]
    assert [chunk.to_pylist() for chunk in chunk_by_bytes(pa.array(texts), 10)] == [
        texts[:2],
        texts[2:3],
        texts[3:],
    ]


def test_rebatch_by_key_does_not_split_groups():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3, 4])]
    assert [
        table["key"].to_pylist() for table in rebatch_by_key(iter(batches), "key")
    ] == [[1], [2, 2, 2, 2, 3], [4]]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_point_in_unit_steps(dimensions, bits):
    grid = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_prefix_sum_spans_range_partitions_with_skewed_key(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(500).withColumn("key", F.greatest("id", F.lit(400)))
    prefix_sums = collect_by_key(
        add_exclusive_prefix_sum(df, ["key", "id"], F.col("id"), "before"),
        "id",
        "before",
    )
    assert prefix_sums == {i: (sum(range(i)),) for i in range(500)}


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (None, "c"), (2, "d"), (2, "d"), (3, "e")]
    input_dfs = [
        create_small_df(spark, ordered_rows, "id long, v string")
        for ordered_rows in (rows, rows[::-1])
    ]
    results = [
        collect_by_key(deduplicate_by_id(df, "id"), "id", "v") for df in input_dfs
    ]
    assert results[0] == results[1]
    assert results[0].keys() == {1, 2, 3}


def test_sample_at_most_respects_row_limit(spark):
    assert sample_at_most(spark.range(5000), "id", 70, 0).count() == 70
    assert sample_at_most(spark.range(50), "id", 70, 0).count() == 50


def test_connected_components_on_long_paths_and_star_graph(spark):
    shuffled_nodes = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((n, n + 1) for n in range(200, 300)),
        *((999, n) for n in range(400, 900)),
    ]
    actual = collect_by_key(
        connected_components(
            create_small_df(spark, [*edges, (7, 7)], "id long, other long")
        ),
        "id",
        "component",
    )
    expected = {0: range(100), 200: range(200, 301), 400: [*range(400, 900), 999]}
    assert actual == {
        node: (component,) for component, nodes in expected.items() for node in nodes
    }


@pytest.mark.parametrize("stray", [0, 20_000])
def test_dense_cluster_has_exact_link_counts_without_all_pairs_comparison(spark, stray):
    comparison_count = spark.sparkContext.accumulator(0)

    def pairwise_similarity(positions, left, right):
        differences = np.subtract.outer(
            positions.to_numpy()[left], positions.to_numpy()[right]
        )
        comparison_count.add(differences.size)
        return -np.abs(differences)

    def similarity_to_centre(positions, centre):
        comparison_count.add(len(positions))
        return -np.abs(positions.to_numpy() - np.frombuffer(centre))

    # 1-D points, linked within distance 10: a dense cluster at 0 to 4 and an outlier at 13 linked to 40% of it.
    points_df = spark.range(20_001).selectExpr(
        "id", f"IF(id = {stray}, 13, id % 5) AS content"
    )
    copies_df = points_df.selectExpr(
        "id", "8 AS bytes", "id AS original", "1L AS copies"
    )
    similarity = SimilarityMetric(
        pairwise_similarity,
        lambda positions: np.median(positions).tobytes(),
        similarity_to_centre,
        -10,
        -5,
    )
    clusters_df = cluster_candidates(
        copies_df, points_df.selectExpr("id", "0L AS other"), points_df, similarity
    )
    expected = {i: (19_999 + (i % 5 >= 3), 0) for i in range(20_001)} | {
        stray: (8000, 0)
    }
    assert collect_by_key(clusters_df, "id", "n_links", "class_id") == expected
    assert comparison_count.value < 3 * 20_000


def make_near_duplicate_texts():
    return [
        " ".join(f"e{variant}" if i == 5 + variant else f"w{i}" for i in range(110))
        for variant in range(100)
    ]


def make_near_duplicate_vectors():
    return (np.eye(101)[0] + 0.09 * np.eye(101)[1:]).tolist()


@pytest.mark.parametrize(
    ("similarity", "crowd", "stray"),
    [
        (jaccard_similarity(0.8, 5), make_near_duplicate_texts(), "something else"),
        (cosine_similarity(0.98), make_near_duplicate_vectors(), [1.0] * 101),
    ],
    ids=["texts", "vectors"],
)
def test_near_duplicates_are_within_half_radius_of_centre_but_not_of_each_other(
    similarity, crowd, stray
):
    items = pa.array([*crowd, stray])
    in_core = (
        similarity.to_centre(items, similarity.centre(items)) >= similarity.halfway
    )
    assert in_core.tolist() == [True] * len(crowd) + [False]
    assert (
        similarity.between(items, slice(0, 1), slice(1, None)) >= similarity.halfway
    ).mean() < 0.05
