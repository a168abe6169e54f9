"""Tests comparing vector deduplication and nearest-neighbour search with brute-force results."""

import math

import numpy as np
import pytest

from gaugecast.llm import linking, multi_index, sorted_projections
from gaugecast.llm.multi_index import Codebooks, MultiIndex, find_nearest_neighbours
from gaugecast.llm.sorted_projections import (
    cosine_classes,
    max_hamming_distance,
    passes_for_recall,
)
from gaugecast.scratch import create_small_df
from tests.llm.corpora import (
    brute_force_components,
    collect_by_key,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def table(spark, matrix, labels=None):
    return create_small_df(
        spark,
        zip(range(len(matrix)), matrix.tolist(), labels or [0] * len(matrix)),
        VECTOR_SCHEMA,
    )


def brute_force_knn(matrix, query_id, k=10):
    distances = np.sqrt(((matrix.astype(float) - matrix[query_id]) ** 2).sum(axis=1))
    return [
        (vec_id, distances[vec_id])
        for vec_id in np.argsort(distances, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


def test_links_match_brute_force_for_clusters_much_larger_than_window(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(150, 32))
    cluster = base_vectors[0] + rng.normal(0, 0.11, (250, 32))
    neighbours = base_vectors + rng.normal(0, 0.2, base_vectors.shape)
    matrix = np.vstack([base_vectors, neighbours, cluster, cluster[[0] * 40]]).astype(
        np.float32
    )
    labels = [int(vec_id % 7 == 0) for vec_id in range(len(matrix))]
    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.98
    expected = brute_force_components(
        len(matrix), lambda a, b: is_similar[a, b] and labels[a] == labels[b]
    )
    components_df = cosine_classes(
        table(spark, matrix, labels), within=["label"], window=4
    )
    assert (
        collect_by_key(components_df, "vec_id", "component_id", "n_links") == expected
    )
    assert max(n_links for _, n_links in expected.values()) > 100


@pytest.mark.parametrize("rows, window", [(30_000, 32), (1000, 2)])
def test_finds_all_links_among_vectors_with_shared_direction(spark, rows, window):
    rng, n_pairs = np.random.default_rng(5), rows // 2
    directions, orthogonal_vectors = np.linalg.qr(rng.normal(size=(n_pairs, 255, 2)))[
        0
    ].transpose(2, 0, 1)
    base_vectors = np.hstack(
        [np.full((n_pairs, 1), math.sqrt(0.85)), math.sqrt(0.15) * directions]
    )
    neighbours = 0.9801 * base_vectors + math.sqrt(1 - 0.9801**2) * np.pad(
        orthogonal_vectors, [(0, 0), (1, 0)]
    )
    matrix = np.vstack([base_vectors, neighbours]).astype(np.float32)
    similar_ids = [
        np.flatnonzero(row)
        for block in np.array_split(matrix, 30)
        for row in block @ matrix.T >= 0.98
    ]
    expected = {
        vec_id: (linked_ids[0], len(linked_ids) - 1)
        for vec_id, linked_ids in enumerate(similar_ids)
    }
    assert expected == {vec_id: (vec_id % n_pairs, 1) for vec_id in range(rows)}
    components_df = cosine_classes(
        table(spark, matrix), within=["label"], window=window
    )
    assert components_df.filter("NOT kept").count() == n_pairs
    assert (
        collect_by_key(components_df, "vec_id", "component_id", "n_links") == expected
    )


def test_prefilter_keeps_pairs_at_threshold_and_prunes_most_other_vectors(
    spark, monkeypatch
):
    candidate_dfs = []
    original_compare = sorted_projections._compare_windows

    def compare_spy(candidates_df, *args):
        candidate_dfs.append(candidates_df)
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(sorted_projections, "_compare_windows", compare_spy)
    base_vectors, orthogonal_vectors = np.linalg.qr(
        np.random.default_rng(4).normal(size=(2000, 64, 2))
    )[0].transpose(2, 0, 1)
    cosines = np.tile([[0.9801], [0.9799]], (150, 1))
    neighbours = (
        cosines * base_vectors[:300]
        + np.sqrt(1 - cosines**2) * orthogonal_vectors[:300]
    )
    linked_df = cosine_classes(
        table(spark, np.vstack([base_vectors, neighbours]).astype(np.float32))
    ).filter("n_links > 0")
    expected = {
        vec_id + offset: (vec_id,)
        for vec_id in range(0, 300, 2)
        for offset in (0, 2000)
    }
    assert collect_by_key(linked_df, "vec_id", "component_id") == expected
    assert candidate_dfs[0].filter("id BETWEEN 300 AND 1999").count() < 170


def test_max_hamming_distance_grows_with_wider_angle_and_lower_miss_rate():
    assert max_hamming_distance(1, 1e-5) == 0
    assert (
        max_hamming_distance(0.98, 1e-2)
        < max_hamming_distance(0.98, 1e-5)
        < max_hamming_distance(0.9, 1e-5)
    )


def test_invalid_vectors_are_not_linked(spark):
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (31, [1e38, 2e38], 1)]
    components_df = cosine_classes(
        with_conflicting_columns(create_small_df(spark, rows, VECTOR_SCHEMA)),
        within=["label"],
    )
    singletons = {vec_id: (0, vec_id, True) for vec_id in (*range(12), 20, 21, 22)}
    assert collect_by_key(
        components_df, "vec_id", "n_links", "component_id", "kept"
    ) == singletons | {30: (1, 30, True), 31: (1, 30, False)}


def test_larger_tables_get_more_passes():
    assert (
        passes_for_recall(10**3, 0.98, 32, 0.9999)
        < passes_for_recall(10**9, 0.98, 32, 0.9999)
        < 100
    )


def test_traverses_each_cell_once_in_order_of_summed_distance():
    rng = np.random.default_rng(1)
    codebooks = Codebooks.fit(rng.normal(size=(200, 7)), 9, 0)
    vector = rng.normal(size=7)
    distances = np.add.outer(*codebooks.half_distances(vector)).ravel()
    assert list(codebooks.traverse(vector)) == np.argsort(distances).tolist()


def test_calibrated_candidate_count_reaches_recall_without_full_scan(spark):
    matrix = np.random.default_rng(2).normal(size=(4000, 16)).astype(np.float32)
    vectors_df = table(spark, matrix)
    index = MultiIndex.build(vectors_df, sample_rows=1000)
    n_candidates = index.candidates_for_recall(10, 0.95)
    neighbours_df = index.search(vectors_df.filter("vec_id % 50 = 0"), 10, n_candidates)
    actual = collect_by_key(
        neighbours_df.selectExpr("(query_id, vec_id) AS pair", "score"), "pair", "score"
    )
    expected = {
        (query_id, vec_id): (score,)
        for query_id in range(0, 4000, 50)
        for vec_id, score in brute_force_knn(matrix, query_id)
    }
    assert index.cell_sizes.sum() == 4000
    assert n_candidates < 1000
    assert len(actual) == len(expected)
    assert len(actual.items() & expected.items()) >= 0.9 * len(expected)


def test_exhaustive_search_is_exact_with_skewed_cell_and_ties(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "_QUERIES_PER_TASK", 4)
    matrix = np.random.default_rng(3).integers(1, 4, (1500, 6)).astype(np.float32)
    matrix[::2] = matrix[0]
    vectors_df = table(spark, matrix)
    neighbours_df = (
        MultiIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id % 125 = 0"), 10, 1500)
        .orderBy("query_id", "rank")
    )
    expected = [
        (query_id, rank, *hit)
        for query_id in range(0, 1500, 125)
        for rank, hit in enumerate(brute_force_knn(matrix, query_id), 1)
    ]
    assert [tuple(row) for row in neighbours_df.collect()] == expected


def test_search_excludes_invalid_vectors(spark):
    finite_rows = [
        (10, [3.0, 4.0], 1),
        (10, [3.0, 4.0], 1),
        (11, [6.0, 8.0], None),
        (None, [3.0, 4.0], 1),
        (12, [1.0], 1),
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS)
    ] + finite_rows
    vectors_df = with_conflicting_columns(create_small_df(spark, rows, VECTOR_SCHEMA))
    assert sorted(
        map(tuple, find_nearest_neighbours(vectors_df, vectors_df).collect())
    ) == [(10, 1, 11, 5.0), (11, 1, 10, 5.0)]


@pytest.mark.parametrize(
    "operator", [cosine_classes, lambda df: find_nearest_neighbours(df, df)]
)
def test_empty_table(spark, operator):
    assert operator(create_small_df(spark, [], VECTOR_SCHEMA)).collect() == []
