"""Tests for model training on synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pytest

from gaugecast.errors import NotConvergedError
from gaugecast.models import clusters, linear
from gaugecast.models.clusters import assign_clusters
from gaugecast.models.linear import fit_least_absolute_error
from gaugecast.models.shards import Shards, hash_partition
from gaugecast.operators.examples import Examples
from gaugecast.operators.scaling import Scaler
from gaugecast.scratch import create_small_df

FEATURES = ("a", "b", "constant")


def generate_synthetic_data(n_rows, seed):
    rng = np.random.default_rng(seed)
    inputs = np.column_stack(
        [
            rng.uniform(-1, 1, n_rows),
            rng.uniform(100, 300, n_rows),
            np.full(n_rows, 5.0),
        ]
    )
    return inputs, np.abs(inputs[:, 0]) + inputs[:, 1] / 200 + rng.normal(
        0, 0.01, n_rows
    )


def make_examples(spark, inputs, labels):
    rows = [
        (key, *row, label, "train")
        for key, (row, label) in enumerate(zip(inputs.tolist(), labels.tolist()))
    ]
    df = create_small_df(
        spark,
        rows,
        "key long, a double, b double, constant double, y double, role string",
    )
    return Examples(df, ("key",), FEATURES, "y").materialized()


def compute_holdout_error(model):
    inputs, labels = generate_synthetic_data(1_000, seed=1)
    return (
        np.abs(model.predictor()(inputs) - labels).mean()
        / np.abs(labels - labels.mean()).mean()
    )


@pytest.fixture(scope="module")
def examples(spark):
    return make_examples(spark, *generate_synthetic_data(12_000, seed=0))


def test_tree_aggregation_sums_across_many_shards(spark):
    with Shards(hash_partition(spark.range(100), ["id"], 40), 40, np.float64) as shards:
        assert shards.sum(
            lambda matrix: np.array([len(matrix), matrix.sum()])
        ).tolist() == [100, 4_950]


def test_linear_fit_mae_matches_brute_force_optimum(spark):
    inputs, labels = generate_synthetic_data(40, seed=3)
    labels[:3] += 5
    fit = fit_least_absolute_error(make_examples(spark, inputs, labels))

    design_matrix = np.column_stack([np.ones(40), inputs])
    row_triples = np.array(
        [(i, j, k) for i in range(40) for j in range(i) for k in range(j)]
    )
    candidate_coefs = np.linalg.solve(
        design_matrix[row_triples][:, :, :3], labels[row_triples][:, :, None]
    )[:, :, 0]
    assert (
        fit.train_mae
        <= 1.002
        * np.abs(candidate_coefs @ design_matrix[:, :3].T - labels).mean(axis=1).min()
    )
    assert np.abs(
        design_matrix @ list(fit.coefficients.values()) - labels
    ).mean() == pytest.approx(fit.train_mae)


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    profiles = create_small_df(spark, [(1, 2), (1, 2), (0, 9)], "a double, b double")
    assert sorted(map(tuple, assign_clusters(profiles, ["a", "b"]).collect())) == [
        (0, 9, 0),
        (1, 2, 1),
        (1, 2, 1),
    ]
    assert assign_clusters(profiles.limit(0), ["a", "b"]).isEmpty()


def test_training_raises_if_not_converged_at_max_iterations(spark, monkeypatch):
    monkeypatch.setattr(linear, "_MAX_PASSES", 2)
    monkeypatch.setattr(clusters, "_MAX_ITERATIONS", 1)
    monkeypatch.setattr(clusters, "_SEEDS", [0])
    train_examples = make_examples(spark, *generate_synthetic_data(100, seed=6))
    with pytest.raises(NotConvergedError):
        fit_least_absolute_error(train_examples)
    with pytest.raises(NotConvergedError):
        assign_clusters(train_examples.rows, ["a", "b"])
