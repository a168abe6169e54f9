"""Tests that the network scores a large batch in small chunks to limit peak memory."""

import tracemalloc

import numpy as np
import pytest

from gaugecast.models.network import Layer, Network


def test_hidden_activations_are_not_materialized_for_full_batch():
    rng = np.random.default_rng(0)
    hidden, output = (
        Layer(rng.normal(size=shape), rng.normal(size=shape[1]))
        for shape in [(2, 100), (100, 1)]
    )
    inputs = rng.normal(size=(10_001, 2))
    tracemalloc.start()
    predictions = Network(["a", "b"], [hidden, output]).predictor()(inputs)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    hidden_activations = np.maximum(inputs @ hidden.weights + hidden.biases, 0)
    assert predictions == pytest.approx(
        (hidden_activations @ output.weights + output.biases)[:, 0], abs=1e-12
    )
    assert peak_bytes < hidden_activations.nbytes / 4
