"""Serialization and batch scoring for feed-forward regression networks."""

from collections.abc import Sequence
from dataclasses import asdict
from itertools import groupby
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gaugecast.errors import ModelMismatchError
from gaugecast.models.base import (
    Model,
    Predictor,
    collect_model_table,
    read_model_metadata,
)
from gaugecast.operators.scaling import Scaler
from gaugecast.scratch import create_small_df

NETWORK_TABLE_SCHEMA = "unit_id bigint, layer int, bias double, weights array<double>"

# Small enough for a hidden layer's activations to fit in the CPU cache.
_FORWARD_BATCH_SIZE = 256


class Layer(NamedTuple):
    """A dense layer with `weights` of shape (n_inputs, n_units) and `biases` of shape (n_units,)."""

    weights: np.ndarray
    biases: np.ndarray

    def for_raw_inputs(self, scaler: Scaler) -> Self:
        """Fold the scaler into this layer, returning an equivalent layer that takes unscaled features."""
        weights = self.weights / np.array(scaler.scales)[:, None]
        return Layer(weights, self.biases - np.array(scaler.means) @ weights)

    def for_scaled_inputs(self, scaler: Scaler) -> Self:
        """Return an equivalent layer that takes standardised features. Inverse of `for_raw_inputs`."""
        biases = self.biases + np.array(scaler.means) @ self.weights
        return Layer(self.weights * np.array(scaler.scales)[:, None], biases)


class Network(Model):
    """A multilayer perceptron with ReLU activations and a single linear output.

    The network takes unscaled features. If it was trained on standardised features, `scaler` records the
    scaling, which is already folded into the first layer.
    """

    def __init__(
        self,
        features: Sequence[str],
        layers: Sequence[Layer],
        scaler: Scaler | None = None,
    ):
        self.features = list(features)
        self.layers = list(layers)
        self.scaler = scaler

    @classmethod
    def from_table(
        cls, model_df: DataFrame, features: Sequence[str], scaler: Scaler | None = None
    ) -> Self:
        """Load a network from a DataFrame with NETWORK_TABLE_SCHEMA, validating the layer dimensions."""
        layers, n_inputs = [], len(features)
        rows = collect_model_table(model_df, "weights", ["layer", "unit_id"])
        for layer_id, layer_rows in groupby(rows, key=lambda row: row["layer"]):
            units = list(layer_rows)
            if any(len(unit["weights"]) != n_inputs for unit in units):
                raise ModelMismatchError(
                    f"each unit of layer {layer_id} needs {n_inputs} weights"
                )
            weights = np.array([unit["weights"] for unit in units]).T
            layers.append(Layer(weights, np.array([unit["bias"] for unit in units])))
            n_inputs = len(units)
        if not layers or n_inputs != 1:
            raise ModelMismatchError("the network must end in a single unit")
        return cls(features, layers, scaler)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a network written by `save`."""
        metadata = read_model_metadata(spark, path)
        scaler = Scaler(**metadata["scaler"]) if metadata["scaler"] else None
        return cls.from_table(spark.read.parquet(path), metadata["features"], scaler)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with NETWORK_TABLE_SCHEMA."""
        units = [
            (layer_id, bias, weights)
            for layer_id, layer in enumerate(self.layers, start=1)
            for bias, weights in zip(layer.biases.tolist(), layer.weights.T.tolist())
        ]
        rows = [(unit_id, *unit) for unit_id, unit in enumerate(units, start=1)]
        return create_small_df(spark, rows, NETWORK_TABLE_SCHEMA)

    def details(self) -> dict[str, Any]:
        return {
            **super().details(),
            "scaler": asdict(self.scaler) if self.scaler else None,
        }

    def predictor(self) -> Predictor:
        *hidden_layers, output_layer = self.layers

        def predict(inputs: np.ndarray) -> np.ndarray:
            predictions = np.empty(len(inputs))
            for start in range(0, len(inputs), _FORWARD_BATCH_SIZE):
                batch_slice = slice(start, start + _FORWARD_BATCH_SIZE)
                activations = inputs[batch_slice]
                for layer in hidden_layers:
                    activations = activations @ layer.weights
                    activations += layer.biases
                    np.maximum(activations, 0, out=activations)
                predictions[batch_slice] = (
                    activations @ output_layer.weights + output_layer.biases
                )[:, 0]
            return predictions

        return predict
