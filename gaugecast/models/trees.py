"""Serialization and batch scoring for additive regression tree ensembles."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.errors import ModelMismatchError
from gaugecast.models.base import (
    Model,
    Predictor,
    collect_model_table,
    read_model_metadata,
)
from gaugecast.scratch import create_small_df

TREE_TABLE_SCHEMA = "tree_id bigint, nodes array<struct<feature string, threshold double, low int, high int, leaf_value double>>"

_WORD_BITS = 32
_TREES_PER_LOOKUP = 128
_ROWS_PER_LOOKUP = 1_024


class Node(NamedTuple):
    """A split or leaf node. A split routes values <= `threshold` to child `low` and all others to child `high`."""

    feature: str | None = None
    threshold: float | None = None
    low: int | None = None
    high: int | None = None
    leaf_value: float | None = None


# A tree is a sequence of nodes with the root at index 0.
Tree = Sequence[Node]


class LeafFinder:
    """Finds each row's leaf in each tree using bitmask lookups instead of row-by-row traversal.

    A leaf is defined by one interval per feature. For each feature and each bin between its thresholds, a
    lookup table stores a bitmask of the leaves whose interval covers that bin. ANDing a row's bitmasks leaves
    only the bits of its leaves set (based on Lucchese et al., "QuickScorer", 2015). Each tree is padded to whole words.
    """

    SLOTS = _WORD_BITS + 1

    def __init__(self, trees: Sequence[Tree], features: Sequence[str]):
        # Each word lists its leaves as (tree index, node index, bounds). Its last slot is a sentinel for "no match".
        words = []
        for tree_idx, tree in enumerate(trees):
            leaves = [
                (tree_idx, node_idx, bounds)
                for node_idx, bounds in _iter_leaf_bounds(tree)
            ]
            words += [
                leaves[start : start + _WORD_BITS]
                for start in range(0, len(leaves), _WORD_BITS)
            ]
        self.words = [
            [(tree_idx, node_idx) for tree_idx, node_idx, _ in word] for word in words
        ]

        feature_indices = {name: i for i, name in enumerate(features)}
        lower_bounds = np.full((len(features), len(words), _WORD_BITS), np.inf)
        upper_bounds = np.full_like(lower_bounds, np.inf)
        for word_idx, word in enumerate(words):
            lower_bounds[:, word_idx, : len(word)] = -np.inf
            for bit, (_, _, bounds) in enumerate(word):
                for name, (low, high) in bounds.items():
                    (
                        lower_bounds[feature_indices[name], word_idx, bit],
                        upper_bounds[feature_indices[name], word_idx, bit],
                    ) = (low, high)

        self._tables = []
        for lows, highs in zip(lower_bounds, upper_bounds):
            bin_edges = np.unique(np.concatenate([lows.ravel(), highs.ravel()]))
            covers_bin = (lows < bin_edges[:, None, None]) & (
                bin_edges[:, None, None] <= highs
            )
            self._tables.append(
                (
                    bin_edges,
                    np.packbits(covers_bin, axis=2, bitorder="little").view("<u4")[
                        :, :, 0
                    ],
                )
            )

    def slots(self, inputs: np.ndarray) -> np.ndarray:
        """Return, for each row and word, the index of the row's leaf within that entry of `words`."""
        leaf_masks = np.full(
            (len(inputs), len(self.words)), np.iinfo(np.uint32).max, np.uint32
        )
        for values, (bin_edges, bin_masks) in zip(inputs.T, self._tables):
            leaf_masks &= bin_masks[np.searchsorted(bin_edges, values)]
        return np.bitwise_count(leaf_masks - 1)


class TreeEnsemble(Model):
    """An additive tree ensemble that predicts `base` plus the leaf value from each tree."""

    def __init__(
        self, features: Sequence[str], trees: Sequence[Tree], base: float = 0.0
    ):
        unknown_features = {node.feature for tree in trees for node in tree} - {
            None,
            *features,
        }
        if unknown_features:
            raise ModelMismatchError(
                f"the trees split on unknown features: {', '.join(sorted(unknown_features))}"
            )
        self.features = list(features)
        self.trees = list(trees)
        self.base = base

    @classmethod
    def from_table(cls, model_df: DataFrame, features: Sequence[str]) -> Self:
        """Load trees from a DataFrame with TREE_TABLE_SCHEMA."""
        rows = collect_model_table(model_df, "nodes", ["tree_id"])
        return cls(features, [[Node(**node) for node in row["nodes"]] for row in rows])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an ensemble written by `save`."""
        saved_model = cls.from_table(
            spark.read.parquet(path), read_model_metadata(spark, path)["features"]
        )
        return cls(
            saved_model.features,
            saved_model.trees[1:],
            base=saved_model.trees[0][0].leaf_value,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with TREE_TABLE_SCHEMA. The first tree is a single leaf holding `base`."""
        trees = [[Node(leaf_value=self.base)], *self.trees]
        rows = [
            (tree_id, [node._asdict() for node in tree])
            for tree_id, tree in enumerate(trees)
        ]
        return create_small_df(spark, rows, TREE_TABLE_SCHEMA)

    def predictor(self) -> Predictor:
        chunk_starts = range(0, len(self.trees), _TREES_PER_LOOKUP)
        lookups = [
            _build_leaf_lookup(
                self.trees[start : start + _TREES_PER_LOOKUP], self.features
            )
            for start in chunk_starts
        ]
        base = self.base

        def predict(inputs: np.ndarray) -> np.ndarray:
            predictions = np.full(len(inputs), base)
            for finder, leaf_values in lookups:
                word_offsets = (
                    np.arange(len(leaf_values), dtype=np.int32) * LeafFinder.SLOTS
                )
                for start in range(0, len(inputs), _ROWS_PER_LOOKUP):
                    batch_slice = slice(start, start + _ROWS_PER_LOOKUP)
                    predictions[batch_slice] += leaf_values.take(
                        word_offsets + finder.slots(inputs[batch_slice])
                    ).sum(axis=1)
            return predictions

        return predict

    def staged_predictions(self, tree_counts: Sequence[int]) -> list[Column]:
        """Return the prediction of the first n trees for each n in ascending `tree_counts`, evaluating each tree once."""
        columns = []
        total = F.lit(self.base)
        n_applied = 0
        for n_trees in tree_counts:
            if n_trees > n_applied:
                total = (
                    total
                    + TreeEnsemble(
                        self.features, self.trees[n_applied:n_trees]
                    ).prediction()
                )
                n_applied = n_trees
            columns.append(total)
        return columns


def _iter_leaf_bounds(
    tree: Tree,
) -> Iterator[tuple[int, dict[str, tuple[float, float]]]]:
    """Yield each leaf's node index and the (low, high] interval of every feature on its decision path."""
    stack = [(0, {})]
    while stack:
        node_idx, bounds = stack.pop()
        node = tree[node_idx]
        if node.feature is None:
            yield node_idx, bounds
            continue
        low, high = bounds.get(node.feature, (-math.inf, math.inf))
        stack.append(
            (node.high, {**bounds, node.feature: (max(low, node.threshold), high)})
        )
        stack.append(
            (node.low, {**bounds, node.feature: (low, min(high, node.threshold))})
        )


def _build_leaf_lookup(
    trees: Sequence[Tree], features: Sequence[str]
) -> tuple[LeafFinder, np.ndarray]:
    finder = LeafFinder(trees, features)
    leaf_values = np.zeros((len(finder.words), LeafFinder.SLOTS))
    for word_idx, word in enumerate(finder.words):
        leaf_values[word_idx, : len(word)] = [
            trees[tree_idx][node_idx].leaf_value for tree_idx, node_idx in word
        ]
    return finder, leaf_values
