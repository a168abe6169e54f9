"""Tests for saved models and their reports, using row-by-row scoring as the reference."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugecast.errors import ModelMismatchError
from gaugecast.models.network import Network
from gaugecast.models.trees import Node, TreeEnsemble
from gaugecast.operators.examples import STANDARD_FEATURES
from gaugecast.queries import fleet_sql, forecasts_sql
from gaugecast.queries.fleet import FleetTables
from gaugecast.scratch import materialize
from tests.awkward_fleet import generate_random_tree
from tests.helpers import run_sql


def traverse_tree(nodes, row):
    node = nodes[0]
    while node.get("feature") is not None:
        node = nodes[
            node["low"] if row[node["feature"]] <= node["threshold"] else node["high"]
        ]
    return node["leaf_value"]


def to_arrow_table(pdf):
    return pa.Table.from_pandas(pdf, preserve_index=False)


@pytest.fixture(scope="module")
def by_walking(awkward_dir):
    trees = pq.read_table(f"{awkward_dir}/stored_trees.parquet")["nodes"].to_pylist()
    return lambda pdf: np.array(
        [
            sum(traverse_tree(tree, row) for tree in trees)
            for row in pdf.to_dict("records")
        ]
    )


@pytest.fixture(scope="module")
def examples(awkward_dir, by_walking):
    pdf = run_sql(awkward_dir, fleet_sql.READING_EXAMPLES).to_pandas()
    predictions_sql = f"SELECT seq, weather_row, prediction AS network FROM {forecasts_sql.NETWORK_OUTPUTS}"
    return pdf.assign(trees=by_walking(pdf)).merge(
        run_sql(awkward_dir, predictions_sql).to_pandas()
    )


def test_value_equal_to_threshold_takes_low_branch():
    rng = random.Random(3)
    trees = [generate_random_tree(rng, rng.randint(1, 70)) for _ in range(140)]
    thresholds = {name: [0.0] for name in STANDARD_FEATURES}
    for node in (node for tree in trees for node in tree if "feature" in node):
        thresholds[node["feature"]].append(node["threshold"])
    rows = [
        {name: rng.choice(thresholds[name]) for name in STANDARD_FEATURES}
        for _ in range(1_500)
    ]

    model = TreeEnsemble(
        STANDARD_FEATURES, [[Node(**node) for node in tree] for tree in trees], base=2.0
    )
    predictions = model.predictor()(np.array([list(row.values()) for row in rows]))
    assert predictions == pytest.approx(
        [2 + sum(traverse_tree(tree, row) for tree in trees) for row in rows]
    )


def test_loading_incompatible_model_raises_mismatch_error(spark, awkward_dir):
    fleet = FleetTables(spark, awkward_dir)
    with pytest.raises(ModelMismatchError, match="unknown features: t1$"):
        TreeEnsemble.from_table(fleet.table("stored_trees"), STANDARD_FEATURES[1:])
    with pytest.raises(ModelMismatchError, match="layer 1 needs 16 weights"):
        Network.from_table(fleet.table("stored_network"), STANDARD_FEATURES[1:])
    with pytest.raises(ModelMismatchError, match="single unit"):
        Network.from_table(
            fleet.table("stored_network").filter("layer < 3"), STANDARD_FEATURES
        )
