"""Tests for which rows are materialized before model training."""

from unittest import mock

from gaugecast.operators.examples import reading_examples
from gaugecast.queries import steps
from gaugecast.queries.fleet import FleetTables
from tests.helpers import make_readings, values


def test_fit_without_scoring_materializes_only_training_rows(
    spark, monkeypatch, tmp_path
):
    examples = reading_examples(
        make_readings(
            spark, *({"period": label, "x2": 1} for label in ("train", "val") * 2)
        )
    )
    monkeypatch.setattr(FleetTables, "reading_examples", lambda _: examples)
    with mock.patch.object(steps, "fit_network") as mock_fit:
        steps.mlp_fit(spark, str(tmp_path))
    assert values(mock_fit.call_args.args[0].rows, "seq") == [0, 2]
