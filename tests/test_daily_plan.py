"""Tests that daily aggregation avoids a sort and keeps the first row's label regardless of label cardinality."""

from unittest import mock

import pytest

from gaugecast.operators.daily import aggregate_daily
from gaugecast.operators.features import READING_NUMBER
from gaugecast.plans import daily_table
from gaugecast.queries.fleet import FleetTables
from tests.helpers import parse_timestamp, get_final_plan, make_readings, values


def test_stored_readings_are_aggregated_without_sort(spark, tmp_path):
    readings_df = make_readings(
        spark,
        *(
            {"timedate": parse_timestamp("2025-01-01"), "period": label}
            for label in ("val", "train")
        ),
    )
    readings_df.withColumn(READING_NUMBER, readings_df.seq + 1).write.parquet(
        f"{tmp_path}/enriched"
    )
    with mock.patch.object(
        daily_table, "materialize", wraps=daily_table.materialize
    ) as materialize_spy:
        daily_df = daily_table.write_daily_table(
            spark, f"{tmp_path}/enriched", f"{tmp_path}/daily"
        )
    assert "Sort" not in get_final_plan(materialize_spy.call_args.args[0])
    assert values(daily_df, "period_info", order="date") == ["val"]


@pytest.mark.parametrize(
    "labels", [[None], ["val", None, "", "Val"], [None, *map(str, range(40))]]
)
def test_daily_label_comes_from_first_row_even_if_null(spark, labels):
    records = (
        {
            "deviceid": f"{device_id:02}",
            "timedate": parse_timestamp(timestamp),
            "period": label,
        }
        for device_id, first_label in enumerate(labels)
        for timestamp, label in (
            ("2025-01-01 09:00", labels[-1]),
            ("2025-01-01 08:00", first_label),
        )
    )
    readings_df = make_readings(spark, *records)
    assert (
        values(
            aggregate_daily(readings_df, periods_of=readings_df),
            "period_info",
            order="deviceid",
        )
        == labels
    )


def test_daily_model_inputs_are_aggregated_without_sort(spark):
    readings_df = make_readings(
        spark, {"timedate": parse_timestamp("2025-01-01"), "period": "val"}
    )
    enriched_df = readings_df.withColumn(READING_NUMBER, readings_df.seq + 1)
    with mock.patch.multiple(
        FleetTables, readings=lambda _: readings_df, enriched=lambda _: enriched_df
    ):
        assert "Sort" not in get_final_plan(FleetTables(spark, "unused").daily())
