"""Tests for column expressions and schema rules on hand-picked values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugecast.errors import MissingColumnError
from gaugecast.functions import clock, csv_text
from gaugecast.functions.values import finite_or_zero, is_finite
from gaugecast.schema import conform_to_schema
from gaugecast.scratch import create_small_df
from tests.helpers import parse_timestamp


def evaluate_expression(spark, expression, data_type, *inputs):
    df = create_small_df(spark, enumerate(inputs), f"place int, value {data_type}")
    return [
        row[0]
        for row in df.orderBy("place").select(expression(F.col("value"))).collect()
    ]


def test_infinity_nan_and_null_are_not_finite(spark):
    numbers = (math.inf, -math.inf, math.nan, None, 2.0)
    assert evaluate_expression(spark, is_finite, "double", *numbers) == [
        False,
        False,
        False,
        False,
        True,
    ]
    assert evaluate_expression(spark, finite_or_zero, "double", *numbers) == [
        0,
        0,
        0,
        0,
        2,
    ]


def test_day_parts_change_every_six_hours(spark):
    day_parts = evaluate_expression(spark, clock.day_part, "int", 5, 6, 11, 12, 17, 18)
    assert day_parts == ["night", "morning", "morning", "noon", "noon", "evening"]


def test_date_split_starts_each_period_on_its_cutoff(spark):
    timestamps = (
        parse_timestamp("2025-04-30 23:59:59"),
        parse_timestamp("2025-05-01"),
        parse_timestamp("2025-06-30"),
        parse_timestamp("2025-07-01"),
        None,
    )
    assert evaluate_expression(
        spark, clock.split_by_date, "timestamp_ntz", *timestamps
    ) == ["train", "val", "val", "test", "test"]


def test_weekend_flag_is_zero_for_null_timestamp(spark):
    assert evaluate_expression(
        spark,
        clock.weekend_flag,
        "timestamp_ntz",
        parse_timestamp("2025-05-04"),
        parse_timestamp("2025-05-05"),
        None,
    ) == [1, 0, 0]


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    dst_gap_timestamp = parse_timestamp("2025-03-30 02:34:56.789")
    assert evaluate_expression(
        spark, clock.slot_of, "timestamp_ntz", dst_gap_timestamp
    ) == [parse_timestamp("2025-03-30 02:30")]
    assert evaluate_expression(
        spark, clock.format_time, "timestamp_ntz", dst_gap_timestamp
    ) == ["2025-03-30 02:34:56"]


def test_split_fields_enforces_strict_quoting(spark):
    def parse_fields(line):
        return F.transform(csv_text.split_fields(line), csv_text.unquote)

    lines = ("a,,c,", '"a,b","say ""hi""",""', '"open,b', 'in"side,b', '"closed"late,b')
    expected = [["a", None, "c", None], ["a,b", 'say "hi"', None], None, None, None]
    assert evaluate_expression(spark, parse_fields, "string", *lines) == expected


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            "double",
            {"1e2": 100, ".5": 0.5, "-INF": -math.inf, "NaN": math.nan},
            ["Infinity", " 1", "1d", "0x10", "1,5"],
        ),
        (
            "int",
            {"7": 7, "7.0": 7, "-2147483648": -(2**31)},
            ["7.5", "2147483648", "seven"],
        ),
        (
            "timestamp_ntz",
            {
                "2025-05-01T10:00:00+01:00": parse_timestamp("2025-05-01 10:00"),
                "2024-02-29 00:00:00Z": parse_timestamp("2024-02-29"),
            },
            [
                "2025-02-29 00:00:00",
                "2025-05-01 24:00:00",
                "2025-05-01 10:00:60",
                "2025-05-01",
                "0000-01-01 00:00:00",
            ],
        ),
    ],
)
def test_value_parsing_enforces_strict_formats(spark, kind, accepted, refused):
    parsed = evaluate_expression(
        spark, lambda text: csv_text.parse(text, kind), "string", *accepted
    )
    np.testing.assert_equal(parsed, list(accepted.values()))
    malformed_flags = evaluate_expression(
        spark,
        lambda text: csv_text.is_misspelt(text, kind),
        "string",
        None,
        *accepted,
        *refused,
    )
    assert malformed_flags == [False] * (1 + len(accepted)) + [True] * len(refused)


def test_only_key_columns_are_matched_case_insensitively(spark):
    df = create_small_df(
        spark, [("a", "b", math.nan)], "DEVICEID string, TimeDate string, T3 double"
    )
    conformed_df = conform_to_schema(
        df, required=("deviceid", "timedate"), defaults={"devicetype": 0}
    )
    assert conformed_df.first().asDict() == {
        "deviceid": "a",
        "timedate": "b",
        "T3": None,
        "devicetype": 0,
    }
    with pytest.raises(MissingColumnError, match="t3"):
        conform_to_schema(df, required=["t3"])
