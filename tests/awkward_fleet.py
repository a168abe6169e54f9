"""Edge-case test data for a small device fleet. All IDs, values and malformed lines are synthetic."""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugecast.operators.examples import STANDARD_FEATURES
from tests.helpers import parse_timestamp

HEADER = "deviceId,Timedate,period,deviceType,t1,t2,x1,x2"
EDGE_CASE_DEVICE_IDS = (
    "a/b",
    "a\\b",
    "a_b",
    "007",
    "7",
    " padded ",
    'say "hi", twice',
    "żółć",
    "",
    "x" * 300,
    "two\r\nlines",
    "#1",
)

_MEASUREMENT_FIELDS = [(name, pa.float64()) for name in ("t1", "t2", "x1", "x2")]
_CATEGORICAL_FIELDS = [("period", pa.string()), ("devicetype", pa.int32())]
_LOCATION_FIELDS = [("latitude", pa.float64()), ("longitude", pa.float64())]
_READING_FIELDS = [
    ("seq", pa.int64()),
    ("deviceid", pa.string()),
    ("timedate", pa.timestamp("us")),
    *_CATEGORICAL_FIELDS,
    *_MEASUREMENT_FIELDS,
]
_TREE_NODE_TYPE = pa.struct(
    [
        ("feature", pa.string()),
        ("threshold", pa.float64()),
        ("low", pa.int32()),
        ("high", pa.int32()),
    ]
    + [("leaf_value", pa.float64())]
)
_SCHEMAS = {
    "readings": _READING_FIELDS,
    "late_readings": _READING_FIELDS,
    "chunk_lines": [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
    ],
    "undated_rows": [
        ("deviceid", pa.string()),
        ("row_pos", pa.int64()),
        *_CATEGORICAL_FIELDS,
        *_MEASUREMENT_FIELDS,
    ],
    "devices": [
        ("device_row", pa.int64()),
        ("deviceid", pa.string()),
        *_LOCATION_FIELDS,
    ],
    "weather": [("weather_row", pa.int64()), *_LOCATION_FIELDS, ("date", pa.date32())]
    + [("temperature_2m_mean", pa.float64()), ("precipitation_sum", pa.float64())],
    "stored_network": [("unit_id", pa.int64()), ("layer", pa.int32())]
    + [("bias", pa.float64()), ("weights", pa.list_(pa.float64()))],
    "stored_trees": [("tree_id", pa.int64()), ("nodes", pa.list_(_TREE_NODE_TYPE))],
}


def write_edge_case_tables(output_dir: Path) -> None:
    """Write every table as `<name>.parquet`, with its rows shuffled."""
    rng = random.Random(7)
    readings = _generate_readings(rng)
    tables = {
        "readings": readings,
        "late_readings": _generate_late_readings(rng, readings),
        "chunk_lines": _generate_chunk_lines(rng),
        "undated_rows": _generate_undated_rows(readings),
        "devices": _generate_devices(),
        "weather": _generate_weather(rng),
        "stored_network": _generate_network_weights(rng),
        "stored_trees": [
            (tree_id, generate_random_tree(rng, n_leaves))
            for tree_id, n_leaves in enumerate([1, 2, 31, 32, 33, 90])
        ],
    }
    for name, rows in tables.items():
        schema = pa.schema(_SCHEMAS[name])
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rng.sample(rows, len(rows))
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def generate_random_tree(rng: random.Random, n_leaves: int) -> list[dict]:
    """Generate an unbalanced decision tree over the standard features."""
    nodes = [{"leaf_value": rng.gauss(0, 1)}]
    for _ in range(n_leaves - 1):
        leaf_index = rng.choice(
            [i for i, node in enumerate(nodes) if "leaf_value" in node]
        )
        split = {
            "feature": rng.choice(STANDARD_FEATURES),
            "threshold": rng.uniform(-2, 22),
        }
        nodes[leaf_index] = {**split, "low": len(nodes), "high": len(nodes) + 1}
        nodes += [{"leaf_value": rng.gauss(0, 1)}, {"leaf_value": rng.gauss(0, 1)}]
    return nodes


def _maybe_corrupt(
    rng: random.Random, value: float, probability: float = 0.004
) -> float | None:
    return (
        rng.choice([None, math.nan, math.inf, -math.inf])
        if rng.random() < probability
        else round(value, 2)
    )


def _generate_reading(
    rng: random.Random, device_id: str | None, timestamp: datetime.datetime | None
) -> tuple:
    default_period = (
        "test"
        if timestamp is None or timestamp >= parse_timestamp("2025-07-01")
        else "val" if timestamp >= parse_timestamp("2025-05-01") else "train"
    )
    period = (
        rng.choice([None, "Train", "test ", "valid", "train"])
        if rng.random() < 0.02
        else default_period
    )
    t1, x1 = rng.gauss(8, 6), rng.uniform(0, 100)
    measurements = [t1, rng.gauss(21, 1), x1, 0.4 - 0.02 * t1 + 0.002 * x1]
    return (
        device_id,
        timestamp,
        period,
        rng.choice([None, -3, 2, 7, 10]),
        *(_maybe_corrupt(rng, value) for value in measurements),
    )


def _generate_time_series(
    rng: random.Random,
    device_id: str | None,
    start: str,
    n_rows: int,
    step_minutes: tuple = (5,),
) -> list[tuple]:
    rows, timestamp = [], parse_timestamp(start)
    for _ in range(n_rows):
        rows.append(_generate_reading(rng, device_id, timestamp))
        timestamp += datetime.timedelta(minutes=rng.choice(step_minutes))
    return rows


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = _generate_time_series(
        rng, "gateway", "2025-04-27 00:00", 1_500, (0, 5, 5, 5, 10)
    )
    rows += _generate_time_series(rng, "gateway", "2025-04-29 07:00", 700, (0,))
    rows += [_generate_reading(rng, "gateway", None) for _ in range(600)]
    rows += _generate_time_series(rng, "steady", "2025-04-29 12:00", 1_400)
    rows += _generate_time_series(
        rng, "clock change", "2025-03-30 00:00", 90, (5, 5, 0.0123, 60, 65)
    )
    rows += _generate_time_series(
        rng, "unregistered", "2024-12-31 20:00", 120, (5, 5, 30, 20_000)
    )
    rows += _generate_time_series(rng, None, "2025-06-30 23:00", 30)
    for device_id in EDGE_CASE_DEVICE_IDS:
        rows += _generate_time_series(
            rng, device_id, "2025-04-28 05:00", 60, (5, 5, 5, 55, 400)
        )
    rows += [
        _generate_reading(rng, "timeless", None),
        _generate_reading(rng, "single", parse_timestamp("1969-12-31 23:59:59.5")),
    ]

    stuck_sensor_rows = _generate_time_series(rng, "stuck", "2025-04-26 00:00", 1_300)
    for i, row in enumerate(stuck_sensor_rows):
        rows.append(
            (*row[:4], 3.5 if 20 < i < 1_200 else row[4], i // 12 % 5, *row[6:])
        )
    rows[3_000] = (*rows[3_000][:6], 1e13, rows[3_000][7])

    for _ in range(150):
        rows.append(rows.pop(rng.randrange(len(rows))))
    return [(i * 3 - 50, *row) for i, row in enumerate(rows)]


def _generate_late_readings(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    rows = _generate_time_series(rng, "newcomer", "2025-04-30 20:00", 100)
    rows += _generate_time_series(rng, "steady", "2025-04-26 09:00", 40)
    rows += [_generate_reading(rng, *row[1:3]) for row in rng.sample(readings, 25)]
    new_rows = [(10**12 + i, *row) for i, row in enumerate(rows)]
    lower_seq_row = (-1_000, *_generate_reading(rng, *readings[0][1:3]))
    backfilled_device_row = next(
        (row[0], "newcomer", *row[2:]) for row in readings if row[1] is None
    )
    return (
        readings[-10:]
        + new_rows
        + new_rows[:7]
        + [lower_seq_row, backfilled_device_row]
    )


def _generate_undated_rows(readings: list[tuple]) -> list[tuple]:
    rows = [row for row in readings if row[1] in ("gateway", "007", "timeless", "")]
    rows += [row for row in readings if row[1] == "7"][1:]
    return [(row[1], i * 2, *row[3:]) for i, row in enumerate(rows)] + [
        ("gone", 1, *readings[0][3:])
    ]


def _generate_devices() -> list[tuple]:
    device_locations = [
        ("gateway", 0.0, 0.0),
        ("gateway", 52.1, 21.0),
        ("steady", 51.0, 20.5),
        ("stuck", 21.0, 52.0),
        ("clock change", 50.0, 20.0),
        ("a/b", 52.0, 21.0),
        ("a/b", None, 21.0),
        ("007", math.nan, 20.0),
        ("7", 50.0, math.inf),
        ("", 0.0, 0.0),
        ("timeless", 50.0, 20.0),
        ("never reports", 53.0, 23.0),
        (None, 50.0, 20.0),
    ]
    return [(i * 5, *row) for i, row in enumerate(device_locations)]


def _generate_weather(rng: random.Random) -> list[tuple]:
    days = [
        datetime.date(2025, 3, 28) + datetime.timedelta(days=offset)
        for offset in range(45)
    ]
    stations = [
        (50.0, 20.0),
        (52.0, 21.0),
        (52.0, 20.0),
        (54.0, 18.5),
        (None, 20.0),
        (math.nan, 20.0),
    ]
    keys = [
        (*station, day) for station in stations for day in days if rng.random() < 0.85
    ]
    keys += (
        rng.sample(keys, 25)
        + [(52.0, 21.0, datetime.date(2025, 4, 29))] * 2
        + [(53.0, 23.0, None)]
    )
    rows = [
        (
            *key,
            _maybe_corrupt(rng, rng.gauss(8, 4), 0.1),
            _maybe_corrupt(rng, rng.expovariate(1), 0.1),
        )
        for key in keys
    ]
    return [(i * 2, *row) for i, row in enumerate(rows + rows[:5])]


def _generate_chunk_lines(rng: random.Random) -> list[tuple]:
    def make_csv_lines(
        device_id: str, start: str, n_rows: int, column_indices: tuple = tuple(range(8))
    ) -> list[str]:
        rows = _generate_time_series(rng, device_id, start, n_rows, (0, 5, 5, 20))
        return [
            ",".join("" if row[i] is None else str(row[i]) for i in column_indices)
            for row in rows
        ]

    malformed_lines = [
        HEADER,
        "",
        " ",
        "steady,2025-05-01 00:00:00,val",
        "steady,2025-05-01 00:00:00,val,7,1,2,3,4,5",
        '"open,2025-05-01 00:00:00,val,7,1,2,3,4',
        'in"side,2025-05-01 00:00:00,val,7,1,2,3,4',
        *(
            f"steady,{timestamp},val,7,1,2,3,4"
            for timestamp in (
                "2025-02-30 10:00:00",
                "2025-05-01 24:00:00",
                "2025-05-01",
            )
        ),
        *(
            f"steady,2025-05-01 00:00:00,val,{device_type},oops,2,3,4"
            for device_type in ("7.5", "2147483648", " 7")
        ),
        *(
            f"steady,2025-05-01 00:00:00,val,7,1,2,3,{value}"
            for value in ("Infinity", "1.2.3", '"12,5"', "1d", "1 ")
        ),
        '""' * 20_000,
        "x," * 20_000,
    ]
    format_variants = [
        '"say ""hi"", twice",2025-03-30T02:30:00Z,"train",7.0,1e2,-Inf,NaN,.5',
        " padded ,2025-05-02 08:00:00+01:00,test ,-3,+1.,INF,,",
        '"",,,,,,,',
    ]
    files = {
        "data_chunk_0000.csv": [
            HEADER,
            *make_csv_lines("steady", "2025-04-28 00:00", 400),
            *format_variants,
            *format_variants,
        ],
        "data_chunk_0001.csv": [
            "",
            "TIMEDATE,deviceid,x2,t1,period",
            *make_csv_lines("007", "2025-04-30", 90, (1, 0, 7, 4, 2)),
        ],
        "data_chunk_0002.csv": ["serial,Timedate", "s1,2025-05-01 00:00:00"],
        "data_chunk_0003.csv": [HEADER],
        "data_chunk_0004.csv": [
            HEADER,
            *make_csv_lines("steady", "2025-04-30 06:00", 300),
            *malformed_lines,
        ],
        "data_chunk_0005.csv": [""],
        "data_chunk_0006.csv": [
            'deviceId,Timedate,period,t1,t3,X1,"a.b c",t1,x2,note',
            *(
                f"{line},ok"
                for line in make_csv_lines(
                    "gateway", "2025-04-30", 400, (0, 1, 2, 4, 5, 6, 6, 5, 7)
                )
            ),
        ],
        "data_chunk_0007.csv": ["deviceId,period", "7,val"],
        "data_chunk_[8] 100%+ż.csv": [
            HEADER,
            *make_csv_lines("a/b", "2025-05-03 00:00", 20),
        ],
        "data_chunk_0009.csv.tmp": [
            HEADER,
            *make_csv_lines("steady", "2025-05-09 00:00", 5),
        ],
        "DATA_CHUNK_0010.csv": [
            HEADER,
            *make_csv_lines("steady", "2025-05-10 00:00", 5),
        ],
        "_notes": ["not a chunk"],
    }
    return [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_network_weights(rng: random.Random) -> list[tuple]:
    unit_specs = [(1, len(STANDARD_FEATURES))] * 6 + [(2, 6)] * 4 + [(3, 4)]
    return [
        (unit_id, layer, rng.gauss(0, 1), [rng.gauss(0, 0.2) for _ in range(n_inputs)])
        for unit_id, (layer, n_inputs) in enumerate(unit_specs)
    ]
