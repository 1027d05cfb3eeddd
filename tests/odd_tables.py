"""Generate a small synthetic snapshot of edge-case rows for the tests."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hourahead.model.network import Network
from hourahead.queries.snapshot import RUN_AT
from hourahead.sources import schemas
from tests.rows import INF, NAN, make_arrow_table, make_seasonal_load

HOUR = timedelta(hours=1)
LAST_HOUR = RUN_AT.replace(minute=0)
MISSING_VALUES = (None, NAN, INF, -INF)
MODELS = [("v1", 1)] * 3 + [
    ("v2", 1),
    ("v1", 3),
    ("v1", 24),
    ("V1", 1),
    ("v1 ", 1),
    ("", 1),
]

_ID_COLUMNS = {
    "readings": "reading_id",
    "predictions": "prediction_id",
    "point_metrics": "metric_id",
}


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    readings = _make_readings(rng)
    predictions = _make_predictions(rng, readings)
    tables = [
        (schemas.READINGS, readings),
        (schemas.PREDICTIONS, predictions),
        (schemas.POINT_METRICS, _make_point_metrics(rng, predictions)),
        (schemas.MODEL_METADATA, _make_registry()),
        (schemas.READING_FEED, _make_reading_feed(rng, readings)),
        (schemas.FORECAST_FEED, _make_forecast_feed(rng, predictions)),
        (schemas.EXPORT_LINES, _make_export_lines(rng)),
        (schemas.HISTORY_LINES, _make_history_lines(rng)),
        (
            schemas.SCALERS,
            [(1, 80.0, 120.0), (5, 3.0, 3.0), (10, 0.0, 1.0), (99, -1.0, 1.0)],
        ),
        (
            schemas.CHECKPOINTS,
            _networks("model_version", {"v0": 1, "v1": 2, "v2": 3, "V1": 1}),
        ),
        (
            schemas.SERIES_CHECKPOINTS,
            _networks("series_id", {1: 2, 3: 1, 6: 1, 9: 2, 99: 1}),
        ),
        (schemas.TRAINING_RUNS, _make_training_runs(rng)),
        (schemas.EVENTS, _make_events(rng)),
    ]
    for schema, rows in tables:
        table = make_arrow_table(schema, rng.sample(rows, len(rows)))
        if schema.name in _ID_COLUMNS:
            metadata_columns = {
                "received_at",
                "delivery_id",
                "last_write_id",
                "outcome",
            }
            table = table.drop_columns(list(metadata_columns & set(table.column_names)))
            table = table.add_column(
                0, _ID_COLUMNS[schema.name], pa.array(range(len(rows)))
            )
        pq.write_table(table, output_dir / f"{schema.name}.parquet")


def _make_readings(rng: random.Random) -> list[tuple]:
    def make_series(series_id, values, step=HOUR, end=LAST_HOUR):
        return [
            (series_id, end - offset * step, value)
            for offset, value in enumerate(values[::-1])
        ]

    dirty_values = make_seasonal_load(520)
    for index, value in zip(
        rng.sample(range(480), 8), (*MISSING_VALUES, 0.0, 1e-6, -40.0, 5.0)
    ):
        dirty_values[index] = value
    rows = [
        row
        for n, row in enumerate(make_series(1, dirty_values))
        if n not in (30, 100, 101, 102, 154)
    ]
    rows += make_series(2, make_seasonal_load(260), step=HOUR / 4, end=LAST_HOUR + HOUR)
    rows += make_series(3, make_seasonal_load(70), step=timedelta(days=4, seconds=1))
    rows += (
        make_series(4, [7.0])
        + make_series(5, make_seasonal_load(24))
        + make_series(6, make_seasonal_load(23))
        + make_series(7, make_seasonal_load(25))
    )
    rows += make_series(8, [0.1] * 60) + make_series(
        9, make_seasonal_load(114, level=-20.0)
    )
    rows += (
        make_series(10, [NAN, None] * 15)
        + make_series(11, [None] * 26)
        + make_series(12, [*make_seasonal_load(40), INF])
    )
    rows += make_series(
        -13, [1.0, 3.0, 2.0, 3.0, 1.0] * 12, end=datetime(1970, 1, 2, tzinfo=UTC)
    )
    readings = []
    for series_id, ts, value in rows:
        lag = rng.choice([None, -1.5, 60, 60, 900, 900.5, 901, 1801, 7000])
        created_at = lag and ts + timedelta(seconds=lag)
        updated_at = rng.choice([None, created_at, ts + 3 * HOUR])
        readings.append((series_id, ts, value, created_at, updated_at))
    return readings


def _make_predictions(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    targets = [row[:3] for row in readings if row[0] != 7]
    targets += [
        (series_id, LAST_HOUR + n * HOUR, 90.0)
        for series_id in (1, 50)
        for n in (1, 2, 3)
    ]
    predictions_by_key = {}
    for series_id, ts, value in targets:
        for version, horizon in rng.sample(MODELS, 4):
            relative_error = (
                0.5
                if ts.day in (5, 6)
                else rng.choice([0, 0.005, -0.01, 0.05, 0.3, -0.4])
            )
            yhat = (
                rng.choice(MISSING_VALUES)
                if rng.random() < 0.03
                else (value or 1.0) * (1 + relative_error)
            )
            generated_at = rng.choice([ts - horizon * HOUR, RUN_AT - 30 * HOUR])
            confidence = rng.choice([None, Decimal("0.75")])
            predictions_by_key[series_id, ts, version, horizon] = (
                yhat,
                generated_at,
                confidence,
            )
    return [(*key, *values) for key, values in predictions_by_key.items()]


def _make_point_metrics(rng: random.Random, predictions: list[tuple]) -> list[tuple]:
    keys = [row[:4] for row in rng.sample(predictions, 900)] + [
        (77, LAST_HOUR, "v1", 1)
    ]
    stale = (9.0, 9.0, 0.5, None, 1)
    pending = (None,) * 5
    return [
        (*key, *rng.choice([stale, pending]), key[1], key[1], key[1] - HOUR)
        for key in keys
    ]


def _make_registry() -> list[dict]:
    # The last three hyperparameter strings deliberately contain malformed JSON or wrong types.
    entries = [
        ("v0", False, 0.0, '{"hidden_size": 8, "optimizer": {"lr": 1}}'),
        (
            "v1",
            True,
            4.0,
            '{"hidden_size": 50, "optimizer": {"name": "adam", "lr": 1e-4}}',
        ),
        ("v2", True, NAN, '{"hidden_size": 50.0, "optimizer": {"lr": "0.1"}}'),
        ("v1 ", True, None, None),
        ("yük", None, 2.0, '{"hidden_size": 3000000000, "optimizer": [{"lr": 1}]}'),
        ("", True, 1.0, '{"hidden_size": 5'),
        ("flag", False, 1.0, '{"hidden_size": true, "optimizer": {"lr": false}}'),
    ]
    return [
        {
            "model_version": version,
            "model_type": "lstm",
            "is_active": is_active,
            "validation_mae": mae,
            "hyperparameters": hyperparameters,
            "feature_columns": hyperparameters and ["consumption_mwh"],
            "description": f"about {version}",
        }
        for version, is_active, mae, hyperparameters in entries
    ]


def _make_reading_feed(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    payloads = [
        (s, ts, rng.choice([value, 55.5]))
        for s, ts, value, *_ in rng.sample(readings, 14)
    ]
    payloads += [
        (1, LAST_HOUR - 101 * HOUR, 99.0),
        (6, LAST_HOUR + HOUR, 0.0),
        (12, LAST_HOUR, -3.0),
    ]
    payloads += [
        (s, LAST_HOUR + n * HOUR, rng.uniform(80, 120))
        for s in (1, 1, 8)
        for n in (1, 2, 3)
    ]
    payloads += [
        (s, LAST_HOUR - n * HOUR, 60.0 + n) for s in (50, 99) for n in range(-2, 26)
    ]
    payloads += [(1, LAST_HOUR + HOUR, value) for value in MISSING_VALUES]
    payloads += [(None, LAST_HOUR, 1.0), (1, None, 1.0), (None, None, None)]
    rows = [
        (delivery_id, *row, RUN_AT + rng.randrange(6) * HOUR / 2)
        for delivery_id, row in enumerate(rng.sample(payloads, len(payloads)))
    ]
    return rows + rng.choices(rows, k=20)


def _make_forecast_feed(rng: random.Random, predictions: list[tuple]) -> list[tuple]:
    keys = [row[:4] for row in rng.sample(predictions, 30)]
    versions = ("v1", "v1 ", "", "ş" * 50, "\U0001f50c" * 50, "x" * 51, None)
    keys += product((1, 50, None), [LAST_HOUR + HOUR], versions, (1, None))
    rows = [
        (
            write_id,
            *key,
            rng.choice(MISSING_VALUES) if rng.random() < 0.15 else rng.uniform(50, 150),
            RUN_AT + rng.randint(-50, 5) * HOUR,
            rng.choice([None, Decimal("0.50")]),
        )
        for write_id, key in enumerate(rng.choices([*keys, (1, None, "v1", 1)], k=160))
    ]
    return rows + rng.choices(rows, k=20)


def _number_file_lines(files: list[tuple[int, list[str]]]) -> list[tuple]:
    return [
        (file_id, line_no, series_id, line)
        for file_id, (series_id, lines) in enumerate(files, start=8)
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_export_lines(rng: random.Random) -> list[tuple]:
    def make_hourly_lines(day: int, n_hours: int, line_ending: str = "") -> list[str]:
        times = (datetime(2025, 3, day) + hour * HOUR for hour in range(n_hours))
        separator_map = str.maketrans(",.", ".,")
        amounts = (
            f"{rng.uniform(900, 1100):,.2f}".translate(separator_map)
            for _ in range(n_hours)
        )
        return [
            f"{time:%d.%m.%Y;%H:%M};{amount}{line_ending}"
            for time, amount in zip(times, amounts)
        ]

    header = "\ufeffDay;Hour;Load (MWh)"
    # Deliberately malformed lines, mixed with a few valid edge cases.
    amounts = ["", "-", "12.50", "1,234", "1.23,4", "1234.567", "٣", "1 2"]
    amounts += ["1.234", "-0,5", "7\r\r"]
    edge_cases = [
        f"09.03.2025;{hour:02d}:00;{amount}" for hour, amount in enumerate(amounts)
    ]
    edge_cases += [
        "",
        "  ",
        "\r",
        "\t",
        header,
        "a;b",
        ";;;",
        "29.02.2025;01:00;1",
        "9.03.2025;01:00;1",
    ]
    edge_cases += [
        "09.03.2025;24:00;1",
        "09.03.2025;1:00;1",
        " 29.02.2024 ; 23:59 ; 5 \r",
        "<p>" * 3000,
    ]
    return _number_file_lines(
        [
            (
                1,
                [
                    header,
                    *make_hourly_lines(3, 25),
                    "03.03.2025;05:00;99.999,00",
                    "03.03.2025;05:30;1",
                ],
            ),
            (1, [header, *make_hourly_lines(3, 8, "\r"), *edge_cases]),
            (
                2,
                [
                    header,
                    *make_hourly_lines(5, 24),
                    *make_hourly_lines(7, 24),
                    "08.03.2025;00:00;0",
                ],
            ),
            (3, make_hourly_lines(5, 25)),
            (4, [header]),
        ]
    )


def _make_history_lines(rng: random.Random) -> list[tuple]:
    def make_json_lines(values: list[float], time_format: str) -> list[str]:
        times = (datetime(2025, 2, 20) + hour * HOUR for hour in range(len(values)))
        return [
            json.dumps(
                {"datetime": time.strftime(time_format), "consumption_mwh": value}
            )
            for time, value in zip(times, values)
        ]

    # Deliberately malformed records, mixed with a few valid edge cases.
    datetime_field = '"datetime": "2025-01-05T01:00:00Z"'
    edge_cases = [
        f'{{{datetime_field}, "consumption_mwh": {value}}}'
        for value in ('"12"', "null", "true", "[1]")
    ]
    edge_cases += [
        "{}",
        f'{{{datetime_field}, "Consumption_MWh": 1}}',
        f' {{"consumption_mwh":2.5e1,{datetime_field}}} ',
    ]
    edge_cases += [
        json.dumps({"datetime": time, "consumption_mwh": 3, "note": {"datetime": 1}})
        for time in (
            "2025-02-30T01:00:00",
            "2025-01-05",
            "2025-01-05T24:00:00",
            20250105,
            None,
        )
    ]
    edge_cases += ['{"datetime": "2025-01-05T01:00:00-05:30", "consumption_mwh": -4}']
    files = [
        (
            1,
            make_json_lines(make_seasonal_load(150), "%Y-%m-%dT%H:%M:%S+03:00")
            + edge_cases,
        ),
        (
            1,
            make_json_lines(make_seasonal_load(20, level=90.0), "%Y-%m-%d %H:%M:%S")[
                ::-1
            ],
        ),
        (
            2,
            rng.choices(
                make_json_lines(
                    make_seasonal_load(90, level=9.0), "%Y-%m-%dT%H:%M:%SZ"
                ),
                k=200,
            ),
        ),
        (3, make_json_lines([5.0] * 40, "%Y-%m-%d %H:%M:%S")),
        (4, make_json_lines([1.0], "%Y-%m-%dT%H:%M:%S")),
        (5, make_json_lines(make_seasonal_load(25), "%Y-%m-%dT%H:%M:%S")),
    ]
    for malformed_line in (
        "",
        '{"datetime',
        "{'a': 1}",
        "retry",
        "{} {}",
        "[{}]",
        "null",
        "{},{}",
    ):
        files.append(
            (
                2,
                [
                    *make_json_lines([1.0, 2.0], "%Y-%m-%dT%H:%M:%SZ"),
                    malformed_line,
                    "{}",
                ],
            )
        )
    return _number_file_lines(files)


def _networks(key_column: str, depths: dict) -> list[dict]:
    return [
        {key_column: key, **Network.random(depth, 3 + seed, seed).to_checkpoint()}
        for seed, (key, depth) in enumerate(depths.items())
    ]


def _make_training_runs(rng: random.Random) -> list[tuple]:
    loss_curves = [
        None,
        [],
        [None, NAN],
        [0.4, 0.3, 0.25, 0.25, 0.2],
        [0.5] * 200,
        [-1.0, -INF, 0.0, INF],
    ]
    loss_curves += [
        [0.5, 0.49996, 0.49994]
        + [rng.choice([0.6, 0.3, *MISSING_VALUES]) for _ in range(40)]
    ]
    runs = enumerate(product(loss_curves, (None, NAN, 0.3, 0.0)))
    rows = [
        (run_id, 1, None, incumbent, rng.choice(loss_curves), loss_curve)
        for run_id, (loss_curve, incumbent) in runs
    ]
    return rows + rng.choices(rows, k=10)


def _make_events(rng: random.Random) -> list[tuple]:
    rows = [
        (
            n // 2,
            None if n % 97 == 0 else LAST_HOUR - rng.uniform(0, 300) * HOUR,
            rng.choice(["view", "view", "View", "", None]),
            rng.choice(MISSING_VALUES) if n % 23 == 0 else float(rng.randint(-1, 9)),
        )
        for n in range(900)
    ]
    return rows + rows[:30] + [(1, LAST_HOUR, "rare", 1.0)]
