"""Single-process reference implementations for results that can't be expressed in SQL."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta
from functools import cache, partial
from statistics import fmean

import numpy as np

from hourahead.queries.snapshot import ARCHIVE_SQL, DELIVERY_WINNERS_SQL, EXPORTS_SQL
from tests.compare import run_sql

HOUR = timedelta(hours=1)

Points = list[tuple]


def finite(value) -> bool:
    return value is not None and math.isfinite(value)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(z / 2)) / 2


def lstm_output(checkpoint: dict, window) -> float:
    """Run a standard LSTM forward pass on one window, layer by layer."""
    hidden_size = len(checkpoint["w_fc"])
    sequence = [np.array([value]) for value in window]
    for layer in checkpoint["layers"]:
        w_ih, w_hh = (
            np.reshape(layer[name], (4 * hidden_size, -1)) for name in ("w_ih", "w_hh")
        )
        h = c = np.zeros(hidden_size)
        for step, x in enumerate(sequence):
            i, f, g, o = (w_ih @ x + layer["b_ih"] + w_hh @ h + layer["b_hh"]).reshape(
                4, -1
            )
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            sequence[step] = h = sigmoid(o) * np.tanh(c)
    return float(sequence[-1] @ checkpoint["w_fc"] + checkpoint["b_fc"])


def min_max(points: Points) -> tuple[float, float] | None:
    values = [value for _, value in points if finite(value)]
    return (min(values), max(values)) if values else None


def min_max_scale(values, scaler: tuple[float, float]):
    low, high = scaler
    return (np.asarray(values) - low) / (high - low or 1)


def forecast(checkpoint: dict, window, scaler: tuple[float, float]) -> float:
    low, high = scaler
    return (
        lstm_output(checkpoint, min_max_scale(window, scaler)) * (high - low or 1) + low
    )


def usable_targets(points: Points) -> Iterator[tuple]:
    """Yield (index, ts, value, window) for each point whose previous 24 values are finite."""
    for index in range(24, len(points)):
        window = [value for _, value in points[index - 24 : index]]
        if all(map(finite, window)):
            yield index, *points[index], window


def latest_window(points: Points) -> list[float] | None:
    window = [value for _, value in points[-24:]]
    return window if len(window) == 24 and all(map(finite, window)) else None


def split_samples(points: Points) -> tuple[list, list, list]:
    """Return the train, validation and test splits as lists of (ts, value, window)."""
    samples = [
        target[1:] for target in usable_targets([p for p in points if finite(p[1])])
    ]
    train_end = int(len(samples) * 0.7)
    val_end = int(len(samples) * 0.85)
    return samples[:train_end], samples[train_end:val_end], samples[val_end:]


def validation_squared_errors(checkpoint: dict, points: Points) -> list[float]:
    """Return the squared error of each validation sample, in scaled units."""
    scaler = min_max(points)
    return [
        float(
            min_max_scale(value, scaler)
            - lstm_output(checkpoint, min_max_scale(window, scaler))
        )
        ** 2
        for _, value, window in split_samples(points)[1]
    ]


def batch_loss(sq_errors: list[float]) -> float:
    return fmean(
        fmean(sq_errors[start : start + 32]) for start in range(0, len(sq_errors), 32)
    )


def point_score(actual, yhat: float) -> tuple:
    """Return (mae, ape) for a single forecast."""
    if not finite(actual):
        return None, None
    return abs(actual - yhat), (
        abs(actual - yhat) / abs(actual) if abs(actual) > 1e-6 else None
    )


def group_by_series(rows) -> dict[int, Points]:
    """Group (series_id, ts, value) rows into time-ordered (ts, value) points per series."""
    series = defaultdict(list)
    for series_id, ts, value in sorted(rows, key=lambda row: row[:2]):
        series[series_id].append((ts, value))
    return dict(series)


class Snapshot:
    """The tables of a data directory, loaded into Python collections."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.series = self.series_of("readings")
        self.archive = self.series_of("records", ARCHIVE_SQL)
        self.exported = self.series_of("exported", EXPORTS_SQL)
        self.delivered = self.series_of("delivered", DELIVERY_WINNERS_SQL)
        self.merged = {
            series_id: sorted(dict(self.series.get(series_id, []) + delivered).items())
            for series_id, delivered in (
                {s: [] for s in self.series} | self.delivered
            ).items()
        }
        self.saved = self.keyed("SELECT series_id, data_min, data_max FROM scalers", 1)
        self.shared = self._networks("model_version", "checkpoints")
        self.own = self._networks("series_id", "series_checkpoints")
        self._fitted = {
            series_id: min_max(points) for series_id, points in self.series.items()
        }
        self._v1 = cache(partial(forecast, self.shared["v1"]))

    def series_of(self, table: str, ctes: str = "") -> dict[int, Points]:
        select = f"SELECT series_id, ts, consumption_mwh FROM {table}"
        sql = f"WITH {ctes} {select}" if ctes else select
        return group_by_series(run_sql(sql, self.data_dir)[1])

    def keyed(self, sql: str, n_keys: int) -> dict:
        rows = run_sql(sql, self.data_dir)[1]
        return {row[0] if n_keys == 1 else row[:n_keys]: row[n_keys:] for row in rows}

    def stored(self, table: str, columns: str) -> dict:
        """Return the given columns of a table's v1, horizon-1 rows, keyed by (series_id, ts)."""
        where = "WHERE model_version = 'v1' AND horizon = 1"
        return self.keyed(f"SELECT series_id, ts, {columns} FROM {table} {where}", 2)

    def scaler(
        self, series_id: int, points: Points | None = None
    ) -> tuple[float, float] | None:
        fitted = min_max(points) if points else self._fitted.get(series_id)
        return self.saved.get(series_id, fitted)

    def v1(self, window, scaler) -> float:
        return self._v1(tuple(window), scaler)

    def backfill(self) -> dict[tuple, tuple]:
        """Return (actual, yhat) for each usable target, keyed by (series_id, ts)."""
        return {
            (series_id, ts): (value, self.v1(window, self.scaler(series_id)))
            for series_id, points in self.series.items()
            for _, ts, value, window in usable_targets(points)
        }

    def ready(self, series: dict[int, Points]) -> Iterator[tuple]:
        """Yield (series_id, next ts, window, scaler) for each series with a valid latest window."""
        for series_id, points in series.items():
            if window := latest_window(points):
                yield series_id, points[-1][0] + HOUR, window, self.scaler(
                    series_id, points
                )

    def _networks(self, key_column: str, table: str) -> dict:
        rows = self.keyed(f"SELECT {key_column}, layers, w_fc, b_fc FROM {table}", 1)
        return {
            key: {
                "layers": [
                    {name: np.array(w) for name, w in layer.items()} for layer in layers
                ],
                "w_fc": np.array(w_fc),
                "b_fc": b_fc,
            }
            for key, (layers, w_fc, b_fc) in rows.items()
        }


load_snapshot = cache(Snapshot)
