"""Helpers for building small test inputs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hourahead.sources.schemas import Schema
from hourahead.sources.tables import arrow_schema

NAN, INF = math.nan, math.inf

# Two days before a block boundary, so that even short test series cross one.
START = datetime(2025, 3, 4, tzinfo=UTC)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_hourly_readings(
    series_id: int, values: Iterable[float | None], first: float = 0
) -> list[tuple]:
    """Build hourly readings starting ``first`` hours after ``START``."""
    return [
        (series_id, at(first + offset), value) for offset, value in enumerate(values)
    ]


def make_seasonal_load(n_hours: int, level: float = 100.0) -> list[float]:
    """Generate hourly load values with daily and weekly seasonality."""
    return [
        level
        * (
            1
            + 0.3 * math.sin(hour * math.tau / 24)
            + 0.1 * math.sin(hour * math.tau / 168)
        )
        for hour in range(n_hours)
    ]


def make_arrow_table(schema: Schema, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in schema order. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema(schema))


def make_dataframe(schema: Schema, rows: Iterable[Sequence | dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def write_parquet(path: Path, schema: Schema, rows: Iterable[Sequence | dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
