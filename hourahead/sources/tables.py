"""Parquet table readers with explicit schemas and pushdown-friendly filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourahead.sources.schemas import Schema


def table_path(directory: str, schema: Schema) -> str:
    return f"{directory.rstrip('/')}/{schema.name}.parquet"


def read_table(spark: SparkSession, directory: str, schema: Schema) -> DataFrame:
    """Read ``<directory>/<name>.parquet``. Timestamps without a time zone are treated as UTC."""
    return spark.read.schema(schema.ddl).parquet(table_path(directory, schema))


def arrow_schema(schema: Schema) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema.ddl))


def create_local_df(
    spark: SparkSession, schema: Schema, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows. Missing columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema(schema))
    ).coalesce(1)


def get_time_span(
    df: DataFrame, time_col: str = "ts"
) -> tuple[datetime, datetime] | tuple[None, None]:
    """Return the earliest and latest timestamps in ``time_col``."""
    min_micros, max_micros = df.agg(
        F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))
    ).first()
    if min_micros is None:
        return None, None
    epoch = datetime.fromtimestamp(0, UTC)
    return epoch + timedelta(microseconds=min_micros), epoch + timedelta(
        microseconds=max_micros
    )


def filter_by_time_range(
    df: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Keep rows with ``ts`` between ``start`` and ``end``, inclusive. Both bounds are optional."""
    if start is not None:
        df = df.where(F.col("ts") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("ts") <= F.lit(end))
    return df


def filter_by_model(
    df: DataFrame, version: str | None = None, horizon: int | None = None
) -> DataFrame:
    """Filter by model version and horizon. An omitted argument matches all values."""
    if version is not None:
        df = df.where(F.col("model_version") == version)
    if horizon is not None:
        df = df.where(F.col("horizon") == horizon)
    return df
