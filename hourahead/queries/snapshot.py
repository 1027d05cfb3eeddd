"""Shared query helpers: the snapshot timestamp, snapshot-backed stores and reusable SQL CTEs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hourahead.operators.inference import Forecaster, make_checkpoint_forecaster
from hourahead.operators.lines import archive_records, parse_archive_lines, parsed_once
from hourahead.operators.scalers import get_or_fit_scalers
from hourahead.operators.scoring import pair_with_actuals
from hourahead.plans.setup import register_external_tables
from hourahead.session import materialize, scratch_path, repartition_if_small
from hourahead.settings import DEFAULT_VERSION
from hourahead.sources import schemas
from hourahead.sources.store import Store
from hourahead.sources.tables import read_table

RUN_AT = datetime(2025, 3, 12, 9, 15, tzinfo=UTC)


def create_snapshot_store(
    spark: SparkSession, data_dir: str, *tables: schemas.Schema
) -> Store:
    """Create a store in the shared scratch directory, initializing ``tables`` from the snapshot."""
    store = Store(spark, scratch_path(spark, "store"))
    register_external_tables(store, data_dir, tables)
    return store


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.READINGS)


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.PREDICTIONS)


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_with_actuals(
        read_predictions(spark, data_dir), read_readings(spark, data_dir)
    )


def scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_or_fit_scalers(
        read_table(spark, data_dir, schemas.SCALERS), read_readings(spark, data_dir)
    )


def forecaster(spark: SparkSession, data_dir: str) -> Forecaster:
    return make_checkpoint_forecaster(
        read_table(spark, data_dir, schemas.CHECKPOINTS), DEFAULT_VERSION
    )


def read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_archive_lines(
        repartition_if_small(read_table(spark, data_dir, schemas.HISTORY_LINES))
    )


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training archive's records, materialized to avoid repeated parsing."""
    return materialize(
        archive_records(parsed_once(read_archive_lines(spark, data_dir)))
    )


RUN_AT_SQL = f"timestamptz '{RUN_AT.isoformat()}'"

PAIRS_SQL = """pairs AS (
    SELECT series_id, ts, model_version, horizon, yhat, consumption_mwh AS y,
           abs(y - yhat) AS err, CASE WHEN abs(y) > 1e-6 THEN err / abs(y) END AS ape
    FROM predictions JOIN readings USING (series_id, ts)
    WHERE isfinite(yhat) AND isfinite(consumption_mwh))"""

ARCHIVE_SQL = r"""objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
                   THEN raw_line END AS body
    FROM history_lines),
archive_lines AS (
    SELECT file_id, line_no, series_id, body IS NULL AS malformed, body ->> 'datetime' AS written,
           CASE WHEN regexp_full_match(
                    written, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-]\d\d:\d\d)?')
                THEN try_cast(written || if(length(written) = 19, '+03:00', '') AS timestamptz)
           END AS ts,
           CASE WHEN json_type(body, 'consumption_mwh') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(body ->> 'consumption_mwh' AS double) END AS consumption_mwh,
           coalesce(ts IS NOT NULL AND isfinite(consumption_mwh), false) AS usable
    FROM objects),
records AS (
    SELECT series_id, ts, consumption_mwh, file_id, line_no FROM archive_lines
    WHERE usable AND file_id NOT IN (SELECT file_id FROM archive_lines WHERE malformed)
    QUALIFY row_number() OVER (
        PARTITION BY series_id, ts ORDER BY file_id DESC, line_no DESC) = 1)"""

EXPORTS_SQL = r"""export_fields AS (
    SELECT *, regexp_replace(raw_line, '\r$', '') AS body,
           [trim(field, ' ') FOR field IN string_split(body, ';')] AS f
    FROM export_lines WHERE line_no > 1 AND trim(body, ' ') <> ''),
checked_lines AS (
    SELECT *, CASE
        WHEN len(f) <> 3 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '\d\d\.\d\d\.\d{4}')
             OR try_strptime(f[1], '%d.%m.%Y') IS NULL THEN 'bad_date'
        WHEN NOT regexp_full_match(f[2], '([01]\d|2[0-3]):[0-5]\d') THEN 'bad_time'
        WHEN NOT regexp_full_match(f[3], '-?(\d+|\d{1,3}(\.\d{3})+)(,\d\d?)?') THEN 'bad_amount'
    END AS reason FROM export_fields),
typed_lines AS (
    SELECT series_id, try_strptime(f[1] || ' ' || f[2] || '+03', '%d.%m.%Y %H:%M%z') AS ts,
           try_cast(replace(replace(f[3], '.', ''), ',', '.') AS double) AS consumption_mwh,
           file_id, line_no
    FROM checked_lines WHERE reason IS NULL),
exported AS (
    SELECT * FROM typed_lines
    QUALIFY row_number() OVER (
        PARTITION BY series_id, ts ORDER BY file_id DESC, line_no DESC) = 1)"""

DELIVERY_WINNERS_SQL = """delivered AS (
    SELECT * FROM reading_feed
    WHERE series_id IS NOT NULL AND ts IS NOT NULL AND isfinite(consumption_mwh)
    QUALIFY row_number() OVER (
        PARTITION BY series_id, ts ORDER BY received_at DESC, delivery_id DESC) = 1)"""

WRITE_WINNERS_SQL = """written AS (
    SELECT * REPLACE (coalesce(horizon, 1) AS horizon) FROM forecast_feed
    WHERE series_id IS NOT NULL AND ts IS NOT NULL AND length(model_version) <= 50
          AND isfinite(yhat)
    QUALIFY row_number() OVER (PARTITION BY series_id, ts, model_version, coalesce(horizon, 1)
                               ORDER BY write_id DESC) = 1)"""
