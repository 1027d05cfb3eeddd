"""Queries that validate files and feeds and merge them into a store."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.functions.values import named_exprs
from hourahead.operators import feeds, lines
from hourahead.operators.profiling import get_first_readings, summarize_series
from hourahead.plans import ingest
from hourahead.plans.setup import audit_tables, create_tables
from hourahead.queries import snapshot
from hourahead.queries.snapshot import (
    ARCHIVE_SQL,
    DELIVERY_WINNERS_SQL,
    EXPORTS_SQL,
    WRITE_WINNERS_SQL,
    create_snapshot_store,
)
from hourahead.session import run_concurrently
from hourahead.sources import schemas
from hourahead.sources.schemas import FORECAST_FEED, PREDICTIONS, READING_FEED, READINGS
from hourahead.sources.tables import read_table


def store_setup_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a store at three stages: readings only, after table creation and after loading."""
    store = create_snapshot_store(spark, data_dir)

    def load_table(schema: schemas.Schema) -> None:
        store[schema].replace(read_table(spark, data_dir, schema))

    load_table(READINGS)
    audits = {"before": audit_tables(store)}
    create_tables(store)
    audits["created"] = audit_tables(store)
    run_concurrently(
        spark,
        *(
            partial(load_table, table)
            for table in schemas.CORE_TABLES
            if table != READINGS
        ),
    )
    create_tables(store)
    audits["loaded"] = audit_tables(store)
    labeled_audits = (
        df.select(F.lit(stage).alias("stage"), "*") for stage, df in audits.items()
    )
    return reduce(DataFrame.unionByName, labeled_audits)


STORE_SETUP_AND_AUDIT_SQL = """
SELECT stage, table_name, stage = 'before' AND table_name <> 'readings' AS is_missing,
       CASE WHEN stage = 'loaded' OR table_name = 'readings' THEN n
            WHEN stage = 'created' THEN 0 END AS n_rows
FROM (SELECT unnest(['before', 'created', 'loaded']) AS stage, * FROM (
    SELECT 'readings' AS table_name, count(*) AS n FROM readings
    UNION ALL SELECT 'predictions', count(*) FROM predictions
    UNION ALL SELECT 'point_metrics', count(*) FROM point_metrics
    UNION ALL SELECT 'model_metadata', count(*) FROM model_metadata))
"""


def jsonl_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive file's strict validation result, first malformed line and line counts."""
    return lines.check_archive_files(snapshot.read_archive_lines(spark, data_dir))


JSONL_FILE_CHECK_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT file_id, count(*) AS n_lines, count(*) FILTER (malformed) AS n_malformed,
       min(line_no) FILTER (malformed) AS first_bad_line, count(*) FILTER (usable) AS n_usable,
       n_lines - n_malformed - n_usable AS n_unusable, n_malformed = 0 AS accepted
FROM archive_lines GROUP BY file_id
"""


def history_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and summary statistics of each archived series.

    Also write a five-record preview to the store.
    """
    records = snapshot.archive(spark, data_dir)
    preview_table = create_snapshot_store(spark, data_dir)[schemas.ARCHIVE_PREVIEW]
    report, _ = run_concurrently(
        spark,
        lambda: summarize_series(records),
        lambda: preview_table.replace(get_first_readings(records)),
    )
    return report.drop("n").withColumnRenamed("n_rows", "n")


HISTORY_EXPLORATION_REPORT_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT series_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts, avg(x) AS mean_mwh,
       stddev_samp(x) AS std_mwh, min(x) AS min_mwh, quantile_cont(x, 0.25) AS q25,
       quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_mwh
FROM (SELECT *, consumption_mwh AS x FROM records) GROUP BY series_id
"""


def market_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid export lines with their rejection reasons so they can be fetched again."""
    export_lines = read_table(spark, data_dir, schemas.EXPORT_LINES)
    return lines.rejected_lines(lines.parse_export_lines(export_lines))


MARKET_EXPORT_REJECTS_SQL = f"""
WITH {EXPORTS_SQL}
SELECT file_id, line_no, series_id, raw_line, reason FROM checked_lines WHERE reason IS NOT NULL
"""


def market_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert exports into readings and count inserted, revised and unchanged rows per series."""
    store = create_snapshot_store(spark, data_dir, READINGS)
    ingest.merge_exports(
        store, read_table(spark, data_dir, schemas.EXPORT_LINES), snapshot.RUN_AT
    )
    outcomes = ("inserted", "revised", "unchanged")
    count_exprs = named_exprs(
        **{f"n_{outcome}": f"count_if(outcome = '{outcome}')" for outcome in outcomes}
    )
    return (
        store[READINGS]
        .read()
        .filter("outcome is not null")
        .groupBy("series_id")
        .agg(*count_exprs)
    )


MARKET_EXPORT_MERGE_SQL = f"""
WITH {EXPORTS_SQL}
SELECT series_id, count(*) - count(reading_id) AS n_inserted,
       count(reading_id) FILTER (e.consumption_mwh IS DISTINCT FROM r.consumption_mwh) AS n_revised,
       count(*) FILTER (e.consumption_mwh = r.consumption_mwh) AS n_unchanged
FROM exported e LEFT JOIN readings r USING (series_id, ts) GROUP BY series_id
"""


def reading_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the reading feed, storing accepted records and quarantining the rest."""
    feed = read_table(spark, data_dir, READING_FEED)
    validation_results = ingest.validate_deliveries(
        create_snapshot_store(spark, data_dir), feed
    )
    return validation_results.select(
        "delivery_id", "series_id", "ts", "copies", "verdict"
    )


READING_FEED_VALIDATION_SQL = f"""
WITH {DELIVERY_WINNERS_SQL}
SELECT delivery_id, series_id, ts, copies,
       CASE WHEN series_id IS NULL OR ts IS NULL THEN 'null_key'
            WHEN isfinite(consumption_mwh) IS NOT TRUE THEN 'missing_value'
            WHEN delivery_id IN (SELECT delivery_id FROM delivered) THEN 'accepted'
            ELSE 'superseded' END AS verdict
FROM (SELECT *, count(*) AS copies FROM reading_feed GROUP BY ALL)
"""


def forecast_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the forecast feed, storing accepted records and quarantining the rest."""
    feed = read_table(spark, data_dir, FORECAST_FEED)
    validation_results = ingest.validate_writes(
        create_snapshot_store(spark, data_dir), feed
    )
    return validation_results.select("write_id", "horizon", "copies", "verdict")


FORECAST_FEED_VALIDATION_SQL = f"""
WITH {WRITE_WINNERS_SQL}
SELECT write_id, coalesce(horizon, 1) AS horizon, copies,
       CASE WHEN series_id IS NULL OR ts IS NULL OR model_version IS NULL THEN 'null_key'
            WHEN length(model_version) > 50 THEN 'version_too_long'
            WHEN isfinite(yhat) IS NOT TRUE THEN 'missing_value'
            WHEN write_id IN (SELECT write_id FROM written) THEN 'accepted'
            ELSE 'superseded' END AS verdict
FROM (SELECT *, count(*) AS copies FROM forecast_feed GROUP BY ALL)
"""


def reading_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reading feed and return the readings table with each row's merge outcome."""
    store = create_snapshot_store(spark, data_dir, READINGS)
    ingest.merge_deliveries(store, read_table(spark, data_dir, READING_FEED))
    return (
        store[READINGS]
        .read()
        .drop("received_at", "delivery_id")
        .fillna("unchanged", "outcome")
    )


READING_FEED_UPSERT_SQL = f"""
WITH {DELIVERY_WINNERS_SQL},
merged AS (
    SELECT series_id, ts, coalesce(d.consumption_mwh, r.consumption_mwh) AS consumption_mwh,
           created_at, updated_at, received_at,
           CASE WHEN reading_id IS NULL THEN 'inserted'
                WHEN delivery_id IS NULL OR d.consumption_mwh = r.consumption_mwh THEN 'unchanged'
                ELSE 'revised' END AS outcome
    FROM readings r FULL JOIN delivered d USING (series_id, ts))
SELECT series_id, ts, consumption_mwh,
       if(outcome = 'inserted', received_at, created_at) AS created_at,
       if(outcome = 'unchanged', updated_at, received_at) AS updated_at, outcome
FROM merged
"""


def forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the forecast feed and return the predictions table with each row's merge outcome."""
    store = create_snapshot_store(spark, data_dir, PREDICTIONS)
    ingest.merge_writes(store, read_table(spark, data_dir, FORECAST_FEED))
    return store[PREDICTIONS].read().drop("last_write_id").fillna("kept", "outcome")


FORECAST_UPSERT_SQL = f"""
WITH {WRITE_WINNERS_SQL}
SELECT series_id, ts, model_version, horizon, coalesce(w.yhat, p.yhat) AS yhat,
       coalesce(w.generated_at, p.generated_at) AS generated_at,
       if(write_id IS NULL, p.confidence, w.confidence) AS confidence,
       CASE WHEN write_id IS NULL THEN 'kept' WHEN prediction_id IS NULL THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM predictions p FULL JOIN written w USING (series_id, ts, model_version, horizon)
"""


def late_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored next-hour forecasts made stale by late-arriving or revised readings."""
    readings = snapshot.read_readings(spark, data_dir)
    feed = read_table(spark, data_dir, READING_FEED)
    return feeds.outdated_forecasts(
        snapshot.read_predictions(spark, data_dir), readings, feed
    )


LATE_DATA_IMPACT_SQL = f"""
SELECT series_id, ts, model_version, actual_changed, n_changed_inputs
FROM (SELECT series_id, ts, outcome <> 'unchanged' AS actual_changed,
             (count(*) FILTER (outcome <> 'unchanged') OVER w)::int AS n_changed_inputs
      FROM ({READING_FEED_UPSERT_SQL})
      WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
JOIN predictions USING (series_id, ts)
WHERE horizon = 1 AND (actual_changed OR n_changed_inputs > 0)
"""
