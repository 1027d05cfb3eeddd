"""Queries that run a job, ingest a day's feeds and incrementally reprocess the changed data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hourahead.plans import evaluation, ingest, summaries
from hourahead.queries.snapshot import (
    DELIVERY_WINNERS_SQL,
    RUN_AT,
    RUN_AT_SQL,
    WRITE_WINNERS_SQL,
    create_snapshot_store,
)
from hourahead.sources.schemas import (
    FORECAST_FEED,
    POINT_METRICS,
    PREDICTIONS,
    READING_FEED,
    READINGS,
)
from hourahead.sources.tables import read_table

_NEXT_DAY = RUN_AT + timedelta(days=1)

_MERGED_READINGS_SQL = f"""{DELIVERY_WINNERS_SQL},
merged AS (
    SELECT series_id, ts, coalesce(d.consumption_mwh, r.consumption_mwh) AS y, delivery_id
    FROM readings r FULL JOIN delivered d USING (series_id, ts))"""


def monthly_summary_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each series' monthly count, min and max after upserting the reading feed."""
    store = create_snapshot_store(spark, data_dir, READINGS)
    summaries.reading_months(store)
    ingest.merge_deliveries(store, read_table(spark, data_dir, READING_FEED))
    return (
        summaries.reading_months(store)
        .drop("created_at")
        .withColumnRenamed("ts", "month_start")
    )


MONTHLY_SUMMARY_AFTER_FEED_SQL = f"""
WITH {_MERGED_READINGS_SQL}
SELECT series_id, date_trunc('month', ts) AS month_start, count(*) AS n,
       min(y) FILTER (isfinite(y)) AS data_min, max(y) FILTER (isfinite(y)) AS data_max
FROM merged GROUP BY ALL
"""


def live_windows_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' input window status for the next day's live run.

    Only series present in the reading feed are read again.
    """
    store = create_snapshot_store(spark, data_dir, READINGS)
    summaries.store_windows(store, RUN_AT)
    ingest.merge_deliveries(store, read_table(spark, data_dir, READING_FEED))
    return summaries.store_windows(store, _NEXT_DAY).drop("window", "checked_at")


LIVE_WINDOWS_AFTER_FEED_SQL = f"""
WITH {_MERGED_READINGS_SQL}
SELECT series_id,
       CASE WHEN count(*) < 24 THEN 'too_short'
            WHEN count(*) FILTER (isfinite(y)) < 24 THEN 'missing_values'
            ELSE 'ready' END AS status,
       count(*)::int AS n_window, (count(*) - count(*) FILTER (isfinite(y)))::int AS n_missing,
       count(delivery_id)::int AS n_from_feed, max(ts) AS last_ts
FROM (FROM merged QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) <= 24)
GROUP BY series_id
"""


def rescore_after_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score forecasts, upsert both feeds, then score changed or newly eligible rows a day later.

    Return all point metrics, each with the time of the run that first created it.
    """
    store = create_snapshot_store(spark, data_dir, READINGS, PREDICTIONS)
    evaluation.score_ready(store, RUN_AT)
    ingest.merge_deliveries(store, read_table(spark, data_dir, READING_FEED))
    ingest.merge_writes(store, read_table(spark, data_dir, FORECAST_FEED))
    evaluation.score_ready(store, _NEXT_DAY)
    return (
        store[POINT_METRICS]
        .read()
        .select(*POINT_METRICS.key, "mae", "ape", "created_at")
    )


RESCORE_AFTER_FEEDS_SQL = f"""
WITH {_MERGED_READINGS_SQL}, {WRITE_WINNERS_SQL},
forecasts AS (
    SELECT series_id, ts, model_version, horizon, p.yhat AS earlier,
           coalesce(w.yhat, p.yhat) AS yhat
    FROM predictions p FULL JOIN written w USING (series_id, ts, model_version, horizon))
SELECT series_id, ts, model_version, horizon, abs(y - yhat) AS mae,
       if(abs(y) > 1e-6, mae / abs(y), NULL) AS ape,
       if(isfinite(earlier) AND isfinite(consumption_mwh)
              AND ts <= {RUN_AT_SQL} - INTERVAL 30 MINUTE,
          {RUN_AT_SQL}, {RUN_AT_SQL} + INTERVAL 1 DAY) AS created_at
FROM forecasts JOIN merged USING (series_id, ts) LEFT JOIN readings USING (series_id, ts)
WHERE isfinite(yhat) AND isfinite(y) AND ts <= {RUN_AT_SQL} + INTERVAL 1 DAY - INTERVAL 30 MINUTE
"""
