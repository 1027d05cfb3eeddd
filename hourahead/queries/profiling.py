"""Queries that retrieve and profile the stored readings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hourahead.operators import profiling, windows
from hourahead.operators.scalers import compute_range_drift
from hourahead.queries import snapshot
from hourahead.queries.snapshot import RUN_AT, RUN_AT_SQL
from hourahead.sources.schemas import SCALERS
from hourahead.sources.tables import filter_by_time_range, read_table


def readings_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = datetime(2025, 2, 26, 21, tzinfo=UTC),
    end: datetime | None = datetime(2025, 3, 5, 21, tzinfo=UTC),
) -> DataFrame:
    """Return readings from ``start`` to ``end`` inclusive. A bound of ``None`` means unbounded."""
    readings = filter_by_time_range(snapshot.read_readings(spark, data_dir), start, end)
    return readings.select("series_id", "ts", "consumption_mwh")


READINGS_RANGE_SCAN_SQL = """
SELECT series_id, ts, consumption_mwh FROM readings
WHERE ts BETWEEN timestamptz '2025-02-26 21:00:00+00' AND timestamptz '2025-03-05 21:00:00+00'
"""


def latest_24_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live forecast input: the latest 24 readings per series, indexed oldest first."""
    latest_readings = windows.get_latest_readings(
        snapshot.read_readings(spark, data_dir)
    )
    return latest_readings.select("series_id", "slot", "ts", "consumption_mwh")


LATEST_24_READINGS_SQL = """
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1)::int AS slot,
       ts, consumption_mwh
FROM (FROM readings QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) <= 24)
"""


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' time range and summary statistics, including exact quartiles."""
    return profiling.summarize_series(snapshot.read_readings(spark, data_dir))


SERIES_SUMMARY_SQL = """
SELECT series_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, count(x) AS n,
       avg(x) AS mean_mwh, stddev_samp(x) AS std_mwh, min(x) AS min_mwh,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max_mwh
FROM (SELECT *, if(isfinite(consumption_mwh), consumption_mwh, NULL) AS x FROM readings)
GROUP BY series_id
"""


def series_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' quartiles in a single pass, within a rank error of 0.1%."""
    return profiling.estimate_quartiles(snapshot.read_readings(spark, data_dir))


def daily_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean load, volatility, peak, trough and intraday trend per series and market day."""
    return profiling.compute_daily_profile(snapshot.read_readings(spark, data_dir))


DAILY_LOAD_PROFILE_SQL = """
SELECT series_id, clock::date AS local_date, count(*) AS n, avg(x) AS mean_mwh,
       stddev_pop(x) AS volatility,
       max(x) AS peak_mwh, first(hour(clock) ORDER BY x DESC, ts)::int AS peak_hour,
       min(x) AS trough_mwh, first(hour(clock) ORDER BY x, ts)::int AS trough_hour,
       100 * (arg_max(x, ts) - arg_min(x, ts)) / nullif(arg_min(x, ts), 0) AS trend_pct
FROM (SELECT series_id, ts, consumption_mwh AS x, timezone('UTC', ts) + INTERVAL 3 HOUR AS clock
      FROM readings WHERE isfinite(consumption_mwh))
GROUP BY ALL
"""


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series to the hourly frequency that the model expects."""
    return profiling.resample_hourly(snapshot.read_readings(spark, data_dir))


HOURLY_RESAMPLE_SQL = """
SELECT series_id, date_trunc('hour', ts) AS hour_start,
       avg(r.consumption_mwh) FILTER (isfinite(r.consumption_mwh)) AS consumption_mwh,
       count(*) AS n_readings, count(*) - count(*) FILTER (isfinite(r.consumption_mwh)) AS n_missing
FROM readings r GROUP BY ALL
"""


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps that make a window of 24 readings span more than 24 hours."""
    return profiling.find_gaps(snapshot.read_readings(spark, data_dir))


READING_GAPS_SQL = """
SELECT series_id, gap_after, resumes_at,
       ceil((epoch_us(resumes_at) - epoch_us(gap_after)) / 3600e6)::bigint - 1 AS missing_hours
FROM (SELECT series_id, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS gap_after,
             ts AS resumes_at FROM readings)
WHERE missing_hours >= 1
"""


def forecast_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' readiness for a live forecast, any skip reason and data freshness."""
    return windows.check_forecast_readiness(
        snapshot.read_readings(spark, data_dir), RUN_AT
    )


FORECAST_READINESS_SQL = f"""
SELECT series_id, count(*)::int AS n_window,
       (count(*) - count(*) FILTER (isfinite(consumption_mwh)))::int AS n_missing,
       CASE WHEN n_window < 24 THEN 'too_short' WHEN n_missing > 0 THEN 'missing_values'
            ELSE 'ready' END AS status,
       max(ts) AS last_ts,
       floor((epoch_us({RUN_AT_SQL}) - epoch_us(max(ts))) / 60e6)::bigint AS age_minutes,
       n_window = 24 AND max(ts) = min(ts) + INTERVAL 23 HOUR AS is_contiguous
FROM (FROM readings QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) <= 24)
GROUP BY series_id
"""


def backfill_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forecasts a backfill would generate and the windows it would skip (dry run)."""
    return windows.count_backfill_targets(snapshot.read_readings(spark, data_dir))


BACKFILL_RUN_COUNTS_SQL = """
SELECT series_id, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (n_finite = 24) AS made,
       count(*) FILTER (n_before = 24 AND n_finite < 24) AS skipped
FROM (SELECT series_id, ts, count(*) OVER w AS n_before,
             count(*) FILTER (isfinite(consumption_mwh)) OVER w AS n_finite
      FROM readings
      WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
GROUP BY series_id
"""


def scaler_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how far readings fall outside their saved scaler's fitted range."""
    return compute_range_drift(
        snapshot.read_readings(spark, data_dir), read_table(spark, data_dir, SCALERS)
    )


SCALER_RANGE_DRIFT_SQL = """
SELECT series_id, count(*) AS n, count(*) FILTER (x < data_min) AS n_below,
       count(*) FILTER (x > data_max) AS n_above, 100e0 * (n_below + n_above) / n AS outside_pct,
       max(ts) FILTER (x NOT BETWEEN data_min AND data_max) AS last_outside_ts,
       min(z) AS min_scaled, max(z) AS max_scaled
FROM (SELECT *, consumption_mwh AS x,
             (x - data_min) / coalesce(nullif(data_max - data_min, 0), 1) AS z
      FROM readings JOIN scalers USING (series_id) WHERE isfinite(consumption_mwh))
GROUP BY series_id
"""


def reading_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag and the number of revised readings per market day."""
    return profiling.compute_arrival_lag(snapshot.read_readings(spark, data_dir))


READING_ARRIVAL_LAG_SQL = """
SELECT (timezone('UTC', ts) + INTERVAL 3 HOUR)::date AS local_date, count(*) AS n_readings,
       count(*) - count(late) AS n_unknown, count(*) FILTER (late > 900) AS n_over_15_min,
       count(*) FILTER (late > 1800) AS n_over_30_min, avg(late) AS mean_lag_seconds,
       max(late) AS max_lag_seconds, count(*) FILTER (updated_at > created_at) AS n_revised
FROM (SELECT *, floor((epoch_us(created_at) - epoch_us(ts)) / 1e6)::bigint AS late FROM readings)
GROUP BY ALL
"""
