"""Queries that monitor the accuracy of stored forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourahead.operators import error_trends, monitoring
from hourahead.operators.inference import seasonal_naive
from hourahead.operators.profiling import hourly_totals
from hourahead.queries.snapshot import PAIRS_SQL, pairs, read_predictions, read_readings
from hourahead.settings import DEFAULT_VERSION, NEXT_HOUR_HORIZON
from hourahead.sources.schemas import EVENTS, MODEL_METADATA
from hourahead.sources.tables import filter_by_model, read_table


def point_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts joined to actuals, with row-level error and accuracy metrics."""
    return monitoring.compute_forecast_errors(pairs(spark, data_dir))


POINT_ERRORS_SQL = f"""
WITH {PAIRS_SQL}
SELECT series_id, ts, model_version, horizon, y AS actual, yhat, y - yhat AS signed_error,
       err AS abs_error, ape, 100 - 100 * err / nullif(y, 0) AS accuracy_pct
FROM pairs
"""


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast-versus-actual chart data, including forecasts with no actual yet."""
    forecasts = read_predictions(spark, data_dir)
    return monitoring.compare_forecasts_to_actuals(
        forecasts, read_readings(spark, data_dir)
    )


FORECAST_VS_ACTUAL_SQL = """
SELECT series_id, ts, model_version, horizon, yhat,
       if(isfinite(consumption_mwh), consumption_mwh, NULL) AS actual,
       CASE WHEN reading_id IS NULL THEN 'pending' WHEN actual IS NULL THEN 'missing_value'
            ELSE 'matched' END AS status,
       min(actual) OVER chart AS actual_min, max(actual) OVER chart AS actual_max
FROM predictions LEFT JOIN readings USING (series_id, ts) WHERE isfinite(yhat)
WINDOW chart AS (PARTITION BY series_id, model_version, horizon)
"""


def error_metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate error metrics by model version and horizon."""
    return monitoring.aggregate_errors_by_model(pairs(spark, data_dir))


ERROR_METRICS_BY_MODEL_SQL = f"""
WITH {PAIRS_SQL}
SELECT model_version, horizon, count(*) AS n, count(DISTINCT series_id) AS n_series,
       avg(err) AS mae, avg(err * err) AS mse, sqrt(mse) AS rmse, avg(y) AS mean_actual,
       100 * avg(ape) AS mape_pct, 100 * mae / nullif(mean_actual, 0) AS nmae_pct,
       if(min(y) < max(y), 1 - mse / var_pop(y), NULL) AS r2
FROM pairs GROUP BY model_version, horizon
"""


def rolling_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour MAE and MAPE per series, model version and horizon."""
    return error_trends.rolling_errors(
        read_predictions(spark, data_dir), read_readings(spark, data_dir)
    )


ROLLING_ERROR_METRICS_SQL = f"""
WITH {PAIRS_SQL}
SELECT series_id, ts, model_version, horizon, count(*) OVER w AS n, avg(err) OVER w AS rolling_mae,
       100 * avg(ape) OVER w AS rolling_mape_pct
FROM pairs
WINDOW w AS (PARTITION BY series_id, model_version, horizon ORDER BY epoch_us(ts)
             RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""


def expected_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of actuals within a fixed +/-1.14% interval around the forecast."""
    return monitoring.compute_range_coverage(pairs(spark, data_dir))


EXPECTED_RANGE_COVERAGE_SQL = f"""
WITH {PAIRS_SQL}
SELECT series_id, model_version, horizon, count(*) AS n, count(*) FILTER (side = -1) AS n_below,
       count(*) FILTER (side = 0) AS n_inside, count(*) FILTER (side = 1) AS n_above,
       100e0 * n_inside / n AS coverage_pct
FROM (SELECT *, CASE WHEN y < yhat - yhat * 0.0114e0 THEN -1 WHEN y > yhat + yhat * 0.0114e0 THEN 1
                     ELSE 0 END AS side FROM pairs)
GROUP BY series_id, model_version, horizon
"""


def daily_error_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast counts, percentage scored and errors by model, horizon and market day."""
    return monitoring.aggregate_errors_by_day(
        read_predictions(spark, data_dir), read_readings(spark, data_dir)
    )


DAILY_ERROR_DASHBOARD_SQL = f"""
WITH {PAIRS_SQL}
SELECT model_version, horizon, (timezone('UTC', ts) + INTERVAL 3 HOUR)::date AS local_date,
       count(*) AS n_forecasts, count(err) AS n_scored, 100e0 * count(err) / count(*) AS scored_pct,
       avg(err) AS mae, sqrt(avg(err * err)) AS rmse, 100 * avg(ape) AS mape_pct
FROM predictions LEFT JOIN pairs USING (series_id, ts, model_version, horizon) GROUP BY ALL
"""


def error_spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods with percentage error above 20%, e.g. after abrupt demand drops."""
    return error_trends.find_spike_episodes(
        read_predictions(spark, data_dir), read_readings(spark, data_dir)
    )


ERROR_SPIKE_EPISODES_SQL = f"""
WITH {PAIRS_SQL},
marked AS (
    SELECT *, (lag(ape) OVER w > 0.2e0 AND ts <= lag(ts) OVER w + INTERVAL 1 HOUR) IS NOT TRUE
              AS starts
    FROM pairs WHERE ape IS NOT NULL
    WINDOW w AS (PARTITION BY series_id, model_version, horizon ORDER BY ts))
SELECT series_id, model_version, horizon, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n,
       max(ape) AS peak_ape, count(*) FILTER (yhat > y) AS n_over
FROM (SELECT *, sum(starts::int) OVER (PARTITION BY series_id, model_version, horizon ORDER BY ts)
                AS episode
      FROM marked WHERE ape > 0.2e0)
GROUP BY series_id, model_version, horizon, episode
"""


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's median and tail percentage errors, within a rank error of 0.1%."""
    return monitoring.estimate_error_quantiles(pairs(spark, data_dir))


def lab_vs_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered model's hyperparameters, validation MAE and production MAE."""
    registry = read_table(spark, data_dir, MODEL_METADATA)
    return monitoring.compare_validation_to_live_errors(
        registry, pairs(spark, data_dir)
    )


LAB_VS_LIVE_ACCURACY_SQL = f"""
WITH {PAIRS_SQL},
live AS (SELECT model_version, count(*) AS n, avg(err) AS live_mae FROM pairs WHERE horizon = 1
         GROUP BY model_version),
registry AS (SELECT *, if(json_valid(hyperparameters), hyperparameters, NULL) AS settings
             FROM model_metadata)
SELECT model_version, is_active,
       if(json_type(settings, '$.hidden_size') IN ('BIGINT', 'UBIGINT'),
          try_cast(settings ->> '$.hidden_size' AS int), NULL) AS hidden_size,
       if(json_type(settings, '$.optimizer.lr') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          try_cast(settings ->> '$.optimizer.lr' AS double), NULL) AS learning_rate,
       len(feature_columns)::int AS n_features, validation_mae, coalesce(n, 0) AS n_live, live_mae,
       if(isfinite(validation_mae), live_mae / nullif(validation_mae, 0), NULL) AS live_to_lab
FROM registry LEFT JOIN live USING (model_version)
"""


def version_head_to_head(
    spark: SparkSession,
    data_dir: str,
    old_version: str = DEFAULT_VERSION,
    new_version: str = "v2",
) -> DataFrame:
    """Compare two model versions' stored forecasts, using only the hours they have in common."""
    forecasts = read_predictions(spark, data_dir)
    return monitoring.compare_model_versions(
        forecasts, read_readings(spark, data_dir), old_version, new_version
    )


VERSION_HEAD_TO_HEAD_SQL = f"""
WITH {PAIRS_SQL}
SELECT series_id, count(*) AS n, avg(a.err) AS old_mae, avg(b.err) AS new_mae,
       count(*) FILTER (a.err < b.err) AS old_wins, count(*) FILTER (b.err < a.err) AS new_wins,
       100 * (old_mae - new_mae) / nullif(old_mae, 0) AS improvement_pct
FROM pairs a JOIN pairs b USING (series_id, ts, horizon)
WHERE horizon = 1 AND a.model_version = 'v1' AND b.model_version = 'v2' GROUP BY series_id
"""


def naive_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored forecasts with last-value and seasonal-naive (lag 24) baselines per series."""
    forecasts = read_predictions(spark, data_dir)
    return monitoring.compare_to_naive_baselines(
        forecasts, read_readings(spark, data_dir), DEFAULT_VERSION
    )


NAIVE_BASELINE_COMPARISON_SQL = f"""
WITH {PAIRS_SQL},
naive AS (
    SELECT series_id, ts, lag(consumption_mwh) OVER w AS previous,
           lag(consumption_mwh, 24) OVER w AS seasonal
    FROM readings WINDOW w AS (PARTITION BY series_id ORDER BY ts))
SELECT series_id, count(*) AS n, avg(err) AS model_mae, avg(abs(y - previous)) AS last_value_mae,
       avg(abs(y - seasonal)) AS seasonal_mae,
       100 * (least(last_value_mae, seasonal_mae) - model_mae)
           / nullif(least(last_value_mae, seasonal_mae), 0) AS gain_pct
FROM pairs JOIN naive USING (series_id, ts)
WHERE model_version = 'v1' AND horizon = 1 AND isfinite(previous) AND isfinite(seasonal)
GROUP BY series_id
"""


def events_seasonal_naive_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into an hourly series per type and backtest a seasonal-naive forecast."""
    totals = hourly_totals(read_table(spark, data_dir, EVENTS))
    series = totals.withColumnsRenamed(
        {
            "event_type": "series_id",
            "hour_start": "ts",
            "total_value": "consumption_mwh",
        }
    )
    return monitoring.backtest(series, seasonal_naive).withColumnRenamed(
        "series_id", "event_type"
    )


EVENTS_SEASONAL_NAIVE_ACCURACY_SQL = """
WITH hourly AS (
    SELECT event_type, date_trunc('hour', ts) AS hour_start, sum(value) AS y FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value) GROUP BY ALL)
SELECT event_type, count(*) AS n, avg(err) AS mae, sqrt(avg(err * err)) AS rmse,
       100 * avg(err / abs(y)) FILTER (abs(y) > 1e-6) AS mape_pct,
       100 * mae / nullif(avg(y), 0) AS nmae_pct
FROM (SELECT *, abs(y - lag(y, 24) OVER (PARTITION BY event_type ORDER BY hour_start)) AS err
      FROM hourly)
WHERE err IS NOT NULL GROUP BY event_type
"""


def series_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of live next-hour errors per series, e.g. for alert thresholds."""
    live_pairs = filter_by_model(
        pairs(spark, data_dir), DEFAULT_VERSION, NEXT_HOUR_HORIZON
    )
    return monitoring.compute_series_error_percentiles(live_pairs, 50, 90, 99)


SERIES_ERROR_PERCENTILES_SQL = f"""
WITH {PAIRS_SQL}
SELECT series_id, count(*) AS n, quantile_cont(err, 0.5) AS error_p50,
       quantile_cont(err, 0.9) AS error_p90, quantile_cont(err, 0.99) AS error_p99
FROM pairs WHERE model_version = 'v1' AND horizon = 1 GROUP BY ALL
"""
