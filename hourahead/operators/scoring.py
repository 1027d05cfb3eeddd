"""Join forecasts to actuals and compute error metrics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.functions.errors import aggregate_error_metrics, row_error_metrics
from hourahead.functions.times import add_hours, week_start
from hourahead.functions.values import is_finite, named_exprs
from hourahead.operators.joins import join_series_facts
from hourahead.operators.ordering import top_n_per_group
from hourahead.operators.windows import to_actuals, get_finite_actuals
from hourahead.session import materialize
from hourahead.settings import SCORING_WAIT_MINUTES
from hourahead.sources.schemas import POINT_METRICS, PREDICTIONS, READINGS
from hourahead.sources.tables import filter_by_model

MODEL_KEY = ["model_version", "horizon"]
SERIES_MODEL_KEY = ["series_id", *MODEL_KEY]

_POINT_PERIOD = {"period_start": "ts", "period_end": "ts"}


def filter_finite_forecasts(predictions: DataFrame) -> DataFrame:
    return predictions.filter(is_finite("yhat")).select(*PREDICTIONS.key, "yhat")


def pair_with_actuals(predictions: DataFrame, readings: DataFrame) -> DataFrame:
    """Inner join finite forecasts to finite actuals on series and target time."""
    return filter_finite_forecasts(predictions).join(
        get_finite_actuals(readings), READINGS.key
    )


def look_up_actuals(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Left join readings to add ``actual`` (null unless finite) and the ``has_reading`` flag."""
    actuals = to_actuals(readings).withColumn("has_reading", F.lit(True))
    return df.join(actuals, READINGS.key, "left").fillna(False, "has_reading")


def is_mature(run_at: datetime, wait_minutes: int = SCORING_WAIT_MINUTES) -> Column:
    """Return whether ``ts`` is old enough for its reading to be scored."""
    return F.col("ts") <= F.lit(run_at - timedelta(minutes=wait_minutes))


def build_pending_metrics(
    forecasts: DataFrame, metrics: DataFrame, run_at: datetime
) -> DataFrame:
    """Build a pending metric row for each forecast that has no row in ``metrics``."""
    missing_keys = forecasts.select(*POINT_METRICS.key).join(
        metrics, POINT_METRICS.key, "anti"
    )
    pending = missing_keys.select("*", *named_exprs(**_POINT_PERIOD))
    return POINT_METRICS.conform(pending.withColumn("created_at", F.lit(run_at)))


def build_scored_metrics(pairs: DataFrame, run_at: datetime) -> DataFrame:
    """Build a scored metric row for each forecast/actual pair, treating it as a new insert."""
    metric_exprs = named_exprs(
        mae="abs_error", rmse="abs_error", n="1L", **_POINT_PERIOD
    )
    scores = pairs.select(*POINT_METRICS.key, *row_error_metrics("abs_error", "ape"))
    return POINT_METRICS.conform(
        scores.select("*", *metric_exprs, F.lit(run_at).alias("created_at"))
    )


def build_metric_upserts(
    pairs: DataFrame, metrics: DataFrame, run_at: datetime
) -> DataFrame:
    """Return the scored metric rows that are new or differ from those in ``metrics``.

    Updated rows keep their original ``created_at``.
    """
    score = F.struct("mae", "rmse", "ape", "r2", "n", "period_start", "period_end")
    existing = metrics.select(
        *POINT_METRICS.key, F.expr("created_at since"), score.alias("stored")
    )
    return (
        build_scored_metrics(pairs, run_at)
        .join(existing, POINT_METRICS.key, "left")
        .filter(~score.eqNullSafe(F.col("stored")))
        .withColumn("created_at", F.coalesce("since", "created_at"))
        .select(*POINT_METRICS.types)
    )


def summarize_pending_backlog(
    metrics: DataFrame, predictions: DataFrame, readings: DataFrame, run_at: datetime
) -> DataFrame:
    """Count each model's pending metric rows by the first reason that blocks scoring."""
    pending = metrics.filter(F.isnull("n")).select(*POINT_METRICS.key)
    with_forecasts = pending.join(
        filter_finite_forecasts(predictions), POINT_METRICS.key, "left"
    )
    reason = (
        F.when(F.isnull("yhat"), "no_forecast")
        .when(~is_mature(run_at), "not_due")
        .when(~F.col("has_reading"), "no_reading")
        .when(F.isnull("actual"), "missing_value")
        .otherwise("ready")
    )
    return (
        look_up_actuals(with_forecasts, readings)
        .groupBy(*MODEL_KEY, reason.alias("reason"))
        .agg(
            F.count("*").alias("n_pending"),
            F.count_distinct("series_id").alias("n_series"),
            F.min("ts").alias("oldest_ts"),
        )
    )


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the most recently generated forecast for each series and model version.

    Ties are broken by latest target time, then by smallest horizon.
    """
    order_by = "generated_at desc, ts desc, horizon"
    return top_n_per_group(predictions, ["series_id", "model_version"], order_by)


def compute_latest_period_metrics(
    predictions: DataFrame, readings: DataFrame, version: str
) -> DataFrame:
    """Compute error metrics over the one-horizon period ending at each series' latest forecast."""
    forecasts = filter_by_model(predictions, version)
    period_start = add_hours("ts", "-bigint(horizon)").alias("period_start")
    period_exprs = named_exprs(period_horizon="horizon", period_end="ts")
    periods = materialize(
        get_latest_predictions(forecasts).select(
            "series_id", period_start, *period_exprs
        )
    )
    return (
        join_series_facts(filter_finite_forecasts(forecasts), periods)
        .filter("horizon = period_horizon and ts between period_start and period_end")
        .join(get_finite_actuals(readings), READINGS.key)
        .groupBy(*SERIES_MODEL_KEY, "period_start", "period_end")
        .agg(*aggregate_error_metrics("n", "mae", "rmse", "mean_actual", "mape_pct"))
    )


def compute_weekly_metrics(pairs: DataFrame) -> DataFrame:
    """Compute error metrics per series, model and UTC week."""
    return pairs.groupBy(*SERIES_MODEL_KEY, week_start()).agg(
        *named_exprs(period_start="min(ts)", period_end="max(ts)"),
        *aggregate_error_metrics("n", "mae", "rmse", "mape_pct", "r2"),
    )
