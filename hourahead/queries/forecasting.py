"""Inference queries that run saved model checkpoints on the stored readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.functions.errors import row_error_metrics
from hourahead.operators import forecasts, scoring
from hourahead.operators.assessment import spot_check_days
from hourahead.operators.hindsight import compare_live_to_hindsight
from hourahead.operators.inference import load_network
from hourahead.operators.lines import parse_export_lines, winning_lines
from hourahead.operators.scalers import fit_scalers, get_or_fit_scalers
from hourahead.operators.windows import build_latest_windows
from hourahead.plans import forecasting, ranges
from hourahead.plans.deployment import deploy_model, load_model
from hourahead.plans.evaluation import add_placeholders, forecasts_with_scores
from hourahead.plans.ingest import merge_deliveries
from hourahead.plans.training import choose_serving_models
from hourahead.queries import snapshot
from hourahead.queries.snapshot import RUN_AT, create_snapshot_store
from hourahead.session import materialize
from hourahead.settings import DEFAULT_VERSION, NEXT_HOUR_HORIZON, PER_SERIES_VERSION
from hourahead.sources import schemas
from hourahead.sources.schemas import (
    CHECKPOINTS,
    POINT_METRICS,
    PREDICTIONS,
    READINGS,
    SCALERS,
)
from hourahead.sources.tables import filter_by_model, read_table

_INPUT_TABLES = (READINGS, SCALERS, CHECKPOINTS)


def hourly_forecast_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly cycle and return the default version's next-hour forecasts with metrics."""
    store = create_snapshot_store(
        spark, data_dir, *_INPUT_TABLES, PREDICTIONS, POINT_METRICS
    )
    forecasting.run_cycle(store, RUN_AT)
    return forecasts_with_scores(store, DEFAULT_VERSION, NEXT_HOUR_HORIZON).select(
        "series_id", "ts", "yhat", "generated_at", "mae", "ape", "status"
    )


def historical_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and score forecasts for all historical readings and return them with their errors.

    Errors are computed from this run only. A target that could not be scored has null errors,
    even if the metrics table still holds an older score for it.
    """
    store = create_snapshot_store(
        spark, data_dir, *_INPUT_TABLES, PREDICTIONS, POINT_METRICS
    )
    backfilled = forecasting.backfill_and_score(
        store, RUN_AT, load_model(store)
    ).forecasts
    masked = backfilled.withColumn(
        "actual", F.when(scoring.is_mature(RUN_AT, 0), F.col("actual"))
    )
    columns = (
        *PREDICTIONS.key,
        "yhat",
        "generated_at",
        *row_error_metrics("abs_error", "ape"),
    )
    return masked.select(*columns).withColumnRenamed("abs_error", "mae")


def backfill_missing_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing forecasts without overwriting existing ones and return the new rows."""
    store = create_snapshot_store(spark, data_dir, *_INPUT_TABLES, PREDICTIONS)
    inserted = forecasting.backfill(
        store, RUN_AT, load_model(store), only_missing=True
    ).forecasts
    return inserted.select("series_id", "ts", "yhat", "generated_at")


def next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a next-hour forecast per series and add placeholder metrics pending the actuals."""
    store = create_snapshot_store(
        spark, data_dir, *_INPUT_TABLES, PREDICTIONS, POINT_METRICS
    )
    existing = store[PREDICTIONS].read()
    new_forecasts = forecasting.issue_next_hour(store, RUN_AT, load_model(store))
    add_placeholders(store, RUN_AT, new_forecasts)
    replaced = existing.join(new_forecasts, PREDICTIONS.key, "semi")
    replaced = replaced.select(*PREDICTIONS.key, F.lit(True).alias("replaced"))
    flagged = new_forecasts.join(replaced, PREDICTIONS.key, "left").fillna(
        False, "replaced"
    )
    return flagged.select(
        *PREDICTIONS.key, "yhat", "confidence", "generated_at", "replaced"
    )


def scheduled_runs_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the last four hourly runs, simulating a mid-run failure and restart of the third.

    Return every forecast with the time it was first issued and its error, if scored.
    """
    store = create_snapshot_store(spark, data_dir, *_INPUT_TABLES)
    run_times = forecasting.run_times(RUN_AT - timedelta(hours=3), RUN_AT)
    forecasting.catch_up(store, run_times[:2])
    forecasting.issue_next_hour(
        store, run_times[2], load_model(store), known_at=run_times[2]
    )
    forecasting.catch_up(store, run_times[2:])
    first_issued_at = F.col("created_at").alias("first_issued_at")
    return forecasts_with_scores(store).select(
        "series_id", "ts", "yhat", "generated_at", first_issued_at, "mae"
    )


def merge_feed_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a day's reading feed and forecast the next hour for both existing and new series."""
    store = create_snapshot_store(spark, data_dir, *_INPUT_TABLES)
    merge_deliveries(store, read_table(spark, data_dir, schemas.READING_FEED))
    new_forecasts = forecasting.issue_next_hour(
        store, RUN_AT + timedelta(days=1), load_model(store)
    )
    with_status = new_forecasts.join(store[schemas.SERIES_STATUS].read(), "series_id")
    return with_status.select("series_id", "ts", "yhat", "n_from_feed")


def gap_free_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill on a regular hourly grid, skipping targets with a gap in the preceding 24 hours."""
    readings = snapshot.read_readings(spark, data_dir)
    scalers = snapshot.scalers(spark, data_dir)
    forecaster = snapshot.forecaster(spark, data_dir)
    return forecasts.forecast_on_hourly_grid(readings, scalers, forecaster)


def per_series_model_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill forecasts for all historical readings using the per-series models."""
    readings = snapshot.read_readings(spark, data_dir)
    scalers = snapshot.scalers(spark, data_dir)
    series_checkpoints = read_table(spark, data_dir, schemas.SERIES_CHECKPOINTS)
    return forecasts.forecast_with_series_networks(
        readings, scalers, series_checkpoints
    )


def active_models_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next hour for each series with every active model version in the registry."""
    store = create_snapshot_store(
        spark, data_dir, *_INPUT_TABLES, schemas.MODEL_METADATA
    )
    return forecasting.forecast_with_active_models(store, RUN_AT)


def serving_model_next_hour(
    spark: SparkSession, data_dir: str, challenger: str = "v2"
) -> DataFrame:
    """Forecast each series' next hour with the better of its own model and a shared challenger.

    A series with too little history for the comparison uses its own model if it has one, and
    otherwise falls back to the challenger.
    """
    store = create_snapshot_store(
        spark, data_dir, *_INPUT_TABLES, schemas.SERIES_CHECKPOINTS
    )
    choose_serving_models(store, challenger)
    new_forecasts = forecasting.forecast_with_serving_models(store, RUN_AT, challenger)
    return new_forecasts.select("series_id", "model_version", "ts", "yhat")


def deploy_models_with_scalers(
    spark: SparkSession, data_dir: str, new_version: str = "v2"
) -> DataFrame:
    """Deploy a new version and per-series models alongside the default, then forecast with each.

    The new version's scalers are fitted on the archive, and the per-series models' scalers on
    the stored readings. ``scaler_origin`` indicates whether a forecast used a scaler deployed
    with its model, the saved scaler or a newly fitted one.
    """
    store = create_snapshot_store(spark, data_dir, READINGS, SCALERS)
    checkpoints = read_table(spark, data_dir, CHECKPOINTS)
    store[CHECKPOINTS].replace(filter_by_model(checkpoints, DEFAULT_VERSION))
    training_data = snapshot.archive(spark, data_dir)
    deploy_model(
        store,
        new_version,
        filter_by_model(checkpoints, new_version),
        fit_scalers(training_data),
    )
    series_checkpoints = read_table(spark, data_dir, schemas.SERIES_CHECKPOINTS)
    deploy_model(
        store,
        PER_SERIES_VERSION,
        series_checkpoints,
        fit_scalers(store[READINGS].read()),
    )
    return forecasting.forecast_with_all_models(store)


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report forecasts missed due to late-arriving data and look-ahead bias in MAE, per series."""
    readings = snapshot.read_readings(spark, data_dir)
    scalers = snapshot.scalers(spark, data_dir)
    return compare_live_to_hindsight(
        readings, scalers, snapshot.forecaster(spark, data_dir), RUN_AT
    )


def recursive_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 24 hours per series by applying the next-hour model recursively."""
    network = load_network(read_table(spark, data_dir, CHECKPOINTS), DEFAULT_VERSION)
    latest_windows = build_latest_windows(snapshot.read_readings(spark, data_dir))
    return forecasts.forecast_hours_ahead(
        latest_windows, snapshot.scalers(spark, data_dir), network
    )


def export_day_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast midnight after each complete export day and compare it with the exported value."""
    lines = read_table(spark, data_dir, schemas.EXPORT_LINES)
    export_readings = materialize(winning_lines(parse_export_lines(lines)))
    scalers = get_or_fit_scalers(read_table(spark, data_dir, SCALERS), export_readings)
    return spot_check_days(
        export_readings, scalers, snapshot.forecaster(spark, data_dir)
    )


def calibrated_forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' forecast with a prediction interval and its test-set coverage.

    Intervals are calibrated on the series' validation errors.
    """
    store = create_snapshot_store(spark, data_dir, *_INPUT_TABLES)
    model = load_model(store)
    margins = ranges.calibrate_ranges(store, RUN_AT, model)
    return margins.join(
        ranges.issue_forecasts_with_ranges(store, RUN_AT, model), "series_id"
    ).select(
        *("series_id", "n_val", "n_test", "margin", "coverage_pct"),
        *("ts", "yhat", "lower_bound", "upper_bound"),
    )


def missing_hours_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a gap-filled hourly history and return the missing hours with their imputed values."""
    history = forecasting.complete_history(
        create_snapshot_store(spark, data_dir, *_INPUT_TABLES), RUN_AT
    )
    return history.filter("status != 'measured'").selectExpr(
        "series_id",
        "ts as hour_start",
        "consumption_mwh as estimate",
        "n_estimated_inputs",
    )
