"""Forecasts in MWh: scale the input window, run a forecaster and unscale the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.functions.scaling import scale_window, unscale
from hourahead.functions.times import add_hours
from hourahead.model.network import Network
from hourahead.operators.inference import (
    Forecaster,
    predict_with_series_networks,
    rollout,
    make_versioned_forecaster,
)
from hourahead.operators.ordering import (
    SERIES_BLOCK,
    assign_blocks,
    join_blocks,
    add_lookback_columns,
    expand_to_blocks,
    preceding,
)
from hourahead.operators.profiling import resample_hourly
from hourahead.operators.scalers import SCALER_COLUMNS
from hourahead.operators.windows import (
    to_blocked_actuals,
    get_finite_actuals,
    build_target_windows,
)
from hourahead.session import broadcast_if_small, materialize, get_task_count
from hourahead.settings import PER_SERIES_VERSION, WINDOW_SIZE


def forecast_column(forecaster: Forecaster) -> Column:
    """Compute ``yhat`` from a complete ``window`` and the scaler columns."""
    return unscale(forecaster(scale_window())).alias("yhat")


def output_in_mwh() -> Column:
    """Compute ``yhat`` by unscaling the network's ``output`` with the scaler columns."""
    return unscale(F.col("output")).alias("yhat")


def targets_with_scalers(
    actuals: DataFrame, scalers: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Left-join scalers to ``build_target_windows`` output; windows without one are unusable."""
    targets = build_target_windows(actuals, **extra_columns)
    with_scalers = join_blocks(targets, _colocate_scalers(actuals, scalers), how="left")
    return with_scalers.withColumn(
        "is_usable", F.col("is_usable") & F.isnotnull("data_min")
    )


def forecast_targets(targets: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Return series_id, ts, actual and yhat for the usable rows from ``targets_with_scalers``."""
    return targets.filter("is_usable").select(
        "series_id", "ts", "actual", forecast_column(forecaster)
    )


def forecast_on_hourly_grid(
    readings: DataFrame, scalers: DataFrame, forecaster: Forecaster
) -> DataFrame:
    """Forecast hourly means, only where all 24 preceding clock hours have a mean."""
    hourly = get_finite_actuals(
        resample_hourly(readings).withColumnRenamed("hour_start", "ts")
    )
    targets = targets_with_scalers(assign_blocks(hourly), scalers).filter(
        "is_contiguous"
    )
    return forecast_targets(targets, forecaster).withColumnRenamed("ts", "hour_start")


def forecast_affected_targets(
    readings: DataFrame, scalers: DataFrame, forecaster: Forecaster
) -> DataFrame:
    """Forecast only the targets that are ``touched`` or have such a reading in their window."""
    actuals = to_blocked_actuals(readings, "touched")
    targets = targets_with_scalers(
        actuals, scalers, stale=preceding("any(touched)", WINDOW_SIZE)
    )
    return forecast_targets(targets.filter("touched or stale"), forecaster)


def forecast_with_series_networks(
    readings: DataFrame, scalers: DataFrame, series_checkpoints: DataFrame
) -> DataFrame:
    """Forecast every usable target of each series that has a per-series network."""
    eligible_scalers = materialize(
        scalers.join(series_checkpoints, "series_id", "semi")
    )
    actuals = to_blocked_actuals(
        readings.join(broadcast_if_small(eligible_scalers), "series_id", "semi")
    )
    block_scalers = materialize(
        expand_to_blocks(eligible_scalers.select(*SCALER_COLUMNS), actuals)
    )
    targets = join_blocks(
        build_target_windows(actuals).filter("is_usable"), block_scalers
    )
    block_checkpoints = block_scalers.select(*SERIES_BLOCK).join(
        series_checkpoints, "series_id"
    )
    inputs = targets.select("*", scale_window())
    scored = predict_with_series_networks(
        inputs, block_checkpoints, *SCALER_COLUMNS, "ts", "actual"
    )
    return scored.select("series_id", "ts", output_in_mwh(), "actual")


def forecast_after_each(
    readings: DataFrame, scalers: DataFrame, forecaster: Forecaster
) -> DataFrame:
    """Forecast one hour ahead of every reading that completes a usable window."""
    actuals = to_blocked_actuals(readings)
    window = preceding("collect_list(actual)", WINDOW_SIZE - 1, up_to="current row")
    full_windows = add_lookback_columns(actuals, WINDOW_SIZE - 1, window=window).filter(
        f"size(window) = {WINDOW_SIZE}"
    )
    with_scalers = join_blocks(full_windows, _colocate_scalers(actuals, scalers))
    return with_scalers.select(
        "series_id", add_hours("ts", 1).alias("ts"), forecast_column(forecaster)
    )


def forecast_next_hour(
    latest_windows: DataFrame, scalers: DataFrame, forecaster: Forecaster
) -> DataFrame:
    """Forecast one hour past the end of each ready window from ``build_latest_windows``."""
    return _get_ready_windows(latest_windows, scalers).select(
        "series_id", "ts", forecast_column(forecaster)
    )


def forecast_next_hour_by_version(
    requests: DataFrame,
    checkpoints: DataFrame,
    series_checkpoints: DataFrame | None = None,
) -> DataFrame:
    """Forecast the next hour for each request, using the model named by its model_version.

    Requests are ready windows from ``build_latest_windows`` with a scaler from
    ``coalesce_scalers``. The version must be in ``checkpoints``, or may be ``own`` if
    ``series_checkpoints`` is given.
    """
    inputs = requests.select("*", add_hours("last_ts", 1).alias("ts"), scale_window())
    passthrough_columns = (
        "series_id",
        "model_version",
        "ts",
        "scaler_origin",
        "data_min",
        "data_max",
    )
    is_per_series = F.lit(series_checkpoints is not None) & (
        F.col("model_version") == PER_SERIES_VERSION
    )
    output = make_versioned_forecaster(checkpoints)(F.col("features"))
    outputs = inputs.filter(~is_per_series).select(
        *passthrough_columns, output.alias("output")
    )
    if series_checkpoints is not None:
        block_inputs, block_checkpoints = (
            df.selectExpr("*", "0L block") for df in (inputs, series_checkpoints)
        )
        outputs = outputs.union(
            predict_with_series_networks(
                block_inputs.filter(is_per_series),
                block_checkpoints,
                *passthrough_columns,
            )
        )
    return outputs.select(*passthrough_columns, output_in_mwh())


def forecast_hours_ahead(
    latest_windows: DataFrame, scalers: DataFrame, network: Network, hours: int = 24
) -> DataFrame:
    """Forecast horizons 1 to ``hours`` autoregressively, feeding each output back as input."""
    spark = latest_windows.sparkSession
    inputs = _get_ready_windows(latest_windows, scalers).repartition(
        get_task_count(latest_windows), "series_id"
    )
    rollouts = inputs.withColumn(
        "outputs", rollout(spark, network, scale_window(), hours)
    )
    steps = rollouts.select("*", F.posexplode_outer("outputs").alias("step", "output"))
    ts = add_hours("last_ts", "step + 1").alias("ts")
    return steps.select("series_id", F.expr("step + 1 as horizon"), ts, output_in_mwh())


def _colocate_scalers(actuals: DataFrame, scalers: DataFrame) -> DataFrame:
    """Return per-block scalers, co-partitioned with the windows from ``add_lookback_columns``.

    Otherwise Spark may shuffle the windows to the scalers and size the inference tasks by bytes.
    """
    block_scalers = expand_to_blocks(scalers.select(*SCALER_COLUMNS), actuals)
    return block_scalers.repartition(get_task_count(actuals), *SERIES_BLOCK)


def _get_ready_windows(latest_windows: DataFrame, scalers: DataFrame) -> DataFrame:
    ready_windows = latest_windows.filter("status = 'ready'").join(
        scalers.select(*SCALER_COLUMNS), "series_id"
    )
    return ready_windows.withColumn("ts", add_hours("last_ts", 1))
