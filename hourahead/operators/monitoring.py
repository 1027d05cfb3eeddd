"""Metric tables for accuracy dashboards. ``pairs`` come from ``scoring.pair_with_actuals``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.functions import parsing
from hourahead.functions.errors import (
    expected_range,
    aggregate_error_metrics,
    row_error_metrics,
)
from hourahead.functions.times import DAY, HOUR, hour_start, local_date, add_hours
from hourahead.functions.values import (
    finite_or_null,
    improvement_pct,
    named_exprs,
    percent,
)
from hourahead.operators.inference import Forecaster
from hourahead.operators.ordering import (
    summarize_blocks,
    assign_blocks,
    join_blocks,
    lagged,
    add_lookback_columns,
)
from hourahead.operators.quantiles import (
    Quantile,
    approximate_quantiles,
    exact_quantiles,
)
from hourahead.operators.scoring import (
    MODEL_KEY,
    SERIES_MODEL_KEY,
    filter_finite_forecasts,
    look_up_actuals,
)
from hourahead.operators.windows import (
    to_blocked_actuals,
    get_finite_actuals,
    build_target_windows,
)
from hourahead.session import materialize
from hourahead.settings import EXPECTED_RANGE_FRACTION, NEXT_HOUR_HORIZON, WINDOW_SIZE
from hourahead.sources.schemas import READINGS
from hourahead.sources.tables import filter_by_model


def compute_forecast_errors(pairs: DataFrame) -> DataFrame:
    metrics = row_error_metrics("signed_error", "abs_error", "ape", "accuracy_pct")
    return pairs.select(*READINGS.key, *MODEL_KEY, "actual", "yhat", *metrics)


def aggregate_errors_by_model(pairs: DataFrame) -> DataFrame:
    """Compute error metrics per model version and horizon, weighting all pairs equally."""
    return pairs.groupBy(*MODEL_KEY).agg(
        *named_exprs(n="count(*)", n_series="count(distinct series_id)"),
        *aggregate_error_metrics(
            "mae", "mse", "rmse", "mean_actual", "mape_pct", "nmae_pct", "r2"
        ),
    )


def aggregate_errors_by_hour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*MODEL_KEY, hour_start()).agg(
        *aggregate_error_metrics("n", "mae", "rmse")
    )


def aggregate_errors_by_day(predictions: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the forecast count, percentage scored and error metrics per model and market day."""
    joined = look_up_actuals(
        predictions.withColumn("yhat", finite_or_null("yhat")), readings
    )
    return joined.groupBy(*MODEL_KEY, local_date()).agg(
        *named_exprs(n_forecasts="count(*)", n_scored="count(actual, yhat)"),
        percent("count(actual, yhat)", "count(*)").alias("scored_pct"),
        *aggregate_error_metrics("mae", "rmse", "mape_pct"),
    )


def estimate_error_quantiles(pairs: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p95 and p99 of each model's absolute percentage error, as fractions."""
    errors = pairs.select(*MODEL_KEY, *row_error_metrics("ape")).filter(
        "ape is not null"
    )
    probabilities = {"ape_p50": 0.5, "ape_p95": 0.95, "ape_p99": 0.99}
    return approximate_quantiles(errors, MODEL_KEY, "ape", probabilities, rank_error)


def compute_series_error_percentiles(pairs: DataFrame, *percentiles: int) -> DataFrame:
    """Compute ``n`` and exact, interpolated percentiles of absolute error (MWh) per series."""
    errors = pairs.select(*READINGS.key, *row_error_metrics("abs_error")).toDF(
        *READINGS.key, "value"
    )
    quantiles = {f"error_p{p}": Quantile.interpolated(p / 100) for p in percentiles}
    return exact_quantiles(materialize(errors), quantiles)


def compare_forecasts_to_actuals(
    predictions: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return all finite forecasts with match status and the min/max actual per series and model."""
    blocked = assign_blocks(
        materialize(look_up_actuals(filter_finite_forecasts(predictions), readings))
    )
    block_stats = summarize_blocks(
        blocked, SERIES_MODEL_KEY, extremes={"actual": "actual"}
    )
    status = (
        F.when(F.isnotnull("actual"), "matched")
        .when(F.col("has_reading"), "missing_value")
        .otherwise("pending")
    )
    return join_blocks(blocked, block_stats, SERIES_MODEL_KEY).select(
        *READINGS.key,
        *MODEL_KEY,
        "yhat",
        "actual",
        status.alias("status"),
        "actual_min",
        "actual_max",
    )


def compute_range_coverage(
    pairs: DataFrame, fraction: float = EXPECTED_RANGE_FRACTION
) -> DataFrame:
    """Count the actuals below, inside and above their forecast's expected range."""
    is_inside = "actual between lower_bound and upper_bound"
    counts = named_exprs(
        n="count(*)",
        n_below="count_if(actual < lower_bound)",
        n_inside=f"count_if({is_inside})",
        n_above="count_if(actual >= lower_bound and actual > upper_bound)",
        coverage_pct=f"100D * count_if({is_inside}) / count(*)",
    )
    return (
        pairs.select("*", *expected_range(fraction))
        .groupBy(*SERIES_MODEL_KEY)
        .agg(*counts)
    )


def error_sums(pairs: DataFrame, *by: str) -> DataFrame:
    """Compute partial aggregates for MAE and MAPE per model and hour (starting at ``ts``)."""
    errors = pairs.select(
        *MODEL_KEY,
        hour_start().alias("ts"),
        *by,
        *row_error_metrics("abs_error", "ape"),
    )
    sums = named_exprs(
        n="count(*)", abs_error="sum(abs_error)", n_ape="count(ape)", ape="sum(ape)"
    )
    return errors.groupBy(*MODEL_KEY, "ts", *by).agg(*sums)


def compute_trailing_24h_errors(hourly_sums: DataFrame) -> DataFrame:
    """Roll up ``error_sums`` into trailing 24-hour errors per model and hour."""
    exploded = hourly_sums.withColumn(
        "ahead", F.expr(f"explode(sequence(1L, {DAY // HOUR}))")
    )
    metrics = named_exprs(
        n="sum(n)",
        mae="sum(abs_error) / sum(n)",
        mape_pct="100 * try_divide(sum(ape), sum(n_ape))",
    )
    return exploded.groupBy(
        *MODEL_KEY, add_hours("ts", "ahead").alias("window_end")
    ).agg(*metrics)


def compare_validation_to_live_errors(
    registry: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return each registered model's hyperparameters, validation MAE and live next-hour MAE."""
    next_hour_pairs = filter_by_model(pairs, horizon=NEXT_HOUR_HORIZON)
    live_metrics = next_hour_pairs.groupBy("model_version").agg(
        *aggregate_error_metrics("n", "mae")
    )
    hyperparameters = parsing.parse_json_object(
        "hyperparameters", "hidden_size variant, optimizer variant"
    )
    learning_rate = "try_variant_get(settings.optimizer, '$.lr')"
    return (
        registry.withColumn("settings", hyperparameters)
        .join(live_metrics, "model_version", "left")
        .select(
            "model_version",
            "is_active",
            parsing.variant_as_integer("settings.hidden_size").alias("hidden_size"),
            parsing.variant_as_number(learning_rate).alias("learning_rate"),
            F.array_size("feature_columns").alias("n_features"),
            "validation_mae",
            *named_exprs(n_live="coalesce(n, 0)", live_mae="mae"),
            F.try_divide(*map(finite_or_null, ["mae", "validation_mae"])).alias(
                "live_to_lab"
            ),
        )
    )


def compare_model_versions(
    predictions: DataFrame, readings: DataFrame, old_version: str, new_version: str
) -> DataFrame:
    """Compare two versions' next-hour forecasts per series, using only targets common to both."""
    old_error = "abs(actual - old_yhat)"
    new_error = "abs(actual - new_yhat)"
    metrics = named_exprs(
        n="count(*)",
        old_mae=f"avg({old_error})",
        new_mae=f"avg({new_error})",
        old_wins=f"count_if({old_error} < {new_error})",
        new_wins=f"count_if({new_error} < {old_error})",
    )
    return (
        _select_next_hour_forecasts(predictions, old_version, "old_yhat")
        .join(
            _select_next_hour_forecasts(predictions, new_version, "new_yhat"),
            READINGS.key,
        )
        .join(get_finite_actuals(readings), READINGS.key)
        .groupBy("series_id")
        .agg(*metrics)
        .withColumn("improvement_pct", improvement_pct("old_mae", "new_mae"))
    )


def compare_to_naive_baselines(
    predictions: DataFrame, readings: DataFrame, version: str
) -> DataFrame:
    """Compare a version's next-hour MAE to the last-value and seasonal naive (lag 24) baselines."""
    baselines = {
        "last_value": lagged("actual", 1),
        "seasonal": lagged("actual", WINDOW_SIZE),
    }
    mae_exprs = {
        f"{name}_mae": f"avg(abs(actual - {name}))" for name in ("model", *baselines)
    }
    return (
        add_lookback_columns(to_blocked_actuals(readings), WINDOW_SIZE, **baselines)
        .dropna(subset=["actual", *baselines])
        .join(_select_next_hour_forecasts(predictions, version, "model"), READINGS.key)
        .groupBy("series_id")
        .agg(*named_exprs(n="count(*)", **mae_exprs))
        .withColumn(
            "gain_pct",
            improvement_pct("least(last_value_mae, seasonal_mae)", "model_mae"),
        )
    )


def backtest(readings: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Compute one-step errors per series over all history. The forecaster gets unscaled input."""
    targets = build_target_windows(to_blocked_actuals(readings)).filter(
        "is_usable and actual is not null"
    )
    return (
        targets.withColumn("yhat", forecaster(F.col("window")))
        .groupBy("series_id")
        .agg(*aggregate_error_metrics("n", "mae", "rmse", "mape_pct", "nmae_pct"))
    )


def _select_next_hour_forecasts(
    predictions: DataFrame, version: str, output_col: str
) -> DataFrame:
    forecasts = filter_finite_forecasts(
        filter_by_model(predictions, version, NEXT_HOUR_HORIZON)
    )
    return forecasts.select(*READINGS.key, F.col("yhat").alias(output_col))
