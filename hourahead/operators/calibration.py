"""Prediction intervals calibrated on a model's own errors (split conformal prediction).

Given n validation errors, a new exchangeable error is at most the ceil(p * (n + 1))-th smallest
of them with probability at least p (Lei et al., 2018). That error is used as the margin. Load data
isn't always exchangeable, so actual coverage is measured on the later test split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.functions.times import add_hours
from hourahead.functions.values import named_exprs
from hourahead.operators.forecasts import forecast_next_hour, forecast_column
from hourahead.operators.inference import Forecaster
from hourahead.operators.joins import join_series_facts
from hourahead.operators.quantiles import Quantile, exact_quantiles
from hourahead.operators.samples import prepare_history, in_split, make_samples
from hourahead.operators.scalers import SCALER_COLUMNS
from hourahead.session import materialize
from hourahead.settings import RANGE_COVERAGE_PCT

# Count an error as covered if it equals the margin up to rounding, e.g. for a constant series.
_TOLERANCE = 1.000001


def calibrate_margins(
    readings: DataFrame,
    scalers: DataFrame,
    forecaster: Forecaster,
    target_pct: int = RANGE_COVERAGE_PCT,
) -> DataFrame:
    """Return n_val, n_test, ``margin`` (MWh) and test ``coverage_pct`` per series with samples.

    The last two are null if there are too few validation samples to guarantee ``target_pct``
    coverage: 90% needs 9 samples and 99% needs 99. The forecaster runs once per held-out sample,
    and no series' errors are sorted in a single task.
    """
    if not 0 < target_pct < 100:
        raise ValueError("A range covers more than 0 and less than 100 percent.")
    samples = make_samples(prepare_history(readings), splits=["validation", "test"])
    with_scalers = join_series_facts(
        samples.drop("data_min", "data_max"), scalers.select(*SCALER_COLUMNS)
    )
    abs_error = F.abs(F.col("actual") - forecast_column(forecaster)).alias("error")
    errors = materialize(
        with_scalers.select(
            "series_id", "ts", in_split("test").alias("is_test"), abs_error
        )
    )

    quantile_index_sql = f"({target_pct} * (n + 1) + 99) div 100 - 1"
    margins = exact_quantiles(
        errors.selectExpr("series_id", "ts", "if(is_test, null, error) as value"),
        {"margin": Quantile(target_pct / 100, quantile_index_sql)},
        n_test="count_if(value is null)",
    )
    margins = materialize(
        margins.selectExpr("series_id", "n as n_val", "n_test", "margin")
    )
    coverage_sql = (
        f"100D * sum(int(error <= margin * {_TOLERANCE}D)) / count(*) as coverage_pct"
    )
    test_errors = join_series_facts(errors.filter("is_test"), margins)
    return test_errors.groupBy(*margins.columns).agg(F.expr(coverage_sql))


def forecast_with_bounds(
    latest_windows: DataFrame,
    scalers: DataFrame,
    forecaster: Forecaster,
    margins: DataFrame,
) -> DataFrame:
    """Return the next-hour forecast and prediction interval for each series with a margin.

    Expects ``build_latest_windows`` output. yhat and both bounds are null unless a window is ready.
    """
    with_margins = latest_windows.join(
        margins.select("series_id", "margin"), "series_id"
    )
    forecasts = forecast_next_hour(with_margins, scalers, forecaster).drop("ts")
    bounds = named_exprs(lower_bound="yhat - margin", upper_bound="yhat + margin")
    return with_margins.join(forecasts, "series_id", "left").select(
        "series_id", add_hours("last_ts", 1).alias("ts"), "yhat", *bounds
    )
