"""Periodically calibrate per-series prediction intervals and issue them with the hourly forecast."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.operators.calibration import calibrate_margins, forecast_with_bounds
from hourahead.plans.deployment import Model
from hourahead.plans.forecasting import ensure_scalers, live_inputs
from hourahead.plans.summaries import reading_months
from hourahead.settings import RANGE_COVERAGE_PCT
from hourahead.sources.schemas import RANGE_MARGINS, RANGED_FORECASTS, READINGS
from hourahead.sources.store import Store
from hourahead.sources.tables import filter_by_model

log = logging.getLogger(__name__)


def calibrate_ranges(
    store: Store, run_at: datetime, model: Model, target_pct: int = RANGE_COVERAGE_PCT
) -> DataFrame:
    """Upsert and return each series' interval margin for ``model`` and its test split coverage.

    A series with too few validation samples gets the status ``too_few_samples`` and a null
    margin. Recalibrate after deploying new weights under the same version.
    """
    scalers = model.scalers_or(ensure_scalers(store, run_at))
    margins = calibrate_margins(
        store[READINGS].read(), scalers, model.forecaster, target_pct
    )
    metadata = {
        "model_version": model.version,
        "target_pct": target_pct,
        "calibrated_at": run_at,
    }
    all_series = reading_months(store).select("series_id").distinct()
    saved_margins = store[RANGE_MARGINS].upsert(
        all_series.join(margins, "series_id", "left")
        .fillna(0, ["n_val", "n_test"])
        .withColumn(
            "status", F.expr("if(margin is null, 'too_few_samples', 'calibrated')")
        )
        .withColumns({name: F.lit(value) for name, value in metadata.items()})
    )
    if n_uncalibrated := saved_margins.filter("margin is null").count():
        log.warning(
            "%d series are too short for a range; see %s.",
            n_uncalibrated,
            RANGE_MARGINS.name,
        )
    return saved_margins


def issue_forecasts_with_ranges(
    store: Store, run_at: datetime, model: Model
) -> DataFrame:
    """Upsert and return the next-hour forecast and its bounds for every calibrated series."""
    latest, scalers = live_inputs(store, run_at)
    margins = filter_by_model(store[RANGE_MARGINS].read(), model.version).filter(
        "margin is not null"
    )
    forecasts = forecast_with_bounds(
        latest, model.scalers_or(scalers), model.forecaster, margins
    )
    metadata_cols = {
        "model_version": F.lit(model.version),
        "generated_at": F.lit(run_at),
    }
    return store[RANGED_FORECASTS].upsert(forecasts.withColumns(metadata_cols))
