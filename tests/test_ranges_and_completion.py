"""Check prediction intervals and imputation against pure-Python and hand-computed results."""

from collections import defaultdict
from statistics import fmean

import pytest
from hourahead.operators.calibration import calibrate_margins
from hourahead.operators.inference import last_value
from hourahead.plans.deployment import Model
from hourahead.plans.ranges import calibrate_ranges, issue_forecasts_with_ranges
from hourahead.queries.forecasting import (
    calibrated_forecast_ranges,
    missing_hours_estimation,
)
from hourahead.sources import schemas
from hourahead.sources.schemas import READINGS, SCALERS
from tests import brute_force as plain
from tests.brute_force import HOUR, finite
from tests.compare import assert_rows
from tests.rows import NAN, at, make_dataframe, make_hourly_readings, make_seasonal_load


def compute_expected_completion(
    points: list, checkpoint: dict, scaler: tuple
) -> list[tuple]:
    """Return (ts, value, status, n_estimated_inputs) for each hour of a series after imputation."""
    values_by_hour = defaultdict(list)
    for ts, value in points:
        values_by_hour[ts.replace(minute=0, second=0, microsecond=0)] += [
            value
        ] * finite(value)
    rows, last_hour = [], max(values_by_hour)
    ts = min(
        (hour for hour, values in values_by_hour.items() if values),
        default=last_hour + HOUR,
    )
    while ts <= last_hour:
        window = [value for _, value, *_ in rows[-24:] if value is not None]
        if values_by_hour[ts]:
            rows.append((ts, fmean(values_by_hour[ts]), "measured", None))
        elif len(window) == 24:
            n_estimated = sum(row[2] == "estimated" for row in rows[-24:])
            rows.append(
                (
                    ts,
                    plain.forecast(checkpoint, window, scaler),
                    "estimated",
                    n_estimated,
                )
            )
        else:
            rows.append((ts, None, "empty", None))
        ts += HOUR
    return rows


def test_missing_hours_estimation(spark, data_dir):
    tables = plain.load_snapshot(data_dir)
    expected = [
        (s, ts, value, n_estimated)
        for s, points in tables.series.items()
        for ts, value, status, n_estimated in compute_expected_completion(
            points, tables.shared["v1"], tables.scaler(s)
        )
        if status != "measured"
    ]
    assert any(n_estimated for *_, n_estimated in expected)
    assert_rows(missing_hours_estimation(spark, data_dir), expected)


def test_calibrated_forecast_ranges(spark, data_dir):
    tables = plain.load_snapshot(data_dir)
    expected = []
    for series_id, points in tables.series.items():
        scaler, (_, validation, test) = tables.scaler(series_id), plain.split_samples(
            points
        )
        if len(validation) < 9:
            continue
        errors = [
            abs(y - tables.v1(window, scaler)) for _, y, window in validation + test
        ]
        margin = sorted(errors[: len(validation)])[
            -(-9 * (len(validation) + 1) // 10) - 1
        ]
        coverage = 100 * fmean(
            error <= margin * 1.000001 for error in errors[len(validation) :]
        )
        forecast_and_bounds = [None] * 3
        if window := plain.latest_window(points):
            forecast_and_bounds = [
                tables.v1(window, scaler) + sign * margin for sign in (0, -1, 1)
            ]
        split_sizes = len(validation), len(test)
        expected.append(
            (
                series_id,
                *split_sizes,
                margin,
                coverage,
                points[-1][0] + HOUR,
                *forecast_and_bounds,
            )
        )
    assert expected
    assert_rows(calibrated_forecast_ranges(spark, data_dir), expected)


def test_calibration_stores_margins_and_reports_short_series(store):
    # The last-value forecast has errors of 1 to 9 in validation and 5 to 13 in the test split.
    steps = [0] * 66 + [*range(1, 10), *range(5, 14)]
    values = [float(sum(steps[: n + 1])) for n in range(len(steps))]
    rows = (
        make_hourly_readings(1, values)
        + make_hourly_readings(2, [*values, NAN])
        + make_hourly_readings(3, make_seasonal_load(60))
        + make_hourly_readings(4, [NAN])
    )
    store[READINGS].replace(make_dataframe(READINGS, rows))
    model = Model("v1", last_value)

    calibrate_ranges(store, at(90), model)
    metadata_columns = "model_version", "target_pct", "calibrated_at"
    margins_df = store[schemas.RANGE_MARGINS].read().drop(*metadata_columns)
    short_series_rows = [
        (3, "too_few_samples", 5, 6, None, None),
        (4, "too_few_samples", 0, 0, None, None),
    ]
    assert_rows(
        margins_df,
        [(n, "calibrated", 9, 9, 9.0, 500 / 9) for n in (1, 2)] + short_series_rows,
    )

    calibrate_ranges(store, at(91), model, target_pct=50)
    issue_forecasts_with_ranges(store, at(92), model)
    forecasts_df = (
        store[schemas.RANGED_FORECASTS]
        .read()
        .filter("series_id < 3")
        .drop("model_version")
    )
    expected = [(1, at(84), 126.0, 121.0, 131.0), (2, at(85), None, None, None)]
    assert_rows(forecasts_df, [(*row, at(92)) for row in expected])


def test_calibration_handles_empty_input_and_rejects_invalid_coverage(store):
    assert calibrate_ranges(store, at(0), Model("v1", last_value)).isEmpty()
    with pytest.raises(ValueError, match="percent"):
        calibrate_margins(
            make_dataframe(READINGS, []),
            make_dataframe(SCALERS, []),
            last_value,
            target_pct=100,
        )
