"""Compare the backtest on random arrival times with a pure-Python simulation of every run."""

import random
from statistics import fmean

import pytest

from hourahead.operators import hindsight, ordering
from hourahead.operators.inference import seasonal_naive
from hourahead.sources.schemas import READINGS, SCALERS
from tests.compare import assert_rows
from tests.rows import at, make_dataframe

pytestmark = pytest.mark.usefixtures("spark")


def generate_random_readings(
    seed: int, step_hours: float, late_fraction: float
) -> list[tuple]:
    """Return 400 (event hour, value, arrival hour) readings. Some may arrive over a week late."""
    rng = random.Random(seed)

    def sample_delay() -> float:
        return rng.choice([0.5, 3, 30, 200]) if rng.random() < late_fraction else 0

    values = [None if rng.random() < 0.01 else rng.uniform(0, 100) for _ in range(400)]
    return [
        (n * step_hours, value, n * step_hours + sample_delay())
        for n, value in enumerate(values)
    ]


def simulate_forecast_runs(readings: list[tuple], n_runs: int) -> tuple:
    """Return due, issued and scored run counts, plus live and hindsight seasonal-naive MAE."""
    values = {hour: value for hour, value, _ in readings}
    n_due = 0
    n_issued = 0
    errors = []
    for run_time in (n + 0.25 for n in range(n_runs)):
        n_due += any(run_time - 1 < hour <= run_time for hour in values)
        live_hours = [hour for hour, _, arrival in readings if arrival <= run_time][
            -24:
        ]
        if (
            len(live_hours) < 24
            or live_hours[-1] <= run_time - 1
            or None in map(values.get, live_hours)
        ):
            continue
        n_issued += 1
        hindsight_hours = [hour for hour in values if hour <= live_hours[-1]][-24:]
        if None not in map(values.get, [*hindsight_hours, live_hours[-1] + 1]):
            errors.append(
                [
                    abs(values[live_hours[-1] + 1] - values[w[0]])
                    for w in (live_hours, hindsight_hours)
                ]
            )
    return (
        n_due,
        n_issued,
        len(errors),
        *(map(fmean, zip(*errors)) if errors else (None, None)),
    )


def test_backtest_matches_simulation_with_random_arrivals_and_split_blocks(monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_INPUT", -1)
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 50)
    monkeypatch.setattr(ordering, "SAMPLED_PER_BLOCK", 50)
    scenarios = [(1, 0), (1, 0.03), (1, 0.6), (0.25, 0.1), (3, 0.1), (1, 1)]
    series = {
        n: generate_random_readings(n, *scenario)
        for n, scenario in enumerate(scenarios)
    }
    rows = [
        (n, at(h), value, at(arrival))
        for n in series
        for h, value, arrival in series[n]
    ]
    scalers_df = make_dataframe(SCALERS, [(n, 0, 128) for n in series])
    report_df = hindsight.compare_live_to_hindsight(
        make_dataframe(READINGS, rows), scalers_df, seasonal_naive, until=at(379.25)
    )
    assert_rows(
        report_df,
        [(n, *simulate_forecast_runs(readings, 380)) for n, readings in series.items()],
    )


def test_replays_only_runs_affected_by_late_readings(monkeypatch):
    replayed_runs = []
    original_live_windows = hindsight._live_windows

    def spy_live_windows(readings_df, runs_df):
        replayed_runs.extend(runs_df.select("series_id").collect())
        return original_live_windows(readings_df, runs_df)

    monkeypatch.setattr(hindsight, "_live_windows", spy_live_windows)
    rows = [(1, at(n), float(n), at(54) if n == 50 else None) for n in range(100)]
    rows += [(2, at(n), float(n)) for n in range(100)]
    report_df = hindsight.compare_live_to_hindsight(
        make_dataframe(READINGS, rows),
        make_dataframe(SCALERS, [(1, 0, 128)]),
        seasonal_naive,
        until=at(100),
    )
    # Runs 51 to 53 miss hour 50, adding 1 to their error. Series 2 has no scaler, so isn't scored.
    assert_rows(
        report_df, [(1, 100, 76, 75, 24 + 3 / 75, 24.0), (2, 100, 77, 0, None, None)]
    )
    assert replayed_runs == [(1,)] * 3
