"""Tests that quantiles stay exact, with bounded work per task, over repeated narrowing passes."""

import numpy as np
import pyarrow as pa
import pytest

from hourahead.operators import quantiles
from hourahead.operators.quantiles import (
    Quantile,
    compute_summary_stats,
    exact_quantiles,
)
from tests.compare import assert_rows

RNG = np.random.default_rng(0)
SAMPLE_SERIES = [
    RNG.lognormal(size=60_001),
    np.arange(20_002.0),
    np.repeat([1.0, 2.0, 3.0, 4.0], 5_000),
    np.where(RNG.random(30_000) < 0.49, 0.0, RNG.normal(size=30_000)),
    np.append(np.zeros(9_999), RNG.random(10_001)),
    np.array([2.0, 1.0]),
    np.array([7.0]),
]


@pytest.fixture
def values(spark):
    series_ids = np.repeat(range(len(SAMPLE_SERIES)), list(map(len, SAMPLE_SERIES)))
    df = spark.createDataFrame(
        pa.table({"series_id": series_ids, "value": np.hstack(SAMPLE_SERIES)})
    )
    return df.selectExpr("*", "timestamp_seconds(0) as ts").repartition(5)


@pytest.fixture
def ranked(monkeypatch) -> list:
    """Force multiple passes with coarse sketches and capture the results of `_ranked_runs`."""
    for name, value in {"ACCURACY": 50, "MARKS": 40, "RANKED_VALUES": 100}.items():
        monkeypatch.setattr(quantiles, name, value)
    captured_dfs = []
    original_ranked_runs = quantiles._ranked_runs

    def spy_ranked_runs(*args):
        captured_dfs.append(original_ranked_runs(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(quantiles, "_ranked_runs", spy_ranked_runs)
    return captured_dfs


def test_narrowed_quartiles_are_exact_and_rank_bounded_number_of_values(values, ranked):
    expected = [
        (n, *np.quantile(series, [0.25, 0.5, 0.75]))
        for n, series in enumerate(SAMPLE_SERIES)
    ]
    assert_rows(
        compute_summary_stats(values).select("series_id", "q25", "q50", "q75"), expected
    )
    run_counts = [n for _, n in ranked[0].groupBy("series_id").count().collect()]
    assert max(run_counts) <= 3 * (quantiles.RANKED_VALUES + 2) + 4


def test_boundary_and_out_of_range_ranks(values, ranked):
    specs = {
        "low": Quantile(0.0, "0"),
        "high": Quantile(1.0, "n - 1"),
        "none": Quantile(1.0, "n"),
    }
    expected = [
        (n, len(series), min(series), max(series), None)
        for n, series in enumerate(SAMPLE_SERIES)
    ]
    assert_rows(exact_quantiles(values, specs), expected)
