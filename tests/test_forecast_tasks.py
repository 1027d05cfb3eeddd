"""Tests that windows are scored without a shuffle and tasks are balanced across cores."""

import pytest

from hourahead import session
from hourahead.operators import forecasts
from hourahead.operators.inference import last_value
from hourahead.sources.schemas import READINGS, SCALERS
from tests.plans import count_shuffled_rows
from tests.rows import make_dataframe, make_hourly_readings, make_seasonal_load


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_after_each, forecasts.forecast_on_hourly_grid]
)
def test_windows_are_not_shuffled_with_fewer_tasks_than_partitions(
    spark, monkeypatch, forecast
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    readings_df = make_dataframe(
        READINGS, make_hourly_readings(1, make_seasonal_load(400))
    )
    scalers_df = make_dataframe(SCALERS, [(1, 0.0, 200.0)])
    assert (
        count_shuffled_rows(forecast(readings_df, scalers_df, last_value), "window")
        == 0
    )


def test_task_count_is_multiple_of_parallelism_capped_at_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    monkeypatch.setattr(session, "input_bytes", lambda df: df.count() << 20)
    assert [session.get_task_count(spark.range(n_mb)) for n_mb in (0, 3, 4, 100)] == [
        3,
        3,
        6,
        8,
    ]
