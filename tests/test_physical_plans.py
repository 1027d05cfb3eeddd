"""The plan shapes that scaling depends on."""

import re

import pytest

from hourahead.operators import ordering
from hourahead.queries import features, forecasting, monitoring, profiling
from hourahead.sources.schemas import READINGS
from hourahead.sources.tables import filter_by_time_range
from tests.plans import final_plan, find_scan_ancestors, written_frames
from tests.rows import at, make_dataframe, make_hourly_readings, make_seasonal_load

TS_PUSHDOWN_PATTERN = re.compile(r"PushedFilters: \[.*GreaterThanOrEqual\(ts")
NETWORK_QUERIES = [
    forecasting.gap_free_backfill,
    forecasting.active_models_next_hour,
    forecasting.recursive_day_ahead_forecast,
    forecasting.export_day_spot_check,
]
ORDERED_QUERIES = [
    features.training_sequences,
    features.shuffled_training_batches,
    monitoring.rolling_error_metrics,
    monitoring.error_spike_episodes,
    profiling.series_summary,
]


@pytest.mark.parametrize("query", NETWORK_QUERIES)
def test_networks_run_once_and_on_arrow_batches(spark, odd_dir, query):
    with written_frames() as frames:
        frames.append(query(spark, odd_dir))
    plan = "".join(map(final_plan, frames))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_ordering_needs_no_single_task_no_cross_join_and_no_python(
    spark, odd_dir, query
):
    plan = final_plan(query(spark, odd_dir))
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan)


def test_windows_scan_and_shuffle_the_readings_once(spark, odd_dir):
    plan = final_plan(features.backfill_windows(spark, odd_dir))
    assert plan.count("FileScan") == 1
    assert "ReusedExchange" in plan
    assert "Exchange" not in plan[: plan.index("Union")]


@pytest.mark.parametrize("query", [profiling.latest_24_readings])
def test_top_rows_are_limited_before_the_shuffle(spark, odd_dir, query):
    assert re.search(r"WindowGroupLimit .* Partial", final_plan(query(spark, odd_dir)))


def test_a_range_scan_pushes_its_bounds_down_and_reads_three_columns(spark, odd_dir):
    plan = final_plan(profiling.readings_range_scan(spark, odd_dir))
    assert TS_PUSHDOWN_PATTERN.search(plan)
    assert (
        "ReadSchema: struct<series_id:bigint,ts:timestamp,consumption_mwh:double>"
        in plan
    )


def test_a_small_upsert_neither_shuffles_the_table_nor_blocks_filters(store):
    store[READINGS].replace(
        make_dataframe(READINGS, make_hourly_readings(1, make_seasonal_load(2000)))
    )
    store[READINGS].upsert(
        make_dataframe(READINGS, make_hourly_readings(1, [1.0], first=9))
    )
    plan = final_plan(filter_by_time_range(store[READINGS].read(), at(5)))
    assert "hashpartitioning" not in plan
    assert len(TS_PUSHDOWN_PATTERN.findall(plan)) == plan.count("FileScan")


@pytest.mark.parametrize(
    ("query", "n_scans"),
    [
        (monitoring.forecast_vs_actual, 1),
        (features.training_sequences, 1),
        (forecasting.per_series_model_backfill, 3),
    ],
)
def test_the_readings_are_scanned_no_more_than_needed(spark, odd_dir, query, n_scans):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    with written_frames() as frames:
        frames.append(query(spark, odd_dir))
    assert "".join(map(final_plan, frames)).count("/readings.parquet") == n_scans


@pytest.mark.parametrize(
    "query",
    [features.training_sequences, features.shuffled_training_batches],
)
def test_samples_scan_a_large_input_twice(spark, odd_dir, monkeypatch, query):
    monkeypatch.setattr(ordering, "SMALL_INPUT", 0)
    test_the_readings_are_scanned_no_more_than_needed(spark, odd_dir, query, 2)


def test_a_backfill_returns_its_errors_without_another_join(spark, odd_dir):
    plan = final_plan(forecasting.historical_backfill(spark, odd_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_a_cycle_fits_scalers_once(spark, odd_dir):
    with written_frames() as frames:
        forecasting.hourly_forecast_cycle(spark, odd_dir)
    fits = [rows for rows in frames if "fitted_at" in rows.columns]
    assert len(find_scan_ancestors("readings.parquet", fits)) == 1


def test_a_rewrite_sorts_by_columns_and_computes_nothing_in_its_comparisons(store):
    with written_frames() as frames:
        store[READINGS].rewrite(
            make_dataframe(READINGS, make_hourly_readings(1, make_seasonal_load(50)))
        )
    (order,) = re.findall(r"Sort \[(.*?)\]", final_plan(*frames))
    assert "(" not in order
    on_disk = store.spark.read.parquet(*store[READINGS].read().inputFiles())
    assert on_disk.columns == list(READINGS.types)
