"""Tests that block-wise ordering matches a single window over the whole series."""

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourahead import session
from hourahead.operators import joins, ordering
from hourahead.operators.ordering import (
    assign_blocks,
    lagged,
    add_lookback_columns,
    add_row_numbers,
    preceding,
)
from hourahead.operators.samples import prepare_history, make_samples
from hourahead.operators.windows import count_rows_by_day, build_neighbourhood_filter
from hourahead.sources.schemas import READINGS, SCALERS
from tests.compare import assert_rows, collect_rows
from tests.plans import final_plan
from tests.rows import at, make_dataframe, make_hourly_readings

# Steps between readings in hours, from a second to several weeks.
TIME_STEPS_STRATEGY = st.lists(
    st.sampled_from([1 / 3600, 0.25, 1, 1, 1, 30, 168, 900]), max_size=70
)


def make_series_from_steps(steps_by_series):
    return [
        (series_id, at(sum(steps[: index + 1])), float(index))
        for series_id, steps in enumerate(steps_by_series)
        for index in range(len(steps))
    ]


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(TIME_STEPS_STRATEGY, max_size=6), st.sampled_from([1, 3, 24]))
def test_lookback_and_row_numbers_span_block_boundaries(spark, steps_by_series, n):
    rows = make_series_from_steps(steps_by_series)
    lookback = preceding("collect_list(consumption_mwh)", n)
    result_df = add_row_numbers(
        add_lookback_columns(
            assign_blocks(make_dataframe(READINGS, rows[::-1])), n, earlier=lookback
        )
    )
    expected = [
        (s, ts, int(index), len(steps_by_series[s]), list(range(int(index)))[-n:])
        for s, ts, index in rows
    ]
    assert_rows(
        result_df.select("series_id", "ts", "row_no", "n_rows", "earlier"), expected
    )


def test_dense_week_is_split_into_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_INPUT", 0)
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 4_000)
    dense_df = spark.range(60_000).selectExpr(
        "1L series_id", "timestamp_millis(id * 200) ts", "id"
    )
    sparse_df = spark.range(1_000).selectExpr(
        "2L series_id", "timestamp_seconds(id * 3600) ts", "id"
    )
    blocked_df = assign_blocks(dense_df.union(sparse_df))

    block_sizes = Counter(collect_rows(blocked_df.select("series_id", "block")))
    assert max(block_sizes.values()) <= 5_000
    assert sum(series_id == 2 for series_id, _ in block_sizes) == 6

    result_df = add_row_numbers(
        add_lookback_columns(blocked_df, 24, before=lagged("id", 24))
    )
    is_correct = "row_no = id and before <=> if(id >= 24, id - 24, null)"
    assert collect_rows(
        result_df.agg(F.count("*"), F.expr(f"count_if({is_correct})"))
    ) == [(61_000, 61_000)]


@pytest.mark.parametrize(
    "limit", [session.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_burst_splits_only_affected_blocks(spark, monkeypatch, limit):
    monkeypatch.setattr(session, "BROADCAST_ROWS", limit)
    monkeypatch.setattr(ordering, "SMALL_INPUT", 0)
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 4_000)
    # 100 weeks of hourly readings, with a ten-minute burst of 50,000 more in the middle.
    hourly_millis = "(id - if(id > 8400, 50000, 0)) * 3600000"
    burst_millis = "8400 * 3600000L + (id - 8400) * 12"
    ts = f"timestamp_millis(if(id between 8400 and 58400, {burst_millis}, {hourly_millis})) ts"
    blocked_df = assign_blocks(spark.range(66_800).selectExpr("1L series_id", ts, "id"))

    block_sizes = Counter(collect_rows(blocked_df.select("block")))
    assert max(block_sizes.values()) <= 5_000 and len(block_sizes) <= 100 + 168 + 30

    result_df = add_lookback_columns(blocked_df, 24, before=lagged("id", 24))
    totals_df = result_df.agg(
        F.expr("count_if(before <=> if(id >= 24, id - 24, null))")
    )
    series_windows = re.findall(
        r"Window \[(.*)\], \[series_id#\w+\], \[(\w+)#", final_plan(totals_df)
    )
    assert collect_rows(totals_df) == [(66_800,)]
    assert all(
        sort_key == "block" and "ts#" not in columns
        for columns, sort_key in series_windows
    )


def test_prepared_history_is_reusable_across_splits_with_subdivided_weeks(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "SMALL_INPUT", 0)
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 4_000)
    columns = (
        "id % 2 series_id",
        "timestamp_seconds(id * 25) ts",
        "1D * (id div 2) consumption_mwh",
    )
    history = prepare_history(spark.range(80_048).selectExpr(*columns))
    assert (
        max(
            Counter(collect_rows(history.blocked.select("series_id", "block"))).values()
        )
        <= 5_000
    )

    is_correct = (
        "sample_no = actual - 24 and window[0] = sample_no and label = actual / 40023"
    )
    for splits, n in {
        ("train", "validation", "test"): 80_000,
        ("validation",): 12_000,
    }.items():
        samples_df = make_samples(history, splits=splits)
        assert collect_rows(
            samples_df.agg(F.count("*"), F.expr(f"count_if({is_correct})"))
        ) == [(n, n)]


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_broadcast_and_shuffle_joins_return_same_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    rows = make_hourly_readings(1, [1.0] * 400) + make_hourly_readings(2, [2.0] * 3)
    readings_df = make_dataframe(READINGS, rows).select(
        "series_id", "ts", "consumption_mwh"
    )

    scalers_df = make_dataframe(SCALERS, [(1, 0.5), (3, 0.1)]).select(
        "series_id", "data_min"
    )
    assert_rows(
        joins.join_series_facts(readings_df, scalers_df),
        [(*row, 0.5) for row in rows[:400]],
    )

    keys_df = make_dataframe(READINGS, [rows[7], rows[7], rows[401], (9, at(3))])
    assert_rows(
        joins.build_key_filter(keys_df, READINGS.key)(readings_df), [rows[7], rows[401]]
    )
    assert_rows(joins.build_key_filter(keys_df.limit(0), READINGS.key)(readings_df), [])


def test_neighbourhood_filter_prunes_days_far_from_points(spark):
    weekly_rows = [(2, at(168 * week), 1.0) for week in range(100)]
    readings_df = make_dataframe(
        READINGS,
        make_hourly_readings(1, [1.0] * 2400)
        + weekly_rows
        + make_hourly_readings(3, [1.0] * 50),
    )
    points_df = make_dataframe(READINGS, [(1, at(250.5)), (2, at(168 * 50))])

    def collect_filtered_keys(**options):
        nearby_df = build_neighbourhood_filter(
            count_rows_by_day(readings_df), points_df, **options
        )(readings_df)
        return set(collect_rows(nearby_df.select("series_id", "ts")))

    nearby_keys = {(1, at(hour)) for hour in range(216, 288)} | {
        row[:2] for row in weekly_rows[26:75]
    }
    latest_keys = {(1, at(hour)) for hour in range(2376, 2400)} | {
        row[:2] for row in weekly_rows[76:]
    }
    assert collect_filtered_keys() == nearby_keys
    assert collect_filtered_keys(with_latest=True) == nearby_keys | latest_keys
