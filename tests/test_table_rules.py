"""Tests that the model registry and metrics tables reject invalid rows on every write path."""

import json

import pytest
from pyspark.sql import functions as F

from hourahead.operators import rules
from hourahead.plans.ingest import insert_rows
from hourahead.sources.schemas import MODEL_METADATA, POINT_METRICS
from tests.compare import assert_rows, collect_rows
from tests.plans import final_plan, written_frames
from tests.rows import START, at, make_dataframe


def refused(store, schema) -> list[tuple]:
    rejected_rows = collect_rows(store[schema.refused].read())
    return [
        (json.loads(row_json).get("model_version"), reason, n)
        for row_json, reason, n in rejected_rows
    ]


def test_upsert_quarantines_invalid_registry_rows(store):
    too_long = "ğ" * 51
    rows = [
        ("a", "lstm"),
        ("a", "lstm"),
        (None, "lstm"),
        ("b", None),
        (too_long[:50], "lstm"),
    ]
    rows += [(too_long, "lstm"), ("c", too_long), ("d", "lstm", too_long)]
    store[MODEL_METADATA].upsert(make_dataframe(MODEL_METADATA, rows))
    assert_rows(
        store[MODEL_METADATA].read().select("model_version"), [("a",), (too_long[:50],)]
    )
    expected = [("a", "duplicate", 1), (None, "null_key", 1), ("b", "null_type", 1)]
    expected += [(version, "too_long", 1) for version in (too_long, "c", "d")]
    assert_rows(refused(store, MODEL_METADATA), expected)


def test_rewrite_with_only_invalid_metrics_leaves_table_empty(store):
    rows = [(1, None, "v1", 1), (1, None, "v1", 1), (1, START, "v" * 51, 1)]
    store[POINT_METRICS].rewrite(
        make_dataframe(POINT_METRICS, rows), keep=["created_at"]
    )
    assert store[POINT_METRICS].read().isEmpty()
    assert_rows(
        refused(store, POINT_METRICS),
        [("v1", "null_key", 2), ("v" * 51, "too_long", 1)],
    )


@pytest.mark.parametrize("write", ["upsert", "rewrite"])
def test_valid_rows_are_written_once_and_validated_without_sort(
    store, monkeypatch, write
):
    df = make_dataframe(POINT_METRICS, [(1, at(100 * n), "v1", 1) for n in range(30)])
    validation_dfs = []
    original_count = type(df).count
    monkeypatch.setattr(
        type(df),
        "count",
        lambda self: validation_dfs.append(self) or original_count(self),
    )
    with written_frames() as dfs:
        getattr(store[POINT_METRICS], write)(df)
    (write_plan,), (validation_plan,) = map(final_plan, dfs), map(
        final_plan, validation_dfs
    )
    assert (
        "Window" not in write_plan + validation_plan and "Sort" not in validation_plan
    )
    assert not store[POINT_METRICS.refused].exists()


def test_rewrite_deduplicates_by_key_and_preserves_other_existing_rows(store):
    store[POINT_METRICS].rewrite(
        make_dataframe(POINT_METRICS, [(n, START, "v1", 1, 0.0) for n in (1, 2)])
    )
    incoming_rows = [(1, START, "v1", 1, 5.0)] * 3 + [
        (3, START, "v1", 1, 6.0),
        (3, START, None, 1),
    ]
    store[POINT_METRICS].rewrite(
        make_dataframe(POINT_METRICS, incoming_rows), keep=["created_at"]
    )
    stored_df = store[POINT_METRICS].read().select("series_id", "mae")
    assert_rows(stored_df, [(1, 5.0), (2, 0.0), (3, 6.0)])
    assert_rows(
        refused(store, POINT_METRICS), [("v1", "duplicate", 2), (None, "null_key", 1)]
    )


def test_skewed_key_is_validated_without_window_function(spark):
    df = make_dataframe(
        POINT_METRICS, [(1, START, "v1", 1, float(n)) for n in range(500)]
    )
    counts_df = (
        rules.validate_rows(df, POINT_METRICS).groupBy("verdict").agg(F.sum("copies"))
    )
    assert_rows(counts_df, [("accepted", 1), ("duplicate", 499)])
    assert "Window" not in final_plan(counts_df)


def test_insert_accepts_first_valid_row_per_key_and_none_on_rerun(store):
    store[MODEL_METADATA].put(
        {"model_version": "v1", "model_type": "old", "created_at": START}
    )
    rows = [(1, "v1", "new"), (2, "V1", None), (3, "V1", "first"), (3, "V1", "first")]
    rows += [(4, "V1", "later"), (5, "", "lstm")]
    incoming_df = store.spark.createDataFrame(
        rows, "place int, model_version string, model_type string"
    )

    result_df = insert_rows(store, MODEL_METADATA, incoming_df, "place", at(1))
    expected = [(1, "duplicate"), (2, "null_type"), (3, "accepted"), (3, "duplicate")]
    expected += [(4, "duplicate"), (5, "accepted")]
    assert_rows(
        result_df.select("place", "verdict", "copies"), [(*row, 1) for row in expected]
    )
    rerun_df = insert_rows(store, MODEL_METADATA, incoming_df, "place", at(2))
    assert rerun_df.filter("verdict = 'accepted'").isEmpty()

    columns = (
        "model_version",
        "model_type",
        "created_at",
        "target_variable",
        "is_active",
    )
    stored_rows = [("v1", "old", START), ("V1", "first", at(1)), ("", "lstm", at(1))]
    defaults = "consumption_mwh", True
    assert_rows(
        store[MODEL_METADATA].read().select(*columns),
        [row + defaults for row in stored_rows],
    )
    assert ("V1", "null_type", 1) in refused(store, MODEL_METADATA)


def test_insert_deduplicates_metrics_and_does_not_overwrite_existing_rows(store):
    existing_row = (1, at(0), "v1", 1, 5.0)
    new_row = (1, at(1), "v1", 1, None)
    store[POINT_METRICS].upsert(make_dataframe(POINT_METRICS, [existing_row]))
    incoming_df = make_dataframe(
        POINT_METRICS, [existing_row[:4], new_row, new_row]
    ).selectExpr("*", "0 as place")
    result_df = insert_rows(store, POINT_METRICS, incoming_df, "place", START)
    expected = [
        (at(0), "duplicate", 1),
        (at(1), "accepted", 1),
        (at(1), "duplicate", 1),
    ]
    assert_rows(result_df.select("ts", "verdict", "copies"), expected)
    assert_rows(
        store[POINT_METRICS].read().select(*POINT_METRICS.key, "mae"),
        [existing_row, new_row],
    )
