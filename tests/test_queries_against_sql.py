"""Tests that queries return the same rows as their reference SQL."""

import inspect

import pytest

from hourahead import session
from hourahead.operators import joins, ordering
from hourahead.queries import features, ingest, monitoring, profiling, upkeep
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        monitoring.rolling_error_metrics,
        monitoring.error_spike_episodes,
        features.training_sequences,
        features.train_span_scaler_fit,
        ingest.late_data_impact,
        profiling.series_summary,
        upkeep.live_windows_after_feed,
        upkeep.rescore_after_feeds,
    ],
)
def test_large_input_code_paths_match_reference_sql(spark, odd_dir, monkeypatch, query):
    """Force the large-input code paths with seven-row blocks and no broadcasts."""
    monkeypatch.setattr(ordering, "SMALL_INPUT", 0)
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 7)
    monkeypatch.setattr(ordering, "SAMPLED_PER_BLOCK", 7)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(session, "BROADCAST_ROWS", 0)
    sql = getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL")
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
