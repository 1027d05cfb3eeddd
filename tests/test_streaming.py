"""Tests that streams recover from a mid-batch crash without losing or duplicating data."""

from itertools import takewhile

import pytest
from hourahead.sources import schemas
from hourahead.sources.schemas import (
    POINT_METRICS,
    PREDICTIONS,
    READING_FEED,
    READINGS,
    SCALERS,
)
from hourahead.sources.text_files import stream_lines
from hourahead.streaming import ingest
from tests.compare import assert_rows
from tests.failures import crash_at
from tests.plans import find_scan_ancestors, written_frames
from tests.rows import START, at


def crash_and_restart(start_stream, schema, after_writing=False):
    with crash_at(schema, after_writing):
        start_stream().awaitTermination()
    start_stream().awaitTermination()


def assert_readings_are_filtered_first(start_stream):
    """Assert that every readings scan is first filtered by time and by the micro-batch's keys."""
    with written_frames() as dfs:
        start_stream().awaitTermination()
    scans = find_scan_ancestors("readings", dfs)
    assert scans
    for ancestors in scans:
        pruning_nodes = list(
            takewhile(lambda node: node.startswith(("Filter", "Project")), ancestors)
        )
        assert (
            any(" >= " in node for node in pruning_nodes)
            and "LeftSemi" in ancestors[len(pruning_nodes)]
        )


def test_daily_aggregates_are_recomputed_when_peak_is_revised(store, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()

    def start_stream():
        return ingest.start_export_profiles(
            stream_lines(store.spark, str(folder)), store
        )

    # Synthetic export files.
    (folder / "1_2.csv").write_text(
        "header\n04.03.2025;01:00;900\n04.03.2025;02:00;3\noops\n"
    )
    start_stream().awaitTermination()
    (folder / "1_3.csv").write_text("header\n04.03.2025;01:00;1\n")
    (folder / "1_1.csv").write_text("header\n04.03.2025;02:00;800\n")
    crash_and_restart(start_stream, schemas.DAILY_LOAD)
    assert_rows(
        store[schemas.DAILY_LOAD].read(), [(1, START.date(), 2, 2.0, 3.0, 2, 1.0, 1)]
    )
    assert store[schemas.QUARANTINED_EXPORT_LINES].read().count() == 1
