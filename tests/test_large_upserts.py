"""Tests that reads avoid a full-table shuffle after an upsert with too many keys to broadcast."""

from hourahead.operators import joins
from hourahead.sources import store as store_module
from hourahead.sources.schemas import READINGS
from tests.compare import assert_rows
from tests.plans import count_shuffled_rows, no_automatic_broadcasts
from tests.rows import make_dataframe, make_hourly_readings, make_seasonal_load

EXISTING_ROWS = make_hourly_readings(
    1, make_seasonal_load(1000)
) + make_hourly_readings(2, make_seasonal_load(1000))
UPDATED_ROWS = [(series_id, ts, -1.0) for series_id, ts, _ in EXISTING_ROWS[::20]]


def assert_rows_and_shuffle_limit(table, row_filter, expected, max_shuffled_rows):
    with no_automatic_broadcasts():
        df = table.read(row_filter).select(*READINGS.key, "consumption_mwh")
        assert count_shuffled_rows(df, "consumption_mwh") <= max_shuffled_rows
    assert_rows(df, expected)


def test_large_layer_shuffle_is_proportional_to_updated_rows(store, monkeypatch):
    monkeypatch.setattr(store_module, "SMALL_LAYERS", 0)
    store[READINGS].rewrite(make_dataframe(READINGS, EXISTING_ROWS))
    store[READINGS].upsert(make_dataframe(READINGS, UPDATED_ROWS))
    expected = {row[:2]: row for row in EXISTING_ROWS + UPDATED_ROWS}.values()
    assert_rows_and_shuffle_limit(
        store[READINGS], None, expected, 2 * len(UPDATED_ROWS)
    )


def test_large_key_lookup_shuffle_is_proportional_to_matching_rows(store, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    store[READINGS].upsert(make_dataframe(READINGS, EXISTING_ROWS))
    key_filter = joins.build_key_filter(
        make_dataframe(READINGS, UPDATED_ROWS), READINGS.key
    )
    assert_rows_and_shuffle_limit(
        store[READINGS], key_filter, EXISTING_ROWS[::20], 2 * len(UPDATED_ROWS)
    )
