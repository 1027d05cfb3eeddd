"""Tests that keys spread over time produce a few range predicates that skip the largest gaps."""

from hourahead.operators.joins import build_key_filter
from hourahead.sources.schemas import READINGS
from tests.compare import assert_rows
from tests.rows import at, make_dataframe


def test_key_filter_merges_forty_months_into_eight_ranges(store):
    rows = [(n % 3, at(31 * 24 * n), 1.0) for n in range(100)]
    lookup_rows = rows[:20] + rows[80:]
    store[READINGS].upsert(make_dataframe(READINGS, rows))
    matched_df = store[READINGS].read(
        build_key_filter(make_dataframe(READINGS, lookup_rows), READINGS.key)
    )
    assert_rows(matched_df.select(*READINGS.key, "consumption_mwh"), lookup_rows)
    range_predicate = (
        matched_df._jdf.queryExecution().analyzed().left().condition().sql()
    )
    assert range_predicate.count(" OR ") == 7
    assert store[READINGS].read().filter(range_predicate).count() == len(lookup_rows)
