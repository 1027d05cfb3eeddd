"""Tests that key pre-filtering loses no rows and has no false negatives."""

import pytest

from hourahead.operators import sieve
from tests.compare import assert_rows


@pytest.mark.parametrize(
    "most_blocks", [1000, 5, 1], ids=["roomy", "crowded", "overfull"]
)
def test_anti_join_keys_matches_native_anti_join(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(sieve, "BROADCAST_ROWS", most_blocks)
    df = spark.range(4000).selectExpr("nullif(id div 2, 7) as key", "id")
    keys_df = spark.range(400).selectExpr("int(nullif(id div 2 * 9, 18)) as key")
    expected = df.join(keys_df, "key", "anti").collect()
    assert_rows(sieve.anti_join_keys(df, keys_df, ["key"]), map(tuple, expected))


def test_false_positive_rate_is_low(spark):
    candidate_df, unmatched_df = sieve.split_by_candidate_keys(
        spark.range(50_000), spark.range(0, 50_000, 10), ["id"]
    )
    assert 5000 <= candidate_df.count() == 50_000 - unmatched_df.count() < 5500
