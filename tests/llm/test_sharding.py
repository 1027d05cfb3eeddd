"""Tests for shard assignment against a cumulative-sum reference."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hourahead.llm import queries
from hourahead.llm.sharding import assign_shards, record_size, write_shards
from tests.compare import assert_rows
from tests.llm.corpora import (
    create_documents_df,
    sample_dir,
    read_sample_rows,
    add_conflicting_columns,
)


def reference_shards(sizes: list[int], n_shards: int) -> list[tuple[int, int]]:
    offset = 0
    rows_per_shard = Counter()
    assignments = []
    for size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * sum(sizes))
        assignments.append((shard, rows_per_shard[shard]))
        rows_per_shard[shard] += 1
        offset += size
    return assignments


def test_sample_documents_manifest_matches_reference(spark, many_partitions):
    rows = sorted(read_sample_rows("documents", "sf0.01"))
    texts = {doc_id: text.encode() for doc_id, text, *_ in rows}
    sizes = [len(text) + 16 for text in texts.values()]
    expected = [
        (doc_id, size, zlib.crc32(texts[doc_id]), "bytes", *assignment, None)
        for doc_id, size, assignment in zip(texts, sizes, reference_shards(sizes, 40))
    ]
    manifest = queries.balanced_shards(spark, sample_dir("sf0.01"))
    assert_rows(manifest, expected)
    for _, n_bytes in manifest.groupBy("shard").sum("size").collect():
        assert abs(n_bytes - sum(sizes) / 40) < max(sizes)


def test_assigns_slot_to_every_edge_case_row(spark, many_partitions):
    rows = [
        (None, None),
        (None, "é"),
        (1, ""),
        *[(2, "copy")] * 30,
        (3, "x" * 1000),
        (4, "y"),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "size", "shard", "SLOT"
    )
    sharded = assign_shards(docs, 8, record_size(F.col("text")))
    assignments = reference_shards(
        [len((text or "").encode()) + 16 for _, text in rows], 8
    )
    expected = [
        (*row, *assignment, "mine") for row, assignment in zip(rows, assignments)
    ]
    assert_rows(sharded.select("doc_id", "text", "shard", "slot", "size"), expected)


def test_assigns_rows_to_first_shard_when_all_sizes_are_null(spark):
    sharded = assign_shards(
        create_documents_df(spark, [(1,), (2,)]), 4, F.col("n_chars")
    )
    assert_rows(sharded.select("doc_id", "shard", "slot"), [(1, 0, 0), (2, 0, 1)])


def test_written_shards_contain_all_rows(spark, tmp_path):
    docs = create_documents_df(spark, [(n, "text") for n in range(6)])
    write_shards(
        assign_shards(docs, 3, record_size(F.col("text"))), str(tmp_path / "shards")
    )
    second_shard = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert [(row.doc_id, row.slot) for row in second_shard.collect()] == [
        (2, 0),
        (3, 1),
    ]
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 6


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 4, F.lit(1)).collect() == []
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(create_documents_df(spark, []), 0, F.lit(1))
