"""Tests for near-duplicate detection and connected components against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations, pairwise

from hourahead.llm import minhash, queries
from hourahead.llm.components import connected_components
from hourahead.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.compare import assert_rows
from tests.llm import plain
from tests.llm.corpora import (
    create_documents_df,
    random_text,
    random_words,
    sample_dir,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

PAIRS_SCHEMA = "low long, high long, low_shingles long"
MAX_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def mutate_words(words: list[str], n_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"{word}{seed}" if i in positions else word for i, word in enumerate(words)
    )


def test_sample_document_components_match_reference(spark):
    expected = plain.find_near_duplicates(read_sample_rows("documents"), 2)
    assert_rows(queries.near_duplicates(spark, sample_dir()), expected)


def test_finds_near_threshold_and_transitive_duplicates(spark, monkeypatch):
    monkeypatch.setattr(minhash, "LANE_ROWS", 8)
    base_words = random_words("base", 120)
    chain_words = random_words("chain", 400)
    texts = [mutate_words(base_words, 1 + n % 3, n) for n in range(150)]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    ids = random.Random(0).sample(range(-1000, 1000), len(texts))
    rows = list(zip(ids, texts))
    assert_rows(
        near_duplicate_components(create_documents_df(spark, rows)),
        plain.find_near_duplicates(rows, 5),
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_verify = minhash._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(minhash, "_verified", verify_spy)
    base_words = random_words("base", 200)
    docs = create_documents_df(
        spark, [(n, mutate_words(base_words, 1, n % 1000)) for n in range(2000)]
    )
    assert_rows(
        near_duplicate_components(docs).groupBy("component_id").count(), [(0, 2000)]
    )
    assert sum(pair_counts) < 10_000


def test_shared_template_does_not_cause_quadratic_comparisons(spark, monkeypatch):
    compared_pairs = []
    original_verify = minhash._verified

    def verify_spy(pairs, *args):
        compared_pairs.extend(pairs.select("low", "high").collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(minhash, "_verified", verify_spy)
    # The template makes any two pages 77% similar. The near duplicates also share most of an
    # earlier page's unique text.
    template = random_text("template", 780)
    pair_counts = []
    duplicates = [
        (1000 + n, f"{template} {random_text(n, 90)} {random_text(f'own{n}', 25)}")
        for n in (0, 99, 250)
    ]
    for n_pages in (300, 600):
        compared_pairs.clear()
        rows = [(n, f"{template} {random_text(n, 115)}") for n in range(n_pages)]
        result_df = near_duplicate_components(
            create_documents_df(spark, rows + duplicates)
        ).filter("not kept")
        assert_rows(
            result_df.select("doc_id", "component_id"),
            [(n, n - 1000) for n, _ in duplicates],
        )
        assert len(compared_pairs) == len(set(compared_pairs))
        pair_counts.append(len(compared_pairs))
    assert pair_counts[1] < 2.5 * pair_counts[0]


def test_blocking_limits_text_replication_and_pivot_skew(spark):
    dense_pairs = [(low, high, 1000) for low, high in combinations(range(300), 2)]
    star_pairs = [(1000, high, 1000) for high in range(1001, 6001)]
    rows = minhash._group_pairs_into_blocks(
        table(spark, PAIRS_SCHEMA, dense_pairs + star_pairs)
    ).collect()
    assert (
        sorted(tuple(pair) for row in rows for pair in row.pairs or [])
        == dense_pairs + star_pairs
    )
    assert sum(row.id < 300 for row in rows) < len(dense_pairs) / 10
    assert max(Counter(row.block for row in rows).values()) < 2 * minhash.LANE_ROWS


def test_block_verification_matches_pairwise_reference(spark, monkeypatch):
    monkeypatch.setattr(minhash, "LANE_ROWS", 8)
    monkeypatch.setattr(minhash, "TILE_SHINGLES", 500)
    base_words = random_words("base", 120)
    rows = [(n, mutate_words(base_words, 1 + n % 2, n)) for n in range(40)]
    expected = [
        (
            a[0],
            b[0],
            116,
            not all(is_kept for *_, is_kept in plain.find_near_duplicates([a, b], 5)),
        )
        for a, b in combinations(rows, 2)
    ]
    assert {is_duplicate for *_, is_duplicate in expected} == {True, False}
    pairs = table(spark, PAIRS_SCHEMA, [row[:3] for row in expected])
    texts = table(spark, "id long, text string", rows)
    # Use a tiny batch size so that every block spans multiple Arrow batches.
    spark.conf.set(MAX_BATCH_ROWS_KEY, 3)
    try:
        assert_rows(minhash._verified(pairs, texts, MinHashConfig()), expected)
    finally:
        spark.conf.unset(MAX_BATCH_ROWS_KEY)


def test_edge_case_texts(spark):
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE ",
        "É",
        "é",
        "a b",
        "a\tb",
        "b a",
        "a b a b a",
    ]
    texts += ["1 2 3 4 5", "1 2 3 4 5 6", "7 8 9 10", "7 8 9 10 11"]
    texts += [random_text("long", 50_000), random_text("long", 45_000)]
    texts += [
        random_text(width, width + n) for width in (1024, 4096) for n in (-60, 60)
    ]
    rows = list(enumerate(texts))
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "n_shingles", "component_id", "kept"
    )
    result_df = near_duplicate_components(docs, MinHashConfig(shingle_words=2))
    assert_rows(result_df, plain.find_near_duplicates(rows, 2))


def test_duplicate_rows_and_null_ids(spark):
    text = random_text(1, 30)
    longer_text = random_text(2, 40)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, text),
        (3, longer_text),
        (4, None),
        *[(None, text)] * 2,
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "text_hash", "copy"
    )
    expected = [(1, 26, 1, True), (2, 26, 1, False), (3, 36, 3, True), (4, 0, 4, True)]
    assert_rows(near_duplicate_components(docs), expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df.select("doc_id", "text"), [rows[0], *rows[4:]])


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_default_config_miss_probability():
    assert (
        MinHashConfig().miss_probability(0.8) < 1e-4
        and MinHashConfig().miss_probability(0.2) > 0.999
    )


def test_connected_components_of_long_path_and_random_graph(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(60), 60)))
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)]
    component_ids = plain.smallest_reachable(range(300), edges)
    expected = [(node, root) for node, root in component_ids.items() if node != root]
    assert_rows(connected_components(table(spark, "a long, b long", edges)), expected)
