"""Tests for token budget allocation and mixture sampling. Expected budgets are hand-computed."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql import functions as F

from hourahead.llm import queries, recipes
from hourahead.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    sample_mixture,
    compute_token_budgets,
)
from tests.compare import assert_rows
from tests.llm.corpora import (
    create_documents_df,
    sample_dir,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)

MIXTURE_LEVELS = (MixtureLevel("lang", {"en": 3, "xx": 0}), MixtureLevel("source"))
AVAILABLE_TOKENS = {
    ("en", "a"): 100,
    ("en", "b"): 700,
    ("de", "a"): 5000,
    ("xx", "a"): 50,
}


def corpus(spark):
    """Create ten-token documents, with the token count stored in ``n_chars``."""
    leaves = [
        leaf
        for leaf, n_tokens in AVAILABLE_TOKENS.items()
        for _ in range(n_tokens // 10)
    ]
    return create_documents_df(
        spark, [(n, "", *leaf, 10) for n, leaf in enumerate(leaves)]
    )


@pytest.mark.parametrize(
    ("total", "max_epochs", "budgets"),
    [
        pytest.param(200, 1, [75, 75, 50, 0], id="by weight"),
        pytest.param(800, 1, [100, 500, 200, 0], id="a sibling makes up the shortage"),
        pytest.param(2000, 1, [100, 700, 1200, 0], id="then the parent's sibling"),
        pytest.param(2000, 2.5, [250, 1250, 500, 0], id="epochs raise the capacity"),
        pytest.param(10**6, 1, [100, 700, 5000, 0], id="too little in all"),
    ],
)
def test_token_budgets(spark, total, max_epochs, budgets):
    config = MixtureConfig(MIXTURE_LEVELS, total, max_epochs=max_epochs)
    result_df = compute_token_budgets(corpus(spark), config, F.col("n_chars"))
    expected = [(*leaf, budget) for leaf, budget in zip(AVAILABLE_TOKENS, budgets)]
    assert_rows(result_df.select("lang", "source", "budget"), expected)


def test_each_leaf_samples_in_epoch_order_until_budget_is_met(spark):
    docs = recipes.with_domain_and_token_count(
        queries.read(spark, sample_dir("sf0.01"), "documents")
    )
    budgets = compute_token_budgets(docs, recipes.MIXTURE, F.col("n_tokens")).collect()
    assert sum(leaf.budget for leaf in budgets) == round(
        0.8 * sum(leaf.supply for leaf in budgets)
    )

    remaining = {leaf[:3]: leaf.budget for leaf in budgets}
    expected = []
    all_epochs_df = sample_mixture(
        docs, replace(recipes.MIXTURE, corpus_share=2), F.col("n_tokens")
    )
    for row in all_epochs_df.drop("text").sort("epoch", "draw").collect():
        if remaining[row.domain, row.lang, row.source] > 0:
            remaining[row.domain, row.lang, row.source] -= row.n_tokens
            expected.append((row.doc_id, row.epoch))
    mixture_df = queries.source_mixture(spark, sample_dir("sf0.01"))
    assert_rows(mixture_df.select("doc_id", "epoch"), expected)
    assert {epoch for _, epoch in expected} == {0, 1}


def reference_mixture(docs: list[tuple], budget: float, levels: tuple) -> list[tuple]:
    """Return (doc_id, epoch, budget remaining before it) for each candidate sample.

    Each input document is a (doc_id, n_tokens, *path) tuple.
    """
    if not levels:
        candidates = [
            (epoch, reference_hash(epoch, doc[0]), *doc)
            for epoch in (0, 1)
            for doc in docs
        ]
        result = []
        for epoch, _, doc_id, n_tokens in sorted(candidates):
            result.append((doc_id, epoch, budget))
            budget -= n_tokens
        return result
    children = defaultdict(list)
    for doc_id, n_tokens, name, *path in docs:
        children[name].append((doc_id, n_tokens, *path))
    capacity = {
        name: 2 * sum(doc[1] for doc in group) for name, group in children.items()
    }
    allocated = dict.fromkeys(children, 0.0)
    # Water-filling: repeatedly redistribute the remaining budget among children below capacity.
    for _ in children:
        unsaturated = [name for name in children if allocated[name] < capacity[name]]
        weights = {
            name: levels[0].weights.get(name, levels[0].default) for name in unsaturated
        }
        remaining = budget - sum(allocated.values())
        for name, weight in weights.items():
            allocated[name] = min(
                allocated[name] + remaining * weight / sum(weights.values()),
                capacity[name],
            )
    return [
        row
        for name, group in children.items()
        for row in reference_mixture(group, allocated[name], levels[1:])
    ]


def reference_hash(epoch: int, doc_id: int) -> int:
    """Reproduce Spark's xxhash64(seed, epoch, doc_id), where each hash seeds the next."""
    state = 42
    for value, n_bytes in ((recipes.MIXTURE.seed, 4), (epoch, 4), (doc_id, 8)):
        state = xxhash.xxh64_intdigest(value.to_bytes(n_bytes, "little"), state)
    return state


def test_sample_mixture_matches_reference(spark):
    domains = {
        source: name
        for name, sources in recipes.DOMAIN_SOURCES.items()
        for source in sources
    }
    docs = [
        (doc_id, len(split_words(text)), domains.get(source, "web"), lang, source)
        for doc_id, text, lang, source, _ in read_sample_rows("documents", "sf0.01")
    ]
    candidates = reference_mixture(
        docs, 0.8 * sum(doc[1] for doc in docs), recipes.MIXTURE.levels
    )
    actual = (
        queries.source_mixture(spark, sample_dir("sf0.01"))
        .select("doc_id", "epoch")
        .collect()
    )
    # Budgets are integers, so allow one token of rounding error for each of the three levels.
    required, allowed = (
        {row[:2] for row in candidates if row[2] > margin} for margin in (3, -3)
    )
    assert required <= set(actual) <= allowed and len(set(actual)) == len(actual)
    assert len(allowed - required) < 5


def test_sampling_depends_on_seed_not_partitioning(spark):
    def sample_doc_ids(docs, seed):
        return {
            row.doc_id
            for row in sample_mixture(
                docs, MixtureConfig(MIXTURE_LEVELS, 800, seed=seed), F.lit(10)
            ).collect()
        }

    docs = corpus(spark)
    assert (
        sample_doc_ids(docs, 1)
        == sample_doc_ids(docs.repartition(7), 1)
        != sample_doc_ids(docs, 2)
    )


def test_edge_case_rows(spark):
    rows = [
        *[(None, None, None, None, 5)] * 2,
        *[(1, "x" * 100_000, "en", None, 5)] * 2,
        (2, "", "fr", "a", None),
        (3, "", "fr", "a", -4),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "epoch", "draw", "n_tokens"
    )
    config = MixtureConfig(
        (MixtureLevel("lang"), MixtureLevel("source")), total_tokens=22, max_epochs=2
    )
    sample_counts = defaultdict(Counter)
    for row in sample_mixture(docs, config, F.col("n_chars")).collect():
        assert row.path == row.n_tokens == "mine"
        sample_counts[row.doc_id][row.epoch] += 1
    assert sample_counts == {None: {0: 2, 1: 2}, 1: {0: 2, 1: 2}}


def test_empty_table_and_invalid_weights(spark):
    assert (
        sample_mixture(
            create_documents_df(spark, []),
            MixtureConfig(MIXTURE_LEVELS),
            F.col("n_chars"),
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="lang"):
        MixtureLevel("lang", {"en": -1})
