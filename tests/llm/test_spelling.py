"""Tests for spelling variants against an all-pairs reference. Misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from hourahead.llm import letter_trie, queries
from hourahead.llm.spelling import (
    TrieConfig,
    count_words,
    group_variants,
    extract_words,
    find_near_pairs,
)
from tests.compare import assert_rows
from tests.llm.corpora import (
    create_documents_df,
    sample_dir,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

COUNTS_SCHEMA = "word string, n long"


def are_near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    prefix_length = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[prefix_length:] == b[prefix_length + 1 :]


def reference_groups(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if are_near(word, other)] for word in counts
    }
    top_neighbour = {
        w: min(neighbours[w], key=lambda other: (-counts[other], other))
        for w in counts
        if neighbours[w]
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    ]


def random_counts(n: int) -> dict[str, int]:
    rng = random.Random(n)
    words = ("".join(rng.choices("abqré𝒳", k=rng.randint(0, 6))) for _ in range(n))
    return {word: 5 ** rng.randint(0, 6) for word in words}


def test_sample_document_variants_match_reference(spark):
    corpus = " ".join(text or "" for _, text, *_ in read_sample_rows("documents"))
    words = re.findall(
        "[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda match: match[0].lower(), corpus)
    )
    counts = {
        word: n for word, n in Counter(words).items() if len(word) >= 6 and n >= 5
    }
    expected = reference_groups(counts)
    assert any(form for _, form, *_ in expected)
    assert_rows(queries.spelling_variants(spark, sample_dir()), expected)


@pytest.mark.parametrize(
    "trie",
    [TrieConfig(), TrieConfig(5, task_words=40), TrieConfig(2, 100, leaf_words=8)],
)
def test_groups_are_independent_of_trie_config(spark, trie):
    counts = random_counts(900)
    grouped = group_variants(table(spark, COUNTS_SCHEMA, counts.items()), trie=trie)
    assert_rows(grouped, reference_groups(counts))


def test_avoids_all_pairs_comparison_in_anagram_leaf(spark):
    anagrams = ["".join(letters) for letters in permutations("abcdefg")]
    other_words = ["abcdef", "abcdefgh", "abcdefw", "gfedcbx"]
    words = table(spark, COUNTS_SCHEMA, [(word, 1) for word in anagrams + other_words])
    pairs = find_near_pairs(words, TrieConfig(4, leaf_words=64))
    expected = {
        frozenset((a, b))
        for a in other_words
        for b in anagrams + other_words
        if are_near(a, b)
    }
    assert sorted(sorted(row[::2]) for row in pairs.collect()) == sorted(
        map(sorted, expected)
    )
    node_members = spark.read.parquet(*pairs.inputFiles()).filter("spent = 0")
    node_sizes = [n for _, n in node_members.groupBy("node").count().collect()]
    assert np.mean(node_sizes) <= 64 and max(node_sizes) < len(anagrams) / 25


def test_search_verifies_only_leaves_within_distance_budget(monkeypatch):
    words = ["aab", "aba", "ab", "abb", "aabb", "b", "bbb", "aaaab"]
    vectors = np.array([[word.count("a"), word.count("b")] for word in words])
    verified = []
    original_are_near = letter_trie._CodePointArray.are_near

    def spy_are_near(code_points, a, b):
        verified.extend(words[i] for i in b)
        return original_are_near(code_points, a, b)

    monkeypatch.setattr(letter_trie._CodePointArray, "are_near", spy_are_near)
    _, match_indices = letter_trie.search(
        words, vectors, np.arange(len(words)), np.array([0])
    )
    assert sorted(verified) == ["aab", "ab", "aba", "abb"]
    assert sorted(words[i] for i in match_indices) == ["ab", "abb"]


def test_resolves_preferred_forms_with_ties_and_chains(spark):
    chain_counts = {"x" * length: 5**length for length in range(1, 8)}
    tied_counts = {"colour": 10, "color": 50, "colours": 50, "colout": 11, "dolor": 11}
    grouped = group_variants(
        table(spark, COUNTS_SCHEMA, (chain_counts | tied_counts).items())
    )
    rows_by_word = {row.word: row for row in grouped.collect()}
    assert rows_by_word["x"] == ("x", "xx", "xxxxxxx", 5, 1, 25)
    assert rows_by_word["colour"] == ("colour", "color", "color", 10, 3, 50)
    assert rows_by_word["dolor"] == ("dolor", None, "dolor", 11, 1, None)


def test_handles_edge_case_word_counts(spark):
    long_word = "ab" * 20_000
    rows = [
        (None, 9),
        ("none", None),
        ("zero", 0),
        *[("twice", 5)] * 2,
        ("twic", 2),
        (long_word, 1),
    ]
    counts = add_conflicting_columns(
        table(spark, COUNTS_SCHEMA, [*rows, (long_word + "c", 5)]),
        "form",
        "vector",
        "node",
    )
    expected = reference_groups(
        {"twice": 10, "twic": 2, long_word: 1, long_word + "c": 5}
    )
    assert_rows(group_variants(counts), expected)


def test_extracts_words_from_edge_case_texts(spark):
    rows = [
        (None, None),
        (1, ""),
        *[(2, "ÉCOLES, Straße×2 short naïve_Typing")] * 2,
        (3, "Ÿ" * 9),
    ]
    words = extract_words(
        add_conflicting_columns(
            create_documents_df(spark, [*rows, (4, "A" * 300_000)]), "word", "run"
        )
    )
    assert words.select("run").distinct().collect() == [("mine",)]
    expected = [("Écoles", 2), ("straße×", 2), ("typing", 2), ("a" * 300_000, 1)]
    assert_rows(count_words(words, min_count=1), expected)


def test_handles_empty_input_and_rejects_invalid_dominance(spark):
    counts = count_words(extract_words(create_documents_df(spark, [])))
    assert group_variants(counts).collect() == []
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(counts, dominance=1)
