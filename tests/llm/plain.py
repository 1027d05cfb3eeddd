"""Brute-force reference implementations of the corpus operators."""

from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpora import split_words


def shingles(text: str | None, n: int) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - n, 0) + 1) if words else ()
    return frozenset(tuple(words[i : i + n]) for i in starts)


def smallest_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicates(rows: list[tuple], n: int) -> list[tuple]:
    ngrams = {doc_id: shingles(text, n) for doc_id, text, *_ in rows}
    edges = [
        (a, b)
        for a, b in combinations(ngrams, 2)
        if (overlap := len(ngrams[a] & ngrams[b]))
        and 100 * overlap >= 80 * len(ngrams[a] | ngrams[b])
    ]
    component_ids = smallest_reachable(ngrams, edges)
    return [
        (key, len(ngrams[key]), component_ids[key], key == component_ids[key])
        for key in ngrams
    ]


def remove_duplicate_ngrams(rows: list[tuple], n: int = 50) -> list[list[str]]:
    """Return each row's words after removing n-grams that also occur under a smaller doc_id."""
    tokenized = [(doc_id, split_words(text)) for doc_id, text, *_ in rows]
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, words in tokenized:
        for i in range(len(words) - n + 1 if doc_id is not None else 0):
            doc_ids_by_ngram[tuple(words[i : i + n])].add(doc_id)
    result = []
    for doc_id, words in tokenized:
        removed_positions = set()
        for i in range(len(words) - n + 1 if doc_id is not None else 0):
            if min(doc_ids_by_ngram[tuple(words[i : i + n])]) < doc_id:
                removed_positions.update(range(i, i + n))
        result.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return result


def quality_counts(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )
