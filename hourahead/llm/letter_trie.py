"""Per-task depth-first search of the frequency-vector trie, with verification of candidate pairs.

Level ``k`` of the trie branches on the number of a word's letters in letter group ``k``. A single
edit removes at most one letter from a group and adds at most one to another, so a search path may
include one count that is lower by one (the deficit) and one that is higher by one (the surplus).
Edit distance is symmetric, so a pair is found from the word with the larger vector, deficit first.
"""

from collections.abc import Iterator

import numpy as np

# Maps the number of mismatches used so far to the count delta to try besides an exact match.
NEXT_STEP = {0: -1, 1: +1}

# Number of word pairs compared per chunk.
CHUNK_PAIRS = 1 << 18


def search(
    words: list[str], vectors: np.ndarray, members: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (probe, member) pairs at edit distance 1, as indices into ``words``."""
    members = members[np.lexsort(vectors[members].T[::-1])]
    radix = int(vectors.max()) + 3
    levels = []
    leaves = np.zeros(len(members), np.int64)
    for counts in vectors[members].T:
        edges, leaves = np.unique(leaves * radix + counts, return_inverse=True)
        levels.append(edges)
    leaf_starts = np.searchsorted(leaves, np.arange(len(levels[-1]) + 1))

    code_points = _CodePointArray(words)
    matches = [np.zeros((2, 0), np.int64)]
    for leaf_probes, leaf in _traverse_trie(levels, radix, vectors, probes):
        for probe, index in _iter_candidate_pairs(
            leaf_probes, leaf_starts[leaf], leaf_starts[leaf + 1]
        ):
            pairs = np.stack([probe, members[index]])
            matches.append(pairs[:, code_points.are_near(*pairs)])
    return tuple(np.hstack(matches))


def _traverse_trie(
    levels: list[np.ndarray], radix: int, vectors: np.ndarray, probes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each path, yield the probes that reach a leaf and their leaves. Vectorised over probes."""
    stack = [(0, 0, probes, np.zeros(len(probes), np.int64))]
    while stack:
        depth, mismatches, active, nodes = stack.pop()
        if depth == len(levels):
            yield active, nodes
            continue
        edges = levels[depth]
        exact_keys = nodes * radix + vectors[active, depth]
        for delta in {0, NEXT_STEP.get(mismatches, 0)}:
            children = np.searchsorted(edges, exact_keys + delta).clip(
                max=len(edges) - 1
            )
            exists = edges[children] == exact_keys + delta
            if exists.any():
                stack.append(
                    (
                        depth + 1,
                        mismatches + abs(delta),
                        active[exists],
                        children[exists],
                    )
                )


def _iter_candidate_pairs(
    probes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each probe with every index in its [start, stop) range, yielding bounded chunks."""
    sizes = stops - starts
    splits = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_PAIRS)) + 1
    for chunk, size, stop in zip(
        *(np.split(values, splits) for values in (probes, sizes, stops))
    ):
        yield np.repeat(chunk, size), np.repeat(
            stop - np.cumsum(size), size
        ) + np.arange(size.sum())


class _CodePointArray:
    """Words stored as a flat array of code points, for vectorised pairwise comparison."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def are_near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Check for edit distance 1: the common prefix and suffix cover all but one letter."""
        start_a, start_b = self.starts[a], self.starts[b]
        length_a = self.lengths[a]
        length_b = self.lengths[b]
        min_len = np.minimum(length_a, length_b)
        max_len = np.maximum(length_a, length_b)
        prefix_len = self._common(start_a, start_b, min_len, +1)
        suffix_len = self._common(
            start_a + length_a - 1, start_b + length_b - 1, min_len - prefix_len, -1
        )
        return prefix_len + suffix_len == max_len - 1

    def _common(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int
    ) -> np.ndarray:
        """Count consecutive matching letters from offsets ``a`` and ``b``, up to ``limit``."""
        match_lengths = np.zeros(len(a), np.int64)
        active = np.flatnonzero(limit)
        n = 0
        while len(active):
            active = active[
                self.codes[a[active] + n * step] == self.codes[b[active] + n * step]
            ]
            n += 1
            match_lengths[active] = n
            active = active[limit[active] > n]
        return match_lengths
