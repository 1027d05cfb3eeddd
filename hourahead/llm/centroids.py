"""In-memory coarse quantiser for a vector index: balanced centroids and a graph to search them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Maximum number of pairwise distances computed at once, which bounds memory use per block.
MAX_DISTANCES_PER_BLOCK = 1 << 21

GRAPH_DEGREE = 16
BEAM_WIDTH = 16
SPLIT_STEPS = 8
REFINE_STEPS = 8


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, their adjacency lists, and the number of vectors nearest to each centroid."""

    centroids: np.ndarray
    neighbours: list[np.ndarray]
    sizes: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, sizes: np.ndarray) -> "CentroidGraph":
        """Build an undirected graph linking each centroid to its nearest neighbours.

        Each centroid is also linked to the next by index, which keeps the graph connected even if
        the data forms well-separated clusters.
        """
        adjacency = [set() for _ in centroids]
        for node, nearest in enumerate(
            find_k_nearest(centroids, centroids, GRAPH_DEGREE + 1)[0].tolist()
        ):
            for neighbour in (*nearest, (node + 1) % len(centroids)):
                adjacency[node].add(neighbour)
                adjacency[neighbour].add(node)
        return cls(
            centroids, [np.array(sorted(neighbours)) for neighbours in adjacency], sizes
        )

    def lists_for(
        self, query: np.ndarray, distance_ratio: float, min_vectors: int
    ) -> np.ndarray:
        """Return the ids of the posting lists to probe for ``query``.

        Selects lists whose centroid is at most ``distance_ratio`` times as far away as the nearest
        one, adding more until they contain ``min_vectors`` in total. The beam search starts from a
        strided sample of centroids and expands every centroid that is selected or within the beam.
        """
        visited = new_nodes = np.arange(
            0, len(self.centroids), math.isqrt(len(self.centroids))
        )
        distances = np.zeros(0)
        is_expanded = np.zeros(0, bool)
        while True:
            distances = np.append(
                distances, np.linalg.norm(self.centroids[new_nodes] - query, axis=1)
            )
            is_expanded = np.append(is_expanded, np.zeros(len(new_nodes), bool))
            order = np.argsort(distances)
            n_required = (
                np.searchsorted(np.cumsum(self.sizes[visited[order]]), min_vectors) + 1
            )
            n_probes = max(
                n_required,
                np.count_nonzero(distances / distance_ratio <= distances.min()),
            )
            candidates = order[: max(n_probes, BEAM_WIDTH)]
            frontier = candidates[~is_expanded[candidates]]
            if not len(frontier):
                return visited[order[:n_probes]].astype(np.int32)
            is_expanded[frontier] = True
            new_nodes = np.setdiff1d(
                np.concatenate([self.neighbours[node] for node in visited[frontier]]),
                visited,
            )
            visited = np.append(visited, new_nodes)


def fit_balanced_centroids(sample: np.ndarray, n_lists: int, seed: int) -> np.ndarray:
    """Fit centroids that partition the sample into clusters of roughly equal size.

    Recursive bisection produces equal-sized cells, which a few k-means iterations then refine.
    """
    cells = _split_into_equal_cells(sample, n_lists, np.random.default_rng(seed))
    centroids = np.unique([cell.mean(axis=0) for cell in cells], axis=0)
    for _ in range(REFINE_STEPS):
        assignments = find_k_nearest(sample, centroids, 1)[0][:, 0]
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, sample)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def find_k_nearest(
    points: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest targets, nearest first."""
    k = min(k, len(targets))
    indices = []
    distances = []
    for _, sq_distances in iter_squared_distances(points, targets):
        top_k = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        sq_distances = np.take_along_axis(sq_distances, top_k, axis=1)
        indices.append(
            np.take_along_axis(top_k, np.argsort(sq_distances, axis=1), axis=1)
        )
        distances.append(np.sqrt(np.maximum(np.sort(sq_distances, axis=1), 0.0)))
    return np.concatenate(indices), np.concatenate(distances)


def iter_squared_distances(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start index and points-by-targets squared distance matrix of each block of points."""
    block_size = max(1, MAX_DISTANCES_PER_BLOCK // len(targets))
    target_sq_norms = np.square(targets).sum(axis=1)
    for start in range(0, len(points), block_size):
        block = points[start : start + block_size]
        yield start, np.square(block).sum(axis=1)[
            :, None
        ] - 2 * block @ targets.T + target_sq_norms


def _split_into_equal_cells(
    points: np.ndarray, n_cells: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Bisect recursively with balanced 2-means, sizing each side in proportion to its cell count."""
    if n_cells == 1:
        yield points
        return
    n_left_cells = n_cells // 2
    split_index = len(points) * n_left_cells // n_cells
    direction = rng.normal(size=points.shape[1])
    for _ in range(SPLIT_STEPS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    yield from _split_into_equal_cells(left, n_left_cells, rng)
    yield from _split_into_equal_cells(right, n_cells - n_left_cells, rng)
