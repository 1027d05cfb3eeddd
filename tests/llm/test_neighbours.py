"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from hourahead.llm import neighbours, queries
from hourahead.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_k_nearest,
)
from hourahead.llm.neighbours import IndexSettings, build_index, measure_recall, search
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    sample_dir,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidates = [
            (math.dist(vectors[query_id], v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(sorted(candidates)[:10], 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def make_clustered_vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(12, 8))[rng.integers(12, size=n)] * 4 + rng.normal(
        size=(n, 8)
    )


def test_recall_and_scores_on_sample_embeddings(spark):
    vectors = {
        vec_id: vector for vec_id, vector, _ in read_sample_rows("embeddings", "sf0.1")
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = sorted(
        collect_rows(queries.nearest_neighbours(spark, sample_dir("sf0.1")))
    )
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-14
        )
    assert recall(actual, expected) >= 0.9


def test_collapses_duplicate_vectors_and_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 8)
    points = make_clustered_vectors(1500)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = table(spark, EMBEDDINGS_SCHEMA, vectors.items())
    index = build_index(embeddings, IndexSettings(part_rows=8))
    query_df = embeddings.filter("vec_id < 60")
    posting_lists = index.by_length[8]
    assert (
        posting_lists.postings.filter("is_home").count()
        == 1000 + 11
        < posting_lists.postings.count()
    )
    assert max(row.n_parts for row in posting_lists.parts.collect()) >= 5

    result = search(index, query_df)
    expected = brute_force_neighbours(vectors, range(60))
    actual = collect_rows(result)
    assert_rows(
        [row for row in actual if row[0] % 3 == 0],
        [row for row in expected if row[0] % 3 == 0],
    )
    assert measure_recall(index, query_df, result) == recall(actual, expected) >= 0.9


def test_reaches_high_recall_scanning_small_fraction_of_clustered_vectors(spark):
    vectors = dict(enumerate(make_clustered_vectors(6000).tolist()))
    embeddings = table(spark, EMBEDDINGS_SCHEMA, vectors.items())
    index = build_index(embeddings)
    query_ids = range(0, 6000, 100)
    actual = collect_rows(search(index, embeddings.filter("vec_id % 100 = 0")))
    assert recall(actual, brute_force_neighbours(vectors, query_ids)) >= 0.9

    posting_lists = index.by_length[8]
    sizes = dict(posting_lists.postings.groupBy("list").count().collect())
    probed_lists = [
        posting_lists.graph.lists_for(
            np.array(vectors[query_id]), posting_lists.pruning_ratio, 11
        )
        for query_id in query_ids
    ]
    assert np.mean(
        [sum(map(sizes.get, list_ids)) for list_ids in probed_lists]
    ) < 0.15 * len(vectors)


def test_searches_each_dimensionality_separately(spark):
    vectors_3d = {0: [1.0, 2.0, 3.0], 1: [1.0, 2.0, 5.0]}
    vectors_2d = {n: [n, 1.0] for n in (2, 3, 5)}
    embeddings = table(spark, EMBEDDINGS_SCHEMA, (vectors_3d | vectors_2d).items())
    index = build_index(embeddings)
    assert_rows(
        search(index, embeddings),
        brute_force_neighbours(vectors_3d, vectors_3d)
        + brute_force_neighbours(vectors_2d, vectors_2d),
    )
    with pytest.raises(ValueError, match="up to 10"):
        search(index, embeddings, k=11)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    vectors = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [0.0, 1e30],
        4: [-1.0, 0.0],
        5: [3.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 5000,
    ]
    rows = [*vectors.items(), (5, [3.0, 0.0]), (5, [4.0, 0.0]), (None, [1.0, 1.0])]
    rows += enumerate(invalid_vectors, 10)
    embeddings = add_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, rows), "rank", "score"
    )
    assert_rows(
        search(build_index(embeddings), embeddings),
        brute_force_neighbours(vectors, vectors),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    embeddings = table(spark, EMBEDDINGS_SCHEMA, rows)
    index = build_index(embeddings)
    result = search(index, embeddings)
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"] and result.isEmpty()
    )
    assert measure_recall(index, embeddings, result) == 1.0


def test_clusters_are_balanced_and_graph_finds_centroids_within_pruning_ratio():
    points = make_clustered_vectors(8000)
    centroids = fit_balanced_centroids(points, 200, seed=0)
    sizes = np.bincount(find_k_nearest(points, centroids, 1)[0][:, 0])
    assert sizes.max() < 2.5 * sizes.mean()
    graph = CentroidGraph.build(centroids, sizes)
    n_correct = 0
    for query in points[:100]:
        distances = np.linalg.norm(centroids - query, axis=1)
        expected = np.flatnonzero(distances <= 1.5 * distances.min())
        n_correct += set(graph.lists_for(query, 1.5, 1)) == set(expected)
    assert n_correct >= 99
