"""Approximate nearest neighbour search over balanced posting lists (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are also
replicated to nearby lists. A query traverses a centroid graph and scans only the lists whose
centroid distance is within a pruning ratio of the nearest centroid's. The ratio is calibrated
against brute-force search.

Distances are Euclidean, in double precision. Rows with a null id are excluded, as are vectors that
are null, all zero or contain a null or non-finite component. Distance is undefined between vectors
of different lengths, so each length is indexed and searched separately. Rows are deduplicated by
id, keeping the lexicographically smallest vector. Other columns are ignored, and empty input gives
empty results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hourahead.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_k_nearest,
    iter_squared_distances,
)
from hourahead.llm.frames import stage
from hourahead.llm.words import apply_arrow_udf
from hourahead.operators.inference import as_matrix
from hourahead.operators.ordering import top_n_per_group

# Number of queries a task compares with one partition of a posting list.
QUERY_BLOCK = 4096

# An array of ids and the matrix of their vectors.
Vectors = tuple[np.ndarray, np.ndarray]

_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building a vector index.

    The index has about sqrt(n) posting lists, up to ``max_lists``. Centroids are fitted on a seeded
    sample of ``sample_per_list`` vectors per list, capped at ``max_sample_values`` components in
    total. A vector is assigned to up to ``max_replicas`` lists whose centroid distance is within
    ``boundary_ratio`` of the nearest centroid's. Lists over ``part_rows`` are partitioned evenly.
    Pruning is calibrated to reach ``target_recall`` on the ``k`` exact neighbours of ``n_probes``
    sampled vectors. Searches can request at most ``k`` neighbours.
    """

    max_lists: int = 16_384
    sample_per_list: int = 128
    max_sample_values: int = 1 << 23
    max_replicas: int = 4
    boundary_ratio: float = 1.03
    part_rows: int = 2048
    target_recall: float = 0.98
    k: int = 10
    n_probes: int = 256
    seed: int = 0


@dataclass(frozen=True)
class PostingLists:
    """Vectors of one length with their postings, partition counts and query routing data.

    Ties are broken by smallest id, so only the k + 1 smallest ids of identical vectors are indexed.
    Search results are the same as with the full group, and further duplicates add no query cost.
    """

    vectors: DataFrame
    postings: DataFrame
    parts: DataFrame
    graph: CentroidGraph
    pruning_ratio: float


@dataclass(frozen=True)
class VectorIndex:
    """Posting lists keyed by vector length, supporting searches for up to ``k`` neighbours."""

    by_length: dict[int, PostingLists]
    k: int


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index all valid (``vec_id``, ``embedding``) rows. Each vector length runs separate jobs."""
    valid_vectors = stage(_get_valid_vectors(embeddings))
    by_length = {}
    searchable = stage(top_n_per_group(valid_vectors, ["vector"], "id", settings.k + 1))
    for length, n_searchable in searchable.groupBy(F.size("vector")).count().collect():
        filtered_dfs = (
            _filter_by_length(df, length) for df in (valid_vectors, searchable)
        )
        by_length[length] = _build_posting_lists(
            *filtered_dfs, length, n_searchable, settings
        )
    return VectorIndex(by_length, settings.k)


def search(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's approximate top ``k``: query_id, 1-based rank, vec_id, score (distance).

    Queries use the same columns as the indexed rows and never match their own id. Ties are broken
    by smallest id. If there are ``k`` or fewer candidates of the query's length, all are returned.

    Each task compares one posting list partition with one block of the queries routed to that list,
    so it never loads a whole large list or all queries for a hot list. Only per-list counts are
    broadcast.
    """
    if k > index.k:
        raise ValueError(f"This index was built for up to {index.k} neighbours.")
    valid_queries = _get_valid_vectors(queries)
    results = [
        _scan(lists, _filter_by_length(valid_queries, length), k)
        for length, lists in index.by_length.items()
    ]
    return _rank_top_k(reduce(DataFrame.union, results or [_empty_results(queries)]), k)


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int = 10,
    n_queries: int = 1000,
) -> float:
    """Return the recall@k of ``results`` against brute force, sampling ``n_queries`` per length."""
    ground_truth = _rank_top_k(_empty_results(queries), k)
    for length, lists in index.by_length.items():
        valid_queries = _filter_by_length(_get_valid_vectors(queries), length)
        probes = _sample_vectors(
            valid_queries, n_queries, valid_queries.count(), seed=0
        )
        ground_truth = ground_truth.union(
            _find_exact_neighbours(lists.vectors, probes, k)
        )
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    n_hits, n_expected = joined.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


def _build_posting_lists(
    valid_vectors: DataFrame,
    vectors: DataFrame,
    length: int,
    n_vectors: int,
    settings: IndexSettings,
) -> PostingLists:
    n_lists = min(math.isqrt(n_vectors), settings.max_lists)
    sample_size = min(
        n_lists * settings.sample_per_list, settings.max_sample_values // length + 1
    )
    _, sample = _sample_vectors(vectors, sample_size, n_vectors, settings.seed)
    centroids = fit_balanced_centroids(sample, min(n_lists, len(sample)), settings.seed)

    postings = stage(_assign_postings(vectors, centroids, settings))
    n_parts = F.ceil(F.count("*") / settings.part_rows).alias("n_parts")
    list_stats = stage(
        postings.groupBy("list").agg(F.count_if("is_home").alias("n_home"), n_parts)
    )
    sizes = np.zeros(len(centroids), np.int64)
    for row in list_stats.collect():
        sizes[row["list"]] = row["n_home"]
    probes = _sample_vectors(vectors, settings.n_probes, n_vectors, settings.seed + 1)
    ratio = _calibrate_pruning_ratio(vectors, postings, centroids, probes, settings)
    return PostingLists(
        valid_vectors,
        postings,
        list_stats,
        CentroidGraph.build(centroids, sizes),
        ratio,
    )


def _scan(index: PostingLists, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest neighbours in every partition of its selected lists."""
    broadcast_graph = queries.sparkSession.sparkContext.broadcast(vars(index.graph))
    ratio = index.pruning_ratio

    def select_lists(vector: list[float]) -> np.ndarray:
        return CentroidGraph(**broadcast_graph.value).lists_for(
            np.array(vector), ratio, k + 1
        )

    def scan(query_block: pa.Table, list_partition: pa.Table) -> pa.Table:
        return _find_nearest_candidates(
            _to_numpy_vectors(query_block), _to_numpy_vectors(list_partition), k
        )

    selected_lists = apply_arrow_udf(select_lists, "array<int>", F.col("vector"))
    routed_queries = stage(queries.withColumn("lists", selected_lists))
    routed_queries = routed_queries.select(
        F.explode("lists").alias("list"), "id", "vector"
    )
    block_counts = routed_queries.groupBy("list").agg(
        F.ceil(F.count("*") / QUERY_BLOCK).alias("n_blocks")
    )
    grid = stage(block_counts.join(index.parts, "list"))
    query_blocks = _group_by_grid_cell(routed_queries, grid, own="block", every="part")
    list_partitions = _group_by_grid_cell(
        index.postings, grid, own="part", every="block"
    )
    return query_blocks.cogroup(list_partitions).applyInArrow(scan, _FOUND)


def _empty_results(queries: DataFrame) -> DataFrame:
    return queries.sparkSession.createDataFrame([], _FOUND).limit(0)


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return vectors.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _filter_by_length(vectors: DataFrame, length: int) -> DataFrame:
    return vectors.filter(F.size("vector") == length)


def _to_numpy_vectors(batch: pa.Table | pa.RecordBatch) -> Vectors:
    return batch["id"].to_numpy(), as_matrix(batch["vector"])


def _sample_vectors(vectors: DataFrame, n: int, n_vectors: int, seed: int) -> Vectors:
    """Sample the ``n`` vectors with the lowest seeded hashes, prefiltering to reduce the sort."""
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / float(
        1 << 53
    )
    candidates = vectors.filter(sample_key * n_vectors < 1.2 * n + 100)
    return _to_numpy_vectors(candidates.orderBy(sample_key, "id").limit(n).toArrow())


def _assign_postings(
    vectors: DataFrame, centroids: np.ndarray, settings: IndexSettings
) -> DataFrame:
    """Return one row per vector and assigned list; ``is_home`` marks the nearest list."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, distances = find_k_nearest(
                _to_numpy_vectors(batch)[1],
                broadcast_centroids.value,
                settings.max_replicas,
            )
            row_indices, ranks = np.nonzero(
                distances <= settings.boundary_ratio * distances[:, :1]
            )
            list_ids = pa.array(lists[row_indices, ranks], pa.int32())
            postings = batch.take(row_indices).append_column("list", list_ids)
            yield postings.append_column("is_home", pa.array(ranks == 0))

    return vectors.mapInArrow(
        assign_lists, "id long, vector array<double>, list int, is_home boolean"
    )


def _calibrate_pruning_ratio(
    vectors: DataFrame,
    postings: DataFrame,
    centroids: np.ndarray,
    probes: Vectors,
    settings: IndexSettings,
) -> float:
    """Return the smallest pruning ratio that reaches the target recall on the probe vectors."""
    ground_truth = _find_exact_neighbours(vectors, probes, settings.k)
    neighbour_postings = postings.join(
        F.broadcast(ground_truth), F.col("id") == F.col("vec_id")
    )
    neighbour_lists = (
        neighbour_postings.groupBy("query_id", "id")
        .agg(F.collect_list("list"))
        .collect()
    )
    distances = {
        probe_id: np.linalg.norm(centroids - probe, axis=1) + 1e-30
        for probe_id, probe in zip(*probes)
    }
    required_ratios = [
        distances[probe_id][lists].min() / distances[probe_id].min()
        for probe_id, _, lists in neighbour_lists
    ]
    return float(
        np.quantile(required_ratios or [1.0], settings.target_recall, method="higher")
    )


def _find_exact_neighbours(vectors: DataFrame, probes: Vectors, k: int) -> DataFrame:
    """Run a brute-force search of one bounded block of queries against every batch of vectors."""
    broadcast_probes = vectors.sparkSession.sparkContext.broadcast(probes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_candidates(
                broadcast_probes.value, _to_numpy_vectors(batch), k
            ).to_batches()

    return _rank_top_k(vectors.mapInArrow(scan, _FOUND), k)


def _group_by_grid_cell(
    df: DataFrame, grid: DataFrame, own: str, every: str
) -> GroupedData:
    """Hash-partition each list's rows on grid axis ``own`` and replicate them along ``every``."""
    cells = df.join(F.broadcast(grid), "list").selectExpr(
        "list",
        f"pmod(xxhash64(id), n_{own}s) as {own}",
        f"explode(sequence(0L, n_{every}s - 1)) as {every}",
        "id",
        "vector",
    )
    return cells.groupBy("list", "part", "block")


def _find_nearest_candidates(queries: Vectors, candidates: Vectors, k: int) -> pa.Table:
    """Return each query's ``k`` nearest candidates.

    Candidates are shortlisted using a matrix product, with a tolerance for rounding error, then
    reranked by directly computed distance.
    """
    (query_ids, query_vectors), (ids, vectors) = queries, candidates
    results = [(query_ids[:0], ids[:0], np.zeros(0))]
    kth = min(k, len(ids) - 1)
    for start, squared_distances in (
        iter_squared_distances(query_vectors, vectors) if len(ids) else ()
    ):
        bounds = np.partition(squared_distances, kth, axis=1)[:, kth]
        for query_id, query, row, bound in zip(
            query_ids[start:], query_vectors[start:], squared_distances, bounds
        ):
            shortlist = np.flatnonzero(row <= bound + 1e-9 * (bound + query @ query))
            shortlist = shortlist[ids[shortlist] != query_id]
            scores = np.sqrt(np.square(vectors[shortlist] - query).sum(axis=1))
            top_k = np.lexsort((ids[shortlist], scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[shortlist[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _rank_top_k(results: DataFrame, k: int) -> DataFrame:
    """Rank and deduplicate the results, keeping the top ``k`` per query.

    Replicas share a dense rank. Spark applies the limit in each task, before the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()
