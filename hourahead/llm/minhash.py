"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets a few
short groups of minhashes, called half keys, and every pair of half keys is the key of one table
(Andoni and Indyk, 2006). The defaults give 276 tables of 8 minhashes from 96 minhashes, not 2,208.

Documents that collide in a table are candidates, and match only if their full shingle sets reach
the Jaccard similarity threshold. Bucket size is not capped. Members are compared with a few pivots
at a time, and a pair is skipped only if it is already connected, already verified or provably below
the threshold. The connected components are therefore the same as if every candidate were verified.

Two kinds of large bucket are resolved in linear time: near duplicates, which a single pivot
connects, and pages sharing a template, which are pruned by their unique shingle counts. Pairwise
verification is needed only for texts that are all just below the threshold but have no unique
shingles. Pairs are verified in blocks, so even then a text is shuffled and shingled once for dozens
of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourahead.llm.components import connected_components
from hourahead.llm.frames import (
    join_aggregates,
    limit_arrow_batch_size,
    pack_columns,
    stage,
    unpack_columns,
    workspace,
)
from hourahead.llm.words import (
    distinct,
    hash_ngrams,
    odd_multipliers,
    apply_arrow_udf,
    splitmix64_mix,
    utf8_bytes,
    hash_words,
)
from hourahead.operators.sieve import split_by_candidate_keys
from hourahead.session import broadcast_if_small

# Factor by which the pivot count grows on each pass over the unresolved buckets.
PIVOT_GROWTH = 64
# Unique shingles are counted for buckets with more than this many unconnected near misses.
MANY_MISSES = 16
# Bucket members per task; larger buckets are salted.
LANE_ROWS = 256
# Length of a document's parity bitmap, in 64-bit words. Larger sets also get a wide bitmap.
BITMAP_WORDS = 16
# Number of shingles minhashed at a time, to bound memory use for very long texts.
BLOCK_SHINGLES = 2048
# Approximate number of texts and shingles a task keeps in memory while verifying a block.
TILE_TEXTS = 64
TILE_SHINGLES = 100_000

_DOCUMENT = ["id", "text_hash"]
_SKETCH = """n_shingles long, fingerprint binary, half_keys array<long>,
             bitmap array<long>, wide_bitmap array<long>"""


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words, with ASCII
    letters lower-cased. A shorter text has one shingle, and a text without words has none. Two
    texts match if the Jaccard similarity of their sets is at least ``min_similarity_pct`` percent.
    """

    shingle_words: int = 5
    min_similarity_pct: int = 80
    n_half_keys: int = 24
    half_key_hashes: int = 4
    seed: int = 1

    def miss_probability(self, similarity: float) -> float:
        """Return the LSH false-negative probability; by default 6e-5 at 0.8 and 4e-10 at 0.9."""
        p_match = similarity**self.half_key_hashes
        n = self.n_half_keys
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)

    def sketch(self, text: bytes) -> tuple:
        """Return the size, fingerprint, half keys and parity bitmaps of a text's shingle set."""
        if not len(shingles := self.hashed_shingles(text).view(np.uint64)):
            return 0, None, None, None, None
        permutations = odd_multipliers(
            self.n_half_keys * self.half_key_hashes, self.seed
        )[:, None]
        blocks = (
            shingles[i : i + BLOCK_SHINGLES]
            for i in range(0, len(shingles), BLOCK_SHINGLES)
        )
        minhashes = reduce(
            np.minimum, ((permutations * block).min(axis=1) for block in blocks)
        )
        half_keys = splitmix64_mix(minhashes).reshape(self.n_half_keys, -1).sum(axis=1)
        n_wide_words = (1 << len(shingles).bit_length()) // 64
        wide_bitmap = (
            _parity_bitmap(shingles, n_wide_words)
            if n_wide_words > BITMAP_WORDS
            else None
        )
        identity = len(shingles), xxhash.xxh3_128_digest(shingles)
        return (
            *identity,
            half_keys.view(np.int64),
            _parity_bitmap(shingles, BITMAP_WORDS),
            wide_bitmap,
        )

    def hashed_shingles(self, text: bytes) -> np.ndarray:
        word_hashes = hash_words(text.lower().split())
        ngram_size = min(self.shingle_words, max(len(word_hashes), 1))
        return distinct(hash_ngrams(word_hashes, ngram_size)).view(np.int64)

    def are_linked(self, left: set[tuple], right: set[tuple]) -> bool:
        """Check the Jaccard threshold exactly, using the shingles rather than their hashes."""
        n_shared = len(left & right)
        return 100 * n_shared >= self.min_similarity_pct * (
            len(left) + len(right) - n_shared
        )

    def shingles(self, text: bytes) -> set[tuple]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )


def near_duplicate_components(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and ``kept`` for each document.

    The component_id is the smallest doc_id in the document's connected component.

    A text that is null or has no words has an empty shingle set and matches nothing. Rows with a
    null doc_id cannot be identified and are excluded. Rows that share a doc_id count as one
    document, represented by the text with the most shingles. Other columns are ignored, and empty
    input gives an empty result.
    """
    return _cluster_documents(docs, likeness).selectExpr(
        "id as doc_id",
        "n_shingles",
        "component as component_id",
        "id = component as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one full row, with the smallest id, per component of ``near_duplicate_components``.

    Rows with a null doc_id pass through unchecked. Only texts that may be dropped are shuffled.
    """
    clusters = _cluster_documents(docs, likeness)
    representatives = clusters.filter("id = component").select(*_DOCUMENT)
    packed = pack_columns(
        docs, id=F.col("doc_id"), text_hash=F.xxhash64("text")
    ).filter("id is not null")
    duplicate_ids = packed.groupBy("id").count().filter("count > 1").select("id")
    candidate_ids = stage(
        clusters.filter("id != component").select("id").union(duplicate_ids)
    )
    candidates, passthrough = split_by_candidate_keys(packed, candidate_ids, ["id"])
    row_number = F.row_number().over(Window.partitionBy(*_DOCUMENT).orderBy("id"))
    deduped = (
        candidates.join(representatives, _DOCUMENT, "semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return (
        unpack_columns(passthrough)
        .union(unpack_columns(deduped))
        .union(docs.filter("doc_id is null"))
    )


def _parity_bitmap(shingles: np.ndarray, n_words: int) -> np.ndarray:
    counts = np.bincount(
        (shingles % (64 * n_words)).astype(np.intp), minlength=64 * n_words
    )
    return np.packbits(counts % 2 == 1).view(np.int64)


def _cluster_documents(docs: DataFrame, likeness: MinHashConfig) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.filter("doc_id is not null").select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), "text"
    )
    with workspace() as persist_result:
        sketches = stage(_compute_sketches(texts, likeness))
        # Documents with identical shingle sets always match, so the smallest id represents them.
        min_ids = (
            sketches.groupBy("fingerprint").agg(F.min("id").alias("first")).dropna()
        )
        with_min_id = join_aggregates(sketches, min_ids, ["fingerprint"], "left")
        representatives = stage(
            sketches.join(min_ids.selectExpr("first as id"), "id", "semi")
        )
        members = stage(_build_lsh_buckets(representatives))
        candidates = stage(
            representatives.drop("half_keys").join(
                members.select("id").distinct(), "id"
            )
        )
        candidate_keys = broadcast_if_small(candidates.select(*_DOCUMENT))
        candidate_texts = texts.join(candidate_keys, _DOCUMENT, "semi").dropDuplicates(
            _DOCUMENT
        )
        components = _cluster_candidates(
            members, candidates, stage(candidate_texts.drop("text_hash")), likeness
        )
        labelled = with_min_id.join(
            components.toDF("first", "component"), "first", "left"
        )
        component = F.coalesce("component", "first", "id").alias("component")
        return persist_result(labelled.select(*_DOCUMENT, "n_shingles", component))


def _compute_sketches(texts: DataFrame, likeness: MinHashConfig) -> DataFrame:
    sketch = apply_arrow_udf(likeness.sketch, _SKETCH, utf8_bytes(F.col("text"))).alias(
        "sketch"
    )
    sketches = texts.select(*_DOCUMENT, sketch).select(*_DOCUMENT, "sketch.*")
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("n_shingles"), "text_hash")
    )
    return sketches.withColumn("place", row_number).filter("place = 1").drop("place")


def _build_lsh_buckets(sketches: DataFrame) -> DataFrame:
    """Return (bucket, id) rows for all buckets with more than one document."""
    # A half key that occurs in only one document cannot produce a collision.
    half_keys = sketches.select("id", F.explode("half_keys").alias("half"))
    shared_keys = half_keys.groupBy("half").count().filter("count > 1")
    keys_by_doc = join_aggregates(half_keys, shared_keys, ["half"], "semi").groupBy(
        "id"
    )
    keys_by_doc = stage(
        keys_by_doc.agg(F.sort_array(F.collect_list("half")).alias("halves"))
    )
    left = keys_by_doc.select(
        "id", "halves", F.posexplode("halves").alias("at", "left")
    )
    pairs = left.withColumn(
        "right", F.expr("explode(slice(halves, at + 2, size(halves)))")
    )
    members = pairs.select(F.xxhash64("left", "right").alias("key"), "id")
    # Similar documents collide in most tables. Using the smallest member id as the bucket id
    # merges those buckets, which can only add candidates.
    buckets = members.groupBy("key").agg(
        F.count("*").alias("size"), F.min("id").alias("bucket")
    )
    return (
        join_aggregates(members, buckets.filter("size > 1"), ["key"])
        .select("bucket", "id")
        .distinct()
    )


def _cluster_candidates(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Return the connected components (id, component) of the verified matches in all buckets.

    Each pivot is compared with the rest of its bucket and then removed. A bucket is resolved once
    its remaining members are all connected. A group of near duplicates needs only its first member
    as a pivot.
    """
    members = star_pairs = members.filter("id != bucket")
    singletons = sketches.selectExpr("*", "id as component", "bigint(null) as n_own")
    for key, side in (("id", "b"), ("bucket", "a")):
        star_pairs = star_pairs.join(
            singletons.select(F.col("id").alias(key), _member_struct(side)), key
        )
    results = stage(
        _verified(_filter_candidate_pairs(star_pairs, likeness), texts, likeness)
    )
    components = _components_from_matches(results)
    rejected = _rejected_pairs(results)

    n_pivots = PIVOT_GROWTH
    while (
        unresolved := stage(_find_unresolved_buckets(members, components, n_pivots))
    ).count():
        unique_counts = stage(
            _count_unique_shingles(
                _find_near_miss_ids(unresolved, rejected), texts, likeness
            )
        )
        unresolved = stage(
            _prune_unmatchable_members(unresolved, unique_counts, likeness)
        )
        pairs = _filter_candidate_pairs(
            _join_pivots_to_members(unresolved.join(sketches, "id")), likeness
        )
        results = stage(
            _verified(pairs.join(rejected, ["low", "high"], "anti"), texts, likeness)
        )
        merged = _components_from_matches(results)
        rejected = rejected.union(_rejected_pairs(results))
        relabelled = components.join(
            merged.toDF("component", "into"), "component", "left"
        )
        relabelled = relabelled.select(
            "id", F.coalesce("into", "component").alias("component")
        )
        components = stage(relabelled.union(merged))
        members = unresolved.filter("not is_pivot").select("bucket", "id")
        n_pivots *= PIVOT_GROWTH
    return components


def _components_from_matches(verified_pairs: DataFrame) -> DataFrame:
    edges = verified_pairs.filter("is_linked").select("low_component", "high_component")
    return connected_components(edges)


def _rejected_pairs(verified_pairs: DataFrame) -> DataFrame:
    return verified_pairs.filter("not is_linked").select("low", "high")


def _find_near_miss_ids(unresolved: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return all ids in buckets where many members pass the bitmap filter but fail verification."""
    failed_ids = rejected.select(
        F.explode(F.array("low", "high")).alias("id")
    ).distinct()
    miss_counts = (
        unresolved.join(failed_ids, "id")
        .groupBy("bucket")
        .agg(F.count_distinct("component"))
    )
    near_miss_buckets = miss_counts.toDF("bucket", "n").filter(F.col("n") > MANY_MISSES)
    return (
        join_aggregates(unresolved, near_miss_buckets, ["bucket"], "semi")
        .select("id")
        .distinct()
    )


def _count_unique_shingles(
    ids: DataFrame, texts: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Count each document's shingles: in total (``n_all``) and unique among ``ids`` (``n_own``)."""
    selected = texts.join(broadcast_if_small(stage(ids)), "id")
    hashes = apply_arrow_udf(
        likeness.hashed_shingles, "array<long>", utf8_bytes(F.col("text"))
    ).alias("hashes")
    shingles = selected.select("id", hashes).selectExpr(
        "id", "size(hashes) n", "explode_outer(hashes) h"
    )
    doc_frequencies = shingles.groupBy("h").agg(F.count("*"), F.min("id"), F.min("n"))
    unique = doc_frequencies.toDF("h", "n_holders", "id", "n_all").filter(
        "n_holders = 1"
    )
    return unique.groupBy("id", "n_all").agg(F.count("*").alias("n_own"))


def _prune_unmatchable_members(
    unresolved: DataFrame, own: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Add the unique shingle count ``n_own`` and drop members that cannot match in their bucket.

    A pair's intersection excludes both members' unique shingles while its union includes them,
    which gives an upper bound on similarity. The counts are only comparable when computed together,
    so the bound applies only if every member of the bucket has one.
    """
    with_counts = stage(unresolved.join(own, "id", "left"))
    min_counts = with_counts.groupBy("bucket").agg(
        F.min(F.zeroifnull("n_own")).alias("fewest")
    )
    with_bounds = join_aggregates(
        with_counts, min_counts.filter("fewest > 0"), ["bucket"], "left"
    )
    is_unmatchable = (
        f"100 * (n_all - n_own) < {likeness.min_similarity_pct} * (n_all + fewest)"
    )
    return with_bounds.filter(f"({is_unmatchable}) is not true").drop("n_all", "fewest")


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame, n_pivots: int
) -> DataFrame:
    """Return the members of multi-component buckets, flagging about ``n_pivots`` pivots in each."""
    labelled = members.join(components, "id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    component_sizes = labelled.groupBy("bucket", "component").agg(
        F.count("*").alias("n")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("n").alias("size"),
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        (F.sum("n") - F.max("n")).alias("n_outsiders"),
    )
    size = F.col("size")
    n_outside_largest = F.col("n_outsiders")
    is_outside_largest = F.col("component") != F.col("largest")
    # Sampling depends only on the id, so overlapping buckets mostly generate the same pairs.
    sample_key = F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53)
    is_sampled = sample_key * size < float(n_pivots)
    # Every unresolved pair has a member outside the largest component, so using those members as
    # pivots resolves the bucket.
    is_last_pass = F.least(size, n_outside_largest * PIVOT_GROWTH) <= float(n_pivots)
    n_reserved_salts = F.floor((size - n_outside_largest) / LANE_ROWS)
    n_salts = F.ceil(
        F.when(n_reserved_salts > 0, n_outside_largest).otherwise(size) / LANE_ROWS
    )
    reserved_salt = F.when(
        ~is_outside_largest, -1 - F.pmod(F.hash("id"), F.nullifzero(n_reserved_salts))
    )
    return join_aggregates(
        labelled, buckets.filter(n_outside_largest > 0), ["bucket"]
    ).select(
        "bucket",
        "id",
        "component",
        F.when(is_last_pass, is_outside_largest)
        .otherwise(is_sampled)
        .alias("is_pivot"),
        F.coalesce(reserved_salt, F.pmod(F.hash("id"), n_salts)).alias("lane"),
        n_salts.alias("n_lanes"),
        n_reserved_salts.alias("n_inner_lanes"),
    )


def _member_struct(side: str) -> Column:
    return F.struct(
        "id", "component", "n_shingles", "n_own", "bitmap", "wide_bitmap"
    ).alias(side)


def _join_pivots_to_members(members: DataFrame) -> DataFrame:
    """Join each pivot ``a`` to the members ``b`` of its bucket, for ``_filter_candidate_pairs``.

    Buckets are salted by the ``lane`` column. If the largest component has at least ``LANE_ROWS``
    members, negative salts are reserved for it. Its pivots skip those salts, so a large component
    is never compared with itself.
    """
    salts = F.expr("explode(sequence(if(lane < 0, 0, -n_inner_lanes), n_lanes - 1))")
    pivots = members.filter("is_pivot").select(
        "bucket", salts.alias("lane"), _member_struct("a")
    )
    return pivots.join(
        members.select("bucket", "lane", _member_struct("b")), ["bucket", "lane"]
    )


def _filter_candidate_pairs(pairs: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Return distinct pairs that may connect two components. The filter is pushed into the join."""
    may_match = _passes_bitmap_filter(
        F.col("a"), F.col("b"), likeness.min_similarity_pct
    )
    candidates = pairs.filter(F.expr("a.component != b.component") & may_match)
    return candidates.selectExpr(
        "least(a.id, b.id) as low",
        "greatest(a.id, b.id) as high",
        "least(a.component, b.component) as low_component",
        "greatest(a.component, b.component) as high_component",
        "if(a.id < b.id, a.n_shingles, b.n_shingles) as low_shingles",
    ).distinct()


def _passes_bitmap_filter(a: Column, b: Column, min_similarity_pct: int) -> Column:
    """Return a predicate that is false only if the pair is provably below the threshold.

    Every shingle flips one bit of its document's bitmap, so the Hamming distance between two
    bitmaps is a lower bound on the size of the sets' symmetric difference. The sum of their unique
    shingle counts is another lower bound.
    """

    def within_threshold(n_unshared: Column) -> Column:
        total_size = a["n_shingles"] + b["n_shingles"]
        return n_unshared * (100 + min_similarity_pct) <= total_size * (
            100 - min_similarity_pct
        )

    def add_word_distance(acc: Column, i: Column) -> Column:
        # For sets of similar size, one bitmap may be twice as wide, so XOR its halves together.
        words = (
            F.get(side["wide_bitmap"], pos) for side in (a, b) for pos in (i, i + width)
        )
        return acc + F.bit_count(reduce(_xor, map(F.zeroifnull, words)))

    width = F.least(
        *(F.zeroifnull(F.array_size(side["wide_bitmap"])) for side in (a, b))
    )
    wide_distance = F.aggregate(
        F.sequence(F.lit(0), width - 1), F.lit(0).cast("long"), add_word_distance
    )
    narrow_distance = sum(
        F.bit_count(_xor(a["bitmap"][i], b["bitmap"][i])) for i in range(BITMAP_WORDS)
    )
    count_bounds = a["n_own"] + b["n_own"], F.abs(a["n_shingles"] - b["n_shingles"])
    passes_prefilter = within_threshold(F.greatest(narrow_distance, *count_bounds))
    return passes_prefilter & ((width == 0) | within_threshold(wide_distance))


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _verified(pairs: DataFrame, texts: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Add ``is_linked`` to each candidate pair by comparing the full shingle sets.

    For each block, a task caches the ``low`` side's shingle sets and streams the ``high`` side.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block, shingle_cache = None, {}
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("block", "id", "lows"))
            results = []
            for block, doc_id, low_ids, text in zip(*columns, batch["text"]):
                if block != current_block:
                    current_block, shingle_cache = block, {}
                shingles = likeness.shingles(text.as_py())
                if low_ids is None:
                    shingle_cache[doc_id] = shingles
                else:
                    results += [
                        likeness.are_linked(shingle_cache[low_id], shingles)
                        for low_id in low_ids
                    ]
            pair_batch = pa.RecordBatch.from_struct_array(batch["pairs"].flatten())
            yield pair_batch.append_column("is_linked", pa.array(results, pa.bool_()))

    pairs = stage(pairs)
    output_schema = pairs.withColumn("is_linked", F.lit(None).cast("boolean")).schema
    payload_columns = F.col("pairs.low").alias("lows"), utf8_bytes(F.col("text")).alias(
        "text"
    )
    return (
        _group_pairs_into_blocks(pairs)
        .join(texts, "id")
        .select("block", "id", "pairs", *payload_columns)
        .repartition("block")
        .sortWithinPartitions("block", F.isnotnull("lows"))
        .mapInArrow(verify_batches, output_schema)
    )


def _group_pairs_into_blocks(pairs: DataFrame) -> DataFrame:
    """Return one row per ``block``, side and ``id``. Rows on the high side list their ``pairs``.

    Low-side texts are grouped by the minhash of their high-side ids, which tends to co-locate texts
    with similar candidates, then hash-partitioned into tiles of bounded size. A block combines one
    tile with one high-side salt, so the pivot of a large group is spread over many tasks.
    """
    weight = F.greatest(F.max("low_shingles") / TILE_SHINGLES, F.lit(1 / TILE_TEXTS))
    low_stats = pairs.groupBy("low").agg(
        F.min(F.xxhash64("high")).alias("kin"),
        F.count("*").alias("n"),
        weight.alias("weight"),
    )
    grid_sizes = low_stats.groupBy("kin").agg(
        F.ceil(F.sum("weight")).alias("n_tiles"),
        F.ceil(F.max("n") / LANE_ROWS).alias("n_lanes"),
    )
    tile = F.pmod(F.hash("low"), "n_tiles")
    salt = F.pmod(F.hash("high"), "n_lanes")
    block_pairs = pairs.join(join_aggregates(low_stats, grid_sizes, ["kin"]), "low")
    block_pairs = stage(
        block_pairs.select(F.xxhash64("kin", tile, salt).alias("block"), *pairs.columns)
    )
    build_side = block_pairs.select("block", F.col("low").alias("id")).distinct()
    stream_side = block_pairs.groupBy("block", F.col("high").alias("id"))
    stream_side = stream_side.agg(
        F.collect_list(F.struct(*pairs.columns)).alias("pairs")
    )
    return build_side.unionByName(stream_side, allowMissingColumns=True)
