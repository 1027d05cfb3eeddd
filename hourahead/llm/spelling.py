"""Group spelling variants by searching a trie of letter-frequency vectors.

Words are indexed by their successive letter-group counts (see ``letter_trie``). Spark traverses the
nodes that are too large for one task, routing each word down every branch allowed by its edit
budget (one deficit and one surplus) until it reaches a small enough subtree. Tasks search those
subtrees depth first and verify the candidates in the leaves. Only word counts are shuffled, never
the texts, and the vocabulary is neither collected nor broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.llm.frames import (
    join_aggregates,
    pack_columns,
    stage,
    unpack_columns,
    workspace,
)
from hourahead.llm.letter_trie import NEXT_STEP, search
from hourahead.session import broadcast_if_small

# Word characters: ASCII letters, and Latin-1 from U+00C0 on.
LETTERS = r"[A-Za-zÀ-ÿ]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Shorter or rarer words are not grouped: they are too often one edit from an unrelated word.
MIN_LENGTH = 6
MIN_COUNT = 5

_PAIRS_SCHEMA = "word string, n long, other string, other_n long"


@dataclass(frozen=True)
class TrieConfig:
    """Trie settings that control how the work is partitioned, without affecting the results.

    A letter's group is its code point modulo ``n_groups``. Each task gets about ``task_words``
    subtree members and as many probe words. Leaves with over ``leaf_words`` words are split further.
    """

    n_groups: int = 16
    task_words: int = 20_000
    leaf_words: int = 512


DEFAULT_TRIE = TrieConfig()


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, text_col: str = "text"
) -> DataFrame:
    """Return one row per maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Replaces any existing ``word`` column, drops the text column and preserves all others. Null or
    empty texts produce no rows, and duplicate input rows produce duplicate output rows.
    """
    runs = F.regexp_extract_all(text_col, F.lit(f"{LETTERS}{{{min_length},}}"), 0)
    exploded = pack_columns(docs, run=F.explode(runs))
    # lower() is much faster, but would also lowercase accented capitals.
    is_ascii = F.octet_length("run") == F.length("run")
    lowercased = F.translate("run", _CAPITALS, _CAPITALS.lower())
    return unpack_columns(
        exploded, word=F.when(is_ascii, F.lower("run")).otherwise(lowercased)
    ).drop(text_col)


def count_words(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the count ``n`` of each non-null ``word`` that meets both thresholds."""
    long_words = words.filter(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(
    counts: DataFrame, dominance: float = 5, trie: TrieConfig = DEFAULT_TRIE
) -> DataFrame:
    """Map each word to its canonical spelling, given rows of ``word`` and count ``n``.

    Returns the columns word, form, root, n, n_near and form_n. Two words are neighbours if they
    differ by one inserted, deleted or substituted code point. A word's ``form`` is its most frequent
    neighbour (ties broken by code-point order), provided that it is at least ``dominance`` times as
    frequent; otherwise ``form`` and ``form_n`` are null. ``root`` is the end of the chain of forms.

    Counts of duplicate words are summed. Rows with a null word or without a positive count are
    dropped, other columns are ignored, and empty input gives an empty result. Words may be empty
    or of any length and script.
    """
    if dominance <= 1:
        raise ValueError("A form has to be more frequent than its variants.")
    with workspace() as keep:
        valid_counts = counts.filter(F.isnotnull("word") & (F.col("n") > 0))
        words = stage(
            valid_counts.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
        )
        symmetric_pairs = find_near_pairs(words, trie).selectExpr(
            "stack(2, word, other, other_n, other, word, n) as (word, form, form_n)"
        )
        best_neighbour = F.min(F.struct(-F.col("form_n"), "form", "form_n")).alias(
            "best"
        )
        neighbour_stats = symmetric_pairs.groupBy("word").agg(
            F.count("*").alias("n_near"), best_neighbour
        )
        dominant = F.when(F.col("best.form_n") >= dominance * F.col("n"), F.col("best"))
        variants = words.join(neighbour_stats, "word", "left").select(
            "word",
            dominant["form"].alias("form"),
            F.coalesce(dominant["form"], "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            dominant["form_n"].alias("form_n"),
        )
        return keep(_resolve_roots(stage(variants)))


def find_near_pairs(words: DataFrame, trie: TrieConfig = DEFAULT_TRIE) -> DataFrame:
    """Return the unique pairs at edit distance 1 as word, n, other and other_n.

    ``words`` must already be deduplicated.
    """

    def search_subtree(table: pa.Table) -> pa.Table:
        vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        members, probes = (
            np.flatnonzero(table[flag]) for flag in ("is_member", "is_probe")
        )
        spellings = table["word"].to_numpy()
        left, right = search(list(spellings), vectors, members, probes)
        # Words in the same leaf match in both directions, so deduplicate those pairs.
        dedup_mask = (vectors[left] != vectors[right]).any(axis=1) | (
            spellings[left] < spellings[right]
        )
        columns = [
            table[name].take(side[dedup_mask])
            for side in (left, right)
            for name in ("word", "n")
        ]
        return pa.table(columns, names=["word", "n", "other", "other_n"])

    n_partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vectors = words.repartition(n_partitions, "word").select(
        "word", "n", _letter_count_vector(trie.n_groups)
    )
    salted = _salt_subtree_searches(
        stage(_route_to_subtrees(stage(vectors), trie)), trie.task_words
    )
    subtrees = salted.repartition(n_partitions, "node", "lane").groupBy("node", "lane")
    # The same pair can be found in several buckets of a split leaf.
    return subtrees.applyInArrow(search_subtree, _PAIRS_SCHEMA).distinct()


def _letter_count_vector(n_groups: int) -> Column:
    """Count the word's letters in each letter group."""
    return F.expr(
        f"""aggregate(regexp_extract_all(word, '(?s).', 0), array_repeat(0, {n_groups}),
                      (counts, letter) -> transform(
                          counts, (count, group) -> count + int(ascii(letter) % {n_groups} = group))
            ) as vector"""
    )


def _route_to_subtrees(vectors: DataFrame, trie: TrieConfig) -> DataFrame:
    """Route each word to the root ``node`` of every subtree within its edit budget.

    A node is identified by its path of counts. ``spent`` is the budget used to reach it, and is 0
    if the word is a member of the subtree.
    """
    oversized_nodes = stage(_find_oversized_nodes(vectors, trie))
    n_levels = oversized_nodes.agg(F.max(F.size("node") + 1)).first()[0] or 0
    oversized_nodes = broadcast_if_small(oversized_nodes)
    routed = vectors.selectExpr(
        "*", "cast(array() as array<int>) as node", "0 as spent"
    )
    # If any node is oversized, so is the root.
    if n_levels:
        routed = routed.selectExpr(*vectors.columns, f"inline({_child_nodes_sql(0)})")
    for depth in range(1, n_levels):
        children_sql = (
            _child_nodes_sql(depth)
            if depth < trie.n_groups
            else _leaf_buckets_sql(trie.leaf_words)
        )
        expand_sql = (
            f"inline(if(size is null, array(struct(node, spent)), {children_sql}))"
        )
        routed = routed.join(oversized_nodes, "node", "left").selectExpr(
            *vectors.columns, expand_sql
        )
    return routed


def _find_oversized_nodes(vectors: DataFrame, trie: TrieConfig) -> DataFrame:
    """Return nodes that exceed the task limit or contain an oversized leaf, with their ``size``."""
    paths_sql = f"explode(transform(sequence(0, {trie.n_groups}), depth -> slice(vector, 1, depth)))"
    nodes = (
        vectors.groupBy("vector").count().selectExpr(f"{paths_sql} as node", "count")
    )
    node_sizes = nodes.groupBy("node").agg(
        F.sum("count").alias("size"), F.max("count").alias("leaf")
    )
    return node_sizes.filter(
        f"size > {trie.task_words} or leaf > {trie.leaf_words}"
    ).drop("leaf")


def _child_nodes_sql(depth: int) -> str:
    """Build SQL for the children to visit: the exact count, and an adjacent one if within budget."""

    def child_sql(delta: int) -> str:
        node = f"array_append(node, vector[{depth}] + {delta})"
        return f"struct({node} as node, spent + {abs(delta)} as spent)"

    when_clauses = (
        f"when {spent} then array({child_sql(0)}, {child_sql(delta)})"
        for spent, delta in NEXT_STEP.items()
    )
    return f"case spent {' '.join(when_clauses)} else array({child_sql(0)}) end"


def _leaf_buckets_sql(leaf_words: int) -> str:
    """Build SQL for the buckets of an oversized leaf that may contain a word's neighbours.

    Neighbours are equal after deleting at most one letter from each, so a word is sent to the hash
    buckets of all its deletion variants. This keeps the work linear in the size of the leaf, which
    can be large when there are many anagrams, for example.
    """
    n_variants = "aggregate(node, 1L, (total, count) -> total + count)"
    n_buckets = f"ceil(size * {n_variants} / {leaf_words})"
    deletion_variant = "concat(left(word, place), substr(word, place + 2))"
    bucket = f"int(pmod(xxhash64({deletion_variant}), {n_buckets}))"
    buckets = f"array_distinct(transform(sequence(0, length(word)), place -> {bucket}))"
    return f"transform({buckets}, bucket -> struct(array_append(node, bucket) as node, spent))"


def _salt_subtree_searches(routed: DataFrame, task_words: int) -> DataFrame:
    """Salt each subtree's probes into bounded groups (``lane``) and replicate its members to each.

    Even a small subtree can be skewed, because every word of a large adjacent subtree probes it.
    """
    n_salts = F.ceil(F.count("*") / task_words).alias("n_lanes")
    subtree_stats = routed.groupBy("node").agg(n_salts, F.min("spent").alias("least"))
    with_stats = join_aggregates(routed, subtree_stats.filter("least = 0"), ["node"])
    salted = with_stats.withColumn("own", F.pmod(F.xxhash64("word"), "n_lanes"))
    salts = F.explode(F.expr("if(spent = 0, sequence(0, n_lanes - 1), array(own))"))
    return salted.withColumn("lane", salts).selectExpr(
        "node",
        "lane",
        "word",
        "n",
        "vector",
        "spent = 0 as is_member",
        "lane = own as is_probe",
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve ``root`` by pointer jumping. Chains are short because counts grow geometrically."""
    while True:
        pointers = variants.filter("root != word").selectExpr(
            "word as root", "root as next"
        )
        joined = variants.join(pointers, "root", "left")
        if joined.filter("next is not null").isEmpty():
            return variants
        variants = stage(
            joined.withColumn("root", F.coalesce("next", "root")).select(
                variants.columns
            )
        )
