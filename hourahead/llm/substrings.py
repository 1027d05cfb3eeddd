"""Deduplicate substrings across documents using prefix-partitioned suffix trees.

A corpus's suffix tree is too large for one machine, so suffixes are partitioned by their leading
words, with longer prefixes for frequent words, until every group fits in a task. Each task builds
the subtrees of its groups, whose deep internal nodes are the repeats (Mansour et al., 2011).

Two optimisations keep the tree small without missing any repeats:

- The tree is sparse. Each window of words has one *anchor*, the start of its *stem* (its minimiser:
  the shorter n-gram with the lowest hash). Identical windows have the same anchor offset, so only
  suffixes that start at anchors are needed, about one in sixteen. A leaf stores the words of its
  anchor's windows.
- A suffix whose stem occurs in no other document branches off above every deep node. Aggregating
  stem hashes filters these out before any words are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.llm.frames import (
    join_aggregates,
    limit_arrow_batch_size,
    pack_columns,
    stage,
    unpack_columns,
    workspace,
)
from hourahead.llm.suffix_tree import SuffixTree
from hourahead.llm.words import hash_ngrams, apply_arrow_udf, utf8_bytes, hash_words
from hourahead.operators.sieve import split_by_candidate_keys

_DOCUMENT_KEY = ["id", "text_hash"]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Minimum repeat length in words, and maximum number of suffixes per prefix group."""

    window_words: int = 50
    group_suffixes: int = 10_000

    @property
    def stem_words(self) -> int:
        return math.ceil(0.4 * self.window_words)

    @property
    def prefix_lengths(self) -> list[int]:
        return [
            *(1 << n for n in range((self.stem_words - 1).bit_length())),
            self.stem_words,
        ]


def remove_repeated_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove word windows that also occur in a document with a smaller doc_id.

    Words are compared exactly, and windows are matched against the original input. The first
    document to contain a passage therefore keeps it, and repeats within one document are preserved.
    Remaining words keep their trailing whitespace. Adds or replaces ``n_removed`` and
    ``removed_spans``, the maximal repeats as word positions from ``start`` to ``end`` (exclusive).

    Every row is returned, with null and short texts unchanged. Rows that share a doc_id are each
    deduplicated, but not against each other. Rows with a null doc_id are unchanged and do not
    affect other rows. Empty input gives an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    packed = pack_columns(docs, id=F.col("doc_id"), text_hash=F.hash("text"))
    texts = packed.filter("id is not null").select(
        *_DOCUMENT_KEY, utf8_bytes(F.col("row.text")).alias("text")
    )
    spans = _find_repeated_spans(texts, config)
    # Shuffle only the candidate texts, and send only those with repeated spans to Python.
    candidates, unchanged = split_by_candidate_keys(packed, spans, _DOCUMENT_KEY)
    matched_text = F.when(F.col("starts").isNotNull(), utf8_bytes(F.col("row.text")))
    result_schema = "struct<text: binary, n_removed: long, spans: array<struct<start: int, end: int>>>"
    removal_result = apply_arrow_udf(
        _cut, result_schema, matched_text, F.col("starts"), F.col("ends"), once=True
    )
    empty_result = F.struct(F.lit(None), F.lit(0), F.array()).cast(result_schema)
    deduplicated = candidates.join(spans, _DOCUMENT_KEY, "left").select(
        "row", removal_result.alias("cut")
    )
    deduplicated = deduplicated.union(unchanged.select("row", empty_result))
    text = F.coalesce(F.col("cut.text").cast("string"), "row.text")
    deduplicated = deduplicated.withColumn("row", F.col("row").withField("text", text))
    return unpack_columns(
        deduplicated, n_removed=F.col("cut.n_removed"), removed_spans=F.col("cut.spans")
    )


def _find_repeated_spans(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return the span starts and ends for each document with repeats. Spans may overlap."""
    with workspace() as keep:
        suffixes = _find_shared_suffixes(texts, config)
        leaves = stage(_build_leaves(suffixes, texts))
        matches = suffixes.join(_search_subtrees(leaves, config), "digest")
        # Remove the matched span from a leaf's first document, and the whole leaf from later ones.
        spans = matches.filter("id > holder or repeat_end > 0").selectExpr(
            *_DOCUMENT_KEY,
            "start + if(id > holder, 0, repeat_start) as first",
            "start + if(id > holder, length, repeat_end) as end",
        )
        spans_by_doc = spans.groupBy(*_DOCUMENT_KEY).agg(
            F.expr("collect_set(struct(first, end)) as all")
        )
        return keep(
            spans_by_doc.selectExpr(
                *_DOCUMENT_KEY, "all.first as starts", "all.end as ends"
            )
        )


def _find_shared_suffixes(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return the anchored suffixes whose stem occurs in multiple documents, without their text.

    An anchor's windows cover ``length`` words from ``start``, of which ``lead`` precede the anchor.
    """

    def find_anchors(text: bytes) -> tuple | None:
        word_hashes = hash_words(text.split())
        if len(word_hashes) < config.window_words:
            return None
        stem_hashes = hash_ngrams(word_hashes, config.stem_words)
        anchors = _sliding_argmin(
            stem_hashes, config.window_words - config.stem_words + 1
        )
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        ends = np.append(starts[1:], len(anchors)) + config.window_words - 1
        digests = [
            xxhash.xxh3_128_digest(word_hashes[start:end])
            for start, end in zip(starts, ends)
        ]
        span_fields = np.array(
            [starts, anchors[starts] - starts, ends - starts], np.int32
        )
        return stem_hashes[anchors[starts]].view(np.int64), digests, *span_fields

    anchor_schema = (
        "stem array<long>, digest array<binary>,"
        " start array<int>, lead array<int>, length array<int>"
    )
    doc_anchors = texts.select(
        *_DOCUMENT_KEY,
        apply_arrow_udf(find_anchors, anchor_schema, F.col("text")).alias("anchors"),
    )
    doc_anchors = doc_anchors.select(*_DOCUMENT_KEY, "anchors.*")
    with workspace() as keep:
        exploded_anchors = F.inline(
            F.arrays_zip("stem", "digest", "start", "lead", "length")
        )
        suffixes = stage(doc_anchors.select(*_DOCUMENT_KEY, exploded_anchors))
        stems = suffixes.groupBy("stem").agg(
            (F.min("id") < F.max("id")).alias("is_shared")
        )
        shared_stems = stage(stems.filter("is_shared").select("stem"))
        candidates, _ = split_by_candidate_keys(suffixes, shared_stems, ["stem"])
        return keep(candidates.join(shared_stems, "stem", "semi"))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width``, by upper 32 hash bits."""
    keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & 0xFFFFFFFF).astype(np.intp)


def _build_leaves(suffixes: DataFrame, texts: DataFrame) -> DataFrame:
    """Build one leaf per distinct suffix, reading its words from its first document (``holder``)."""

    def extract_spans(
        text: bytes, starts: list[int], lengths: list[int]
    ) -> list[bytes]:
        words = text.split()
        return [
            b" ".join(words[start : start + n]) for start, n in zip(starts, lengths)
        ]

    first_occurrence = F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("first")
    distinct_suffixes = (
        suffixes.groupBy("digest", "stem", "lead", "length")
        .agg(first_occurrence)
        .select("*", "first.*")
    )
    leaf = F.struct("digest", "stem", "lead", "length", "start")
    leaves_by_doc = stage(
        distinct_suffixes.groupBy(*_DOCUMENT_KEY).agg(
            F.collect_list(leaf).alias("leaf")
        )
    )
    candidates, _ = split_by_candidate_keys(texts, leaves_by_doc, _DOCUMENT_KEY)
    words = apply_arrow_udf(
        extract_spans,
        "array<binary>",
        *map(F.col, ("text", "leaf.start", "leaf.length")),
    )
    with_words = (
        candidates.join(leaves_by_doc, _DOCUMENT_KEY)
        .dropDuplicates(_DOCUMENT_KEY)
        .withColumn("words", words)
    )
    leaves = with_words.select(
        F.col("id").alias("holder"), F.inline(F.arrays_zip("leaf", "words"))
    )
    return leaves.select("leaf.digest", "leaf.stem", "leaf.lead", "holder", "words")


def _search_subtrees(leaves: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return the span of each leaf that occurs in a document before its ``holder``, or (0, 0)."""
    prefixes = stage(_group_prefixes(leaves, config))
    # Rare prefixes produce tiny groups, so bin several of them into one task.
    n_partitions = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bins = max(
        2 * n_partitions, math.ceil(2 * leaves.count() / config.group_suffixes)
    )
    with_prefix = leaves.join(prefixes.filter("prefix is not null"), "stem")
    binned = with_prefix.withColumn("bin", F.pmod("prefix", n_bins)).drop(
        "stem", "prefix"
    )
    schema = leaves.selectExpr(
        "digest", "holder", "lead repeat_start", "lead repeat_end"
    ).schema
    repeats = binned.groupBy("bin").applyInArrow(
        lambda table: _find_subtree_repeats(table, config), schema
    )
    hot_stems = prefixes.filter("prefix is null")
    if not hot_stems.isEmpty():
        repeats = repeats.union(
            _find_hot_stem_repeats(leaves.join(hot_stems, "stem", "semi"), config)
        )
    return stage(repeats)


def _group_prefixes(leaves: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return the hash of each stem's shortest prefix within the group size limit, or null."""
    words = leaves.selectExpr(
        "stem", "lead", "split(cast(words as string), ' ') as words"
    )
    hashes = [
        F.xxhash64(F.slice("words", F.col("lead") + 1, n))
        for n in config.prefix_lengths
    ]
    stems = words.groupBy("stem").agg(
        F.count("*").alias("n"), F.array(*map(F.min, hashes)).alias("prefixes")
    )
    prefixes = stage(stems).select(
        "stem", "n", F.posexplode("prefixes").alias("level", "prefix")
    )
    group_sizes = prefixes.groupBy("prefix").agg(F.sum("n").alias("excess"))
    oversized_groups = group_sizes.filter(F.col("excess") > config.group_suffixes)
    flagged_prefixes = join_aggregates(prefixes, oversized_groups, ["prefix"], "left")
    shortest_prefix = F.expr("min_by(prefix, level) filter (where excess is null)")
    return flagged_prefixes.groupBy("stem").agg(shortest_prefix.alias("prefix"))


def _find_subtree_repeats(leaves: pa.Table, config: SubstringDedupConfig) -> pa.Table:
    """Build the subtrees for a bin of prefix groups and find the repeats at their deep nodes.

    Leaves under a node of depth d share d words starting at their anchors. Those that also share
    the window's remaining words before their anchors contain the same window.
    """
    words = pc.split_pattern(leaves["words"].combine_chunks(), b" ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    leads = leaves["lead"].to_numpy()
    offsets = words.offsets.to_numpy()
    anchors = offsets[:-1] + leads
    forward_tree = SuffixTree(symbols, anchors, offsets[1:] - anchors)
    backward_tree = SuffixTree(symbols, anchors - 1, leads, step=-1)

    doc_ranks = pc.rank(leaves["holder"], tiebreaker="dense").to_numpy()
    starts = np.zeros_like(leads)
    ends = np.zeros_like(leads)
    for lead in range(config.window_words - config.stem_words + 1):
        node_keys = forward_tree.nodes_at(config.window_words - lead) * len(
            leads
        ) + backward_tree.nodes_at(lead)
        window_ids = np.unique(node_keys, return_inverse=True)[1]
        min_doc_ranks = np.full_like(doc_ranks, len(doc_ranks))
        np.minimum.at(min_doc_ranks, window_ids, doc_ranks)
        is_repeat = min_doc_ranks[window_ids] < doc_ranks
        # Every window of a leaf contains its stem, so the repeated windows form a single span.
        starts = np.where(is_repeat, leads - lead, starts)
        ends = np.where(is_repeat, np.maximum(ends, starts + config.window_words), ends)
    spans = {"repeat_start": starts, "repeat_end": ends}
    return pa.table({"digest": leaves["digest"], "holder": leaves["holder"], **spans})


def _find_hot_stem_repeats(
    leaves: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Find repeats like ``_find_subtree_repeats``, for stems that are too frequent for one task.

    Their prefixes are extended to whole windows. Each group is then a single node, whose first
    document is computed as a minimum with partial aggregation.
    """
    window_words = config.window_words
    tokenised = leaves.selectExpr(
        "digest", "holder", "split(cast(words as string), ' ') as words"
    )
    starts = tokenised.selectExpr(
        "*", f"explode(sequence(0, size(words) - {window_words})) as at"
    )
    window_hash = F.unhex(
        F.md5(F.array_join(F.slice("words", F.col("at") + 1, window_words), " "))
    )
    windows = starts.select("digest", "holder", "at", window_hash.alias("node"))
    first_docs = windows.groupBy("node").agg(F.min("holder").alias("first_holder"))
    repeat_offset = F.when(F.col("first_holder") < F.col("holder"), F.col("at"))
    windows_by_leaf = join_aggregates(windows, first_docs, ["node"]).groupBy(
        "digest", "holder"
    )
    return windows_by_leaf.agg(
        *(
            F.coalesce(x, F.lit(0))
            for x in (F.min(repeat_offset), F.max(repeat_offset) + window_words)
        )
    )


def _cut(text: bytes | None, starts: Sequence[int], ends: Sequence[int]) -> tuple:
    """Remove word spans and return the remaining text, removed word count and merged spans."""
    if text is None:
        return None, 0, []
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    coverage_deltas = np.bincount(starts, minlength=len(offsets)) - np.bincount(
        ends, minlength=len(offsets)
    )
    is_removed = np.cumsum(coverage_deltas) > 0
    span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False))
    byte_bounds = [0, *offsets[span_bounds].tolist(), len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
    )
    return (
        remaining_text,
        int(is_removed.sum()),
        list(map(tuple, span_bounds.reshape(-1, 2).tolist())),
    )
