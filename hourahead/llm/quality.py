"""Quality rules with adaptive thresholds per language and source.

Each metric's distribution is stored as a sketch that counts values in logarithmic buckets
(DDSketch; Masson, Rim and Lee, 2019). Sketches merge losslessly across tasks, sources and corpora
by summing counts, so thresholds are independent of how the data was partitioned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourahead.llm.frames import let, stage, unpack_columns
from hourahead.llm.words import WORD, split_words
from hourahead.session import broadcast_if_small

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PCT = 30

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
)

# A sketch rounds each value up by at most this factor.
BUCKET_RATIO = 1.02


@dataclass(frozen=True)
class QualityRule:
    """Rejects documents whose ``count`` / ``per`` ratio is an outlier within their group.

    The trimmed range of the distribution excludes the fraction ``tail`` at each end, and its spread
    is the ratio of its upper to its lower bound. The thresholds extend that range by a factor of
    spread ** ``fence``, i.e. Tukey's fences on a log scale. Thresholds are derived from the data,
    and unlike a fixed percentile cutoff they reject nothing in a clean group. Low-quality documents
    are only detected if they make up less than ``tail`` of the group.

    A zero count is sketched as one. For a metric that is mostly zero, the trimmed range therefore
    reflects the value that a single occurrence would produce in the group's documents.
    """

    name: str
    count: str
    per: str
    fence: float
    two_sided: bool = False
    tail: float = 0.15

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)

    @property
    def sketched_value(self) -> Column:
        return F.greatest(self.count, F.lit(1)) / F.greatest(self.per, F.lit(1))


DEFAULT_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", fence=1.0),
    QualityRule("capitals", "n_capitals", "word_chars", fence=3.0),
    QualityRule("word_length", "word_chars", "n_words", fence=3.0, two_sided=True),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", fence=0.25),
    QualityRule("repeated_words", "n_repeat_words", "n_words", fence=1.5),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    group_cols: Sequence[str] = ("lang", "source"),
    min_group_size: int = 50,
    prior_sketches: DataFrame | None = None,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Apply the quality rules, adding ``COUNT_COLUMNS``, base_failed, kept, reason and thresholds.

    A document fails the base rules if it has fewer than 20 words, or if over 30% of its words are
    in 8-word windows that repeat within it. The remaining documents are sketched and checked
    against their group's thresholds. A group with fewer than ``min_group_size`` of them falls back
    to the merged sketch of its language, then of the corpus. A group with no variation in its
    trimmed range (e.g. mostly duplicates) falls back to its language's sketch if that one varies.
    ``thresholds`` maps each rule to its low and high bounds and the ``pool`` they were derived
    from. ``prior_sketches`` from ``build_quality_sketches`` are merged in, so a small incremental
    batch can be evaluated against historical data.

    Null or empty text has no words and fails. A null language or source forms its own group. Ids
    are ignored: every row is counted and evaluated, including duplicates. Thresholds are inclusive,
    empty input returns an empty result, and existing columns with the output names are overwritten.

    Texts are measured once and never shuffled, unless there are too many groups to broadcast. The
    columns in ``carry`` are staged with the counts and returned; exclude the text where possible.
    """
    metrics = stage(_compute_quality_counts(docs, group_cols, carry))
    sketches = _build_sketches(metrics, rules)
    sketches = stage(
        sketches if prior_sketches is None else merge_sketches(sketches, prior_sketches)
    )
    thresholds = stage(_compute_thresholds(sketches, rules, min_group_size))
    joined = metrics.join(broadcast_if_small(thresholds), "group", "left")
    reason = F.when(F.col("n_words") < MIN_WORDS, "too_short").when(
        _fails_base_rules(), "repetitive"
    )
    for rule in rules:
        bounds = F.col("limits")[rule.name]
        reason = reason.when(
            ~rule.value.between(bounds["low"], bounds["high"]), rule.name
        )
    count_cols = {name: F.col(name) for name in COUNT_COLUMNS}
    result_cols = {
        "base_failed": _fails_base_rules(),
        "kept": reason.isNull(),
        "reason": reason,
    }
    return unpack_columns(
        joined, **count_cols, **result_cols, thresholds=F.col("limits")
    )


def build_quality_sketches(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    group_cols: Sequence[str] = ("lang", "source"),
) -> DataFrame:
    """Count documents (``n``) per group, rule and bucket; ``value`` is the bucket's upper bound."""
    return _build_sketches(
        stage(_compute_quality_counts(docs, group_cols, ["text"]).drop("row")), rules
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches by summing their bucket counts."""
    buckets = reduce(DataFrame.unionByName, sketches).groupBy("group", "rule", "value")
    return buckets.agg(F.sum("n").alias("n"))


def _compute_quality_counts(
    docs: DataFrame, group_cols: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    group_key = F.array(*(F.col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )
    tokenised = docs.select(
        F.struct(*carry).alias("row"),
        group_key.alias("group"),
        text.alias("text"),
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL)),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    return tokenised.select(
        "row",
        "group",
        *(expr.cast("long").alias(name) for name, expr in counts.items()),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text."""

    def build_window(start: Column) -> Column:
        text = F.concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW)))
        return F.struct(text.alias("text"), start.alias("at"))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_window
    )
    n_covered = let(
        let(F.sort_array(windows), _repeated_window_starts), _count_covered_words
    )
    # Most texts have no repeats, so check hashes first to avoid building the window strings.
    may_repeat = F.size(
        F.array_distinct(_window_hashes(words, REPEAT_WINDOW))
    ) < F.size(words)
    return F.when((F.size(words) > REPEAT_WINDOW) & may_repeat, n_covered).otherwise(0)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash the ``width``-word window at each position by combining the hashes of its two halves."""
    if width == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        shifted = F.slice(half_hashes, width // 2 + 1, F.size(half_hashes))
        return F.zip_with(
            half_hashes, shifted, lambda left, right: F.xxhash64(left, right)
        )

    return let(_window_hashes(words, width - width // 2), combine_halves)


def _repeated_window_starts(by_text: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        prev_window = F.get(by_text, i - 1)
        next_window = F.get(by_text, i + 1)
        return (window["text"] == prev_window["text"]) | (
            window["text"] == next_window["text"]
        )

    return F.sort_array(F.filter(by_text, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    window_size = F.lit(REPEAT_WINDOW)
    increments = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), window_size)
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _fails_base_rules() -> Column:
    return F.expr(
        f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PCT} * n_words"
    )


def _build_sketches(metrics: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    values_by_rule = F.create_map(
        *(x for rule in rules for x in (F.lit(rule.name), rule.sketched_value))
    )
    exploded = F.explode(values_by_rule.cast("map<string, double>")).alias(
        "rule", "exact"
    )
    values = metrics.filter(~_fails_base_rules()).select("group", exploded)
    bucket = F.ceil(F.ln("exact") / math.log(BUCKET_RATIO))
    upper_bound = F.pow(F.lit(BUCKET_RATIO), bucket)
    return values.groupBy("group", "rule", upper_bound.alias("value")).agg(
        F.count("*").alias("n")
    )


def _compute_thresholds(
    sketches: DataFrame, rules: Sequence[QualityRule], min_group_size: int
) -> DataFrame:
    """For each group, build a map from rule name to its thresholds and their source pool."""
    # A group's pools are its rollup levels: the corpus, its language and the group itself.
    pools = F.expr(
        "explode(transform(sequence(0, size(group)), n -> slice(group, 1, n)))"
    )
    pooled = sketches.withColumn("pool", pools)
    ranges = _compute_trimmed_ranges(
        pooled.groupBy("pool", "rule", "value").agg(F.sum("n").alias("n")), rules
    )
    eligible = ranges.filter((F.col("total") >= min_group_size) | (F.size("pool") == 0))
    candidates = (
        pooled.select("group", "pool", "rule")
        .distinct()
        .join(eligible, ["pool", "rule"])
    )
    priority = F.expr("struct(size(pool) > 0 and lower < upper, size(pool))")
    best = F.max_by(F.struct("pool", "lower", "upper"), priority).alias("best")
    selected = (
        candidates.groupBy("group", "rule").agg(best).select("group", "rule", "best.*")
    )

    # The trimmed range spans from its first bucket's lower bound to its last bucket's upper bound.
    lower = F.col("lower") / BUCKET_RATIO
    upper = F.col("upper")
    fence_factor = F.pow(upper / lower, _rule_param(rules, "fence"))
    low = F.when(_rule_param(rules, "two_sided") > 0, lower / fence_factor).otherwise(
        0.0
    )
    bounds = F.struct(low.alias("low"), (upper * fence_factor).alias("high"), "pool")
    entries = F.collect_list(F.struct("rule", bounds))
    return selected.groupBy("group").agg(F.map_from_entries(entries).alias("limits"))


def _compute_trimmed_ranges(
    sketches: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Compute the lower and upper bounds per pool and rule after trimming both tails.

    Each window partition holds one sketch: a few hundred buckets, regardless of document count.
    """
    sketch_window = Window.partitionBy("pool", "rule")
    ranked = sketches.withColumns(
        {
            "rank": F.sum("n").over(sketch_window.orderBy("value")),
            "total": F.sum("n").over(sketch_window),
        }
    )
    tail_count = F.floor(F.col("total") * _rule_param(rules, "tail"))
    return (
        ranked.withColumn("in_tail", tail_count)
        .groupBy("pool", "rule", "total")
        .agg(
            F.expr("min(value) filter (where rank > in_tail) as lower"),
            F.expr("min(value) filter (where rank >= total - in_tail) as upper"),
        )
    )


def _rule_param(rules: Sequence[QualityRule], field: str) -> Column:
    """Look up ``field`` for each row's ``rule``, as a double."""
    entries = (
        F.lit(x) for rule in rules for x in (rule.name, float(getattr(rule, field)))
    )
    return F.create_map(*entries).cast("map<string, double>")[F.col("rule")]
