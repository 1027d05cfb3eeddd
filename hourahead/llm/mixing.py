"""Weighted data mixing using token budgets over a hierarchy, such as domain-language-source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourahead.llm.frames import (
    pack_columns,
    stage,
    exclusive_cumsum,
    unpack_columns,
    workspace,
)
from hourahead.session import broadcast_if_small

_SAMPLE_KEY_BITS = 62


@dataclass(frozen=True)
class MixtureLevel:
    """One hierarchy level: the column identifying its nodes and their weights relative to siblings.

    Unlisted nodes, including null, get the ``default`` weight. A weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative."
            )

    def weight_of(self, name: Column) -> Column:
        entries = [
            F.lit(x)
            for key, weight in self.weights.items()
            for x in (key, float(weight))
        ]
        configured_weight = F.try_element_at(F.create_map(*entries), name)
        return F.coalesce(configured_weight, F.lit(float(self.default)))


@dataclass(frozen=True)
class MixtureConfig:
    """Hierarchy levels (top level first), total token budget and maximum epochs per document.

    If ``total_tokens`` is not set, the budget is ``corpus_share`` times the input token count.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def compute_token_budgets(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column
) -> DataFrame:
    """Return each leaf's level values, n_docs, available tokens (``supply``) and ``budget``."""
    budgets = _allocate_budgets(
        _with_path_and_tokens(docs, config, n_tokens).select("path", "n_tokens"), config
    )
    level_columns = [
        F.col("path")[i].alias(level.column) for i, level in enumerate(config.levels)
    ]
    return budgets.select(*level_columns, "n_docs", "supply", "budget")


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column, key: str = "doc_id"
) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with its seeded sample key as ``draw``.

    Each node splits its budget among its children by weight. A child is capped at ``max_epochs``
    times its token count. Any shortfall is redistributed to its siblings first, and only the
    remainder goes to its parent's siblings. Each leaf then takes documents epoch by epoch, in
    sample key order, until its budget is reached. Documents are never truncated, so the last one
    may exceed the budget. Sort by epoch and draw to recover the sampling order.

    Null is treated as a regular node, and null or negative token counts are treated as 0. Empty
    input and leaves without tokens produce no rows. Duplicate rows all count; rows with the same
    ``key``, including null, tie and are included or excluded together. Existing epoch and draw
    columns are replaced.

    Only keys and counts are shuffled. Documents are joined to a table with one row per leaf, which
    is broadcast if small.
    """
    packed = _with_path_and_tokens(docs, config, n_tokens).withColumn(
        "key", F.col("row")[key]
    )
    with workspace() as persist_result:
        counts = stage(packed.select("path", "key", "n_tokens"))
        quotas = persist_result(
            _compute_sampling_quotas(
                counts, _allocate_budgets(counts, config), config.seed
            )
        )
    in_partial_epoch = F.coalesce(
        _sample_key("full_epochs", config.seed) <= F.col("last_draw"), F.lit(False)
    )
    n_epochs = F.col("full_epochs") + in_partial_epoch.cast("int")
    epochs = F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1))
    sampled = packed.join(broadcast_if_small(quotas), "path").withColumn(
        "epoch", F.explode(epochs)
    )
    return unpack_columns(
        sampled, epoch=F.col("epoch"), draw=_sample_key("epoch", config.seed)
    )


def _with_path_and_tokens(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column
) -> DataFrame:
    path = F.array(*(F.col(level.column).cast("string") for level in config.levels))
    return pack_columns(
        docs, path=path, n_tokens=F.greatest(n_tokens.cast("long"), F.lit(0))
    )


def _sample_key(epoch_column: str, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), epoch_column, "key"), 64 - _SAMPLE_KEY_BITS
    )


def _allocate_budgets(counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Aggregate capacities bottom-up, then allocate budgets top-down."""
    weights = [
        level.weight_of(F.col("path")[i]) for i, level in enumerate(config.levels)
    ]
    is_included = F.array_min(F.array(*weights)) > 0
    capacity = F.when(
        is_included, F.floor(F.col("supply") * float(config.max_epochs))
    ).otherwise(0)
    leaf_totals = counts.groupBy("path").agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("supply")
    )
    leaves = stage(leaf_totals.withColumn("capacity", capacity))
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = round(
            config.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )

    nodes = _split_parent_budget(
        _nodes_at_depth(leaves, 1).withColumn("pool", F.lit(total_budget)), weights[0]
    )
    for depth, weight in enumerate(weights[1:], 2):
        children = _nodes_at_depth(leaves, depth).join(
            nodes.toDF("parent", "pool"), "parent"
        )
        nodes = _split_parent_budget(children, weight)
    return stage(leaves.join(nodes, "path", "left").fillna({"budget": 0}))


def _nodes_at_depth(leaves: DataFrame, depth: int) -> DataFrame:
    """Return the nodes at ``depth`` that have positive capacity."""
    by_node = leaves.filter("capacity > 0").groupBy(
        F.slice("path", 1, depth).alias("path")
    )
    nodes = by_node.agg(F.sum("capacity").alias("capacity"))
    return nodes.withColumn("parent", F.slice("path", 1, depth - 1))


def _split_parent_budget(children: DataFrame, weight: Column) -> DataFrame:
    """Split each parent's ``pool`` into integer budgets of min(capacity, rate * weight).

    Uses weighted water-filling: siblings saturate in order of capacity / weight. Treating each
    prefix as saturated gives a candidate rate for the rest, and the actual rate is the maximum.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(F.col("capacity") / weight, "path")
    remaining_weight = F.sum(weight).over(sibling_window) - exclusive_cumsum(
        weight, ordered_window
    )
    rate = (F.col("pool") - exclusive_cumsum("capacity", ordered_window)) / F.greatest(
        remaining_weight, weight
    )
    share = F.least("capacity", F.max("rate").over(sibling_window) * weight)
    shares = children.withColumn("rate", rate).withColumn("share", share)
    # Round the running total so that the budgets sum to the parent's budget.
    preceding_total = exclusive_cumsum("share", ordered_window)
    budget = F.round(preceding_total + F.col("share")) - F.round(preceding_total)
    return shares.select(
        "path", F.least("capacity", budget.cast("long")).alias("budget")
    )


def _compute_sampling_quotas(
    counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's number of full epochs and the cutoff sample key for its partial epoch.

    To avoid sorting the whole leaf, its n documents are bucketed into about sqrt(n) bands by sample
    key, and only the band where the budget runs out is searched for the cutoff.
    """
    leaves = budgets.filter("budget > 0").selectExpr(
        "path",
        "cast(budget div supply as int) as full_epochs",
        "budget % supply as wanted",
        f"{1 << _SAMPLE_KEY_BITS} div ceil(sqrt(n_docs)) as band_width",
    )
    keyed_counts = counts.join(broadcast_if_small(leaves), "path")
    keyed_counts = keyed_counts.withColumn("draw", _sample_key("full_epochs", seed))
    keyed_counts = keyed_counts.withColumn("band", F.expr("draw div band_width"))
    cutoff_bands = broadcast_if_small(stage(_find_cutoff_step(keyed_counts, "band")))
    cutoffs = _find_cutoff_step(
        keyed_counts.drop("wanted").join(cutoff_bands, ["path", "band"]), "draw"
    )
    cutoff_keys = cutoffs.select("path", F.col("draw").alias("last_draw"))
    return leaves.select("path", "full_epochs").join(cutoff_keys, "path", "left")


def _find_cutoff_step(counts: DataFrame, step_column: str) -> DataFrame:
    """Return the step that exhausts each leaf's budget and the tokens still needed from it."""
    step_totals = counts.groupBy("path", "wanted", step_column).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    remaining = F.col("wanted") - exclusive_cumsum(
        "n_tokens", Window.partitionBy("path").orderBy(step_column)
    )
    cutoffs = step_totals.withColumn("wanted", remaining).filter(
        "wanted between 1 and n_tokens"
    )
    return cutoffs.select("path", step_column, "wanted")
