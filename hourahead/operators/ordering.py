"""Skew-resistant window operations for time series of any length.

``Window.partitionBy("series_id")`` would process the longest series in one task. These operators
split each series into blocks of bounded size, process the blocks in parallel, and exchange only
a few rows or counts between them. The results match those of the plain window, regardless of
block boundaries or gaps in a series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourahead.functions.times import HOUR, SECOND, WEEK, period_index
from hourahead.functions.values import named_exprs
from hourahead.session import (
    broadcast_if_small,
    input_bytes,
    materialize,
    get_task_count,
)

# Target maximum rows per block. The check is skipped for inputs of up to SMALL_INPUT bytes.
BLOCK_ROWS = 250_000
SMALL_INPUT = 8 << 20

# Rows sampled per full block to estimate a series' reporting frequency.
SAMPLED_PER_BLOCK = 1_250

# A period with too many rows is split into blocks spanning multiples of the next shorter period.
_PERIODS = (WEEK, HOUR, SECOND)

SERIES = ("series_id",)
SERIES_BLOCK = ["series_id", "block"]

_BLOCK_ORDER = "partition by series_id, block order by ts"


class BlockedRows(NamedTuple):
    """The output of ``assign_blocks``, with ``summarize_blocks`` statistics for unsplit weeks."""

    blocked: DataFrame
    weeks: DataFrame


def build_blocked_rows(df: DataFrame, extremes: Mapping[str, str]) -> BlockedRows:
    """Assign rows to blocks and compute weekly statistics in a single scan.

    The scan counts rows by week, additionally grouping a sample of them by timestamp. The sample
    determines the block boundaries, and the combined counts are exact. Small inputs need no
    splitting, so they aren't scanned until the weekly statistics are evaluated.
    """
    by_week = assign_blocks(df, dense={})
    if input_bytes(df) <= SMALL_INPUT:
        return BlockedRows(by_week, summarize_blocks(by_week, extremes=extremes))
    is_sampled = F.pmod(F.xxhash64("series_id", "ts"), BLOCK_ROWS) < SAMPLED_PER_BLOCK
    partials = by_week.groupBy(
        *SERIES_BLOCK, F.when(is_sampled, F.col("ts")).alias("ts")
    )
    partials = materialize(
        partials.agg(F.count("*").alias("n_own"), *_min_max_aggregates(extremes))
    )
    merge_exprs = named_exprs(
        **{name: f"{func}({name})" for name, func, _ in _min_max_specs(extremes)}
    )
    weekly_stats = partials.groupBy(*SERIES_BLOCK).agg(
        F.sum("n_own").alias("n_own"), *merge_exprs
    )
    blocked = assign_blocks(
        df, _find_dense_periods_in_sample(partials.filter("ts is not null"))
    )
    return BlockedRows(blocked, _add_cross_block_stats(weekly_stats, SERIES, extremes))


def find_dense_periods(df: DataFrame) -> dict[int, DataFrame]:
    """Find the weeks, then the hours, in which a series has more than ``BLOCK_ROWS`` rows.

    Each period gets a block duration, ``_span``, based on its densest subperiod in a sample, so a
    burst shortens only nearby blocks. Sampling affects only the boundaries; no rows are dropped.
    """
    if input_bytes(df) <= SMALL_INPUT:
        return {}
    sampled = df.select("series_id", "ts").sample(
        SAMPLED_PER_BLOCK / BLOCK_ROWS, seed=0
    )
    return _find_dense_periods_in_sample(materialize(sampled))


def _find_dense_periods_in_sample(sampled: DataFrame) -> dict[int, DataFrame]:
    dense_by_period = {}
    for period, subperiod in pairwise(_PERIODS):
        keys = period_index("ts", period).alias("_period"), period_index(
            "ts", subperiod
        )
        counts = sampled.groupBy("series_id", *keys).count()
        span = f"greatest({SAMPLED_PER_BLOCK} div max(count), 1) * {subperiod}"
        periods = counts.groupBy("series_id", "_period").agg(
            *named_exprs(n="sum(count)", _span=span)
        )
        dense = materialize(periods.filter(f"n > {SAMPLED_PER_BLOCK}").drop("n"))
        if dense.isEmpty():
            break
        dense_by_period[period] = broadcast_if_small(dense)
    return dense_by_period


def assign_blocks(
    df: DataFrame, dense: Mapping[int, DataFrame] | None = None
) -> DataFrame:
    """Add ``block``, the start of the row's week or ``dense`` subinterval in epoch microseconds.

    Assign blocks once and reuse the result, since separate calls may choose different boundaries.
    """
    blocked = df.withColumn("block", period_index("ts", WEEK) * WEEK)
    for period, spans in (find_dense_periods(df) if dense is None else dense).items():
        block_start = F.expr(
            f"unix_micros(ts) - pmod(unix_micros(ts), {period}) % _span"
        )
        with_period = blocked.withColumn("_period", period_index("ts", period))
        with_period = with_period.join(spans, ["series_id", "_period"], "left")
        blocked = with_period.withColumn(
            "block", F.coalesce(block_start, "block")
        ).select(*blocked.columns)
    return blocked


def preceding(aggregate: str, n: int, up_to: str = "1 preceding") -> Column:
    """Build an aggregate over the previous ``n`` rows, for ``add_lookback_columns``."""
    return F.expr(
        f"{aggregate} over ({_BLOCK_ORDER} rows between {n} preceding and {up_to})"
    )


def lagged(value: str, n: int) -> Column:
    """Return ``value`` lagged by ``n`` rows, for ``add_lookback_columns``."""
    return F.expr(f"lag({value}, {n}) over ({_BLOCK_ORDER})")


def series_row_index() -> Column:
    """Return the row's 0-based index within its whole series, for ``add_lookback_columns``."""
    cumulative = f"over ({_BLOCK_ORDER} rows unbounded preceding)"
    return F.expr(
        f"coalesce(max(_start) {cumulative}, 0) + count_if(_start is null) {cumulative} - 1"
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: str, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, sorted by an ``order`` such as "ts desc".

    Spark applies the limit in every input partition before it shuffles (``WindowGroupLimit``),
    so even the largest group shuffles only ``n`` rows per partition.
    """
    rank = F.expr(f"row_number() over (partition by {', '.join(by)} order by {order})")
    return df.withColumn("_rank", rank).filter(f"_rank <= {n}").drop("_rank")


def deduplicate_by_rank(
    df: DataFrame, key: Sequence[str], rank: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest values in the ``rank`` columns."""
    return top_n_per_group(df, key, ", ".join(f"{name} desc" for name in rank))


def add_lookback_columns(blocked: DataFrame, n: int, **columns: Column) -> DataFrame:
    """Add window ``columns`` that read up to ``n`` preceding rows of the series.

    Build the columns with ``preceding`` and ``lagged``. Each block is padded with copies of the
    ``n`` rows before it. These overlap rows are located using per-block row counts, so readings
    are never grouped by series alone. The input is shuffled once, and the result is
    partitioned by series and block.
    """
    n_partitions = get_task_count(blocked)
    blocked = _repartition_by_block(blocked)
    reverse_rank = F.expr(f"row_number() over ({_BLOCK_ORDER} desc)")
    tail_rows = blocked.withColumn("_from_end", reverse_rank).filter(
        f"_from_end <= {n}"
    )
    # Only overlap rows have a non-null ``_start``: the row offset of their destination block.
    overlap_rows = (
        join_blocks(tail_rows, _build_block_overlap_map(blocked, n))
        .filter("_from_end <= _n_wanted")
        .withColumn("block", F.col("_to_block"))
        .select(*blocked.columns, "_start")
        .repartition(n_partitions, *SERIES_BLOCK)
    )
    padded = blocked.withColumn("_start", F.lit(None).cast("long")).unionByName(
        overlap_rows
    )
    return padded.withColumns(columns).filter("_start is null").drop("_start")


def summarize_lookback_blocks(
    blocked: DataFrame, extremes: Mapping[str, str]
) -> DataFrame:
    """Like ``summarize_blocks``, but reuse the same query's ``add_lookback_columns`` shuffle."""
    aggregates = _count_with_all_columns(blocked).alias("n_own"), *_min_max_aggregates(
        extremes
    )
    block_stats = _repartition_by_block(blocked).groupBy(*SERIES_BLOCK).agg(*aggregates)
    return _add_cross_block_stats(block_stats, SERIES, extremes)


def add_series_row_numbers(blocked: DataFrame) -> DataFrame:
    """Apply ``add_row_numbers`` in time order, in one scan and shuffle if all columns are used."""
    return add_row_numbers(
        _repartition_by_block(blocked), summarize_lookback_blocks(blocked, {})
    )


def _repartition_by_block(blocked: DataFrame) -> DataFrame:
    # Downstream joins would otherwise push this filter into one branch, preventing shuffle reuse.
    filtered = blocked.filter("series_id is not null and block is not null")
    return filtered.repartition(get_task_count(blocked), *SERIES_BLOCK)


def _count_with_all_columns(df: DataFrame) -> Column:
    """Count rows without the column pruning of count(*), so the scan and shuffle can be reused."""
    return F.count_if(F.hash(*df.columns).bitwiseOR(1) != 0)


def _build_block_overlap_map(blocked: DataFrame, n: int) -> DataFrame:
    """Map each block to later blocks starting within ``n`` rows, with the overlap each needs."""
    window_spec = "partition by series_id order by block"
    next_blocks = f"""collect_list(struct(block as _to_block, stop - size as _start))
                over ({window_spec} rows between 1 following and {n} following)"""
    return (
        blocked.groupBy(*SERIES_BLOCK)
        .agg(_count_with_all_columns(blocked).alias("size"))
        .selectExpr("*", f"sum(size) over ({window_spec}) as stop")
        .selectExpr(*SERIES_BLOCK, "stop", f"{next_blocks} as ahead")
        .selectExpr(*SERIES_BLOCK, "stop", "inline(ahead)")
        .selectExpr(
            *SERIES_BLOCK, "_to_block", "_start", f"{n} - (_start - stop) as _n_wanted"
        )
        .filter("_n_wanted > 0")
    )


def summarize_blocks(
    blocked: DataFrame,
    by: Sequence[str] = SERIES,
    extremes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each block's size (``n_own``), offset (``rows_before``) and group size (``n_rows``).

    ``extremes`` maps a prefix to a column, whose minimum and maximum over the whole group are
    added as ``<prefix>_min`` and ``<prefix>_max``.
    """
    extremes = extremes or {}
    block_stats = blocked.groupBy(*by, "block").agg(
        F.count("*").alias("n_own"), *_min_max_aggregates(extremes)
    )
    return _add_cross_block_stats(block_stats, by, extremes)


def _min_max_specs(extremes: Mapping[str, str]) -> list[tuple[str, str, str]]:
    pairs = product(extremes.items(), ("min", "max"))
    return [(f"{prefix}_{func}", func, column) for (prefix, column), func in pairs]


def _min_max_aggregates(extremes: Mapping[str, str]) -> list[Column]:
    return named_exprs(
        **{name: f"{func}({column})" for name, func, column in _min_max_specs(extremes)}
    )


def _add_cross_block_stats(
    block_stats: DataFrame, by: Sequence[str], extremes: Mapping[str, str]
) -> DataFrame:
    window_spec = f"partition by {', '.join(by)}"
    group_stats = named_exprs(
        rows_before=f"sum(n_own) over ({window_spec} order by block) - n_own",
        n_rows=f"sum(n_own) over ({window_spec})",
        **{
            name: f"{func}({name}) over ({window_spec})"
            for name, func, _ in _min_max_specs(extremes)
        },
    )
    return block_stats.select(*by, "block", "n_own", *group_stats)


def expand_to_blocks(series_attrs: DataFrame, blocked: DataFrame) -> DataFrame:
    """Replicate each series' row in ``series_attrs`` for each of its blocks."""
    return blocked.select(*SERIES_BLOCK).distinct().join(series_attrs, "series_id")


def join_blocks(
    blocked: DataFrame,
    block_attrs: DataFrame,
    by: Sequence[str] = SERIES,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a table with one row per block. Block window output isn't reshuffled."""
    return blocked.join(block_attrs.hint("merge"), [*by, "block"], how)


def add_row_numbers(
    blocked: DataFrame,
    summary: DataFrame | None = None,
    by: Sequence[str] = SERIES,
    order: Sequence[str] = ("ts",),
) -> DataFrame:
    """Add ``row_no``, the 0-based index within each group, and the ``summarize_blocks`` columns.

    Block order must be consistent with ``order``. Pass a ``summary`` to include extra columns, or
    when the same rows can be counted more cheaply than by recomputing ``blocked``.
    """
    if summary is None:
        summary = summarize_blocks(blocked, by)
    block_row_number = F.row_number().over(
        Window.partitionBy(*by, "block").orderBy(*order)
    )
    numbered = join_blocks(blocked.withColumn("row_no", block_row_number), summary, by)
    return numbered.withColumn("row_no", F.expr("rows_before + row_no - 1")).drop(
        "rows_before"
    )
