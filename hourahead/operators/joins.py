"""Joins between a large table and one that is usually, but not always, small."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import cycle, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.functions.times import month_start
from hourahead.operators.ordering import assign_blocks, join_blocks, expand_to_blocks
from hourahead.operators.sieve import split_by_candidate_keys
from hourahead.session import BROADCAST_ROWS
from hourahead.sources.tables import filter_by_time_range

# Maximum time ranges pushed down to a scan. Every row is tested against them, and dozens generate
# code too large for the JVM to compile. If keys span more months, adjacent ranges are merged.
_MAX_RANGES = 8

# Maximum series IDs pushed down as an IN list, and the bucket count for tables keyed by series.
LISTED_SERIES = 1_000
SERIES_BUCKETS = 32


@dataclass(frozen=True)
class KeyFilter:
    """A row filter that depends only on key columns and supports partition pruning.

    ``folders`` holds inclusive (first, last) ranges of the month or bucket partitions that can
    contain matching rows, so a store can skip all others.
    """

    keep: Callable[[DataFrame], DataFrame]
    folders: Sequence[tuple[str, str]]

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.keep(df)

    def reaches(self, folder: str) -> bool:
        return any(first <= folder <= last for first, last in self.folders)


def join_series_facts(df: DataFrame, series_facts: DataFrame) -> DataFrame:
    """Inner-join time series rows to ``series_facts``, which has one narrow row per series.

    ``series_facts`` is counted and broadcast if small. Otherwise it is replicated per block,
    which spreads a long series over many tasks to avoid skew.
    """
    if series_facts.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(series_facts), "series_id")
    blocked_df = assign_blocks(df)
    return join_blocks(blocked_df, expand_to_blocks(series_facts, blocked_df)).drop(
        "block"
    )


def build_key_filter(
    keys: DataFrame, on: Sequence[Column | str], slack: int = 0
) -> KeyFilter:
    """Build a filter for rows that match ``keys`` on the columns or expressions in ``on``.

    Matching rows must be within ``slack`` microseconds of their key's ``ts``. The scan skips data
    outside the keys' time range in each month, so one late key doesn't force a read of all later
    data. If ``on`` includes series_id, the scan is also limited to the keys' series_id range, as
    each day is sorted by it. Small key sets are broadcast to avoid shuffling the table. For larger
    ones the table is prefiltered, so little more than the matching rows is shuffled.
    """
    start_micros = f"unix_micros(min(ts)) - {slack}"
    end_micros = f"unix_micros(max(ts)) + {slack}"
    month_bounds = (
        month_start(f"timestamp_micros({bound})")
        for bound in (start_micros, end_micros)
    )
    range_template, bound_exprs = (
        "ts between timestamp_micros({}) and timestamp_micros({})",
        [start_micros, end_micros],
    )
    if any(isinstance(expr, str) and expr == "series_id" for expr in on):
        keys = keys.filter("series_id is not null")
        range_template += " and series_id between {} and {}"
        bound_exprs += ["min(series_id)", "max(series_id)"]
    by_month = keys.filter("ts is not null").groupBy(month_start())
    month_stats = by_month.agg(
        F.count("*"), F.array(*map(F.expr, bound_exprs)), *month_bounds
    ).collect()
    if not month_stats:
        return KeyFilter(lambda df: df.limit(0), [])
    _, counts, ranges, first_months, last_months = zip(*month_stats)
    range_predicate = " or ".join(
        range_template.format(*bounds) for bounds in _coalesce_ranges(ranges)
    )
    key_exprs = [F.expr(expr) if isinstance(expr, str) else expr for expr in on]
    join_keys = keys.select(*key_exprs).toDF(
        *(f"_key{i}" for i in range(len(key_exprs)))
    )
    join_condition = [
        expr == F.expr(name) for expr, name in zip(key_exprs, join_keys.columns)
    ]

    def filter_by_keys(df: DataFrame) -> DataFrame:
        if sum(counts) <= BROADCAST_ROWS:
            return df.filter(range_predicate).join(
                F.broadcast(join_keys), join_condition, "semi"
            )
        candidates, _ = split_by_candidate_keys(
            df.filter(range_predicate), keys, key_exprs, sum(counts)
        )
        return candidates.join(join_keys.distinct(), join_condition, "semi")

    return KeyFilter(filter_by_keys, list(zip(first_months, last_months)))


def _coalesce_ranges(ranges: Sequence[list[int]]) -> list[list[int]]:
    """Merge ranges into at most ``_MAX_RANGES`` covering ones, preserving the widest time gaps."""
    ranges = sorted(ranges)
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(ranges)]
    groups = (zip(*ranges[start:stop]) for start, stop in pairwise(split_points))
    return [
        [agg_fn(bounds) for agg_fn, bounds in zip(cycle((min, max)), group)]
        for group in groups
    ]


def build_time_filter(
    start: datetime | None = None, end: datetime | None = None
) -> KeyFilter:
    """Build a filter for rows from ``start`` to ``end`` inclusive; both bounds are optional."""
    start_utc = start.astimezone(UTC) if start else datetime.min
    end_utc = end.astimezone(UTC) if end else datetime.max
    month_range = tuple(
        bound.date().replace(day=1).isoformat() for bound in (start_utc, end_utc)
    )
    return KeyFilter(lambda df: filter_by_time_range(df, start, end), [month_range])


def build_month_filter(months: Sequence[str]) -> KeyFilter:
    """Build a filter for all rows in the given UTC months, each identified by its first day."""
    month_ranges = [(month, month) for month in months]
    return KeyFilter(lambda df: df.filter(month_start().isin(*months)), month_ranges)


def series_bucket() -> Column:
    """Return a row's hash partition in a table keyed by series. Its name sorts after all months."""
    return F.expr(f"'b' || pmod(xxhash64(bigint(series_id)), {SERIES_BUCKETS})")


def build_series_filter(keys: DataFrame) -> KeyFilter:
    """Build a filter for all rows of the series in ``keys``.

    For a small set of series, a store reads only their buckets, and the IDs are pushed down to the
    scan so it can skip row groups and pages that contain none of them.
    """
    series_ids, all_months = (
        keys.select("series_id").dropna().distinct(),
        build_time_filter().folders,
    )
    series_rows = series_ids.select("series_id", series_bucket()).take(
        LISTED_SERIES + 1
    )
    if len(series_rows) <= LISTED_SERIES:
        id_predicate = (
            f"series_id in ({', '.join(f'{row[0]}L' for row in series_rows) or 'null'})"
        )
        bucket_ranges = {(bucket, bucket) for _, bucket in series_rows}
        return KeyFilter(
            lambda df: df.filter(id_predicate), [*all_months, *bucket_ranges]
        )
    series_ids = (
        F.broadcast(series_ids) if series_ids.count() <= BROADCAST_ROWS else series_ids
    )
    all_partitions = [*all_months, ("b", "c")]
    return KeyFilter(
        lambda df: df.join(series_ids, "series_id", "semi"), all_partitions
    )


def upsert_rows(
    existing: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by ``key``.

    For matched rows, the columns in ``keep`` retain their existing values unless those are null.
    """
    if not keep:
        return existing.join(updates.select(*key), list(key), "anti").unionByName(
            updates
        )
    flagged_updates = updates.selectExpr("*", "true as _is_new").alias("new")
    joined = flagged_updates.join(existing.alias("old"), list(key), "full")
    merge_exprs = {
        name: f"if(_is_new, new.{name}, old.{name})" for name in existing.columns
    }
    merge_exprs |= {name: f"coalesce(old.{name}, new.{name})" for name in keep}
    return joined.selectExpr(
        *(
            name if name in key else f"{merge_exprs[name]} {name}"
            for name in merge_exprs
        )
    )
