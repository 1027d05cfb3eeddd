"""Supervised samples for training and testing, and their chronological split.

Unlike serving, training drops readings with missing values. Each remaining reading with 24
preceding readings forms a sample: those 24 values are the input, and its own value is the label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.functions.scaling import scale, scale_window
from hourahead.functions.times import WEEK, period_index
from hourahead.functions.values import named_exprs
from hourahead.operators.joins import join_series_facts
from hourahead.operators.ordering import (
    BlockedRows,
    join_blocks,
    add_lookback_columns,
    add_series_row_numbers,
    add_row_numbers,
    series_row_index,
    preceding,
    summarize_lookback_blocks,
    build_blocked_rows,
)
from hourahead.operators.windows import get_finite_actuals
from hourahead.session import broadcast_if_small, materialize, get_task_count
from hourahead.settings import (
    BATCH_SIZE,
    TRAIN_END_FRACTION,
    VALIDATION_END_FRACTION,
    WINDOW_SIZE,
)

SPLIT_NAMES = ("train", "validation", "test")

_SCALER_SOURCE_COLUMNS = {"data": "actual"}


@dataclass(frozen=True)
class SamplingConfig:
    """The input window size, and the split boundaries as fractions of a series."""

    size: int = WINDOW_SIZE
    train_end: float = TRAIN_END_FRACTION
    validation_end: float = VALIDATION_END_FRACTION


DEFAULT_SAMPLING = SamplingConfig()


def in_split(*names: str) -> Column:
    return F.col("split_name").isin(*names)


def prepare_history(readings: DataFrame) -> BlockedRows:
    """Assign finite readings to blocks, with the counts and min/max needed to build samples.

    These statistics are computed once and reused for every sample set built from this history.
    """
    return build_blocked_rows(get_finite_actuals(readings), _SCALER_SOURCE_COLUMNS)


def build_sample_index(
    history: BlockedRows, sampling: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Return sample indices and split assignments, without the sample values.

    ``sample_no`` is the 0-based index within the series, and ``split_no`` is the index among the
    ``split_size`` samples of the split ``split_name``.
    """
    numbered = add_series_row_numbers(history.blocked.drop("actual"))
    return _assign_splits(numbered, sampling).filter("sample_no >= 0")


def make_samples(
    history: BlockedRows,
    sampling: SamplingConfig = DEFAULT_SAMPLING,
    splits: Sequence[str] = SPLIT_NAMES,
) -> DataFrame:
    """Build indexed samples for the given ``splits``, partitioned by series and block.

    ``window`` and ``actual`` are in MWh. ``features`` and ``label`` are the same values min-max
    scaled with the series' ``data_min`` and ``data_max``.

    Building all splits takes one scan and one shuffle. For a subset, unneeded weeks are pruned
    before any window is built. That takes at most two scans, including the weekly statistics scan.
    """
    window_size = sampling.size
    blocked = history.blocked
    window = preceding("collect_list(actual)", window_size)
    row_index = series_row_index()
    if {"train", "test"} <= set(splits):
        block_stats = summarize_lookback_blocks(blocked, _SCALER_SOURCE_COLUMNS).drop(
            "n_own", "rows_before"
        )
        numbered = join_blocks(
            add_lookback_columns(blocked, window_size, window=window, row_no=row_index),
            block_stats,
        )
    else:
        split_weeks = _select_split_weeks(history.weeks, sampling, splits)
        blocked = blocked.withColumn("week", period_index("ts", WEEK)).join(
            split_weeks, ["series_id", "week"]
        )
        row_index += F.col("n_skipped")
        numbered = add_lookback_columns(
            blocked.drop("week"), window_size, window=window, row_no=row_index
        )
    samples = (
        _assign_splits(numbered, sampling)
        .filter("sample_no >= 0")
        .filter(in_split(*splits))
    )
    return samples.select(
        "*", scale_window(window_size), scale("actual").alias("label")
    )


def summarize_splits(
    readings: DataFrame,
    sampling: SamplingConfig = DEFAULT_SAMPLING,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the sample count, batch count and time range per series and split, even if empty."""
    split_stats = (
        build_sample_index(prepare_history(readings), sampling)
        .groupBy("series_id", "split_name")
        .agg(
            F.count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    series = readings.select("series_id").distinct()
    all_splits = series.withColumn("split_name", F.explode(F.lit(list(SPLIT_NAMES))))
    n_samples = F.coalesce("n", F.lit(0))
    return all_splits.join(split_stats, ["series_id", "split_name"], "left").select(
        "series_id",
        "split_name",
        n_samples.alias("n_samples"),
        F.ceil(n_samples / batch_size).alias("n_batches"),
        "first_ts",
        "last_ts",
    )


def shuffle_into_batches(
    samples: DataFrame, seed: int, epochs: Sequence[int], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign each sample a ``batch_no`` in every ``epoch``; all batches but the last are full.

    Samples are ordered by a hash of their key, the seed and the epoch, so batch assignment is
    independent of row order and partitioning.
    """
    epoch_samples = samples.withColumn("epoch", F.explode(F.lit(list(epochs))))
    sort_hash = F.xxhash64(F.lit(seed), "epoch", "series_id", "ts")
    numbered = add_row_numbers_by_hash(epoch_samples, "epoch", sort_hash)
    return numbered.selectExpr(
        "series_id", "ts", "epoch", f"row_no div {batch_size} as batch_no"
    )


def add_row_numbers_by_hash(
    samples: DataFrame, by: str, sort_hash: Column
) -> DataFrame:
    """Add ``row_no``, each sample's index within its ``by`` group, ordered by ``sort_hash``.

    The hash's leading bits bucket the samples into evenly sized blocks, a few per task, so only
    the block counts need to be combined.
    """
    block = F.shiftright("draw", 64 - (8 * get_task_count(samples)).bit_length())
    blocked = samples.withColumn("draw", sort_hash).withColumn("block", block)
    return add_row_numbers(blocked, by=[by], order=["draw", "series_id", "ts"])


def fit_scalers_on_train_span(
    readings: DataFrame, sampling: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Compute each series' min/max over the readings its train samples use, and over all readings.

    ``n_outside`` counts later readings outside the train range, which a scaler fitted on the
    full history would leak into training.
    """
    aggregates = named_exprs(
        train_end="max(ts) filter (where split_name = 'train')",
        train_min="min(actual) filter (where split_name = 'train')",
        train_max="max(actual) filter (where split_name = 'train')",
        all_min="min(actual)",
        all_max="max(actual)",
    )
    with_splits = _assign_splits(
        add_series_row_numbers(prepare_history(readings).blocked), sampling
    ).filter("n_train >= 1")
    ranges = materialize(with_splits.groupBy("series_id").agg(*aggregates))
    n_outside = F.expr(
        "count_if(actual not between train_min and train_max) as n_outside"
    )
    return (
        join_series_facts(get_finite_actuals(readings), ranges)
        .groupBy(*ranges.columns)
        .agg(n_outside)
    )


def _select_split_weeks(
    weekly_stats: DataFrame, sampling: SamplingConfig, splits: Sequence[str]
) -> DataFrame:
    """Select the weeks that ``splits`` need, with series statistics and the starting row offset."""
    boundaries = _split_boundaries_sql(sampling)
    split_indices = [SPLIT_NAMES.index(name) for name in splits]
    start = boundaries[min(split_indices)]
    stop = f"{boundaries[max(split_indices) + 1]} + {sampling.size}"
    split_weeks = weekly_stats.filter(
        f"rows_before + n_own > {start} and rows_before < {stop}"
    ).selectExpr(
        *("series_id", "n_rows", "data_min", "data_max"),
        f"block div {WEEK} as week",
        "min(rows_before) over (partition by series_id) as n_skipped",
    )
    return broadcast_if_small(materialize(split_weeks))


def _split_boundaries_sql(sampling: SamplingConfig) -> list[str]:
    """Build SQL for the start index of each of a series' three splits, then its sample count."""
    n_samples = f"(n_rows - {sampling.size})"
    # Use double literals: with decimals, 90 samples would give 63 train samples instead of 62.
    cutoffs = (
        f"floor({n_samples} * {fraction}D)"
        for fraction in (sampling.train_end, sampling.validation_end)
    )
    return ["0", *cutoffs, n_samples]


def _assign_splits(numbered: DataFrame, sampling: SamplingConfig) -> DataFrame:
    """Assign numbered readings to splits; those before the first sample count as train."""
    _, train_end, validation_end, n_samples = _split_boundaries_sql(sampling)

    def split_case_sql(train: str, validation: str, test: str) -> str:
        return f"""case when sample_no < n_train then {train}
                        when sample_no < n_train + n_val then {validation} else {test} end"""

    boundary_cols = named_exprs(
        sample_no=f"row_no - {sampling.size}",
        n_train=train_end,
        n_val=f"{validation_end} - {train_end}",
    )
    split_cols = named_exprs(
        split_name=split_case_sql(*map(repr, SPLIT_NAMES)),
        split_no="sample_no - " + split_case_sql("0", "n_train", "n_train + n_val"),
        split_size=split_case_sql("n_train", "n_val", f"{n_samples} - n_train - n_val"),
    )
    return numbered.select("*", *boundary_cols).select("*", *split_cols)
