"""Forecast error trends per series and model: rolling means and spike episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.functions.errors import row_error_metrics
from hourahead.functions.times import DAY, HOUR, period_index
from hourahead.functions.values import named_exprs
from hourahead.operators.ordering import find_dense_periods, assign_blocks, join_blocks
from hourahead.operators.scoring import SERIES_MODEL_KEY, filter_finite_forecasts
from hourahead.operators.windows import get_finite_actuals
from hourahead.settings import SPIKE_APE_THRESHOLD
from hourahead.sources.schemas import PREDICTIONS, READINGS

_MODEL_PARTITION_SPEC = f"partition by {', '.join(SERIES_MODEL_KEY)}"

# Each forecast/actual pair's contribution to the rolling sums.
_SUM_TERMS = {
    "n": "1",
    "error": "abs_error",
    "n_ape": "int(ape is not null)",
    "ape": "ape",
}


def rolling_errors(
    predictions: DataFrame, readings: DataFrame, span: int = DAY
) -> DataFrame:
    """Return trailing MAE and MAPE over ``span`` at each forecast/actual pair, by series and model.

    A sliding frame is re-aggregated for every row, which is quadratic for a series that reports
    every few seconds. Instead, time is bucketed into periods of length ``span``, and each pair is
    also carried forward into the next period. A frame then consists of the period's own pairs up
    to the current offset (``phase``), plus the carried pairs after it. Both are running sums, so
    the cost is linear, and there is no subtraction through which a past outlier could degrade
    precision. If a period spans several blocks, the other blocks' totals are added the same way.
    """

    def add_carried_rows(df: DataFrame) -> DataFrame:
        duplicated = df.selectExpr("*", "explode(array(false, true)) as is_carried")
        shifted_ts_sql = f"timestamp_micros(unix_micros(ts) + {span})"
        return duplicated.withColumn(
            "ts", F.expr(f"if(is_carried, {shifted_ts_sql}, ts)")
        )

    forecasts = filter_finite_forecasts(predictions)
    terms = (
        forecasts.join(get_finite_actuals(readings), READINGS.key)
        .select("*", *row_error_metrics("abs_error", "ape"))
        .select(*PREDICTIONS.key, *named_exprs(**_SUM_TERMS))
        .transform(add_carried_rows)
        .withColumn("period", period_index("ts", span))
        .withColumn("phase", F.expr(f"pmod(unix_micros(ts), {span})"))
    )
    dense_periods = find_dense_periods(add_carried_rows(forecasts))
    terms = (
        assign_blocks(terms, dense_periods)
        if dense_periods
        else terms.selectExpr("*", "0L as block")
    )
    period_key = [*SERIES_MODEL_KEY, "period"]
    block_totals = (
        terms.filter(F.lit(bool(dense_periods)))
        .groupBy(*period_key, "block", "is_carried")
        .agg(*named_exprs(**{name: f"sum({name})" for name in _SUM_TERMS}))
    )
    in_block_sums = _frame_sums(
        terms, "near", "period, block order by phase", own_until="current row"
    )
    cross_block_sums = _frame_sums(
        block_totals, "far", "period order by block", own_until="1 preceding"
    )
    n, error_sum, n_ape, ape_sum = (
        f"(near_{name} + coalesce(far_{name}, 0))" for name in _SUM_TERMS
    )
    metrics = named_exprs(
        n=n,
        rolling_mae=f"{error_sum} / {n}",
        rolling_mape_pct=f"100 * try_divide({ape_sum}, {n_ape})",
    )
    return join_blocks(in_block_sums, cross_block_sums, period_key, "left").select(
        *PREDICTIONS.key, *metrics
    )


def _frame_sums(
    terms: DataFrame, prefix: str, window_spec: str, own_until: str
) -> DataFrame:
    asc_window = f"{_MODEL_PARTITION_SPEC}, {window_spec} range between unbounded preceding and {own_until}"
    desc_window = f"{_MODEL_PARTITION_SPEC}, {window_spec} desc range between unbounded preceding and 1 preceding"
    sums = {
        f"{prefix}_{name}": f"""coalesce(sum(if(is_carried, 0, {name})) over ({asc_window}), 0)
                              + coalesce(sum(if(is_carried, {name}, 0)) over ({desc_window}), 0)"""
        for name in _SUM_TERMS
    }
    return terms.select("*", *named_exprs(**sums)).filter("not is_carried")


def find_spike_episodes(
    predictions: DataFrame, readings: DataFrame, threshold: float = SPIKE_APE_THRESHOLD
) -> DataFrame:
    """Return contiguous episodes in which a model's percentage error exceeds ``threshold``.

    An episode ends at a forecast within the threshold or at a gap of more than an hour. Episodes
    are detected per block, then merged across block boundaries.
    """
    pairs = assign_blocks(filter_finite_forecasts(predictions)).join(
        get_finite_actuals(readings), READINGS.key
    )
    # A run that touches no block boundary is already complete, so it gets its own window partition.
    interior_key_sql = "if(opens_block or closes_block, null, start_ts)"
    merge_window = f"over ({_MODEL_PARTITION_SPEC}, alone order by start_ts)"
    is_adjacent = (
        f"unix_micros(start_ts) - unix_micros(lag(end_ts) {merge_window}) <= {HOUR}"
    )
    crosses_boundary = (
        f"opens_block and is_spike and lag(closes_block and is_spike) {merge_window}"
    )
    agg_exprs = named_exprs(
        start_ts="min(start_ts)",
        end_ts="max(end_ts)",
        n="sum(n)",
        peak_ape="max(peak_ape)",
        n_over="sum(n_over)",
    )
    return (
        _find_block_spike_runs(pairs, threshold)
        .withColumn("alone", F.expr(interior_key_sql))
        .withColumn("continues", F.expr(f"{crosses_boundary} and {is_adjacent}"))
        .withColumn(
            "episode", F.expr(f"count_if(continues is not true) {merge_window}")
        )
        .filter("is_spike")
        .groupBy(*SERIES_MODEL_KEY, "alone", "episode")
        .agg(*agg_exprs)
        .drop("alone", "episode")
    )


def _find_block_spike_runs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return each block's spike runs, keeping a non-spike first row to prevent false merges."""
    block_window = f"over ({_MODEL_PARTITION_SPEC}, block order by ts)"
    is_adjacent = f"unix_micros(ts) - unix_micros(lag(ts) {block_window}) <= {HOUR}"
    flags = named_exprs(
        continues=f"lag(ape) {block_window} > {threshold}D and {is_adjacent}",
        is_first=f"lag(ts) {block_window} is null",
        is_last=f"lead(ts) {block_window} is null",
    )
    agg_exprs = named_exprs(
        start_ts="min(ts)",
        end_ts="max(ts)",
        n="count(*)",
        peak_ape="max(ape)",
        n_over="count_if(yhat > actual)",
        is_spike=f"max(ape) > {threshold}D",
        opens_block="any(is_first)",
        closes_block="any(is_last)",
    )
    return (
        pairs.select("*", *row_error_metrics("ape"))
        .filter("ape is not null")
        .select("*", *flags)
        .filter(f"ape > {threshold}D or is_first")
        .withColumn("piece", F.expr(f"count_if(continues is not true) {block_window}"))
        .groupBy(*SERIES_MODEL_KEY, "block", "piece")
        .agg(*agg_exprs)
    )
