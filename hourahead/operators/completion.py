"""Gap filling for hourly series: each missing hour is imputed from the preceding 24 hours.

Estimates feed into later ones, so missing hours separated by fewer than 24 measured hours form a
dependency chain that must be processed sequentially. 24 consecutive measured hours break the
dependency, so chains are distributed across tasks, even within one series, and batched per task.

Only hourly means are grouped by series. There are at most 8,784 per series and year, regardless
of the reporting frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.functions.scaling import scale, unscale
from hourahead.functions.times import HOUR, period_index
from hourahead.model.network import Network
from hourahead.operators.inference import impute_nulls
from hourahead.operators.scalers import SCALER_COLUMNS
from hourahead.operators.windows import to_actuals
from hourahead.session import materialize, get_task_count
from hourahead.settings import WINDOW_SIZE

_SERIES_WINDOW_SPEC = "partition by series_id order by hour"


def complete_hours(
    readings: DataFrame, scalers: DataFrame, network: Network
) -> DataFrame:
    """Return each series' UTC hours (``ts``) from its first finite reading to its last of any kind.

    An hour's ``status`` is ``measured`` if it has finite readings, and consumption_mwh is then
    their mean. Otherwise it is ``estimated`` if each of the preceding 24 hours has a value, of
    which ``n_estimated_inputs`` are estimates themselves. Gaps before a series' first 24
    consecutive measured hours stay ``empty``, as do all gaps of a series without a scaler.
    """
    grid = materialize(_assign_gap_chains(_build_hourly_grid(readings)))
    gaps = grid.filter("actual is null")
    imputed = gaps.join(
        _estimate_missing_hours(grid, scalers, network), ["series_id", "hour"], "left"
    )
    all_hours = grid.filter("actual is not null").unionByName(
        imputed, allowMissingColumns=True
    )
    return all_hours.selectExpr(
        "series_id",
        f"timestamp_micros(hour * {HOUR}) as ts",
        "coalesce(actual, estimate) as consumption_mwh",
        "if(actual is not null, 'measured', if(estimate is null, 'empty', 'estimated')) as status",
        "if(estimate is null, null, int(n_empty_before)) as n_estimated_inputs",
    )


def _build_hourly_grid(readings: DataFrame) -> DataFrame:
    """Return one row per series and hour since the Unix epoch, with the mean ``actual`` or null."""
    by_hour = to_actuals(readings).groupBy(
        "series_id", period_index("ts", HOUR).alias("hour")
    )
    return (
        by_hour.agg(F.avg("actual").alias("mean"))
        .withColumn("n_measured", F.expr(f"count(mean) over ({_SERIES_WINDOW_SPEC})"))
        .withColumn(
            "until", F.expr(f"lead(hour - 1, 1, hour) over ({_SERIES_WINDOW_SPEC})")
        )
        .filter("n_measured > 0")
        .selectExpr(
            "series_id", "mean", "posexplode(sequence(hour, until)) as (later, hour)"
        )
        .selectExpr("series_id", "hour", "if(later = 0, mean, null) as actual")
    )


def _assign_gap_chains(grid: DataFrame) -> DataFrame:
    """Add ``n_empty_before`` (missing hours in the preceding 24) and each hour's ``chain`` ID.

    A chain starts at a missing hour that follows 24 measured hours, and includes those as inputs.
    """

    def count_missing_sql(frame: str) -> str:
        return f"count_if(actual is null) over ({_SERIES_WINDOW_SPEC} rows between {frame})"

    is_chain_start = (
        f"actual is null and n_empty_before = 0 and hour_no > {WINDOW_SIZE}"
    )
    lookahead_window = f"{_SERIES_WINDOW_SPEC} rows between unbounded preceding and {WINDOW_SIZE} following"
    chain_id_sql = f"nullif(count_if({is_chain_start}) over ({lookahead_window}), 0)"
    return grid.selectExpr(
        "*",
        f"row_number() over ({_SERIES_WINDOW_SPEC}) as hour_no",
        f"{count_missing_sql(f'{WINDOW_SIZE} preceding and 1 preceding')} as n_empty_before",
        f"{count_missing_sql(f'current row and {WINDOW_SIZE} following')} > 0 as is_needed",
    ).selectExpr(
        *grid.columns, "n_empty_before", f"if(is_needed, {chain_id_sql}, null) as chain"
    )


def _estimate_missing_hours(
    grid: DataFrame, scalers: DataFrame, network: Network
) -> DataFrame:
    """Return an ``estimate`` for every missing hour that belongs to a chain."""
    chain_hours = grid.filter("chain is not null").join(
        scalers.select(*SCALER_COLUMNS), "series_id"
    )
    sorted_hours = F.sort_array(
        F.collect_list(F.struct("hour", scale("actual").alias("value")))
    )
    chains = (
        chain_hours.repartition(get_task_count(grid), "series_id", "chain")
        .groupBy(*SCALER_COLUMNS, "chain")
        .agg(sorted_hours.alias("hours"))
        .withColumn(
            "output", impute_nulls(grid.sparkSession, network, F.col("hours.value"))
        )
        .withColumn("hour", F.expr("filter(hours, hour -> hour.value is null).hour"))
    )
    estimates = chains.select(
        *SCALER_COLUMNS, F.inline_outer(F.arrays_zip("hour", "output"))
    )
    return estimates.select(
        "series_id", "hour", unscale(F.col("output")).alias("estimate")
    )
