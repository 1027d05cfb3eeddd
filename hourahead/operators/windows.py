"""Model inputs for serving: the 24 readings before a target, or the latest 24 of a series.

Windows are row-based, not time-based. A missing value still counts as a row and makes the window
unusable, whereas a time gap only sets ``is_contiguous`` to false.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.functions.times import DAY, HOUR, MINUTE, elapsed_micros, period_index
from hourahead.functions.values import finite_or_null, is_finite, named_exprs
from hourahead.operators.joins import KeyFilter, build_key_filter
from hourahead.operators.ordering import (
    SERIES,
    assign_blocks,
    lagged,
    add_lookback_columns,
    preceding,
    top_n_per_group,
)
from hourahead.session import materialize
from hourahead.settings import WINDOW_SIZE


def to_actuals(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select series_id, ts, ``actual`` (null unless finite) and any ``extra_cols``."""
    actual = finite_or_null("consumption_mwh").alias("actual")
    return readings.select("series_id", "ts", actual, *extra_cols)


def get_finite_actuals(readings: DataFrame) -> DataFrame:
    """Return only the finite readings, as series_id, ts and ``actual``."""
    finite_readings = readings.filter(is_finite("consumption_mwh"))
    return finite_readings.selectExpr("series_id", "ts", "consumption_mwh as actual")


def to_blocked_actuals(readings: DataFrame, *extra_cols: str) -> DataFrame:
    return assign_blocks(to_actuals(readings, *extra_cols))


def build_target_windows(
    actuals: DataFrame, size: int = WINDOW_SIZE, **extra_cols: Column
) -> DataFrame:
    """Build the lookback window for each target, i.e. each reading with ``size`` preceding rows.

    ``actuals`` comes from ``to_blocked_actuals``. ``window`` holds the finite values of those
    rows, oldest first, and ``is_usable`` is true if none are missing. ``extra_cols`` is passed to
    ``add_lookback_columns``.
    """
    window = preceding("collect_list(actual)", size)
    windowed = add_lookback_columns(
        actuals, size, window=window, window_start=lagged("ts", size), **extra_cols
    )
    flags = {
        "is_usable": F.size("window") == size,
        "is_contiguous": elapsed_micros("window_start", "ts") == size * HOUR,
    }
    return windowed.filter("window_start is not null").withColumns(flags)


def build_raw_windows(readings: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Build each target's window for inspection, keeping missing values as nulls."""
    values = F.array(*(lagged("actual", offset) for offset in range(size, 0, -1)))
    is_usable = F.expr("not exists(window_values, value -> value is null) as is_usable")
    return build_target_windows(
        to_blocked_actuals(readings), size, window_values=values
    ).select(
        "series_id",
        "ts",
        "actual",
        "window_start",
        "window_values",
        is_usable,
        "is_contiguous",
    )


def count_backfill_targets(readings: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Summarize each series' history and count the targets a backfill would forecast or skip."""
    n_finite = preceding("count(actual)", size)
    with_counts = add_lookback_columns(
        to_blocked_actuals(readings), size, n_finite=n_finite
    )
    agg_exprs = named_exprs(
        n_readings="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        made=f"count_if(n_finite = {size})",
        skipped=f"greatest(count(*) - {size}, 0) - count_if(n_finite = {size})",
    )
    return with_counts.groupBy("series_id").agg(*agg_exprs)


def get_latest_readings(readings: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Return each series' latest ``size`` readings, indexed by ``slot`` from 0 for the oldest."""
    slot = F.expr("row_number() over (partition by series_id order by ts) - 1")
    return top_n_per_group(readings, SERIES, "ts desc", size).withColumn("slot", slot)


def build_latest_windows(
    readings: DataFrame, size: int = WINDOW_SIZE, **extra_aggs: str
) -> DataFrame:
    """Build one row per series with its latest ``window`` and readiness ``status``.

    ``extra_aggs`` adds aggregates over the window's readings.
    """
    latest_readings = top_n_per_group(readings, SERIES, "ts desc", size)
    span_micros = "unix_micros(max(ts)) - unix_micros(min(ts))"
    agg_exprs = named_exprs(
        n_window="int(count(*))",
        n_missing="int(count_if(not is_finite))",
        status=f"""case when count(*) < {size} then 'too_short'
                        when every(is_finite) then 'ready' else 'missing_values' end""",
        last_ts="max(ts)",
        is_contiguous=f"count(*) = {size} and {span_micros} = {(size - 1) * HOUR}",
        window="sort_array(collect_list(struct(ts, consumption_mwh))).consumption_mwh",
        **extra_aggs,
    )
    flagged = latest_readings.withColumn("is_finite", is_finite("consumption_mwh"))
    return flagged.groupBy("series_id").agg(*agg_exprs)


def check_forecast_readiness(readings: DataFrame, run_at: datetime) -> DataFrame:
    """Report each series' forecast readiness and input freshness for a live run at ``run_at``."""
    age_minutes = F.floor(elapsed_micros("last_ts", "run_at") / MINUTE).alias(
        "age_minutes"
    )
    return (
        build_latest_windows(readings)
        .withColumn("run_at", F.lit(run_at))
        .select(
            "series_id",
            "n_window",
            "n_missing",
            "status",
            "last_ts",
            age_minutes,
            "is_contiguous",
        )
    )


def count_rows_by_day(df: DataFrame) -> DataFrame:
    """Return the row count ``n`` per series and UTC day, with ``ts`` as the start of the day."""
    day_start = F.timestamp_micros(period_index("ts", DAY) * DAY)
    return df.groupBy("series_id", day_start.alias("ts")).agg(F.count("*").alias("n"))


def build_neighbourhood_filter(
    days: DataFrame,
    points: DataFrame,
    row_radius: int = WINDOW_SIZE,
    with_latest: bool = False,
) -> KeyFilter:
    """Build a key filter for each series' days within ``row_radius`` rows of any of its ``points``.

    The filter keeps all rows of every window that contains or targets a point, even after rows
    are inserted at those points. ``with_latest`` also keeps these series' latest windows. It needs
    only the daily counts in ``days`` (from ``count_rows_by_day``), not the full history.
    """
    day_index = period_index("ts", DAY)
    day_counts = days.selectExpr("series_id", "ts", "n as size", "false as has_point")
    point_markers = points.selectExpr(
        "series_id", "ts", "0 as size", "true as has_point"
    )
    asc_window = "over (partition by series_id order by day)"
    desc_window = "over (partition by series_id order by day desc)"
    distance_exprs = [
        f"stop - size - max(if(has_point, stop, null)) {asc_window}",
        f"min(if(has_point, stop - size, null)) {desc_window} - stop",
    ]
    if with_latest:
        distance_exprs.append(
            f"if(any(has_point) {asc_window}, max(stop) {desc_window} - stop, null)"
        )
    nearby_days = (
        day_counts.union(point_markers)
        .groupBy("series_id", day_index.alias("day"))
        .agg(*named_exprs(ts="min(ts)", size="sum(size)", has_point="any(has_point)"))
        .withColumn("stop", F.expr(f"sum(size) {asc_window}"))
        .withColumn("distance", F.expr(f"least({', '.join(distance_exprs)})"))
        .filter(f"distance < {row_radius}")
        .select("series_id", "ts")
    )
    return build_key_filter(
        materialize(nearby_days), ["series_id", day_index], slack=DAY
    )
