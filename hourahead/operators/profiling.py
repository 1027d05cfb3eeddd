"""Data profiling for readings: summary statistics, daily profiles, gaps and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.functions.times import (
    HOUR,
    SECOND,
    elapsed_micros,
    hour_start,
    local_date,
    local_hour,
)
from hourahead.functions.values import finite_or_null, is_finite, named_exprs
from hourahead.operators.ordering import (
    SERIES,
    assign_blocks,
    lagged,
    add_lookback_columns,
    top_n_per_group,
)
from hourahead.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    compute_summary_stats,
)
from hourahead.settings import RUN_MINUTE, SCORING_WAIT_MINUTES


def summarize_series(readings: DataFrame) -> DataFrame:
    """Return each series' time range, plus statistics and exact quartiles of its finite values."""
    values = readings.select(
        "series_id", "ts", finite_or_null("consumption_mwh").alias("value")
    )
    summary = compute_summary_stats(values).select(
        "series_id",
        "n_rows",
        "first_ts",
        "last_ts",
        "n",
        "mean",
        "std",
        "min",
        *QUARTILES,
        "max",
    )
    return summary.withColumnsRenamed(
        {stat: f"{stat}_mwh" for stat in ("mean", "std", "min", "max")}
    )


def estimate_quartiles(readings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each series' quartiles in one pass, within a relative ``rank_error``."""
    finite_readings = readings.filter(is_finite("consumption_mwh"))
    return approximate_quantiles(
        finite_readings, ["series_id"], "consumption_mwh", QUARTILES, rank_error
    )


def get_first_readings(readings: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` earliest readings of each series as a preview."""
    return top_n_per_group(readings, SERIES, "ts", n)


def compute_daily_profile(readings: DataFrame) -> DataFrame:
    """Compute mean, volatility, peak, trough and first-to-last trend per series and market day.

    Non-finite values are ignored. Ties for the peak or trough resolve to the earliest hour.
    """
    values = readings.filter(is_finite("consumption_mwh")).withColumnRenamed(
        "consumption_mwh", "x"
    )
    metrics = named_exprs(
        n="count(*)",
        mean_mwh="avg(x)",
        volatility="if(min(x) = max(x), 0, stddev_pop(x))",
        peak_mwh="max(x)",
        peak_hour="min_by(local_hour, struct(-x, local_hour))",
        trough_mwh="min(x)",
        trough_hour="min_by(local_hour, struct(x, local_hour))",
        trend_pct="try_divide(max_by(x, ts) - min_by(x, ts), min_by(x, ts)) * 100",
    )
    return (
        values.select("*", local_hour())
        .groupBy("series_id", local_date())
        .agg(*metrics)
    )


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Resample each series to UTC hours, skipping empty ones. Values are rates, so average them."""
    return readings.groupBy("series_id", hour_start()).agg(
        F.avg(finite_or_null("consumption_mwh")).alias("consumption_mwh"),
        F.count("*").alias("n_readings"),
        F.count_if(~is_finite("consumption_mwh")).alias("n_missing"),
    )


def hourly_totals(events: DataFrame) -> DataFrame:
    """Sum raw events, batch or streaming, into one reading per event type and UTC hour."""
    valid_events = events.filter(
        F.isnotnull("ts") & F.isnotnull("event_type") & is_finite("value")
    )
    return valid_events.groupBy("event_type", hour_start()).agg(
        F.count("*").alias("n_events"), F.sum("value").alias("total_value")
    )


def find_gaps(readings: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive readings that are more than an hour apart."""
    with_prev_ts = add_lookback_columns(
        assign_blocks(readings.select("series_id", "ts")), 1, gap_after=lagged("ts", 1)
    )
    gap_micros = elapsed_micros("gap_after", "ts")
    return with_prev_ts.filter(gap_micros > HOUR).select(
        "series_id",
        "gap_after",
        F.col("ts").alias("resumes_at"),
        (F.ceil(gap_micros / HOUR) - 1).alias("missing_hours"),
    )


def compute_arrival_lag(readings: DataFrame) -> DataFrame:
    """Report lag, revisions and readings too late for the live run or scoring, per market day."""
    lag_seconds = F.floor(elapsed_micros("ts", "created_at") / SECOND)
    late_counts = [
        F.count_if(lag_seconds > 60 * minutes).alias(f"n_over_{minutes}_min")
        for minutes in (RUN_MINUTE, SCORING_WAIT_MINUTES)
    ]
    return readings.groupBy(local_date()).agg(
        F.count("*").alias("n_readings"),
        F.count_if(F.isnull("created_at")).alias("n_unknown"),
        *late_counts,
        F.avg(lag_seconds).alias("mean_lag_seconds"),
        F.max(lag_seconds).alias("max_lag_seconds"),
        F.count_if(F.col("updated_at") > F.col("created_at")).alias("n_revised"),
    )
