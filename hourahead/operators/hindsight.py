"""Point-in-time backtest: evaluate each hourly run on only the readings available at run time.

A backfill sees late-arriving readings that the live run didn't, so it overstates live accuracy.
Most runs missed no readings, so a single pass over the history gives both their live and hindsight
errors. Only runs affected by late data are replayed. Runs are indexed by hour since the Unix epoch.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.functions.times import HOUR, MINUTE, WEEK, add_hours
from hourahead.functions.values import named_exprs
from hourahead.operators.forecasts import forecast_column
from hourahead.operators.inference import Forecaster
from hourahead.operators.joins import build_series_filter
from hourahead.operators.ordering import (
    assign_blocks,
    join_blocks,
    lagged,
    add_lookback_columns,
    expand_to_blocks,
    preceding,
    top_n_per_group,
)
from hourahead.operators.scalers import SCALER_COLUMNS
from hourahead.operators.windows import to_actuals
from hourahead.session import materialize, get_task_count
from hourahead.settings import RUN_MINUTE, WINDOW_SIZE
from hourahead.sources.schemas import READINGS

_FIRST_RUN = datetime(1970, 1, 1, minute=RUN_MINUTE, tzinfo=UTC)

_IS_FINITE = f"size(window) = {WINDOW_SIZE}"
_SERIES_WEEK = ["series_id", "week"]


def compare_live_to_hindsight(
    readings: DataFrame, scalers: DataFrame, forecaster: Forecaster, until: datetime
) -> DataFrame:
    """Return due and issued run counts and live and hindsight MAE per series, up to ``until``.

    A run is due if a reading falls in the preceding hour. It issues a forecast if such a reading
    has arrived and the latest 24 available readings are finite. The hindsight forecast uses the 24
    readings ending at the same reading, regardless of arrival time. Both are scored only where the
    hindsight window and the target are finite.
    """
    last_run = (until - _FIRST_RUN) // timedelta(hours=1)
    run_indices = named_exprs(
        due=_first_run_index_sql("ts"),
        run=_first_run_index_sql("greatest(ts, created_at)"),
    )
    timed = to_actuals(readings, "created_at").select(
        *READINGS.key, "actual", *run_indices
    )
    n_due = F.expr(f"count(distinct if(due <= {last_run}, due, null)) as n_due")

    windows = _build_hindsight_windows(timed, scalers, last_run)
    runs = materialize(_score_runs(windows, forecaster, "hindsight_error"))
    unaffected_runs = runs.filter("is_finite and not is_touched")
    unaffected_runs = unaffected_runs.withColumn("live_error", F.col("hindsight_error"))
    replayed_runs = _live_windows(timed, runs.filter("is_touched")).filter(_IS_FINITE)
    replayed_runs = replayed_runs.repartition(
        get_task_count(readings), "series_id", "run"
    )
    issued_runs = unaffected_runs.unionByName(
        _score_runs(replayed_runs, forecaster, "live_error")
    )
    metrics = named_exprs(
        n_issued="count(*)",
        n_scored="count(target)",
        live_mae="avg(live_error)",
        hindsight_mae="avg(hindsight_error)",
    )
    return (
        timed.groupBy("series_id")
        .agg(n_due)
        .join(issued_runs.groupBy("series_id").agg(*metrics), "series_id", "left")
        .fillna(0, ["n_issued", "n_scored"])
    )


def _first_run_index_sql(ts_sql: str) -> str:
    elapsed_micros = f"(unix_micros({ts_sql}) - {RUN_MINUTE * MINUTE})"
    return f"({elapsed_micros} + pmod(-{elapsed_micros}, {HOUR})) div {HOUR}"


def _build_hindsight_windows(
    timed: DataFrame, scalers: DataFrame, last_run: int
) -> DataFrame:
    """Build the 24-reading ``window`` ending at each run's latest on-time reading, if it has one.

    ``is_touched`` is true if any reading in the window arrived after the run. ``target`` is the
    reading one hour after the window ends, or null if the window can't be scored.
    """
    on_time = timed.filter(f"run = due and run <= {last_run}")
    window_ends = (
        on_time.groupBy("series_id", "run")
        .agg(*named_exprs(ts="max(ts)", is_end="true"))
        .drop("run")
    )
    targets = timed.select("series_id", add_hours("ts", -1), "actual")
    window_ends = window_ends.join(
        targets.toDF(*READINGS.key, "target"), READINGS.key, "left"
    )

    blocked_actuals = assign_blocks(timed.drop("due"))
    windows = add_lookback_columns(
        blocked_actuals.join(materialize(window_ends), READINGS.key, "left"),
        WINDOW_SIZE - 1,
        window=preceding("collect_list(actual)", WINDOW_SIZE - 1, up_to="current row"),
        seen_by=preceding("max(run)", WINDOW_SIZE - 1, up_to="current row"),
        window_start=lagged("ts", WINDOW_SIZE - 1),
    ).filter("is_end and window_start is not null")
    block_scalers = expand_to_blocks(scalers.select(*SCALER_COLUMNS), blocked_actuals)
    run_columns = named_exprs(
        is_touched="seen_by > run",
        is_finite=_IS_FINITE,
        target=f"if({_IS_FINITE} and data_min is not null, target, null)",
    )
    return join_blocks(windows, block_scalers, how="left").select(
        *SCALER_COLUMNS, "run", "window", *run_columns
    )


def _live_windows(timed: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each run's point-in-time ``window``: the finite values among its latest 24 readings.

    The latest 24 of a union are among the latest 24 of its parts, so only those are carried forward
    between weeks, however late or dense the readings are. For each week with runs to replay, they
    are sorted once together with that week's arrivals, and each run takes the latest 24 that had
    arrived by its run time.
    """
    week = F.expr(f"floor(run / {WEEK // HOUR}) as week")
    arrivals = top_n_per_group(
        build_series_filter(runs)(timed), ["series_id", "run"], "ts desc", WINDOW_SIZE
    )
    sorted_arrivals = F.expr(
        "sort_array(collect_list(struct(ts, actual, run)), false) as arrived"
    )
    weekly_arrivals = materialize(
        arrivals.groupBy("series_id", week).agg(sorted_arrivals)
    )

    sorted_weeks_sql = f"sort_array(collect_list(struct(week, slice(arrived, 1, {WINDOW_SIZE}) as arrived)))"
    next_state_sql = (
        f"slice(sort_array(element_at(states, -1) || arrived, false), 1, {WINDOW_SIZE})"
    )
    merge_sql = f"(states, arrived) -> states || array({next_state_sql})"
    prior_states_sql = (
        f"aggregate(weeks.arrived, array(slice(weeks[0].arrived, 1, 0)), {merge_sql})"
    )
    carryover = (
        weekly_arrivals.groupBy("series_id")
        .agg(F.expr(f"{sorted_weeks_sql} as weeks"))
        .selectExpr(
            "series_id",
            f"inline(arrays_zip(weeks.week, {prior_states_sql})) (week, earlier)",
        )
    )
    weekly_runs = runs.groupBy("series_id", week).agg(
        F.collect_list(F.struct("*")).alias("runs")
    )
    candidates = F.explode_outer(
        F.array(F.expr("sort_array(earlier || arrived, false)"))
    ).alias("pool")
    available_sql = (
        f"slice(filter(pool, reading -> reading.run <= run), 1, {WINDOW_SIZE})"
    )
    return (
        weekly_runs.join(weekly_arrivals, _SERIES_WEEK)
        .join(carryover, _SERIES_WEEK)
        .select("runs", candidates)
        .selectExpr("pool", "inline(runs)")
        .withColumn(
            "window", F.expr(f"explode_outer(array(reverse({available_sql}.actual)))")
        )
        .select(*runs.columns, F.array_compact("window").alias("window"))
    )


def _score_runs(runs: DataFrame, forecaster: Forecaster, name: str) -> DataFrame:
    """Replace each run's ``window`` with its absolute forecast error, null without a ``target``."""

    def forecast_masked(scaled_window: Column) -> Column:
        # Forecasters require complete windows. Use zeros for unscored rows to avoid an extra pass.
        zeros = F.array_repeat(F.lit(0.0), WINDOW_SIZE)
        return forecaster(F.when(F.isnotnull("target"), scaled_window).otherwise(zeros))

    return runs.withColumn(
        name, F.abs(F.col("target") - forecast_column(forecast_masked))
    ).drop("window")
