"""Streaming jobs that forecast as readings arrive. Series without a stored scaler get no forecasts.

State is kept in store tables instead of a per-key stateful operator, which would route all
readings of a high-volume series through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourahead.operators import forecasts, scoring
from hourahead.operators.feeds import DELIVERIES
from hourahead.operators.joins import KeyFilter, upsert_rows, build_series_filter
from hourahead.operators.windows import (
    count_rows_by_day,
    get_latest_readings,
    build_latest_windows,
    build_neighbourhood_filter,
)
from hourahead.plans.deployment import Model
from hourahead.plans.forecasting import store_forecasts
from hourahead.plans.ingest import merge_deliveries
from hourahead.plans.summaries import reading_days
from hourahead.session import materialize, run_concurrently
from hourahead.settings import WINDOW_SIZE
from hourahead.sources.schemas import (
    POINT_METRICS,
    READING_DAYS,
    READINGS,
    RECENT_READINGS,
    SCALERS,
)
from hourahead.sources.store import Store
from hourahead.streaming.batches import for_each_batch, now


def start_next_hour_forecasts(
    readings_df: DataFrame,
    store: Store,
    model: Model,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that stores a next-hour forecast per reading, using its series' latest 24.

    Each series must arrive in timestamp order; use ``start_late_data_repair`` for late readings.
    The ``recent_readings`` state table holds each series' last 23 readings for the next batch. It
    is written after the forecasts, so a replayed batch can at worst repeat some of them.

    The state and scaler tables are bucketed by series, and a batch reads only its own series.
    """
    state_table = store[RECENT_READINGS]
    if not state_table.exists():
        store[SCALERS].compact()

    def process_batch(batch_df: DataFrame) -> None:
        # Materialize the batch, or each use would re-read all its columns from the source.
        batch_df = materialize(batch_df)
        start_times_df = materialize(
            batch_df.groupBy("series_id").agg(F.min("ts").alias("start"))
        )
        series_filter = build_series_filter(start_times_df)
        history_df = materialize(
            state_table.read(series_filter).select("series_id", F.inline("readings"))
        )
        is_append_only = (
            history_df.join(start_times_df, "series_id").filter("ts >= start").isEmpty()
        )
        combined_df = (
            history_df.unionByName(batch_df)
            if is_append_only
            else upsert_rows(history_df, batch_df, READINGS.key)
        )

        scalers_df = _load_series_scalers(series_filter, store, model)
        forecasts_df = forecasts.forecast_after_each(
            combined_df, scalers_df, model.forecaster
        )
        store_forecasts(store, materialize(forecasts_df), model.version, now())
        readings_agg = F.expr("collect_list(struct(ts, consumption_mwh)) as readings")
        new_state_df = (
            get_latest_readings(combined_df, WINDOW_SIZE - 1)
            .groupBy("series_id")
            .agg(readings_agg)
        )
        # The first batch usually contains every series, so write it directly to the base buckets.
        (state_table.upsert if state_table.exists() else state_table.rewrite)(
            new_state_df
        )

    consumption_df = readings_df.select(*READINGS.key, "consumption_mwh")
    return for_each_batch(
        consumption_df, store, "next_hour_forecasts", process_batch, trigger_interval
    )


def start_late_data_repair(
    deliveries_df: DataFrame,
    store: Store,
    model: Model,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge deliveries, however late, and recompute only the affected forecasts and metrics.

    A delivery affects its own target and the next 24. Every series in a batch also gets a new
    next-hour forecast. The stream maintains daily reading counts per series in ``reading_days``
    and uses them to select the days each batch must read, avoiding a full history scan.
    """

    def recompute_forecasts_and_metrics(
        readings_df: DataFrame, metrics_df: DataFrame, scalers_df: DataFrame
    ) -> None:
        run_at = now()
        recomputed_df = forecasts.forecast_affected_targets(
            readings_df, scalers_df, model.forecaster
        ).drop("actual")
        next_hour_df = forecasts.forecast_next_hour(
            build_latest_windows(readings_df), scalers_df, model.forecaster
        )
        forecasts_df = materialize(recomputed_df.unionByName(next_hour_df))
        stored_df = store_forecasts(store, forecasts_df, model.version, run_at)
        pairs_df = scoring.pair_with_actuals(stored_df, readings_df)
        store[POINT_METRICS].upsert(
            scoring.build_metric_upserts(pairs_df, metrics_df, run_at)
        )

    def update_daily_counts(readings_df: DataFrame) -> None:
        store[READING_DAYS].upsert(
            count_rows_by_day(readings_df), {READINGS.name: store[READINGS].version()}
        )

    def process_batch(batch_df: DataFrame) -> None:
        batch_keys_df = DELIVERIES.valid(batch_df).selectExpr(
            *READINGS.key, "true as touched"
        )
        series_filter = build_series_filter(batch_keys_df)
        daily_counts_df = reading_days(store).read(series_filter)
        neighbourhood_filter, _ = run_concurrently(
            store.spark,
            lambda: build_neighbourhood_filter(
                daily_counts_df, batch_keys_df, with_latest=True
            ),
            lambda: merge_deliveries(store, batch_df),
        )
        readings_df = (
            store[READINGS]
            .read(neighbourhood_filter)
            .select(*READINGS.key, "consumption_mwh")
        )
        readings_df = materialize(
            readings_df.join(batch_keys_df.distinct(), READINGS.key, "left")
        )
        metrics_df = store[POINT_METRICS].read(neighbourhood_filter)
        scalers_df = _load_series_scalers(series_filter, store, model)
        run_concurrently(
            store.spark,
            lambda: recompute_forecasts_and_metrics(
                readings_df, metrics_df, scalers_df
            ),
            lambda: update_daily_counts(readings_df),
        )

    return for_each_batch(
        deliveries_df, store, "late_data_repair", process_batch, trigger_interval
    )


def _load_series_scalers(
    series_filter: KeyFilter, store: Store, model: Model
) -> DataFrame:
    model_scalers_df = model.scalers and series_filter(model.scalers)
    return model._replace(scalers=model_scalers_df).scalers_or(
        store[SCALERS].read(series_filter)
    )
