"""Streaming queries that ingest events, exports and forecast writes into a store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hourahead.functions.times import DAY, local_date
from hourahead.operators.joins import build_key_filter
from hourahead.operators.profiling import compute_daily_profile, hourly_totals
from hourahead.plans.ingest import load_exports, merge_writes
from hourahead.sources.schemas import DAILY_LOAD, EXPORT_READINGS, HOURLY_TOTALS
from hourahead.sources.store import Store
from hourahead.sources.text_files import add_line_numbers
from hourahead.streaming.batches import for_each_batch


def start_hourly_totals(
    events: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates raw events and upserts the result into ``hourly_totals``.

    No watermark is set, so late events are never dropped. State is two numbers per type and hour.
    """
    upsert = store[HOURLY_TOTALS].upsert
    return for_each_batch(
        hourly_totals(events), store, "hourly_totals", upsert, trigger_interval
    )


def start_forecast_writes(
    writes: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges forecast writes into ``predictions``."""
    return for_each_batch(
        writes, store, "forecast_writes", partial(merge_writes, store), trigger_interval
    )


def start_export_profiles(
    lines: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that loads market exports from ``stream_lines`` and updates ``daily_load``.

    Each day affected by a micro-batch is recomputed from its stored readings, so a revision
    fully replaces the old value, even if that value was the daily peak.
    """

    def process_batch(batch_df: DataFrame) -> None:
        loaded_df = load_exports(store, add_line_numbers(batch_df))
        affected_days = build_key_filter(
            loaded_df, ["series_id", local_date()], slack=DAY
        )
        store[DAILY_LOAD].upsert(
            compute_daily_profile(store[EXPORT_READINGS].read(affected_days))
        )

    return for_each_batch(
        lines, store, "export_profiles", process_batch, trigger_interval
    )
