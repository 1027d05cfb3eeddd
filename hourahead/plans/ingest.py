"""Ingest files and feeds into a store. All jobs in this module are idempotent."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.operators import feeds
from hourahead.operators.joins import build_key_filter
from hourahead.operators.lines import (
    LINE_RANK,
    archive_records,
    check_archive_files,
    parse_archive_lines,
    parse_export_lines,
    parsed_once,
    rejected_lines,
    winning_lines,
)
from hourahead.operators.rules import validate_inserts, get_rejected_rows
from hourahead.session import cached, materialize, run_concurrently
from hourahead.sources import schemas
from hourahead.sources.schemas import Schema
from hourahead.sources.store import Store, Table

log = logging.getLogger(__name__)


def load_exports(store: Store, lines: DataFrame) -> DataFrame:
    """Upsert the readings in market-export lines and quarantine the malformed lines.

    Returns the well-formed lines, including superseded ones.
    """
    parsed = parsed_once(parse_export_lines(lines))
    run_concurrently(
        store.spark,
        lambda: store[schemas.QUARANTINED_EXPORT_LINES].upsert(rejected_lines(parsed)),
        lambda: _upsert_later_lines(
            store[schemas.EXPORT_READINGS], winning_lines(parsed)
        ),
    )
    return parsed.filter("reason is null")


def load_archive(store: Store, lines: DataFrame) -> None:
    """Upsert the records in archive lines, rejecting any file that contains a malformed line.

    Each file's validation result and first malformed line are written to ``archive_files``, and
    invalid lines are quarantined.
    """
    parsed = parsed_once(parse_archive_lines(lines))
    file_results, *_ = run_concurrently(
        store.spark,
        lambda: store[schemas.ARCHIVE_FILES].upsert(check_archive_files(parsed)),
        lambda: store[schemas.QUARANTINED_HISTORY_LINES].upsert(rejected_lines(parsed)),
        lambda: _upsert_later_lines(
            store[schemas.ARCHIVE_RECORDS], archive_records(parsed)
        ),
    )
    if n_rejected := file_results.filter("not accepted").count():
        log.warning(
            "Refused %d archive files; see %s.", n_rejected, schemas.ARCHIVE_FILES.name
        )


def validate_deliveries(store: Store, feed: DataFrame) -> DataFrame:
    """Route a reading feed to the accepted and quarantine tables; return all validation results."""
    validated = feeds.DELIVERIES.verdicts(feed)
    return _write_accepted_and_quarantined(
        store, validated, schemas.ACCEPTED_DELIVERIES, schemas.QUARANTINED_DELIVERIES
    )


def validate_writes(store: Store, feed: DataFrame) -> DataFrame:
    """Route a forecast feed to the accepted and quarantine tables; return all validation results."""
    validated = feeds.WRITES.verdicts(feed)
    return _write_accepted_and_quarantined(
        store, validated, schemas.ACCEPTED_WRITES, schemas.QUARANTINED_WRITES
    )


def merge_deliveries(store: Store, feed: DataFrame) -> None:
    """Merge new, late and revised deliveries into the readings; quarantine invalid ones."""
    tables = store[schemas.READINGS], store[schemas.QUARANTINED_DELIVERIES]
    _merge(feed, feeds.DELIVERIES, feeds.reading_changes, *tables)


def merge_exports(store: Store, lines: DataFrame, received_at: datetime) -> None:
    """Load export lines and merge them into the readings as deliveries dated ``received_at``."""
    key_filter = build_key_filter(
        load_exports(store, lines), schemas.EXPORT_READINGS.key
    )
    metadata_cols = {"delivery_id": F.col("file_id"), "received_at": F.lit(received_at)}
    deliveries = (
        store[schemas.EXPORT_READINGS].read(key_filter).withColumns(metadata_cols)
    )
    merge_deliveries(store, schemas.READING_FEED.conform(deliveries))


def merge_writes(store: Store, feed: DataFrame) -> None:
    """Merge forecast writes into the predictions (last write wins); quarantine invalid ones."""
    tables = store[schemas.PREDICTIONS], store[schemas.QUARANTINED_WRITES]
    _merge(feed, feeds.WRITES, feeds.prediction_changes, *tables)


def insert_rows(
    store: Store, schema: Schema, incoming: DataFrame, order_col: str, run_at: datetime
) -> DataFrame:
    """Insert rows in ``order_col`` order, enforcing table constraints and never updating a row.

    Missing columns take their defaults, and created_at defaults to ``run_at``. Rejected rows are
    written to ``schema.refused``. Returns each distinct input row with its number of ``copies``
    per ``verdict``.
    """
    if "created_at" not in incoming.columns:
        incoming = incoming.withColumn("created_at", F.lit(run_at))
    table = store[schema]
    existing = table.read(
        build_key_filter(incoming, schema.key) if "ts" in schema.key else None
    )
    validated = materialize(validate_inserts(incoming, existing, schema, order_col))
    store[schema.refused].upsert(get_rejected_rows(validated, schema))
    table.upsert(validated.filter("verdict = 'accepted'"))
    return validated


def _merge(
    feed: DataFrame,
    rules: feeds.FeedRules,
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
    table: Table,
    quarantine: Table,
) -> None:
    def upsert_changes() -> None:
        key_filter = build_key_filter(rules.valid(feed), rules.key)
        table.upsert(compute_changes(table.read(key_filter), rules.winners(feed)))

    run_concurrently(
        feed.sparkSession,
        upsert_changes,
        lambda: quarantine.upsert(rules.invalid(feed)),
    )


def _write_accepted_and_quarantined(
    store: Store, validated: DataFrame, target: Schema, quarantine: Schema
) -> DataFrame:
    is_accepted = F.col("verdict") == "accepted"
    with cached(validated):
        accepted_rows, quarantined_rows = run_concurrently(
            store.spark,
            lambda: store[target].upsert(validated.filter(is_accepted)),
            lambda: store[quarantine].upsert(validated.filter(~is_accepted)),
        )
    return accepted_rows.unionByName(quarantined_rows)


def _upsert_later_lines(table: Table, readings: DataFrame) -> None:
    """Upsert readings, skipping keys whose existing row comes from the same or a later line."""
    if table.exists():
        key, rank = table.schema.key, F.struct(*LINE_RANK)
        existing = table.read(build_key_filter(readings, key)).select(
            *key, rank.alias("stored_rank")
        )
        is_later = F.isnull("stored_rank") | (rank > F.col("stored_rank"))
        readings = readings.join(existing, key, "left").filter(is_later)
    table.upsert(readings)
