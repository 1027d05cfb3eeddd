"""Schemas and keys of every table that the jobs read or write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from hourahead.settings import MAX_VERSION_LENGTH


@dataclass(frozen=True)
class Schema:
    """A table's name, key columns and value columns, with their SQL types.

    ``rules`` maps each rejection reason to the SQL condition that triggers it, in precedence order.
    """

    name: str
    key_types: Mapping[str, str]
    value_types: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    rules: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> list[str]:
        return list(self.key_types)

    @property
    def types(self) -> dict[str, str]:
        return {**self.key_types, **self.value_types}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def is_per_series(self) -> bool:
        return "series_id" in self.key and "ts" not in self.key

    @property
    def refused(self) -> Schema:
        """Schema of the rejected-rows table: each row as JSON, its verdict and occurrence count."""
        return keyed(f"refused_{self.name}", entry=TEXT, verdict=TEXT).having(
            copies=LONG
        )

    def having(self, **value_types: str) -> Schema:
        return replace(self, value_types={**self.value_types, **value_types})

    def without(self, *names: str) -> Schema:
        remaining = {
            name: dtype for name, dtype in self.value_types.items() if name not in names
        }
        return replace(self, value_types=remaining)

    def with_defaults(self, **expressions: str) -> Schema:
        return replace(self, defaults=expressions)

    def refusing(self, **conditions: str) -> Schema:
        return replace(self, rules=conditions)

    def called(self, name: str) -> Schema:
        return replace(self, name=name)

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast this schema's columns, followed by ``extra_cols``.

        Missing value columns are filled with their default, or null.
        """
        missing_cols = set(self.value_types) - set(df.columns)
        defaults = {name: self.defaults.get(name, "null") for name in missing_cols}
        casts = (
            f"cast({defaults.get(c, c)} as {dtype}) as {c}"
            for c, dtype in self.types.items()
        )
        return df.selectExpr(*casts, *extra_cols)


def keyed(name: str, /, **key_types: str) -> Schema:
    return Schema(name, key_types)


def _version_too_long_sql(*names: str) -> str:
    return " or ".join(f"length({name}) > {MAX_VERSION_LENGTH}" for name in names)


INT = "int"
LONG = "bigint"
DOUBLE = "double"
TEXT = "string"
FLAG = "boolean"
INSTANT = "timestamp_ltz"
DOUBLES = "array<double>"

# Raw inputs.

READING_FEED = keyed("reading_feed", delivery_id=LONG).having(
    series_id=LONG, ts=INSTANT, consumption_mwh=DOUBLE, received_at=INSTANT
)
FORECAST_FEED = (
    keyed("forecast_feed", write_id=LONG)
    .having(series_id=LONG, ts=INSTANT, model_version=TEXT, horizon=INT)
    .having(yhat=DOUBLE, generated_at=INSTANT, confidence="decimal(3,2)")
)
EXPORT_LINES = keyed("export_lines", file_id=LONG, line_no=INT).having(
    series_id=LONG, raw_line=TEXT
)
HISTORY_LINES = EXPORT_LINES.called("history_lines")
EVENTS = keyed("events", event_id=LONG).having(
    ts=INSTANT, event_type=TEXT, value=DOUBLE
)

# The four core tables. Readings and predictions record the last feed row processed and its
# ``outcome``, so that replaying an older row can't overwrite a newer one.

READINGS = (
    keyed("readings", series_id=LONG, ts=INSTANT)
    .having(consumption_mwh=DOUBLE, created_at=INSTANT, updated_at=INSTANT)
    .having(received_at=INSTANT, delivery_id=LONG, outcome=TEXT)
)
PREDICTIONS = (
    keyed("predictions", series_id=LONG, ts=INSTANT, model_version=TEXT, horizon=INT)
    .having(yhat=DOUBLE, generated_at=INSTANT, confidence="decimal(3,2)")
    .having(last_write_id=LONG, outcome=TEXT)
)
POINT_METRICS = (
    keyed("point_metrics", **PREDICTIONS.key_types)
    .having(mae=DOUBLE, rmse=DOUBLE, ape=DOUBLE, r2=DOUBLE, n=LONG)
    .having(period_start=INSTANT, period_end=INSTANT, created_at=INSTANT)
    .refusing(too_long=_version_too_long_sql("model_version"))
)
MODEL_METADATA = (
    keyed("model_metadata", model_version=TEXT)
    .having(model_type=TEXT, target_variable=TEXT)
    .having(training_start_date=INSTANT, training_end_date=INSTANT)
    .having(feature_columns="array<string>", hyperparameters=TEXT)
    .having(
        training_mae=DOUBLE,
        validation_mae=DOUBLE,
        training_r2=DOUBLE,
        validation_r2=DOUBLE,
    )
    .having(is_active=FLAG, created_at=INSTANT, description=TEXT)
    .with_defaults(
        target_variable="'consumption_mwh'", is_active="true", created_at="now()"
    )
    .refusing(
        null_type="model_type is null",
        too_long=_version_too_long_sql(
            "model_version", "model_type", "target_variable"
        ),
    )
)
CORE_TABLES = (READINGS, PREDICTIONS, POINT_METRICS, MODEL_METADATA)

# Models and training. A network's ``scaler_set`` references its rows in ``model_scalers``. Series
# without a row there fall back to the unversioned ``scalers`` table.

_NETWORK = {
    "layers": f"array<struct<w_ih {DOUBLES}, w_hh {DOUBLES}, b_ih {DOUBLES}, b_hh {DOUBLES}>>",
    "w_fc": DOUBLES,
    "b_fc": DOUBLE,
    "scaler_set": LONG,
}
CHECKPOINTS = keyed("checkpoints", model_version=TEXT).having(**_NETWORK)
SERIES_CHECKPOINTS = keyed("series_checkpoints", series_id=LONG).having(**_NETWORK)
TENSORS = keyed("tensors", series_id=LONG, name=TEXT).having(
    shape="array<int>", weights=DOUBLES, scaler_set=LONG
)
SCALERS = keyed("scalers", series_id=LONG).having(
    data_min=DOUBLE, data_max=DOUBLE, fitted_at=INSTANT
)
MODEL_SCALERS = keyed(
    "model_scalers", model_version=TEXT, scaler_set=LONG, series_id=LONG
).having(data_min=DOUBLE, data_max=DOUBLE)
TRAINING_RUNS = (
    keyed("training_runs", run_id=LONG)
    .having(series_id=LONG, started_at=INSTANT, incumbent_loss=DOUBLE)
    .having(train_losses=DOUBLES, val_losses=DOUBLES)
)
LOSS_HISTORY = (
    keyed("loss_history", model_version=TEXT, started_at=INSTANT, epoch_no=INT)
    .having(n_train=LONG, n_val=LONG, lr=DOUBLE, train_loss=DOUBLE, val_loss=DOUBLE)
    .having(incumbent_loss=DOUBLE, kept=FLAG)
)
SERIES_LOSS_HISTORY = keyed(
    "series_loss_history", series_id=LONG, started_at=INSTANT, epoch_no=INT
).having(lr=DOUBLE, train_loss=DOUBLE, val_loss=DOUBLE)
TEST_REPORTS = keyed("test_reports", model_version=TEXT, started_at=INSTANT).having(
    n_test=LONG, mae=DOUBLE, rmse=DOUBLE, mean_actual=DOUBLE, nmae_pct=DOUBLE
)
SERVING_MODELS = (
    keyed("serving_models", series_id=LONG)
    .having(serving_model=TEXT, incumbent_loss=DOUBLE, challenger_loss=DOUBLE)
    .having(promoted=FLAG, improvement_pct=DOUBLE, data_min=DOUBLE, data_max=DOUBLE)
)
SIZE_SEARCHES = (
    keyed("size_searches", model_version=TEXT, started_at=INSTANT)
    .having(
        num_layers=INT, hidden_size=INT, n_parameters=LONG, n_train=LONG, n_val=LONG
    )
    .having(label_variance=DOUBLE, best_epoch=INT, best_val_loss=DOUBLE)
    .having(selected=FLAG, test_mae=DOUBLE)
)

# Accepted and quarantined ingest records.

EXPORT_READINGS = keyed("export_readings", series_id=LONG, ts=INSTANT).having(
    consumption_mwh=DOUBLE, file_id=LONG, line_no=INT
)
ARCHIVE_RECORDS = EXPORT_READINGS.called("archive_records")
ARCHIVE_PREVIEW = EXPORT_READINGS.called("archive_preview")
ARCHIVE_FILES = (
    keyed("archive_files", file_id=LONG)
    .having(n_lines=LONG, n_malformed=LONG, first_bad_line=INT)
    .having(n_usable=LONG, n_unusable=LONG, accepted=FLAG)
)
ACCEPTED_DELIVERIES = READING_FEED.called("accepted_deliveries").having(
    copies=LONG, verdict=TEXT
)
ACCEPTED_WRITES = FORECAST_FEED.called("accepted_writes").having(
    copies=LONG, verdict=TEXT
)
QUARANTINED_DELIVERIES = ACCEPTED_DELIVERIES.called("quarantined_deliveries")
QUARANTINED_WRITES = ACCEPTED_WRITES.called("quarantined_writes")
QUARANTINED_EXPORT_LINES = EXPORT_LINES.called("quarantined_export_lines").having(
    reason=TEXT
)
QUARANTINED_HISTORY_LINES = QUARANTINED_EXPORT_LINES.called("quarantined_history_lines")

# Reports written by jobs.

SERIES_STATUS = (
    keyed("series_status", series_id=LONG)
    .having(status=TEXT, n_window=INT, n_missing=INT, n_from_feed=INT)
    .having(window=DOUBLES, last_ts=INSTANT, checked_at=INSTANT)
)
UNSERVED_VERSIONS = keyed("unserved_versions", model_version=TEXT).having(
    checked_at=INSTANT
)
FAILURES = keyed("failures", step=TEXT, run_at=INSTANT).having(error=TEXT)
PERIOD_METRICS = keyed(
    "period_metrics",
    series_id=LONG,
    model_version=TEXT,
    horizon=INT,
    period_start=INSTANT,
    period_end=INSTANT,
    evaluated_at=INSTANT,
).having(n=LONG, mae=DOUBLE, rmse=DOUBLE, mape_pct=DOUBLE, r2=DOUBLE)

# Prediction intervals, and histories with missing hours imputed.

RANGE_MARGINS = (
    keyed("range_margins", series_id=LONG, model_version=TEXT)
    .having(status=TEXT, n_val=LONG, n_test=LONG, margin=DOUBLE, coverage_pct=DOUBLE)
    .having(target_pct=INT, calibrated_at=INSTANT)
)
RANGED_FORECASTS = keyed(
    "ranged_forecasts", series_id=LONG, ts=INSTANT, model_version=TEXT
).having(yhat=DOUBLE, lower_bound=DOUBLE, upper_bound=DOUBLE, generated_at=INSTANT)
COMPLETED_HOURS = keyed("completed_hours", series_id=LONG, ts=INSTANT).having(
    consumption_mwh=DOUBLE, status=TEXT, n_estimated_inputs=INT
)

# Reading aggregates, keyed by the start of each UTC day or month.

READING_DAYS = keyed("reading_days", series_id=LONG, ts=INSTANT).having(n=LONG)
READING_MONTHS = READING_DAYS.called("reading_months").having(
    data_min=DOUBLE, data_max=DOUBLE, created_at=INSTANT
)

# Streaming output and state tables.

HOURLY_TOTALS = keyed("hourly_totals", event_type=TEXT, hour_start=INSTANT).having(
    n_events=LONG, total_value=DOUBLE
)
DAILY_LOAD = keyed("daily_load", series_id=LONG, local_date="date").having(
    n=LONG,
    mean_mwh=DOUBLE,
    peak_mwh=DOUBLE,
    peak_hour=INT,
    trough_mwh=DOUBLE,
    trough_hour=INT,
)
HOURLY_ERRORS = keyed(
    "hourly_errors", model_version=TEXT, horizon=INT, hour_start=INSTANT
).having(n=LONG, mae=DOUBLE, rmse=DOUBLE)
ROLLING_ERRORS = keyed(
    "rolling_errors", model_version=TEXT, horizon=INT, window_end=INSTANT
).having(n=LONG, mae=DOUBLE, mape_pct=DOUBLE)
ERROR_SUMS = keyed(
    "error_sums", model_version=TEXT, horizon=INT, ts=INSTANT, batch_id=LONG
).having(n=LONG, abs_error=DOUBLE, n_ape=LONG, ape=DOUBLE)
RECENT_READINGS = keyed("recent_readings", series_id=LONG).having(
    readings=f"array<struct<ts {INSTANT}, consumption_mwh {DOUBLE}>>"
)
STREAM_CLOCKS = keyed("stream_clocks", stream=TEXT).having(clock=INSTANT)

BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Schema)
}
