"""Min-max scalers, stored as one row per series: series_id, data_min and data_max."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.functions.scaling import scale, unscale
from hourahead.functions.values import is_finite, named_exprs
from hourahead.operators.joins import join_series_facts
from hourahead.operators.ordering import summarize_blocks, add_row_numbers
from hourahead.operators.windows import to_blocked_actuals

SCALER_COLUMNS = ["series_id", "data_min", "data_max"]


def fit_scalers(readings: DataFrame) -> DataFrame:
    """Compute the min and max of each series' finite values."""
    min_max_exprs = named_exprs(
        data_min="min(consumption_mwh)", data_max="max(consumption_mwh)"
    )
    return (
        readings.filter(is_finite("consumption_mwh"))
        .groupBy("series_id")
        .agg(*min_max_exprs)
    )


def fit_missing_scalers(saved_scalers: DataFrame, readings: DataFrame) -> DataFrame:
    """Fit scalers for the series that have no saved scaler."""
    return fit_scalers(readings).join(saved_scalers, "series_id", "anti")


def get_or_fit_scalers(saved_scalers: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each series' saved scaler, regardless of age, or fit one if it has none."""
    return saved_scalers.select(*SCALER_COLUMNS).unionByName(
        fit_missing_scalers(saved_scalers, readings)
    )


def coalesce_scalers(df: DataFrame, **sources: DataFrame) -> DataFrame:
    """Add the scaler from the first matching source to each row, along with that source's name.

    Sources are joined on series_id, and also on model_version if they have that column.
    """
    joined = df
    for origin, scalers in sources.items():
        join_keys = [
            name for name in ("series_id", "model_version") if name in scalers.columns
        ]
        scaler_struct = F.struct(
            F.lit(origin).alias("scaler_origin"), "data_min", "data_max"
        )
        joined = joined.join(
            scalers.select(*join_keys, scaler_struct.alias(origin)), join_keys, "left"
        )
    return joined.withColumn("scaler", F.coalesce(*sources)).select(
        *df.columns, "scaler.*"
    )


def scale_readings(readings: DataFrame, saved_scalers: DataFrame) -> DataFrame:
    """Return each reading's row number in its series, scaled value and inverse transform in MWh.

    A series without a saved scaler is scaled by its own min and max.
    """
    blocked_actuals = to_blocked_actuals(readings)
    scaler_cols = {
        f"data_{bound}": F.coalesce(f"data_{bound}", f"own_{bound}")
        for bound in ("min", "max")
    }
    block_summary = (
        summarize_blocks(blocked_actuals, extremes={"own": "actual"})
        .join(saved_scalers.select(*SCALER_COLUMNS), "series_id", "left")
        .withColumns(scaler_cols)
    )
    return (
        add_row_numbers(blocked_actuals, block_summary)
        .withColumn("scaled", scale("actual"))
        .select(
            "series_id",
            "ts",
            "row_no",
            "scaled",
            unscale(F.col("scaled")).alias("restored"),
        )
    )


def compute_range_drift(readings: DataFrame, scalers: DataFrame) -> DataFrame:
    """Measure how often and how far each series' finite readings fall outside its scaler's range."""
    joined = join_series_facts(
        readings.filter(is_finite("consumption_mwh")), scalers.select(*SCALER_COLUMNS)
    )
    is_outside = "consumption_mwh not between data_min and data_max"
    agg_exprs = named_exprs(
        n="count(*)",
        n_below="count_if(consumption_mwh < data_min)",
        n_above="count_if(consumption_mwh > data_max)",
        outside_pct=f"100D * count_if({is_outside}) / count(*)",
        last_outside_ts=f"max(if({is_outside}, ts, null))",
        min_scaled="min(scaled)",
        max_scaled="max(scaled)",
    )
    return (
        joined.withColumn("scaled", scale("consumption_mwh"))
        .groupBy("series_id")
        .agg(*agg_exprs)
    )
