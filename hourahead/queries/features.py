"""Queries that turn readings into model inputs: scalers, windows, samples and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.functions.scaling import data_range
from hourahead.operators import samples
from hourahead.operators.scalers import SCALER_COLUMNS, scale_readings
from hourahead.operators.windows import build_raw_windows
from hourahead.plans.forecasting import ensure_scalers
from hourahead.plans.training import write_splits
from hourahead.queries import snapshot
from hourahead.session import scratch_path
from hourahead.settings import SEED
from hourahead.sources.schemas import READINGS, SCALERS
from hourahead.sources.tables import read_table

_PLACED_SQL = """placed AS (
    SELECT series_id, ts, consumption_mwh AS x,
           min(x) OVER series AS low, max(x) OVER series AS high,
           row_number() OVER (series ORDER BY ts) - 25 AS sample_no, count(*) OVER series - 24 AS n,
           CASE WHEN sample_no < floor(n * 0.7e0) THEN 'train'
                WHEN sample_no < floor(n * 0.85e0) THEN 'validation' ELSE 'test' END AS split_name
    FROM readings WHERE isfinite(consumption_mwh) WINDOW series AS (PARTITION BY series_id))"""


def scaler_load_or_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each series' saved scaler, or fit one on its full history and save it."""
    store = snapshot.create_snapshot_store(spark, data_dir, SCALERS, READINGS)
    saved_series = (
        store[SCALERS].read().select("series_id", F.lit("saved").alias("origin"))
    )
    scalers = ensure_scalers(store, snapshot.RUN_AT).join(
        saved_series, "series_id", "left"
    )
    return scalers.select(
        *SCALER_COLUMNS, data_range().alias("data_range"), "origin"
    ).fillna("fitted")


SCALER_LOAD_OR_FIT_SQL = """
SELECT series_id, data_min, data_max, coalesce(nullif(data_max - data_min, 0), 1) AS data_range,
       origin
FROM (SELECT series_id, data_min, data_max, 'saved' AS origin FROM scalers
      UNION ALL
      SELECT series_id, min(consumption_mwh), max(consumption_mwh), 'fitted'
      FROM readings ANTI JOIN scalers USING (series_id)
      WHERE isfinite(consumption_mwh) GROUP BY series_id)
"""


def scaled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's row number in its series, scaled value and inverse transform in MWh."""
    return scale_readings(
        snapshot.read_readings(spark, data_dir), read_table(spark, data_dir, SCALERS)
    )


SCALED_READINGS_SQL = f"""
SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS row_no,
       if(isfinite(consumption_mwh), (consumption_mwh - data_min) / data_range, NULL) AS scaled,
       scaled * data_range + data_min AS restored
FROM readings LEFT JOIN ({SCALER_LOAD_OR_FIT_SQL}) USING (series_id)
"""


def backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24 raw readings before each past target, flagging missing values and gaps."""
    return build_raw_windows(snapshot.read_readings(spark, data_dir))


BACKFILL_WINDOWS_SQL = """
SELECT series_id, ts, actual, min(ts) OVER w AS window_start, list(actual) OVER w AS window_values,
       count(actual) OVER w = 24 AS is_usable,
       ts = min(ts) OVER w + INTERVAL 24 HOUR AS is_contiguous
FROM (SELECT *, if(isfinite(consumption_mwh), consumption_mwh, NULL) AS actual FROM readings)
WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 24
"""


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build supervised samples per series: 24 scaled values as features, the next as the label."""
    all_samples = samples.make_samples(
        samples.prepare_history(snapshot.read_readings(spark, data_dir))
    )
    return all_samples.select("series_id", "ts", "features", "label")


TRAINING_SEQUENCES_SQL = f"""
WITH {_PLACED_SQL}
SELECT series_id, ts,
       list(z) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
           AS features,
       z AS label
FROM (SELECT *, (x - low) / coalesce(nullif(high - low, 0), 1) AS z FROM placed)
QUALIFY sample_no >= 0
"""


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series' samples 70/15/15 in time order and write the three sets."""
    splits = write_splits(
        snapshot.read_readings(spark, data_dir), scratch_path(spark, "splits")
    )
    return splits.select("series_id", "ts", "sample_no", "split_name")


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {_PLACED_SQL}
SELECT series_id, ts, sample_no, split_name FROM placed WHERE sample_no >= 0
"""


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample count, batch count and time span for each series and split."""
    return samples.summarize_splits(snapshot.read_readings(spark, data_dir))


SPLIT_SIZES_SQL = f"""
SELECT series_id, split_name, count(ts) AS n_samples, ceil(count(ts) / 32)::bigint AS n_batches,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT series_id, unnest(['train', 'validation', 'test']) AS split_name
      FROM readings)
LEFT JOIN ({CHRONOLOGICAL_SPLIT_SQL}) USING (series_id, split_name)
GROUP BY ALL
"""


def shuffled_training_batches(
    spark: SparkSession, data_dir: str, seed: int = SEED, epoch: int = 0
) -> DataFrame:
    """Deterministically shuffle all series' training samples into batches of 32 for one epoch."""
    sample_index = samples.build_sample_index(
        samples.prepare_history(snapshot.read_readings(spark, data_dir))
    )
    train_index = sample_index.filter(samples.in_split("train"))
    return samples.shuffle_into_batches(train_index, seed, [epoch]).drop("epoch")


def train_span_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each series' scaler on its training span only and report the data leakage of a full fit."""
    return samples.fit_scalers_on_train_span(snapshot.read_readings(spark, data_dir))


TRAIN_SPAN_SCALER_FIT_SQL = f"""
WITH {_PLACED_SQL},
spans AS (
    SELECT series_id, max(ts) AS train_end, min(x) AS train_min, max(x) AS train_max
    FROM placed WHERE split_name = 'train' GROUP BY series_id HAVING max(sample_no) >= 0)
SELECT series_id, train_end, train_min, train_max, low AS all_min, high AS all_max,
       count(*) FILTER (ts > train_end AND x NOT BETWEEN train_min AND train_max) AS n_outside
FROM spans JOIN placed USING (series_id) GROUP BY ALL
"""
