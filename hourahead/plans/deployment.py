"""Deploy models and their scalers to a serving store, and load them back.

Each scaler set is keyed by a content hash, which the model's weights reference. Scalers are written
first and stay unused until the weights are written, so both take effect atomically and a deployment
cannot affect another version.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.model.network import Network
from hourahead.operators.inference import (
    Forecaster,
    get_checkpoint,
    make_network_forecaster,
)
from hourahead.operators.joins import upsert_rows
from hourahead.operators.scalers import SCALER_COLUMNS
from hourahead.settings import DEFAULT_VERSION, MAX_VERSION_LENGTH, PER_SERIES_VERSION
from hourahead.sources.schemas import CHECKPOINTS, MODEL_SCALERS, SERIES_CHECKPOINTS
from hourahead.sources.store import Store
from hourahead.sources.tables import filter_by_model


class Model(NamedTuple):
    """A forecaster, the version that its forecasts are stored under, and its own scalers if any."""

    version: str
    forecaster: Forecaster
    scalers: DataFrame | None = None

    def scalers_or(self, fallback: DataFrame) -> DataFrame:
        """Return the model's scalers, using ``fallback`` for series it wasn't trained on."""
        fallback = fallback.select(*SCALER_COLUMNS)
        return (
            fallback
            if self.scalers is None
            else upsert_rows(fallback, self.scalers, ["series_id"])
        )


def validate_version(version: str) -> None:
    if len(version) > MAX_VERSION_LENGTH:
        raise ValueError(
            f"A model version has at most {MAX_VERSION_LENGTH} characters."
        )


def deploy_model(
    store: Store, version: str, weights: DataFrame, scalers: DataFrame
) -> None:
    """Deploy ``weights`` as ``version``, together with the scalers used in training.

    ``weights`` is one checkpoint row, or one per series for the version ``own``. Redeploying the
    same model is idempotent.
    """
    validate_version(version)
    version_col = F.lit(version).alias("model_version")
    content_hash = F.xxhash64(*SCALER_COLUMNS)
    weights = weights.drop("model_version", "scaler_set")
    scalers = scalers.select(*SCALER_COLUMNS)
    if version == PER_SERIES_VERSION:
        series_scalers = scalers.join(weights, "series_id", "semi").withColumn(
            "scaler_set", content_hash
        )
        scaler_sets = store[MODEL_SCALERS].upsert(
            series_scalers.select("*", version_col)
        )
        series_checkpoints = weights.join(
            scaler_sets.select("series_id", "scaler_set"), "series_id", "left"
        )
        store[SERIES_CHECKPOINTS].upsert(series_checkpoints)
        return
    scaler_set = scalers.agg(F.bit_xor(content_hash)).first()[0]
    current_scaler_set = (
        filter_by_model(store[CHECKPOINTS].read(), version)
        .agg(F.max("scaler_set"))
        .first()[0]
    )
    metadata_cols = version_col, F.lit(scaler_set).alias("scaler_set")
    if scaler_set != current_scaler_set:
        store[MODEL_SCALERS].upsert(scalers.select("*", *metadata_cols))
    store[CHECKPOINTS].upsert(weights.select("*", *metadata_cols))


def load_model(store: Store, version: str = DEFAULT_VERSION) -> Model:
    """Load a shared model version with the scaler set that its checkpoint references."""
    checkpoint = get_checkpoint(store[CHECKPOINTS].read(), version)
    forecaster = make_network_forecaster(
        store.spark, Network.from_checkpoint(checkpoint)
    )
    if checkpoint["scaler_set"] is None:
        return Model(version, forecaster)
    scaler_sets = filter_by_model(store[MODEL_SCALERS].read(), version)
    model_scalers = scaler_sets.filter(F.col("scaler_set") == checkpoint["scaler_set"])
    return Model(version, forecaster, model_scalers.select(*SCALER_COLUMNS))


def load_deployed_scalers(
    store: Store, checkpoints: DataFrame, series_checkpoints: DataFrame | None = None
) -> DataFrame:
    """Load the scalers referenced by the given checkpoints, keyed by model_version and series_id."""
    scalers = store[MODEL_SCALERS].read()
    deployed = scalers.join(checkpoints, ["model_version", "scaler_set"], "semi")
    if series_checkpoints is not None:
        series_scalers = filter_by_model(scalers, PER_SERIES_VERSION).join(
            series_checkpoints, ["series_id", "scaler_set"], "semi"
        )
        deployed = deployed.unionByName(series_scalers)
    return deployed.select("model_version", *SCALER_COLUMNS)
