"""Batch inference on DataFrames of scaled windows."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from hourahead.model.network import Network
from hourahead.operators.ordering import SERIES_BLOCK
from hourahead.settings import WINDOW_SIZE
from hourahead.sources.tables import filter_by_model

# Any function that maps a column of scaled windows to a column of scaled forecasts.
Forecaster = Callable[[Column], Column]


def last_value(window: Column) -> Column:
    """Return the window's latest value as a naive forecast."""
    return F.element_at(window, -1)


def seasonal_naive(window: Column) -> Column:
    """Return the window's oldest value (yesterday's, for hourly readings) as a naive forecast."""
    return F.element_at(window, 1)


def load_networks(checkpoints: DataFrame) -> dict[str, Network]:
    """Collect the shared networks to the driver, keyed by model version.

    There is one per released model, about 250 kB at 2 layers of 50 units, regardless of data
    volume. Per-series networks do grow with the data and are never loaded through this function.
    """
    rows = checkpoints.toArrow().to_pylist()
    return {row["model_version"]: Network.from_checkpoint(row) for row in rows}


def get_checkpoint(checkpoints: DataFrame, version: str) -> dict:
    rows = filter_by_model(checkpoints, version).toArrow().to_pylist()
    if not rows:
        raise LookupError(f"There is no checkpoint of model version {version!r}.")
    return rows[0]


def load_network(checkpoints: DataFrame, version: str) -> Network:
    return Network.from_checkpoint(get_checkpoint(checkpoints, version))


def as_matrix(windows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    if isinstance(windows, pa.ChunkedArray):
        windows = windows.combine_chunks()
    return windows.flatten().to_numpy().reshape(len(windows), -1 if len(windows) else 0)


def make_network_forecaster(spark: SparkSession, network: Network) -> Forecaster:
    """Return a forecaster that runs a broadcast network on Arrow batches of windows."""
    broadcast_network = spark.sparkContext.broadcast(vars(network))

    @F.arrow_udf("double")
    def network_output(windows: pa.Array) -> pa.Array:
        return pa.array(Network(**broadcast_network.value).predict(as_matrix(windows)))

    return network_output


def make_checkpoint_forecaster(checkpoints: DataFrame, version: str) -> Forecaster:
    return make_network_forecaster(
        checkpoints.sparkSession, load_network(checkpoints, version)
    )


def make_versioned_forecaster(checkpoints: DataFrame) -> Forecaster:
    """Return a forecaster that selects the checkpoint by each row's ``model_version``."""
    networks = {
        version: vars(network)
        for version, network in load_networks(checkpoints).items()
    }
    broadcast_networks = checkpoints.sparkSession.sparkContext.broadcast(networks)

    @F.arrow_udf("double")
    def network_output(versions: pa.Array, windows: pa.Array) -> pa.Array:
        inputs = as_matrix(windows)
        outputs = np.empty(len(windows))
        encoded_versions = versions.dictionary_encode()
        for index, version in enumerate(encoded_versions.dictionary.to_pylist()):
            mask = encoded_versions.indices.to_numpy() == index
            outputs[mask] = Network(**broadcast_networks.value[version]).predict(
                inputs[mask]
            )
        return pa.array(outputs)

    return lambda window: network_output(F.col("model_version"), window)


def rollout(
    spark: SparkSession, network: Network, window: Column, steps: int
) -> Column:
    """Return an array of ``steps`` scaled forecasts, feeding each back into the next window."""
    broadcast_network = spark.sparkContext.broadcast(vars(network))

    @F.arrow_udf("array<double>")
    def network_outputs(windows: pa.Array) -> pa.Array:
        predict = Network(**broadcast_network.value).predict
        values = as_matrix(windows)
        for step in range(steps):
            values = np.column_stack([values, predict(values[:, step:])])
        offsets = np.arange(len(values) + 1, dtype=np.int32) * steps
        return pa.ListArray.from_arrays(offsets, values[:, -steps:].ravel())

    return network_outputs(window)


def impute_nulls(spark: SparkSession, network: Network, values: Column) -> Column:
    """Return scaled estimates for an array's nulls, in order, each from the preceding 24 elements.

    Earlier estimates are inputs to later ones, and the first 24 elements must be non-null. The
    n-th null of every array in a batch is imputed in a single network call.
    """
    broadcast_network = spark.sparkContext.broadcast(vars(network))

    @F.arrow_udf("array<double>")
    def network_estimates(arrays: pa.Array) -> pa.Array:
        predict = Network(**broadcast_network.value).predict
        flattened = arrays.flatten()
        filled = flattened.fill_null(0).to_numpy().copy()
        null_indices = np.flatnonzero(flattened.is_null())
        array_offsets = np.cumulative_sum(
            arrays.value_lengths().to_numpy(), include_initial=True
        )
        null_offsets = np.searchsorted(null_indices, array_offsets).astype(np.int32)
        null_ranks = np.arange(len(null_indices)) - np.repeat(
            null_offsets[:-1], np.diff(null_offsets)
        )
        for indices in np.split(
            null_indices[np.argsort(null_ranks)], np.cumsum(np.bincount(null_ranks))
        ):
            filled[indices] = predict(
                filled[indices[:, None] + np.arange(-WINDOW_SIZE, 0)]
            )
        return pa.ListArray.from_arrays(null_offsets, filled[null_indices])

    return network_estimates(values)


def predict_by_version(df: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Score ``features``, returning model_version and ``output`` per input row and checkpoint."""
    map_entries = []
    for version, network in load_networks(checkpoints).items():
        forecaster = make_network_forecaster(df.sparkSession, network)
        map_entries += [F.lit(version), forecaster(F.col("features"))]
    scored = df.withColumn(
        "outputs", F.create_map(*map_entries).cast("map<string, double>")
    )
    # With a plain explode, Catalyst would run the networks again just to filter out empty maps.
    exploded_outputs = F.explode_outer("outputs").alias("model_version", "output")
    return scored.select(*df.columns, exploded_outputs).where(
        "model_version is not null"
    )


def predict_with_series_networks(
    df: DataFrame, checkpoints: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return ``passthrough_columns`` and the per-series network's ``output``, null without one.

    ``checkpoints`` has one row per series and block (see ``expand_to_blocks``), so the weights are
    shuffled once per block rather than per window, and a long series is scored across many tasks.
    """
    schema = StructType(
        [*df.select(*passthrough_columns).schema, StructField("output", DoubleType())]
    )
    arrow_schema = to_arrow_schema(schema)

    def score_block(block: pa.Table, checkpoint: pa.Table) -> pa.Table:
        output = pa.nulls(len(block), pa.float64())
        if len(block) and len(checkpoint):
            network = Network.from_checkpoint(checkpoint.to_pylist()[0])
            output = pa.array(network.predict(as_matrix(block["features"])))
        return (
            block.append_column("output", output)
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    # Both sides may share lineage, so re-alias the columns to avoid ambiguous key references.
    checkpoints = checkpoints.select(
        *(F.col(name).alias(name) for name in checkpoints.columns)
    )
    inputs = df.select(
        *dict.fromkeys([*SERIES_BLOCK, "features", *passthrough_columns])
    )
    cogrouped = inputs.groupBy(*SERIES_BLOCK).cogroup(
        checkpoints.groupBy(*SERIES_BLOCK)
    )
    return cogrouped.applyInArrow(score_block, schema)
