"""Spark session setup, scratch storage and parallelism helpers."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.sources.filesystem import FileSystem

# Recommended defaults for the jobs. Results do not depend on these settings.
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE join forecasts and readings with a hash join (no sort) when partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # List a directory of small exports in a few tasks instead of one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A table has too few month partitions to justify a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of each expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum row count to broadcast. Rows hold only keys or a few numbers, so this is tens of MB.
BROADCAST_ROWS = 500_000

_SCRATCH_SCOPE: ContextVar[ExitStack] = ContextVar("scratch_scope")


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with ``DEFAULT_CONF`` and ``conf``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("hourahead").config(
        map={**DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourahead-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/hourahead-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch table that survives executor loss, and read it back.

    The table's directory is created here and deleted when the enclosing ``scratch_scope`` exits,
    or otherwise when the application ends. Filters on ``partition_by`` get partition pruning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "scratch")
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    fs = FileSystem(spark, path)
    fs.remove_at_exit(path)
    if scope := _SCRATCH_SCOPE.get(None):
        scope.callback(fs.remove_early, path)
    return spark.read.schema(rows.schema).parquet(path)


def drop_materialized(rows: DataFrame) -> None:
    """Delete a scratch table created by ``materialize`` now. Other data is never deleted."""
    for directory in {file_path.rpartition("/")[0] for file_path in rows.inputFiles()}:
        FileSystem(rows.sparkSession, directory).remove_early(directory)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of at most ``BROADCAST_ROWS`` rows.

    Larger inputs use a shuffle join, where adaptive execution handles skewed keys.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables that ``materialize`` created inside the block.

    Yields a variant of ``materialize`` whose tables outlive the block.
    """
    outer_context = copy_context()
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield partial(outer_context.run, materialize)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor() as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, to parallelize expensive parsing."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


def get_task_count(rows: DataFrame) -> int:
    """Return the number of tasks for a CPU-bound stage over ``rows``.

    Adaptive execution sizes tasks by bytes, which would leave cores idle: a reading is a few bytes
    to shuffle, but scoring its window takes over a million operations. Instead, use one task per
    MB of input, capped at the session's shuffle partitions, but always at least one per core.
    Round up to a multiple of the core count, since a partial wave takes as long as a full one.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return max(
        cores,
        min(cores * math.ceil((input_bytes(rows) >> 20) / cores), shuffle_partitions),
    )
