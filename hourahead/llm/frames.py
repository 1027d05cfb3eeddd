"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hourahead.session import materialize, scratch_scope

# Size limit for an Arrow batch of texts sent to Python. A larger text is still sent unsplit.
TEXT_BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured.

    Spark's default of 10,000 rows amounts to tens of MB of documents. A task holds several copies
    of a batch off-heap, and its Python worker retains that memory for later tasks.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, TEXT_BATCH_BYTES)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory so upstream shuffles can be released.

    Also enables shuffle file cleanup for the rest of the session, unless it is already configured.
    Otherwise, finished queries' files would fill the executors' disks before garbage collection.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    return materialize(rows)


@contextmanager
def workspace() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Drop tables staged inside the block on exit. Yields a ``stage`` whose tables outlive it."""
    outer_context = copy_context()
    with scratch_scope():
        yield lambda rows: outer_context.run(stage, rows)


def join_aggregates(
    rows: DataFrame, aggregates: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to ``aggregates`` grouped by ``key``, allowing skew join optimisation.

    Adaptive query execution splits skewed partitions only if both sides of the join come directly
    from a shuffle. Hiding the aggregates' existing partitioning from the planner forces that.
    """
    opaque_keys = {name: F.element_at(F.array(name), 1) for name in key}
    return rows.join(aggregates.withColumns(opaque_keys), key, how)


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name clashes with ``temp_columns``."""
    return rows.select(F.struct("*").alias("row"), *_alias_columns(temp_columns))


def unpack_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and append ``results``, replacing columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *_alias_columns({name: F.col("row")[name] for name in names}),
        *_alias_columns(results)
    )


def exclusive_cumsum(value: Column | str, window: WindowSpec) -> Column:
    """Return the running sum of ``value`` over ``window``, excluding the current row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding), F.lit(0))


def with_row_numbers(rows: DataFrame, *order_by: str) -> DataFrame:
    """Add a consecutive zero-based ``number`` in ``order_by`` order, and the partition id ``part``.

    The rows are range-partitioned and staged, so that neither the sampled range bounds nor the
    order of ties can change when a task is retried. Only one count per partition is gathered and
    broadcast.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "part": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    staged = stage(sorted_rows.withColumns(id_columns))
    partitions = staged.groupBy("part").agg(
        F.count("*").alias("n"), F.min("number").alias("first")
    )
    offset = exclusive_cumsum("n", Window.orderBy("part")) - F.col("first")
    with_offsets = staged.join(
        F.broadcast(partitions.select("part", offset.alias("shift"))), "part"
    )
    return with_offsets.withColumn("number", F.col("number") + F.col("shift")).drop(
        "shift"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if nested lambdas use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
