"""Assign rows to contiguous, size-balanced shards using prefix sums over per-partition totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourahead.llm.frames import (
    with_row_numbers,
    pack_columns,
    stage,
    exclusive_cumsum,
    unpack_columns,
)

# Per-record storage overhead in bytes: an 8-byte id and an 8-byte length.
RECORD_OVERHEAD = 16


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus ``RECORD_OVERHEAD``."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or overwrite the 0-based ``shard`` and ``slot`` (position within the shard) columns.

    Rows are sorted by ``order_by`` and their cumulative size is split into ``n_shards`` equal
    ranges. Each row goes to the range containing its midpoint, so a shard deviates from its target
    size by less than the largest row. A shard is empty only if there are too few rows or a single
    row exceeds the target size.

    Nulls sort first, and a null or negative size counts as 0. Ties are broken by size, and each
    duplicate row gets its own slot. Empty input returns an empty result. Identical texts are not
    deliberately colocated, since a group of duplicates may be far larger than a shard.

    Rows are shuffled once. Prefix sums run on sizes only, within range partitions, and the
    broadcast data has at most one row per partition plus one per shard.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    sort_keys = {f"key{n}": F.col(name) for n, name in enumerate(order_by)}
    packed = pack_columns(df, size=F.greatest(size.cast("long"), F.lit(0)), **sort_keys)
    numbered = with_row_numbers(packed, *sort_keys, "size")
    shard_ranges = stage(
        _compute_shard_ranges(numbered.select("part", "number", "size"), n_shards)
    )
    assigned = numbered.join(F.broadcast(shard_ranges), "part").filter(
        "number between first and last"
    )
    return unpack_columns(
        assigned, shard=F.col("shard"), slot=F.col("number") - F.col("shard_start")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Shards are contiguous in the existing row order, so no shuffle is needed.
    """
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.mode("errorifexists").partitionBy("shard").parquet(path)


def _compute_shard_ranges(sizes: DataFrame, n_shards: int) -> DataFrame:
    """Return the row number range per partition and shard, plus each shard's first row number."""
    totals = sizes.groupBy("part").agg(F.sum("size").alias("n_bytes"))
    partition_offsets = totals.select(
        "part",
        exclusive_cumsum("n_bytes", Window.orderBy("part")).alias("offset"),
        F.sum("n_bytes").over(Window.partitionBy()).alias("total"),
    )
    local_offset = exclusive_cumsum(
        "size", Window.partitionBy("part").orderBy("number")
    )
    with_offsets = sizes.withColumn("within", local_offset).join(
        F.broadcast(partition_offsets), "part"
    )
    # Use a decimal because the byte offset times the shard count can overflow 64 bits.
    twice_midpoint = "cast(2 * (offset + within) + size as decimal(20, 0))"
    raw_shard = F.expr(f"({twice_midpoint} * {n_shards}) div greatest(2 * total, 1)")
    shard = F.least(raw_shard, F.lit(n_shards - 1)).cast("int").alias("shard")
    shard_ranges = with_offsets.groupBy("part", shard).agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    return shard_ranges.withColumn(
        "shard_start", F.min("first").over(Window.partitionBy("shard"))
    )
