"""Helpers for inspecting Spark query plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def final_plan(rows: DataFrame) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written as Parquet within the context."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_parquet)
        yield written_dfs


def find_scan_ancestors(directory: str, dfs: list[DataFrame]) -> list[list[str]]:
    """Return the optimised-plan ancestors of each scan under ``directory``, nearest first."""

    def walk(node, ancestors: list[str]) -> Iterator[list[str]]:
        if node.nodeName() == "LogicalRelation":
            if re.search(
                rf"/{directory}\b", node.relation().location().rootPaths().toString()
            ):
                yield ancestors
        children = node.children()
        for i in range(children.size()):
            yield from walk(children.apply(i), [node.simpleString(100), *ancestors])

    plans = (df._jdf.queryExecution().optimizedPlan() for df in dfs)
    return [ancestors for plan in plans for ancestors in walk(plan, [])]


@contextmanager
def no_automatic_broadcasts() -> Iterator[None]:
    """Disable automatic broadcast joins so Spark plans as if both sides were large."""
    conf = SparkSession.active().conf
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = conf.get(config_key)
    conf.set(config_key, -1)
    try:
        yield
    finally:
        conf.set(config_key, original_threshold)


def count_shuffled_rows(rows: DataFrame, column: str) -> int:
    """Execute ``rows`` and count shuffled records with ``column`` as a top-level or nested field."""

    def count_in_subtree(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = name == "Exchange" and re.search(
            rf"\b{column}:", node.schema().catalogString()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    rows.collect()
    return count_in_subtree(rows._jdf.queryExecution().executedPlan())
