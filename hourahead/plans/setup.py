"""Initialize a store and audit its tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.session import run_concurrently
from hourahead.sources.schemas import CORE_TABLES, Schema
from hourahead.sources.store import Store
from hourahead.sources.tables import table_path


def create_tables(store: Store, schemas: Sequence[Schema] = CORE_TABLES) -> None:
    """Create each missing table with its full schema and no rows. Idempotent."""
    missing_tables = [store[schema] for schema in schemas if not store[schema].exists()]
    run_concurrently(
        store.spark, *(partial(table.replace, table.read()) for table in missing_tables)
    )


def register_external_tables(
    store: Store, data_dir: str, schemas: Sequence[Schema]
) -> None:
    """Register ``<data_dir>/<name>.parquet`` for each missing table, without copying the data."""
    for schema in schemas:
        if not store[schema].exists():
            store[schema].adopt(table_path(data_dir, schema))


def audit_tables(store: Store, schemas: Sequence[Schema] = CORE_TABLES) -> DataFrame:
    """Return one row per expected table with an ``is_missing`` flag and its row count if it exists."""

    def audit_table(schema: Schema) -> DataFrame:
        exists = F.lit(store[schema].exists())
        n_rows = F.when(exists, F.count("*")).alias("n_rows")
        table_name = F.lit(schema.name).alias("table_name")
        return (
            store[schema].read().agg(table_name, (~exists).alias("is_missing"), n_rows)
        )

    return reduce(DataFrame.unionByName, map(audit_table, schemas))
