"""A directory of keyed, merge-on-read Parquet tables with upsert support.

Plain Parquet has no ``MERGE``, and rewriting a large table to update one hour is too expensive.
Each table therefore consists of monthly base partitions plus a few delta layers of recent upserts,
which supersede older rows with the same key. Bulk writes, and compaction once layers accumulate,
rewrite only the affected partitions. The latest manifest in ``_versions`` lists the live
directories, so a job that fails midway leaves the table unchanged and a DataFrame read earlier
keeps its snapshot. Nothing is overwritten or deleted. Each table supports one writer at a time.

Per-series tables without a ``ts`` key are partitioned by series bucket instead of by month.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from itertools import count, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.functions.times import DAY, month_start, period_index
from hourahead.operators import rules
from hourahead.operators.joins import KeyFilter, upsert_rows, series_bucket
from hourahead.operators.ordering import deduplicate_by_rank
from hourahead.operators.sieve import split_by_candidate_keys
from hourahead.session import materialize, scratch_scope
from hourahead.sources.filesystem import FileSystem
from hourahead.sources.schemas import Schema
from hourahead.sources.tables import create_local_df

log = logging.getLogger(__name__)

# Maximum number of layers merged on read, counting the base partitions as one.
MAX_LAYERS = 16

# Maximum number of commits to inspect for changes. Beyond this, a full table scan is faster.
MAX_TRACED_WRITES = 1_000

# Layers above this total size in bytes may have too many keys for Spark to broadcast.
SMALL_LAYERS = 1 << 20

# Key in ``notes`` for the version at which the table was last replaced.
_REPLACED = "_replaced"


class _Layer(NamedTuple):
    """Parquet data at a path relative to the table, or at a full URI if adopted from elsewhere."""

    location: str
    n_bytes: int


class _TableVersion(NamedTuple):
    number: int
    folders: dict[str, str]
    layers: list[_Layer]
    notes: dict


class TableChanges(NamedTuple):
    """Changes to a table: the ``months`` rewritten in bulk and the upserted ``rows``."""

    months: list[str]
    rows: DataFrame


class Store:
    """The tables under ``root``, accessed by schema: ``store[READINGS]``.

    ``root`` must be accessible to all executors.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, self.root)

    def __getitem__(self, schema: Schema) -> Table:
        return Table(self, schema)


class Table:
    """A table in a store. Input rows must be unique on the table's key.

    If the schema has rules, every write validates them and the key. Invalid rows go to the
    ``schema.refused`` table with their rejection reason, and valid rows are written.

    A write may include ``notes``: key-value JSON metadata committed atomically with its rows.
    Jobs use it to track how far they have read other tables.
    """

    def __init__(self, store: Store, schema: Schema):
        self.schema = schema
        self.path = f"{store.root}/{schema.name}"
        self._store = store

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the commit count by binary search, as streams create too many versions to list."""

        def is_missing(version: int) -> bool:
            return not self._store.files.exists(self._version_file(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by key. A missing table reads as empty."""
        current = self._current()
        return self._rows(
            current,
            filter(key_filter and key_filter.reaches, current.folders),
            key_filter,
        )

    def may_hold(self, condition: str, key_filter: KeyFilter) -> bool:
        """Return whether any row, including superseded ones, matches ``condition``.

        Scans all layers and the partitions selected by ``key_filter``.
        """
        current = self._current()
        base_df = self._scan(
            map(current.folders.get, filter(key_filter.reaches, current.folders))
        )
        layers_df = self._scan(layer.location for layer in current.layers)
        return not base_df.union(layers_df).filter(condition).isEmpty()

    def notes(self) -> dict:
        """Return the latest value of each commit metadata key since the table was last replaced."""
        return self._current().notes

    def changes(self, since: int | None) -> TableChanges | None:
        """Return the changes after version ``since``, or None if any row may have changed.

        That happens if the table was replaced, there are too many commits, or their data is gone.
        """
        if since is None or not 0 <= self.version() - since <= MAX_TRACED_WRITES:
            return None
        months, layers = set(), []
        for before, after in pairwise(
            map(self._listing, range(since, self.version() + 1))
        ):
            if after.notes.get(_REPLACED) == after.number:
                return None
            if after.layers:
                layers.append(after.layers[-1].location)
            else:
                months.update(
                    month for month, _ in after.folders.items() - before.folders.items()
                )
        if not all(self._store.files.exists(self._full(layer)) for layer in layers):
            return None
        return TableChanges(sorted(months), self._scan(layers))

    def upsert(self, df: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Upsert ``df`` as a new delta layer and return the written rows."""
        current = self._current()
        if len(current.layers) + 1 >= MAX_LAYERS:
            current = self._folded(current)
        return self._commit(current, self._checked_layer(df), notes=notes)

    def put(self, *rows: Mapping) -> DataFrame:
        """Upsert a few rows from the driver, such as a log entry."""
        return self.upsert(
            create_local_df(self._store.spark, self.schema, rows).select(*rows[0])
        )

    def rewrite(self, df: DataFrame, keep: Sequence[str] = ()) -> None:
        """Bulk upsert by rewriting the affected partitions. Pass a materialized ``df`` if possible.

        Columns in ``keep`` retain their existing values unless those are null.
        """
        self.prepare_rewrite(df, keep)()

    def prepare_rewrite(
        self, df: DataFrame, keep: Sequence[str] = ()
    ) -> Callable[[], object]:
        """Stage a ``rewrite`` and return a function that commits it."""
        current = self._current()
        df = self.schema.conform(df)
        staged = self._folded(current, df, keep)
        with scratch_scope():
            staged_paths = set(staged.folders.values()) - set(current.folders.values())
            if valid_df := self._admitted_instead(df, staged_paths):
                staged = self._folded(current, valid_df, keep)
        return partial(self._commit, staged)

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._commit(self._emptied(), self._checked_layer(df), notes=notes)

    def adopt(self, path: str) -> DataFrame:
        """Register existing Parquet data as the whole table, read in place and never modified."""
        fs = FileSystem(self._store.spark, path)
        return self._commit(
            self._emptied(), _Layer(fs.absolute(path), fs.n_bytes(path))
        )

    def compact(self) -> list[str]:
        """Merge all layers into the base partitions and return the paths no longer referenced.

        Readers of older snapshots may still need those paths.
        """
        compacted = self._folded(self._current())
        self._commit(compacted)
        list_dir = self._store.files.names_in
        live_paths = set(compacted.folders.values())
        parents = {location.partition("/")[0] for location in live_paths}
        children = {
            f"{parent}/{name}"
            for parent in parents
            for name in list_dir(self._full(parent))
        }
        stale_paths = set(list_dir(self.path)) - parents - {"_versions"}
        stale_paths |= {
            location for location in children - live_paths if "=" in location
        }
        return sorted(map(self._full, stale_paths))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _current(self) -> _TableVersion:
        return self._listing(self.version())

    def _emptied(self) -> _TableVersion:
        number = self.version()
        return _TableVersion(number, {}, [], {_REPLACED: number + 1})

    def _listing(self, number: int) -> _TableVersion:
        if not number:
            return _TableVersion(0, {}, [], {})
        partitions, layers, notes = json.loads(
            self._store.files.read_text(self._version_file(number))
        )
        return _TableVersion(
            number, partitions, [_Layer(*layer) for layer in layers], notes
        )

    def _commit(
        self, version: _TableVersion, *new_layers: _Layer, notes: Mapping | None = None
    ) -> DataFrame:
        """Commit the next version and return the added rows. Fails on a concurrent commit."""
        manifest = [
            version.folders,
            [*version.layers, *new_layers],
            {**version.notes, **(notes or {})},
        ]
        self._store.files.publish(
            self._version_file(version.number + 1), json.dumps(manifest)
        )
        return self._scan(layer.location for layer in new_layers)

    def _checked_layer(self, df: DataFrame) -> _Layer:
        layer = self._write_layer(self.schema.conform(df))
        if self.schema.rules:
            with scratch_scope():
                staged_paths = [layer.location]
                if valid_df := self._admitted_instead(
                    self._scan(staged_paths), staged_paths
                ):
                    return self._write_layer(valid_df)
        return layer

    def _admitted_instead(
        self, df: DataFrame, staged_paths: Iterable[str]
    ) -> DataFrame | None:
        """Quarantine invalid rows and return the valid ones, or None if all rows are valid.

        Most writes are clean, so rows are written to ``staged_paths`` first and only their keys are
        read back and counted. No manifest references these paths yet.
        """
        if not self.schema.rules or rules.all_rows_valid(
            self._scan(staged_paths), self.schema
        ):
            return None
        validated_df = materialize(rules.validate_rows(df, self.schema))
        rejected_df = rules.get_rejected_rows(validated_df, self.schema)
        rejects_table = self._store[self.schema.refused]
        if not (n_rejected := rejected_df.agg(F.sum("copies")).first()[0]):
            return None
        rejects_table.upsert(rejected_df)
        log.warning("Refused %d rows; see %s.", n_rejected, rejects_table.path)
        return self.schema.conform(validated_df.filter("verdict = 'accepted'"))

    def _write_layer(self, df: DataFrame) -> _Layer:
        dir_name = uuid.uuid4().hex
        # Sort by series so that selective lookups skip most of the layer's row groups and pages.
        df = df.sortWithinPartitions("series_id") if self.schema.is_per_series else df
        df.write.parquet(self._full(dir_name))
        return _Layer(dir_name, self._store.files.n_bytes(self._full(dir_name)))

    def _folded(
        self,
        current: _TableVersion,
        df: DataFrame | None = None,
        keep: Sequence[str] = (),
    ) -> _TableVersion:
        """Rewrite the partitions affected by the layers or ``df``, without committing."""
        (partition_col, partition_expr), dir_name, affected = (
            self._folder_of_row(),
            uuid.uuid4().hex,
            set(),
        )
        if current.folders:
            changes_df = self._scan(layer.location for layer in current.layers)
            changes_df = changes_df if df is None else changes_df.union(df)
            affected = {
                value
                for (value,) in changes_df.select(partition_expr).distinct().collect()
            }
        merged_df = self._rows(current, current.folders.keys() & affected)
        if df is not None:
            merged_df = upsert_rows(merged_df, df, self.schema.key, keep)
        partitioned_df = merged_df.withColumn(partition_col, partition_expr).hint(
            "rebalance", partition_col
        )
        # Sort by day so that a scan of the last few hours skips the other days' pages.
        # Adding the day as a column computes it once per row instead of in every sort comparison.
        day_cols = {"_day": period_index("ts", DAY)} if partition_col == "month" else {}
        sorted_df = partitioned_df.withColumns(day_cols).sortWithinPartitions(
            partition_col, *day_cols, *self.schema.key
        )
        sorted_df.drop(*day_cols).write.partitionBy(partition_col).parquet(
            self._full(dir_name)
        )
        partition_dirs = [
            entry
            for entry in self._store.files.names_in(self._full(dir_name))
            if "=" in entry
        ]
        new_partitions = {
            entry.partition("=")[2]: f"{dir_name}/{entry}" for entry in partition_dirs
        }
        return current._replace(folders=current.folders | new_partitions, layers=[])

    def _folder_of_row(self) -> tuple[str, Column]:
        if "ts" in self.schema.key:
            return "month", F.coalesce(month_start(), F.lit("all"))
        return "bucket", series_bucket() if self.schema.is_per_series else F.lit("all")

    def _rows(
        self,
        version: _TableVersion,
        partitions: Iterable[str],
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        """Read the given month or bucket partitions, merged with all layers.

        The partitions and the largest layer are only anti-joined with the keys of newer layers,
        which avoids a shuffle while those layers are small enough to broadcast. Otherwise they are
        pre-filtered so that only potentially superseded rows enter the join.
        """
        layers, segments = version.layers, []
        partition_paths = [version.folders[partition] for partition in partitions]
        if partition_paths or not layers:
            segments.append((self._scan(partition_paths, key_filter), layers))
        if layers:
            largest_idx = max(range(len(layers)), key=lambda i: layers[i].n_bytes)
            for start, stop in pairwise(
                sorted({0, largest_idx, largest_idx + 1, len(layers)})
            ):
                segments.append(
                    (self._merged(layers[start:stop], key_filter), layers[stop:])
                )

        def drop_superseded(df: DataFrame, newer_layers: list[_Layer]) -> DataFrame:
            if not newer_layers:
                return df
            join_keys = self.schema.key
            locations = [layer.location for layer in newer_layers]
            updates_df = self._scan(locations, key_filter)
            if sum(layer.n_bytes for layer in newer_layers) <= SMALL_LAYERS:
                return df.join(updates_df, join_keys, "anti")
            candidates_df, unmatched_df = split_by_candidate_keys(
                df, self._scan(locations), join_keys
            )
            return unmatched_df.unionByName(
                candidates_df.join(updates_df, join_keys, "anti")
            )

        return reduce(
            DataFrame.unionByName, (drop_superseded(*segment) for segment in segments)
        )

    def _merged(self, layers: list[_Layer], key_filter: KeyFilter | None) -> DataFrame:
        layer_dfs = [self._scan([layer.location], key_filter) for layer in layers]
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        tagged_dfs = (
            df.selectExpr("*", f"{i} as _layer") for i, df in enumerate(layer_dfs)
        )
        return deduplicate_by_rank(
            reduce(DataFrame.union, tagged_dfs), self.schema.key, ["_layer"]
        ).drop("_layer")

    def _scan(
        self, locations: Iterable[str], key_filter: KeyFilter | None = None
    ) -> DataFrame:
        paths = [self._full(location) for location in locations]
        df = self._store.spark.read.schema(self.schema.ddl).parquet(*paths)
        df = df if paths else df.limit(0)
        return key_filter(df) if key_filter else df

    def _full(self, location: str) -> str:
        return location if ":" in location else f"{self.path}/{location}"
