"""Tests for the Parquet store and the scratch directory."""

import random
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from hourahead.operators.joins import build_key_filter, build_time_filter
from hourahead.plans.setup import audit_tables, create_tables
from hourahead.session import (
    drop_materialized,
    materialize,
    scratch_path,
    scratch_scope,
    run_concurrently,
)
from hourahead.sources import store as store_module
from hourahead.sources.schemas import CORE_TABLES, MODEL_METADATA, READINGS, SCALERS
from hourahead.sources.store import Store
from tests.compare import assert_rows
from tests.rows import at, make_dataframe, make_hourly_readings, write_parquet


def read_data_min(table):
    return table.read().select("series_id", "data_min")


def test_upserts_of_any_size_match_dict_updates(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 4)
    rng = random.Random(1)
    table = store[SCALERS]
    expected = {}
    for size in (5, 300, 0, 3, 20, 2, 7, 600, 1, 4, 900, 2):
        rows = {
            key: rng.choice([None, rng.random()])
            for key in rng.sample(range(size + 6), size)
        }
        table.upsert(make_dataframe(SCALERS, rows.items()).coalesce(1))
        expected |= rows
        assert_rows(read_data_min(table), expected.items())
        folders = {str(Path(name).parent) for name in table.read().inputFiles()}
        assert (
            len({"buckets" if "/bucket=" in folder else folder for folder in folders})
            <= 4
        )


def test_failed_write_leaves_table_unchanged(store):
    table = store[SCALERS]
    table.upsert(make_dataframe(SCALERS, [(1, 1.0)]))
    failing_df = make_dataframe(SCALERS, [(1, 2.0)]).withColumn(
        "data_max", F.raise_error(F.lit("stopped"))
    )
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="stopped"):
            write(failing_df.repartition(2))
    assert_rows(read_data_min(table), [(1, 1.0)])


def test_uncommitted_data_is_not_visible(store, monkeypatch):
    store[SCALERS].upsert(make_dataframe(SCALERS, [(1, 1.0)]))
    monkeypatch.setattr(store.files, "publish", lambda path, text: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store[SCALERS].upsert(make_dataframe(SCALERS, [(1, 2.0)]))
    assert_rows(read_data_min(Store(store.spark, store.root)[SCALERS]), [(1, 1.0)])


def test_conflicting_write_fails_without_overwriting_concurrent_commit(
    store, monkeypatch
):
    slow_writer = store[SCALERS]
    fast_writer = Store(store.spark, store.root)[SCALERS]

    def commit_concurrent_write(_path):
        fast_writer.upsert(make_dataframe(SCALERS, [(2, 2.0)]))
        return 0

    monkeypatch.setattr(store.files, "n_bytes", commit_concurrent_write)
    with pytest.raises(FileExistsError):
        slow_writer.upsert(make_dataframe(SCALERS, [(1, 1.0)]))
    assert_rows(read_data_min(fast_writer), [(2, 2.0)])


def test_adopted_files_and_earlier_snapshots_are_immutable(store, tmp_path):
    source = tmp_path / "scalers.parquet"
    table = store[SCALERS]
    write_parquet(source, SCALERS, [(1, 1.0), (2, 2.0)])
    original_bytes = source.read_bytes()
    table.adopt(str(source))
    snapshot_df = read_data_min(table)

    table.upsert(make_dataframe(SCALERS, [(2, 5.0)]))
    unused_paths = table.compact()

    assert_rows(read_data_min(table), [(1, 1.0), (2, 5.0)])
    assert_rows(snapshot_df, [(1, 1.0), (2, 2.0)])
    assert source.read_bytes() == original_bytes
    assert len(unused_paths) == 1 and all(
        Path(path).is_relative_to(table.path) for path in unused_paths
    )
    assert not any(
        path in name for path in unused_paths for name in table.read().inputFiles()
    )


def test_rewrite_replaces_only_affected_months_and_reads_prune_partitions(store):
    def list_partition_dirs(df):
        return sorted(
            {Path(name).parent for name in df.inputFiles()}, key=lambda path: path.name
        )

    table = store[READINGS]
    monthly_rows = [(1, at(31 * 24 * n), 1.0, at(n)) for n in range(4)]
    table.rewrite(make_dataframe(READINGS, monthly_rows))
    march, april, may, june = list_partition_dirs(table.read())
    table.rewrite(
        make_dataframe(READINGS, [(*monthly_rows[1][:2], 2.0, at(9))]),
        keep=["created_at"],
    )

    assert set(list_partition_dirs(table.read())) & {march, april, may, june} == {
        march,
        may,
        june,
    }
    assert april.parts[-2:] in [Path(path).parts[-2:] for path in table.compact()]
    values_df = table.read(build_time_filter(at(1), monthly_rows[1][1])).select(
        "consumption_mwh", "created_at"
    )
    assert_rows(values_df, [(2.0, at(1))])
    assert list_partition_dirs(table.read(build_time_filter(monthly_rows[2][1]))) == [
        may,
        june,
    ]
    key_filter = build_key_filter(
        make_dataframe(READINGS, monthly_rows[::3]), READINGS.key
    )
    assert (
        list_partition_dirs(table.read(key_filter)) == [march, june]
        and table.read(key_filter).count() == 2
    )


def test_single_hour_read_skips_most_rows_in_monthly_partition(store):
    columns = "id div 720 as series_id", "timestamp_seconds(id % 720 * 3600) as ts"
    store[READINGS].rewrite(store.spark.range(720 * 500).selectExpr(*columns))
    hour = datetime(1970, 1, 10, 12, tzinfo=UTC)
    df = store[READINGS].read(build_time_filter(hour, hour))
    assert len(df.collect()) == 500
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() < 720 * 500 / 8


def test_upsert_applies_defaults_to_missing_columns_and_preserves_nulls(store):
    df = make_dataframe(MODEL_METADATA, [("a", "lstm")])
    columns = "target_variable", "is_active"
    defaulted_df = store[MODEL_METADATA].upsert(
        df.select("model_version", "model_type")
    )
    assert_rows(defaulted_df.select(*columns), [("consumption_mwh", True)])
    assert_rows(store[MODEL_METADATA].upsert(df).select(*columns), [(None, None)])


def test_setup_writes_full_schemas_and_preserves_existing_tables(store):
    store[READINGS].upsert(
        make_dataframe(READINGS, make_hourly_readings(1, [1.0, 2.0]))
    )
    assert audit_tables(store).filter("is_missing and n_rows is null").count() == 3
    for _ in range(2):
        create_tables(store)
    assert_rows(
        audit_tables(store),
        [(s.name, False, 2 if s == READINGS else 0) for s in CORE_TABLES],
    )
    for schema in CORE_TABLES:
        on_disk_df = store.spark.read.parquet(*store[schema].read().inputFiles())
        assert on_disk_df.columns == list(schema.types)


def test_scratch_scope_drops_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        folder = Path(urlparse(scoped_df.inputFiles()[0]).path).parent
        assert folder.exists()
    assert not folder.exists()
    assert outer_df.count() == 3


def test_drop_materialized_deletes_only_scratch_tables(store):
    scratch_df = materialize(store.spark.range(3))
    stored_df = store[SCALERS].put({"series_id": 1})
    drop_materialized(scratch_df)
    drop_materialized(stored_df)
    exists = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (scratch_df, stored_df)
    ]
    assert exists == [False, True]


class FakeSparkSession:
    """Minimal SparkSession stub for testing `scratch_path`."""

    def __init__(self, master, conf):
        self.sparkContext = self
        self.master = master
        self.conf = conf

    def getCheckpointDir(self):
        return None


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_clusters():
    configured_spark = FakeSparkSession(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_path(configured_spark, "x").startswith("hdfs:///shared/hourahead-x-")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            scratch_path(FakeSparkSession(master, {}), "x")
