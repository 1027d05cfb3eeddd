"""Tests for loading market exports and the archive from text files. All data is synthetic."""

from datetime import datetime

import pytest
from hourahead.plans.ingest import load_archive, load_exports
from hourahead.sources import schemas
from hourahead.sources.text_files import read_lines
from tests.compare import assert_rows
from tests.rows import at

DATETIME_JSON_FIELD = '"datetime": "2025-03-04T03:00:00"'


def test_line_numbers_are_consecutive_across_partitions(spark, tmp_path):
    (tmp_path / "-4_7.csv").write_text(
        "".join(f"ş{n}\r\n" for n in range(1, 3001)), newline=""
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        expected = [(7, n, -4, f"ş{n}\r") for n in range(1, 3001)]
        assert_rows(read_lines(spark, str(tmp_path)), expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_rejects_file_name_without_series_id(spark, tmp_path):
    (tmp_path / "export.csv").write_text("header\n")
    with pytest.raises(Exception, match="isn't named"):
        read_lines(spark, str(tmp_path)).collect()


def test_latest_export_takes_precedence_regardless_of_load_order(store, tmp_path):
    files = {
        "new/1_10.csv": "\ufeffDay;Hour;Load\r\n04.03.2025;03:00;43.788,46\r\n\r\nTotal;;1\r\n",
        "old/1_9.csv": "Day;Hour;Load\n04.03.2025;03:00;1\n04.03.2025;04:00;1.234",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(text.encode())
    for folder in ("new", "old", "new"):
        load_exports(store, read_lines(store.spark, str(tmp_path / folder)))
    expected = [(1, at(0), 43788.46, 10, 2), (1, at(1), 1234.0, 9, 3)]
    assert_rows(store[schemas.EXPORT_READINGS].read(), expected)
    quarantined_df = store[schemas.QUARANTINED_EXPORT_LINES].read()
    assert_rows(quarantined_df, [(10, 4, 1, "Total;;1\r", "bad_date")])
