"""Read UTF-8 text files as numbered lines.

Market exports and archive files cover one series each and are named
``<series_id>_<file_id>.<extension>``, where a higher file id means a later file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.functions.values import named_exprs
from hourahead.operators.ordering import add_row_numbers
from hourahead.session import get_task_count
from hourahead.sources.schemas import EXPORT_LINES

_FILE_NAME_PATTERN = r"^(-?\d+)_(-?\d+)\."
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files in ``directory`` as rows of file_id, line_no, series_id and raw_line."""
    return add_line_numbers(
        _add_file_metadata(
            spark.read.text(directory, lineSep="\n", recursiveFileLookup=True)
        )
    )


def stream_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Stream lines from files arriving in ``directory``. Pass each batch to ``add_line_numbers``."""
    return _add_file_metadata(
        spark.readStream.text(directory, lineSep="\n", recursiveFileLookup=True)
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number each file's lines, starting at 1.

    Spark reads a large file as several splits. Each split is numbered independently and offset
    by the line counts of the preceding splits, so no task needs a whole file.
    """
    indexed_df = lines_df.withColumn("read_order", F.monotonically_increasing_id())
    partitioned_df = indexed_df.repartition(
        get_task_count(lines_df), "file_path", "block"
    )
    # Referencing the same columns in the count lets both passes share one scan and one shuffle.
    split_aggs = named_exprs(
        n="count(raw_line, read_order)",
        n_bytes="sum(octet_length(raw_line) + 1)",
        size="max(file_size)",
    )
    file_window_exprs = named_exprs(
        rows_before="sum(n) over (partition by file_path order by block) - n",
        n_unread="size - sum(n_bytes) over (partition by file_path)",
    )
    counts_df = (
        partitioned_df.groupBy("file_path", "block")
        .agg(*split_aggs)
        .select("*", *file_window_exprs)
    )
    numbered_df = add_row_numbers(
        partitioned_df, counts_df, ["file_path"], ["read_order"]
    )
    # The reader strips the byte-order mark (BOM). In an uncompressed file, this shows up as three
    # missing bytes, or two if the last line has no trailing newline.
    has_bom_sql = f"row_no = 0 and n_unread in (2, 3) and file_path not rlike r'{_COMPRESSED_SUFFIX_PATTERN}'"
    raw_line = F.concat(F.when(F.expr(has_bom_sql), "\ufeff").otherwise(""), "raw_line")
    source_cols = {
        "series_id": _extract_file_name_part(1),
        "file_id": _extract_file_name_part(2),
        "line_no": F.col("row_no") + 1,
    }
    return EXPORT_LINES.conform(
        numbered_df.withColumns({**source_cols, "raw_line": raw_line})
    )


def _add_file_metadata(text_df: DataFrame) -> DataFrame:
    metadata_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start block",
    )
    return text_df.selectExpr("value raw_line", *metadata_cols)


def _extract_file_name_part(group: int) -> Column:
    file_name = F.substring_index("file_path", "/", -1)
    error_message = F.concat(
        F.lit("File isn't named <series_id>_<file_id>.<extension>: "), "file_path"
    )
    parsed_id = F.regexp_extract(file_name, _FILE_NAME_PATTERN, group).try_cast(
        "bigint"
    )
    return F.coalesce(parsed_id, F.raise_error(error_message))
