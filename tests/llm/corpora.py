"""Helpers for building small test corpora. All texts are generated from random syllables."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "id",
    "key",
    "path",
    "part",
    "number",
    "group",
    "words",
    "first",
    "a.b",
)

_SYLLABLES = [onset + nucleus for onset in "bdfgklmnprst" for nucleus in "aeiouéß"]


def sample_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(table_name: str, scale: str = "sf0.001") -> list[tuple]:
    rows = pq.read_table(
        os.path.join(sample_dir(scale), f"{table_name}.parquet")
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: int | str, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    ]


def random_text(seed: int | str, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions, filling omitted trailing columns with null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with internal columns and the given output columns."""
    extra = [
        name
        for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        if name not in df.columns
    ]
    return df.withColumns({name: F.lit("mine") for name in extra})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
