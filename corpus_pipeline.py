"""Five-stage pipeline that turns raw documents into a tokenised training mixture.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is
materialised as Parquet before the next stage reads it. All stages but the last return the documents
table's columns and ignore any others. Empty input gives empty output; see the individual operators
for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.llm import minhash, mixing, quality, queries, recipes, substrings
from hourahead.llm.frames import workspace
from hourahead.llm.words import WORD
from hourahead.operators.sieve import anti_join_keys

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    # Rows with the same key get the same result, so materialise the key instead of the full text.
    join_key = F.struct(
        "doc_id", F.xxhash64("text").alias("text_hash"), "lang", "source"
    )
    keyed_df = docs.select(*COLUMNS, join_key.alias("key"))
    with workspace() as materialise:
        rejected_keys = materialise(
            quality.evaluate_quality(keyed_df, carry=["key"])
            .filter("not kept")
            .select("key")
        )
    return anti_join_keys(keyed_df, rejected_keys, ["key"]).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles. Rows with a null id are kept."""
    return minhash.drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document, dropping documents this empties."""
    deduped_df = substrings.remove_repeated_substrings(docs.select(*COLUMNS))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    remaining_df = deduped_df.filter(is_unchanged | F.col("text").rlike(WORD))
    return remaining_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target domain, language and source weights. Upsampled rows appear twice."""
    counted_df = recipes.with_domain_and_token_count(docs.select(*COLUMNS))
    return mixing.sample_mixture(counted_df, recipes.MIXTURE, F.col("n_tokens")).select(
        *COLUMNS
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text) and digests of the ids and decoded text."""
    encoded_df = queries.with_round_trip(
        docs.select(*COLUMNS), recipes.load_default_vocabulary()
    )
    summary_cols = ("n_tokens", "ids_sha256", "decoded_sha256")
    return encoded_df.select("doc_id", *summary_cols, "lang", "source", "token_ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        with workspace() as materialise:
            docs = materialise(apply_stage(spark, docs, sf_dir))
    return docs
