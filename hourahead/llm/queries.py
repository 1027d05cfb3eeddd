"""Predefined corpus jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.llm import (
    bpe,
    chats,
    classifier,
    infilling,
    minhash,
    mixing,
    neighbours,
    packing,
    quality,
    recipes,
    sharding,
    spelling,
    substrings,
    urls,
)
from hourahead.llm.frames import stage
from hourahead.llm.words import utf8_bytes, split_words


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def with_round_trip(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Add token_ids, n_tokens and SHA-256 digests of the token ids and the decoded text."""
    n_tokens = F.size("token_ids").cast("long")
    summary_cols = {"n_tokens": n_tokens, "decoded_sha256": F.sha2("decoded", 256)}
    return (
        bpe.encode_and_decode(docs, vocabulary)
        .withColumns(summary_cols)
        .drop("decoded")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests to verify both steps."""
    docs = with_round_trip(
        read(spark, data_dir, "documents"), recipes.load_default_vocabulary()
    )
    return docs.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture by domain, language and source, with one row per document occurrence."""
    docs = recipes.with_domain_and_token_count(read(spark, data_dir, "documents"))
    token_counts = stage(docs.select("doc_id", "domain", "lang", "source", "n_tokens"))
    return mixing.sample_mixture(token_counts, recipes.MIXTURE, F.col("n_tokens"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL, with the matched rule and terms."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return urls.classify_urls(pages, recipes.SITE_RULES).drop("url")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 40 shards balanced by byte size, each a contiguous doc_id range.

    Null text has zero bytes and checksum 0. Adding a shard would shift every boundary, so
    grown_shard is null.
    """
    text = F.col("text")
    records = read(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size(text).alias("size"),
        F.crc32(utf8_bytes(text)).alias("text_crc32"),
    )
    records = stage(records).withColumn("law", F.lit("bytes"))
    sort_cols = ("doc_id", "text_crc32")
    sharded = sharding.assign_shards(
        records, recipes.N_SHARDS, F.col("size"), sort_cols
    )
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, at 80% similarity of two-word shingles."""
    docs = read(spark, data_dir, "documents")
    return minhash.near_duplicate_components(
        docs, minhash.MinHashConfig(shingle_words=2)
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, in reply order and with quotes removed."""
    return chats.format_chats(read(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes its group's thresholds."""
    docs = read(spark, data_dir, "documents")
    evaluated = quality.evaluate_quality(docs, carry=["doc_id"])
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "reason")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 10 nearest neighbours of each embedding whose vec_id is divisible by 100."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.filter("vec_id % 100 = 0")
    return neighbours.search(neighbours.build_index(embeddings), queries)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a third of the labels held out, then score every document."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").filter(~held_out)
    model = classifier.fit_classifier(classifier.with_labels(docs, labels, "quality"))
    predicted = (F.col("score") >= 0.5).cast("int")
    return classifier.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in an earlier document, returning word counts and a digest."""
    deduplicated = substrings.remove_repeated_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("kept", split_words(F.col("text"))).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each frequent word in the documents to a far more common spelling at edit distance 1."""
    words = spelling.extract_words(read(spark, data_dir, "documents").select("text"))
    return spelling.group_variants(spelling.count_words(words))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to each document, and hash the transformed and restored text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    output_digest = infilling.streamed_sha256(F.col("pieces"), F.col("text"))
    restored_digest = infilling.streamed_sha256(
        F.col("restored_pieces"), F.col("output")
    )
    return infilling.undo_fill_in_middle(infilling.apply_fill_in_middle(docs)).select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        output_digest.alias("output_sha256"),
        restored_digest.alias("restored_sha256"),
    )


INFILLED_DOCUMENTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
           [('0x' || substr(sha256('1:' || doc_id), 8 * k + 1, 8))::bigint FOR k IN range(4)] AS h,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM documents),
cut AS (
    SELECT *, '<P>' || left(body, low) AS p, '<M>' || substr(body, low + 1, high - low) AS m,
           '<S>' || substr(body, high + 1) AS s
    FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE body END)
           AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences of related texts, with one row per chunk."""
    chunks = packing.pack_documents(
        read(spark, data_dir, "documents"), recipes.load_word_tokenising()
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
