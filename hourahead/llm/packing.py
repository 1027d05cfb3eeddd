"""Pack documents into training sequences, ordered by a space-filling curve.

Each document's hashed token counts are projected to a low-dimensional space, and its Hilbert curve
index in that space is used as the sort key. The sorted documents are concatenated and split into
fixed-length sequences, so each sequence contains related texts and only the last one needs padding.
Only keys and lengths are sorted. Token ids are computed once and shuffled once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourahead.llm.curve import N_BUCKETS, hilbert_keys, project_documents
from hourahead.llm.frames import with_row_numbers, stage, exclusive_cumsum
from hourahead.llm.tokenising import TextEncoder, Tokenising
from hourahead.llm.words import apply_arrow_udf, utf8_bytes

# Target batch sizes in bytes for text and token ids. A single large document can exceed them.
TEXT_SLICE_BYTES = 32 << 20
ID_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length in tokens, plus the dimensionality and seed of the document projection."""

    sequence_length: int = 2048
    n_dimensions: int = 6
    seed: int = 0

    def __post_init__(self):
        if self.sequence_length < 1 or not 1 <= self.n_dimensions <= 31:
            raise ValueError(
                "Sequences need a positive length, and the curve 1 to 31 dimensions."
            )


DEFAULT_PACKING = PackingConfig()


def pack_documents(
    docs: DataFrame,
    tokenising: Tokenising,
    config: PackingConfig = DEFAULT_PACKING,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per document chunk.

    A chunk is the part of a document that falls in one sequence; every token is in exactly one
    chunk. Each row has ``doc_id`` (the integer ``id_col``), ``start`` (token offset in the
    document), ``length``, ``ids`` (little-endian 32-bit integers as bytes), ``doc_tokens`` (document
    length including the end token), ``sequence_id`` and ``offset`` within the sequence (both
    0-based and contiguous), and the document's ``curve_key``.

    Null or empty text produces only the end token, and long text spans as many sequences as needed.
    Curve key ties are broken by ``id_col``, nulls first, so duplicate texts don't skew tasks.
    Duplicate rows are each packed. Other columns are ignored, and empty input returns an empty
    result. The result is independent of input partitioning.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        utf8_bytes(F.col(text_col)).alias("text"),
    )
    encoded = _encode_documents(texts, tokenising, config)
    # Stage so that the row ids that distinguish duplicate rows stay stable across task retries.
    encoded = stage(encoded.withColumn("row_no", F.monotonically_increasing_id()))
    positioned = encoded.join(_compute_token_positions(encoded.drop("ids")), "row_no")
    return _split_at_sequence_boundaries(
        positioned, np.dtype(tokenising.id_type), config.sequence_length
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, config: PackingConfig = DEFAULT_PACKING
) -> DataFrame:
    """Aggregate the chunks from ``pack_documents`` into one row per sequence.

    Returns sequence_id, n_tokens, token_ids, doc_ids and offsets. The last two mark where each
    chunk starts, for building attention masks. A short sequence is padded to the full length
    unless its own length is a power of two.
    """

    def concat_and_pad(id_buffers: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(id_buffers), "<i4")
        pad_length = (
            0 if len(ids).bit_count() == 1 else config.sequence_length - len(ids)
        )
        return np.append(ids, np.full(pad_length, pad_id, ids.dtype))

    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        apply_arrow_udf(concat_and_pad, "array<int>", F.col("pieces.ids")).alias(
            "token_ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _encode_documents(
    texts: DataFrame, tokenising: Tokenising, config: PackingConfig
) -> DataFrame:
    """Compute each document's token ``ids`` (as bytes), token count, checksum and ``curve_key``."""
    tokenising_broadcast = texts.sparkSession.sparkContext.broadcast(vars(tokenising))
    id_type = np.dtype(tokenising.id_type)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(Tokenising(**tokenising_broadcast.value))
        # Each distinct word is encoded once per slice, so coalesce small batches to avoid rework.
        for batch in _slice_batches(
            _coalesce_batches(batches, TEXT_SLICE_BYTES // 2), "text", TEXT_SLICE_BYTES
        ):
            ids = encoder.encode(_decode_utf8(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            pa.default_memory_pool().release_unused()

    def encode_with_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(
            encode(batches), "ids", ID_SLICE_BYTES, row_bytes=N_BUCKETS
        ):
            ids, lengths = _flatten_ids(batch["ids"], id_type)
            points = project_documents(ids, lengths, config.n_dimensions, config.seed)
            curve_keys = hilbert_keys(points, bits=62 // config.n_dimensions)
            columns = [batch["doc_id"], curve_keys, lengths, batch["ids"]]
            yield pa.record_batch(
                columns, names=["doc_id", "curve_key", "doc_tokens", "ids"]
            )

    schema = "doc_id long, curve_key long, doc_tokens long, ids binary"
    encoded = texts.mapInArrow(encode_with_curve_keys, schema)
    return encoded.withColumn("checksum", F.xxhash64("ids"))


def _compute_token_positions(doc_lengths: DataFrame) -> DataFrame:
    """Compute the global ``position`` of the first token of each ``row_no``, in curve order.

    Prefix sums run within range partitions, so only one total per partition is broadcast.
    """
    numbered = with_row_numbers(
        doc_lengths, "curve_key", "doc_id", "checksum", "row_no"
    )
    totals = numbered.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offsets = totals.select(
        "part", exclusive_cumsum("total", Window.orderBy("part")).alias("before")
    )
    local_offset = exclusive_cumsum(
        "doc_tokens", Window.partitionBy("part").orderBy("number")
    )
    with_offsets = numbered.withColumn("within", local_offset).join(
        F.broadcast(partition_offsets), "part"
    )
    return with_offsets.selectExpr("row_no", "before + within as position")


def _split_at_sequence_boundaries(
    positioned: DataFrame, id_type: np.dtype, seq_len: int
) -> DataFrame:
    """Split documents into chunks at every ``seq_len``-token boundary, based on ``position``."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, "ids", ID_SLICE_BYTES):
            ids, lengths = _flatten_ids(batch["ids"], id_type)
            id_bytes, doc_starts = (
                ids.astype("<u4").tobytes(),
                batch["position"].to_numpy(),
            )
            n_chunks = (doc_starts + lengths - 1) // seq_len - doc_starts // seq_len + 1
            doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_idx = (
                np.arange(len(doc_idx)) - (np.cumsum(n_chunks) - n_chunks)[doc_idx]
            )
            sequence_ids = doc_starts[doc_idx] // seq_len + chunk_idx
            starts = np.maximum(sequence_ids * seq_len, doc_starts[doc_idx])
            stops = np.minimum(
                (sequence_ids + 1) * seq_len, (doc_starts + lengths)[doc_idx]
            )
            byte_offsets = np.cumulative_sum(
                4 * (stops - starts), include_initial=True
            ).tolist()
            chunks = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": starts - doc_starts[doc_idx],
                "length": stops - starts,
                "ids": [id_bytes[a:b] for a, b in pairwise(byte_offsets)],
                "doc_tokens": lengths[doc_idx],
                "sequence_id": sequence_ids,
                "offset": starts % seq_len,
                "curve_key": batch["curve_key"].take(doc_idx),
            }
            yield pa.record_batch(chunks)

    schema = """doc_id long, start long, length long, ids binary, doc_tokens long,
                sequence_id long, offset long, curve_key long"""
    selected = positioned.select("doc_id", "curve_key", "position", "ids")
    return selected.mapInArrow(split_into_chunks, schema)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine consecutive batches so that all but the last contain at least ``min_bytes``."""
    for first_batch in batches:
        buffered = [first_batch]
        buffered_bytes = first_batch.nbytes
        while buffered_bytes < min_bytes and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            buffered_bytes += batch.nbytes
        buffered = pa.Table.from_batches(buffered).combine_chunks().to_batches()
        yield from buffered


def _slice_batches(
    batches: Iterator[pa.RecordBatch],
    column: str,
    target_bytes: int,
    row_bytes: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``target_bytes``, counting ``column`` plus ``row_bytes`` per row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + row_bytes
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // target_bytes)) + 1
        for start, stop in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)


def _decode_utf8(texts: pa.BinaryArray) -> pa.StringArray:
    """Decode as UTF-8, replacing invalid bytes with U+FFFD."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def _flatten_ids(
    ids: pa.BinaryArray, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all rows and the token count per row."""
    lengths = pc.binary_length(ids).to_numpy().astype(np.int64) // id_type.itemsize
    return np.frombuffer(b"".join(ids.to_pylist()), id_type), lengths
