"""Byte-level BPE by forced-boundary splitting.

Every merge produces a vocabulary token. If a byte pair appears in no token, no merge can span it,
so it is a guaranteed token boundary. The fragments between these boundaries are encoded
independently and their ids concatenated. Fragments are short and repeat often, so each distinct
fragment is merged only once per batch. No shuffle is required.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from itertools import accumulate, batched, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from tokenizers import Regex, pre_tokenizers

from hourahead.llm.frames import limit_arrow_batch_size, pack_columns, unpack_columns
from hourahead.llm.merging import LETTER, NUMBER, OTHER, SPACE, Encoder
from hourahead.llm.words import apply_arrow_udf, utf8_bytes

# Maximum rows and characters encoded per batch, which keeps working memory to about 100 MB.
BATCH_ROWS = 768
BATCH_CHARS = 1 << 22
# Longer texts are encoded in chunks of about this length.
CHUNK_CHARS = 1 << 16
# A pre-token always ends where whitespace begins, regardless of the surrounding text.
WORD_END = re.compile(r"(?<=\S)[ \n]")


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by id, the merges and character classes used by ``Encoder``, and special tokens."""

    tokens: list[bytes]
    merges: np.ndarray
    kinds: np.ndarray
    specials: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a byte-level BPE ``tokenizers`` file. Raise ``ValueError`` for other tokenizers."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        token_to_id = config["model"]["vocab"]
        char_to_byte = _build_byte_decoder().get
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            i: bytes(map(char_to_byte, token))
            for token, i in token_to_id.items()
            if token not in special_tokens
        }
        id_to_bytes |= {i: token.encode() for token, i in special_tokens.items()}
        tokens = [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        merge_pairs = (
            x.split(" ") if isinstance(x, str) else x for x in config["model"]["merges"]
        )
        merges = np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in merge_pairs
            ]
        )
        return cls(tokens, merges, _build_char_class_table(), special_tokens)


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add each full text's token ids as ``output_col``, replacing any existing column of that name.

    Special tokens in the text map to their own ids, and none are inserted. Null or empty text
    gives an empty array. Rows are encoded independently, so duplicate rows, nulls in other columns
    and empty DataFrames are preserved.
    """
    token_ids = _map_token_ids(
        df, vocabulary, text_col, lambda ids, _: ids, "array<int>"
    )
    return df.withColumn(output_col, token_ids)


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add each row's decoded text as ``output_col``, replacing any existing column of that name.

    Special tokens are included in the output. Null and unknown ids are skipped, a null array gives
    an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode_ids(token_ids: list[int | None] | None) -> str:
        valid_ids = range(len(broadcast_tokens.value))
        return _decode_ids(
            [i for i in token_ids or () if i is not None and i in valid_ids],
            broadcast_tokens.value,
        )

    return df.withColumn(
        output_col, apply_arrow_udf(decode_ids, "string", F.col(ids_col))
    )


def encode_and_decode(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, using one Python worker per task instead of two.

    Adds ``token_ids``, ``ids_sha256`` (the hash of the ids as little-endian 32-bit integers) and
    ``decoded``.
    """

    def round_trip(ids: np.ndarray, tokens: list[bytes]) -> tuple:
        return (
            ids,
            sha256(ids.astype("<u4")).hexdigest(),
            _decode_ids(ids.tolist(), tokens),
        )

    fields = {"token_ids": "array<int>", "ids_sha256": "string", "decoded": "string"}
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    packed_df = pack_columns(
        df, trip=_map_token_ids(df, vocabulary, text_col, round_trip, schema)
    )
    return unpack_columns(packed_df, **{name: F.col("trip")[name] for name in fields})


def encode_batch(texts: Sequence[str], vocabulary: Vocabulary) -> list[np.ndarray]:
    """Encode a batch of texts within a task, returning one array of token ids per text."""
    specials_longest_first = sorted(vocabulary.specials, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, specials_longest_first)) or '(?!)'})"
    )
    chunks_per_text = [
        [
            chunk
            for segment in special_pattern.split(text)
            for chunk in _iter_text_chunks(segment)
        ]
        for text in texts
    ]
    ids_by_chunk = {
        token: np.array([i], np.int32) for token, i in vocabulary.specials.items()
    }
    ids_by_chunk[""] = np.zeros(0, np.int32)

    encoder = Encoder(vocabulary.tokens, vocabulary.merges, vocabulary.kinds)
    unique_chunks = [
        *dict.fromkeys(
            chunk
            for chunks in chunks_per_text
            for chunk in chunks
            if chunk not in ids_by_chunk
        )
    ]
    chunks_with_offsets = zip(unique_chunks, accumulate(map(len, unique_chunks)))
    for _, batch in groupby(chunks_with_offsets, lambda item: item[1] // BATCH_CHARS):
        batch_chunks = [chunk for chunk, _ in batch]
        ids_by_chunk.update(zip(batch_chunks, encoder.encode(batch_chunks)))
    return [
        np.concatenate([ids_by_chunk[chunk] for chunk in chunks])
        for chunks in chunks_per_text
    ]


def _map_token_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str,
    postprocess: Callable,
    result_type: str,
) -> Column:
    """Return a column that encodes each text and applies ``postprocess(ids, vocabulary.tokens)``."""
    limit_arrow_batch_size(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vars(vocabulary))
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def encode_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_vocab = Vocabulary(**broadcast_vocab.value)
        for batch in batches:
            for sub_batch in batched(batch, BATCH_ROWS):
                texts = [value.as_py().decode(errors="replace") for value in sub_batch]
                results = [
                    postprocess(ids, local_vocab.tokens)
                    for ids in encode_batch(texts, local_vocab)
                ]
                yield pa.array(results, arrow_type)

    return encode_text(utf8_bytes(F.col(text_col)))


def _decode_ids(ids: list[int], tokens: list[bytes]) -> str:
    # bytes.join has 80 bytes of overhead per element, so join long lists in chunks.
    chunks = (
        b"".join(batch) for batch in batched(map(tokens.__getitem__, ids), CHUNK_CHARS)
    )
    return b"".join(chunks).decode(errors="replace")


def _iter_text_chunks(text: str) -> Iterator[str]:
    """Split long text into chunks at word boundaries to limit the pre-tokens held in memory."""
    start = 0
    while boundary := WORD_END.search(text, start + CHUNK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class, using the ``tokenizers`` Unicode version."""
    # Only the first four Unicode planes contain letters, numbers and whitespace.
    characters = (
        np.arange(0x40000, dtype="<u4").tobytes().decode("utf-32-le", errors="replace")
    )
    char_classes = np.full(0x110000, OTHER, np.uint8)
    for char_class, exclude_pattern in {
        LETTER: r"\P{L}+",
        NUMBER: r"\P{N}+",
        SPACE: r"\S+",
    }.items():
        splitter = pre_tokenizers.Split(Regex(exclude_pattern), "removed")
        for _, (start, end) in splitter.pre_tokenize_str(characters):
            char_classes[start:end] = char_class
    return char_classes


def _build_byte_decoder() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte. Printable non-space Latin-1
    characters map to themselves; the remaining bytes are assigned code points from U+0100 up.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_model_options))
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    )
