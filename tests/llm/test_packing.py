"""Tests for sequence packing against the tokenizers library, and for Hilbert curve adjacency."""

import os
import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourahead.llm import queries, recipes, tokenising
from hourahead.llm.curve import hilbert_keys
from hourahead.llm.packing import (
    PackingConfig,
    _coalesce_batches,
    pack_documents,
    assemble_sequences,
)
from hourahead.llm.tokenising import TextEncoder, Tokenising
from tests.compare import assert_rows
from tests.llm.corpora import (
    create_documents_df,
    random_text,
    random_words,
    sample_dir,
    read_sample_rows,
    add_conflicting_columns,
)

WORD_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(WORD_BPE_PATH)
WORD_TOKENIZER_CONFIG = recipes.load_word_tokenising()
ENCODER = TextEncoder(WORD_TOKENIZER_CONFIG)


def plain_ids(
    text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def reference_pieces(
    ordered_docs: list[tuple[int, list[int]]], sequence_length: int
) -> list[tuple]:
    pieces, position = [], 0
    for doc_id, ids in ordered_docs:
        start = 0
        while chunk := ids[
            start : start + sequence_length - position % sequence_length
        ]:
            checksum = zlib.crc32(np.array(chunk, "<u4"))
            pieces.append(
                (
                    doc_id,
                    start,
                    len(chunk),
                    checksum,
                    len(ids),
                    *divmod(position, sequence_length),
                )
            )
            start = start + len(chunk)
            position = position + len(chunk)
    return pieces


def test_sample_documents_manifest_matches_reference(spark, many_partitions):
    ids_by_doc = {
        doc_id: plain_ids(text)
        for doc_id, text, *_ in read_sample_rows("documents", "sf0.01")
    }
    manifest = queries.packed_sequences(spark, sample_dir("sf0.01")).collect()
    curve_keys = {row.doc_id: row.curve_key for row in manifest}
    ordered_docs = sorted(
        ids_by_doc.items(), key=lambda doc: (curve_keys[doc[0]], doc[0])
    )
    assert_rows([row[:7] for row in manifest], reference_pieces(ordered_docs, 2048))


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (6, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    cells = np.array([*product(range(2**bits), repeat=n_dimensions)])
    keys = hilbert_keys((cells + 0.5) / 2**bits, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_packs_same_topic_documents_together(spark):
    rng = random.Random(0)
    topics = [random_words(topic, 60) for topic in range(10)]
    rows = [(n, " ".join(rng.choices(topics[n % 10], k=200))) for n in range(400)]
    first_pieces = (
        pack_documents(create_documents_df(spark, rows), WORD_TOKENIZER_CONFIG)
        .filter("start = 0")
        .sort("sequence_id", "offset")
    )
    topic_order = [row.doc_id % 10 for row in first_pieces.collect()]
    assert np.mean([a == b for a, b in pairwise(topic_order)]) > 0.7


def test_packs_edge_case_rows_losslessly_regardless_of_partitioning(
    spark, many_partitions
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, random_text(4, 30_000)),
    ]
    rows += [
        *[(5, "a repeated row")] * 40,
        (5, "same id"),
        *[(n, "a copy") for n in range(6, 50)],
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "ids", "row_no", "position", "offset"
    )
    pieces = (
        pack_documents(docs, WORD_TOKENIZER_CONFIG, PackingConfig(100))
        .sort("sequence_id", "offset")
        .collect()
    )
    assert all(
        100 * b[5] + b[6] == 100 * a[5] + a[6] + a.length for a, b in pairwise(pieces)
    )
    unpacked = []
    for piece in pieces:
        if piece.start == 0:
            unpacked.append((piece.doc_id, []))
        unpacked[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert sorted(map(str, unpacked)) == sorted(
        str((doc_id, plain_ids(text))) for doc_id, text in rows
    )
    assert_rows(
        pack_documents(docs.coalesce(1), WORD_TOKENIZER_CONFIG, PackingConfig(100)),
        pieces,
    )


@pytest.mark.parametrize(
    ("n_words", "last"), [(8, [320, 320, 1, 0, 0, 0]), (9, [320] * 3 + [1])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, n_words, last):
    pieces = pack_documents(
        create_documents_df(spark, [(7, "a " * n_words)]),
        WORD_TOKENIZER_CONFIG,
        PackingConfig(6),
    )
    expected = [(0, 6, [320] * 6, [7], [0]), (1, n_words - 5, last, [7], [0])]
    assert_rows(assemble_sequences(pieces, 0, PackingConfig(6)), expected)


EDGE_CASE_STRINGS = [
    " ",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "́",
    "'s",
    "'",
    "Σ",
    "İ",
    "<|endoftext|>",
]
EDGE_CASE_STRINGS += [".", ",", "aaa", "Straße", "tion" * 3]


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoded = ENCODER.encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == list(
        map(plain_ids, texts)
    )


def test_encoding_matches_reference_for_mixed_scripts_and_trailing_punctuation():
    rng = random.Random(0)
    characters = list(map(chr, range(0x41, 0x540)))
    suffixes = ["", ".", ",", ".,", "!"]
    words = [
        "".join([*rng.choices(characters, k=3), rng.choice(suffixes)])
        for _ in range(20_000)
    ]
    (ids,) = ENCODER.encode(pa.array([" ".join(words)])).to_pylist()
    assert np.frombuffer(ids, "<u2").tolist() == plain_ids(" ".join(words))


def test_encoding_matches_reference_for_small_batches_and_long_words(monkeypatch):
    monkeypatch.setattr(tokenising, "_BATCH_WORDS", 100)
    text = random_text(0, 5000) + " " + "x" * 500
    (ids,) = ENCODER.encode(pa.array([text])).to_pylist()
    assert np.frombuffer(ids, "<u2").tolist() == plain_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    with pytest.raises(ValueError, match="white space"):
        Tokenising.from_file(BYTE_BPE_PATH, 1, by_word=True)
    text = "Two  words\nand a line"
    wide_id_config = Tokenising.from_file(BYTE_BPE_PATH, end_id=70_000)
    ids = plain_ids(text, Tokenizer.from_file(BYTE_BPE_PATH))[:-1]
    pieces = pack_documents(
        create_documents_df(spark, [(1, text), (2, None)]), wide_id_config
    )
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in pieces.collect()
    ]
    assert_rows(actual, [(1, [*ids, 70_000]), (2, [70_000])])


def test_replaces_invalid_utf8_bytes(spark):
    # This text is corrupted on purpose.
    docs = spark.sql("select 1L as doc_id, string(x'61FF2062') as text")
    (piece,) = pack_documents(docs, WORD_TOKENIZER_CONFIG).collect()
    assert np.frombuffer(piece.ids, "<u4").tolist() == plain_ids("a\ufffd b")


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert (
        assemble_sequences(
            pack_documents(create_documents_df(spark, []), WORD_TOKENIZER_CONFIG),
            pad_id=0,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="positive length"):
        PackingConfig(sequence_length=0)


def test_coalesces_small_batches_in_order_and_passes_large_batches_through():
    boundaries = [0, 4, 8, 8, 12, 40, 43]
    batches = (
        pa.record_batch({"n": np.arange(*bounds)}) for bounds in pairwise(boundaries)
    )
    coalesced = [batch["n"].to_pylist() for batch in _coalesce_batches(batches, 80)]
    assert coalesced == [[*range(12)], [*range(12, 40)], [*range(40, 43)]]
    assert [*_coalesce_batches(iter([]), 80)] == []
