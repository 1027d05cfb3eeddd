"""Running a tokenizer of the tokenizers library over a task's texts."""

import os
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hourahead.llm.plain_words import PlainWords

# Different words that are encoded at a time, and texts that go to the library in one call.
_BATCH_WORDS = 1 << 14
_CALL_TEXTS = 64

# A tokenizer that encodes this text differently word by word can't be run that way.
_TRIAL_TEXT = " It's  one\ttext,\r\nin 2 lines. "


@dataclass(frozen=True)
class Tokenising:
    """A tokenizer file's content, the id that ends a document, and the NumPy type of stored ids.

    ``plain_words`` has the fields of the tokenizer's ``PlainWords``, if it is run with them.
    """

    spec: str
    end_id: int
    id_type: str
    by_word: bool
    plain_words: dict | None

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Tokenising":
        """Read any tokenizer; its truncation and padding aren't used.

        ``by_word`` is for tokenizers that drop white space and never look across it. It gives the
        same ids several times faster, by encoding each different word of a batch only once.
        """
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if by_word:
            whole, *of_words = _encode_to_ids(
                tokenizer, [_TRIAL_TEXT, *_TRIAL_TEXT.split()]
            )
            if whole != [*chain(*of_words)]:
                raise ValueError(
                    f"{path} keeps white space, so it can't be run word by word."
                )
        largest = max(end_id, *tokenizer.get_vocab().values())
        id_type = "<u2" if largest < 1 << 16 else "<u4"
        plain = PlainWords.of(tokenizer) if by_word else None
        return cls(tokenizer.to_str(), end_id, id_type, by_word, plain and vars(plain))


class TextEncoder:
    """One task's tokenizer."""

    def __init__(self, tokenising: Tokenising):
        self._tokenizer = Tokenizer.from_str(tokenising.spec)
        self._id_type = np.dtype(tokenising.id_type)
        self._by_word = tokenising.by_word
        self._end = np.array([tokenising.end_id], self._id_type).tobytes()
        self._plain = tokenising.plain_words and PlainWords(**tokenising.plain_words)

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """The bytes of each text's ids, the end id included."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            by_text = pa.ListArray.from_arrays(
                words.offsets, self._of_words(words.flatten())
            )
            ids = pc.binary_join(by_text, b"")
        else:
            ids = self._of_each(texts)
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _of_words(self, words: pa.StringArray) -> pa.BinaryArray:
        coded = words.dictionary_encode()
        starts = range(0, len(coded.dictionary) + 1, _BATCH_WORDS)
        batches = [
            self._of_batch(coded.dictionary[n : n + _BATCH_WORDS]) for n in starts
        ]
        return pa.concat_arrays(batches).take(coded.indices)

    def _of_batch(self, words: pa.StringArray) -> pa.BinaryArray:
        if not self._plain or not len(words):
            return self._of_each(words)
        ids, counts = self._plain.encode(words)
        edges = np.cumulative_sum(counts * self._id_type.itemsize, include_initial=True)
        parts = edges.astype(np.int32), ids.astype(self._id_type)
        plain = pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, parts)]
        )
        is_other = pa.array(counts == 0)
        return pc.replace_with_mask(
            plain, is_other, self._of_each(words.filter(is_other))
        )

    def _of_each(self, texts: pa.StringArray) -> pa.BinaryArray:
        some = batched(texts.to_numpy(zero_copy_only=False), _CALL_TEXTS)
        each = (ids for call in some for ids in _encode_to_ids(self._tokenizer, call))
        layout = f"<%d{self._id_type.char}"
        return pa.array(
            [struct.pack(layout % len(ids), *ids) for ids in each], pa.binary()
        )


def _encode_to_ids(tokenizer: Tokenizer, texts: Sequence[str]) -> list[list[int]]:
    # A task has one core, so the library's pool of threads would only get in the way.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        found.ids
        for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
