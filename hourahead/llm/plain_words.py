"""Vectorised encoding of plain words, for BPE tokenizers with an end-of-word suffix.

A plain word consists of Latin, Greek or Cyrillic letters and an optional trailing punctuation mark.
Each character's initial symbols are looked up from the tokenizer once. NumPy then applies the BPE
merges to thousands of words at a time, several times faster than calling the library per word.
"""

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_N_CODE_POINTS = 0x530
_LETTERS = "".join(filter(str.isalpha, map(chr, range(_N_CODE_POINTS))))
_TRAILING_PUNCTUATION = ".,;:!?"
_MAX_CHARS = 24
# Maximum number of symbols per character, and the padding value for unused slots.
_WIDTH, _NONE = 2, -1


@dataclass(frozen=True)
class PlainWords:
    """Vectorised BPE encoder for plain words.

    ``symbols[is_last, code_point]`` holds a character's initial symbol ids. ``pairs`` and ``merged``
    hold each merge's pair key and resulting token id, ordered by merge rank.
    """

    symbols: np.ndarray
    pairs: pd.Index
    merged: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "PlainWords | None":
        """Build an encoder, or return None if the tokenizer is unsupported or splits letter runs."""
        model = json.loads(tokenizer.to_str())["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            not suffix
            or any(map(model.get, unsupported_options))
            or not (char_map := _build_char_mapping(tokenizer))
        ):
            return None
        symbols = np.full((2, _N_CODE_POINTS + 1, _WIDTH), _NONE, np.int32)
        for character, piece in char_map.items():
            forms = [*piece], [*piece[:-1], piece[-1] + suffix]
            if len(piece) <= _WIDTH and all(
                token in vocab for form in forms for token in form
            ):
                symbols[:, ord(character), : len(piece)] = [
                    [*map(vocab.get, form)] for form in forms
                ]
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        left, right, merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs]
        ).T
        return cls(symbols, pd.Index(_pair_keys(left, right)), merged)

    def encode(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the plain words' concatenated ids and each word's token count (0 if not plain)."""
        joined = "".join(words.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").clip(
            max=_N_CODE_POINTS
        )
        lengths = pc.utf8_length(words).to_numpy()
        word_idx = np.repeat(np.arange(len(words)), lengths)
        is_last = np.diff(word_idx, append=-1) != 0
        is_punct = np.isin(code_points, list(map(ord, _TRAILING_PUNCTUATION)))
        char_symbols = self.symbols[
            (is_last | np.roll(is_punct, -1)).astype(np.intp), code_points
        ]

        is_plain = lengths <= _MAX_CHARS
        is_plain[word_idx[(char_symbols[:, 0] == _NONE) | is_punct & ~is_last]] = False
        valid_idx = np.flatnonzero((char_symbols != _NONE) & is_plain[word_idx, None])
        symbol_counts = np.bincount(word_idx[valid_idx // _WIDTH], minlength=len(words))
        ids = self._merge(char_symbols.ravel()[valid_idx], symbol_counts)
        return ids[ids != _NONE], np.count_nonzero(ids != _NONE, axis=1)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply the BPE merges and return one padded row of token ids per word.

        Words are batched by length, longest first. Each word applies its lowest-ranked merge and
        moves to the next shorter batch. No merge starts with an end-of-word symbol, so neighbour
        lookups can safely wrap around within a row.
        """
        starts = np.cumsum(lengths) - lengths
        max_length = lengths.max(initial=0)
        result = np.full((len(lengths), max_length), _NONE, np.int32)
        word_idx, ids, ranks = starts[:0], result[:0], result[:0].astype(np.uint32)
        for length in range(max_length, 0, -1):
            new_word_idx = np.flatnonzero(lengths == length)
            new_ids = symbols[starts[new_word_idx, None] + np.arange(length)]
            word_idx, ids = np.append(word_idx, new_word_idx), np.vstack([ids, new_ids])
            ranks = np.vstack(
                [ranks, self._ranks(new_ids, np.roll(new_ids, -1, axis=1))]
            )

            merge_pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = best_rank < len(self.merged)
            result[word_idx[~can_merge], :length] = ids[~can_merge]
            keep_mask = can_merge[:, None] & (
                np.arange(length) != merge_pos[:, None] + 1
            )
            word_idx, merge_pos = word_idx[can_merge], merge_pos[can_merge]
            ids, ranks = (
                values[keep_mask].reshape(len(word_idx), length - 1)
                for values in (ids, ranks)
            )
            row_idx = np.arange(len(word_idx))
            ids[row_idx, merge_pos] = merged = self.merged[best_rank[can_merge]]
            ranks[row_idx, merge_pos - 1] = self._ranks(
                ids[row_idx, merge_pos - 1], merged
            )
            ranks[row_idx, merge_pos] = self._ranks(
                merged, ids[row_idx, merge_pos + 2 - length]
            )
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 if the pair has no merge."""
        indices = self.pairs.get_indexer(_pair_keys(left, right).ravel())
        return indices.astype(np.uint32).reshape(left.shape)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair of ids as a unique integer key.

    The multiplier exceeds every id, and is odd so that the keys' hashes are well distributed.
    """
    return left.astype(np.int64) * 2_654_435_761 + right


def _build_char_mapping(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each character to its normalised, pre-tokenised form.

    Returns an empty dict unless a run of letters reaches the model as a single pre-token.
    """

    def pre_tokenise(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not tokenizer.pre_tokenizer or not all(
        token.strip(_LETTERS + _TRAILING_PUNCTUATION) for token in added_tokens
    ):
        return {}
    char_map = {
        c: pieces[0]
        for c in _LETTERS + _TRAILING_PUNCTUATION
        if len(pieces := pre_tokenise(c)) == 1
    }
    letters = "".join(char_map).rstrip(_TRAILING_PUNCTUATION)
    expected = "".join(map(char_map.get, letters))
    return (
        char_map
        if all(
            pre_tokenise(letters + punct) == [expected, char_map.get(punct)]
            for punct in _TRAILING_PUNCTUATION
        )
        else {}
    )
