"""Task-local byte-level BPE encoding: split texts, apply merges and concatenate the token ids."""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

# Character classes used for pre-tokenization.
OTHER, LETTER, NUMBER, SPACE = range(4)
# Suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Fragments up to this many bytes take the vectorized path, with one merge per fragment per step.
SHORT_FRAGMENT_LENGTH = 64


def find_piece_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts in concatenated texts delimited by ``is_text_start``.

    A pre-token (piece) is a contraction or a run of one character class. The last whitespace
    character before a run joins that run if it is a space, and is a separate pre-token otherwise.
    Tokens never cross pre-token boundaries.
    """
    starts = is_text_start | (char_classes != np.roll(char_classes, 1))
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE) & starts[1:] & ~is_text_start[1:]
    )
    starts[last_spaces] = True
    starts[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
    apostrophes = np.flatnonzero(starts & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_text_start[matches + i]
            ]
        ends = matches + len(suffix) + 1
        starts[matches + 1], starts[ends[ends < len(code_points)]] = False, True
    return starts


class Encoder:
    """Byte-level BPE encoder that keeps no state between batches.

    ``merges`` has one (left id, right id, merged id) row per rank. ``char_classes`` maps each code
    point to its character class.
    """

    def __init__(
        self, tokens: Sequence[bytes], merges: np.ndarray, char_classes: np.ndarray
    ):
        self._kinds = char_classes
        self._n_ids = len(tokens)
        self._merged = merges[:, 2]
        self._pairs = pd.Index(merges[:, 0] * self._n_ids + merges[:, 1])
        self._byte_ids = np.array([tokens.index(bytes([byte])) for byte in range(256)])
        pairs = _byte_pairs(np.frombuffer(b"".join(tokens), np.uint8))
        token_boundaries = np.cumsum([len(token) for token in tokens if token])[:-1] - 1
        self._is_forced = np.ones(1 << 16, bool)
        self._is_forced[np.delete(pairs, token_boundaries)] = False

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that occur in no token and so force a split."""
        return self._is_forced[_byte_pairs(data)]

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must not be empty or contain special tokens."""
        joined = "".join(texts)
        data = np.frombuffer(joined.encode(), np.uint8)
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        is_text_start = np.zeros(len(code_points), bool)
        is_text_start[np.cumsum([0, *map(len, texts[:-1])])] = True

        is_boundary = (data & 0xC0) != 0x80
        is_boundary[is_boundary] = find_piece_starts(
            code_points, self._kinds[code_points], is_text_start
        )
        is_boundary[1:] |= self.forced_cuts(data)
        offsets = np.append(np.flatnonzero(is_boundary), len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

        fragments = fragments.dictionary_encode()
        encoded = self._merge_all(fragments.dictionary).take(fragments.indices)
        text_ends = np.searchsorted(
            offsets, np.cumsum([len(text.encode()) for text in texts])
        )
        return np.split(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_ends[:-1]]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or the maximum rank + 1 if it has no merge."""
        ranks = self._pairs.get_indexer(left * self._n_ids + right)
        return np.where(ranks < 0, len(self._merged), ranks)

    def _merge_all(self, fragments: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode each fragment by repeatedly applying its leftmost lowest-rank merge."""
        offsets = np.frombuffer(fragments.buffers()[1], np.int64, len(fragments) + 1)
        data = np.frombuffer(fragments.buffers()[2], np.uint8, offsets[-1])
        lengths = np.diff(offsets)
        no_merge_rank = len(self._merged)
        is_short = lengths <= SHORT_FRAGMENT_LENGTH
        active_indices = np.flatnonzero(is_short)
        long_indices = np.flatnonzero(~is_short)
        long_encoded = [
            self._merge_long(data[offsets[i] : offsets[i + 1]]) for i in long_indices
        ]
        results = [pa.array(long_encoded, pa.list_(pa.int32()))]
        result_indices = [long_indices]

        ids = self._byte_ids[data[np.repeat(is_short, lengths)]]
        lengths = lengths[is_short]
        ranks = self._ranks(ids, np.roll(ids, -1))
        while len(active_indices):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = no_merge_rank
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), ends - lengths
            )
            can_merge = best >> 32 < no_merge_rank
            keep_mask = np.repeat(can_merge, lengths)
            finished = np.append(0, np.cumsum(lengths[~can_merge])), ids[
                ~keep_mask
            ].astype(np.int32)
            results.append(pa.ListArray.from_arrays(*finished))
            result_indices.append(active_indices[~can_merge])

            positions = best[can_merge] & 0xFFFFFFFF
            ids[positions], keep_mask[positions + 1] = (
                self._merged[ranks[positions]],
                False,
            )
            ranks[positions - 1] = self._ranks(ids[positions - 1], ids[positions])
            ranks[positions] = self._ranks(
                ids[positions], ids.take(positions + 2, mode="clip")
            )
            ids, ranks = ids[keep_mask], ranks[keep_mask]
            active_indices = active_indices[can_merge]
            lengths = lengths[can_merge] - 1
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(result_indices))
        )

    def _merge_long(self, fragment: np.ndarray) -> list[int]:
        """Apply the same merges to a long fragment in O(n log n) using a linked list and a heap."""
        ids = [None, *self._byte_ids[fragment].tolist(), None]
        heap = []
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def push_candidate(left: int) -> None:
            pair = ids[left], ids[next_pos[left]]
            if (
                None not in pair
                and (key := pair[0] * self._n_ids + pair[1]) in self._pairs
            ):
                heapq.heappush(heap, (self._pairs.get_loc(key), left, pair))

        for left in range(1, len(fragment)):
            push_candidate(left)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            if (ids[left], ids[right := next_pos[left]]) == pair:
                ids[left], ids[right] = int(self._merged[rank]), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [token_id for token_id in ids if token_id is not None]


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
