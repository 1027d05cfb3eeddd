"""Hilbert curve keys for documents, based on a random projection of their token counts."""

import numpy as np

from hourahead.llm.words import odd_multipliers, splitmix64_mix

# Dimension of a document's hashed feature vector.
N_BUCKETS = 2048


def project_documents(
    token_ids: np.ndarray, lengths: np.ndarray, n_dimensions: int, seed: int
) -> np.ndarray:
    """Project documents, given as concatenated ``token_ids`` and ``lengths``, into the unit cube.

    Tokens are counted in hash buckets. Counts are log-scaled to their bit length so that frequent
    tokens don't dominate. The L2-normalised vector is multiplied by a random sign matrix, giving
    roughly normal coordinates, which a logistic function makes roughly uniform. All sums are over
    small integers and hence exact, so a point doesn't depend on the other documents in the batch.
    """
    vocab_ids = np.arange(int(token_ids.max(initial=0)) + 1, dtype=np.uint64)
    buckets = (splitmix64_mix(vocab_ids + np.uint64(seed)) % N_BUCKETS).astype(np.int64)
    flat_indices = (
        np.repeat(np.arange(len(lengths)) * N_BUCKETS, lengths) + buckets[token_ids]
    )
    counts = np.bincount(flat_indices, minlength=len(lengths) * N_BUCKETS).reshape(
        -1, N_BUCKETS
    )
    vectors = np.frexp(counts.astype(np.float32))[1].astype(np.float32)
    bits = odd_multipliers(N_BUCKETS * n_dimensions, seed).reshape(N_BUCKETS, -1) >> 63
    projections = (vectors @ (2 * bits.astype(np.float32) - 1)).astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors).clip(min=1))
    return 1 / (1 + np.exp(-1.702 * projections / norms[:, None]))


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return each point's Hilbert index on a grid with ``bits`` bits per axis (Skilling, 2004)."""
    axes = (points.T * 2**bits).astype(np.int64).clip(max=2**bits - 1)
    # From the highest bit down, invert or swap the lower bits to match their cell's orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    # The interleaved bits are the Gray code of the Hilbert index.
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
