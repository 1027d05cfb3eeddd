"""Pre-filter joins with a Bloom filter to avoid shuffling unmatched rows.

A key set too large to broadcast can still fit in a split-block Bloom filter (Putze et al., 2007).
The filter is a table with a few 64-bit words per block, built by an aggregation and applied with a
broadcast join. It has no false negatives, and the exact join resolves the few false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.session import BROADCAST_ROWS

# Gives a false positive rate of about 1 in 300.
KEYS_PER_BLOCK = 16
# The block count is capped at ``BROADCAST_ROWS``. Above this load, the filter isn't worth its cost.
MAX_KEYS_PER_BLOCK = 100

_BLOCK, _HASH = "_sieve_block", "_sieve_hash"
# Maps each word column of a block to the SQL expression for a key's bit mask in that word.
_BITS = {
    f"_sieve_word{n}": f"shiftleft(1L, shiftright({_HASH}, {6 * n}) & 63)"
    for n in range(4)
}


def split_by_candidate_keys(
    df: DataFrame,
    keys: DataFrame,
    on: Sequence[Column | str],
    n_keys: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``on`` columns may match ``keys`` and rows that definitely don't.

    ``df`` is not shuffled, but each output recomputes it. ``keys`` should be materialized, since
    it is counted first unless ``n_keys`` provides an estimate.
    """
    n_keys = keys.count() if n_keys is None else n_keys
    n_blocks = min(n_keys // KEYS_PER_BLOCK + 1, BROADCAST_ROWS)
    if n_keys > MAX_KEYS_PER_BLOCK * n_blocks:
        return df, df.limit(0)
    join_cols = [F.col(col) if isinstance(col, str) else col for col in on]
    # Cast the keys to match ``df``, because hashes depend on the data type.
    df_types, key_types = (
        [dtype for _, dtype in side.select(*on).dtypes] for side in (df, keys)
    )
    cast_cols = [
        col if a == b else col.try_cast(a)
        for col, a, b in zip(join_cols, df_types, key_types)
    ]

    def add_hash_columns(side: DataFrame, key_cols: Sequence[Column]) -> DataFrame:
        return side.withColumns(
            {_BLOCK: F.pmod(F.xxhash64(*key_cols), n_blocks), _HASH: F.hash(*key_cols)}
        )

    word_exprs = (F.expr(f"bit_or({mask}) as {word}") for word, mask in _BITS.items())
    bloom_filter = add_hash_columns(keys, cast_cols).groupBy(_BLOCK).agg(*word_exprs)
    joined = add_hash_columns(df, join_cols).join(
        F.broadcast(bloom_filter), _BLOCK, "left"
    )
    might_match = " and ".join(
        f"(coalesce({word}, 0) & {mask}) != 0" for word, mask in _BITS.items()
    )
    candidates = joined.filter(might_match)
    unmatched = joined.filter(f"not ({might_match})")
    return candidates.drop(_BLOCK, _HASH, *_BITS), unmatched.drop(_BLOCK, _HASH, *_BITS)


def anti_join_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti-join ``df`` against ``keys``, shuffling only the rows that may match."""
    candidates, unmatched = split_by_candidate_keys(df, keys, on)
    return unmatched.unionByName(candidates.join(keys, list(on), "anti"))
