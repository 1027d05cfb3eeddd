"""What a word is, in the JVM and in tasks: a run of anything but space and U+0009 to U+000D."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Java's \s and Python's bytes.split() know exactly these six separators.
WORD = r"\S+"

# Rows that a task turns into Python objects at a time, whatever the size of Arrow's batches.
SLICE_ROWS = 256


def split_words(text: Column) -> Column:
    """The words of a text; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def utf8_bytes(text: Column) -> Column:
    """The bytes of a text; null has none."""
    return F.coalesce(text, F.lit("")).cast("binary")


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for every ``n`` consecutive word hashes."""
    if len(hashes) < n:
        return hashes[:0]
    return splitmix64_mix(np.correlate(hashes, odd_multipliers(n)))


def odd_multipliers(n: int, seed: int = 0) -> np.ndarray:
    """Fixed random-looking multipliers. Each one permutes the 64-bit integers."""
    return (
        splitmix64_mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | 1
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, after which every bit depends on every bit of the input."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; on short arrays much quicker than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def apply_arrow_udf(
    function: Callable, result_type: str, *arguments: Column, once: bool = False
) -> Column:
    """``function`` of each row's ``arguments``, which reach Python in Arrow batches.

    Spark copies the call into any later filter on its result, and each copy takes a Python worker
    of its own in every task. With ``once`` no filter is moved below the call, so none copies it.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                columns = [
                    field.to_pylist()
                    for field in batch.slice(start, SLICE_ROWS).flatten()
                ]
                yield pa.array(list(map(function, *columns)), arrow_type)

    apply.__name__ = function.__name__
    fields = [argument.alias(f"argument{n}") for n, argument in enumerate(arguments)]
    call = F.arrow_udf(apply, spark_type)
    return (call.asNondeterministic() if once else call)(F.struct(*fields))
