"""The fill-in-the-middle (FIM) transformation (Bavarian and others, 2022) using piece tables.

A document is a list of pieces, each referencing a byte range in one of two immutable buffers: the
document's text, or the sentinels. A cut splits a piece, a layout permutes the list, and the inverse
permutation restores it. The bytes are read only to render a table or to stream it through a hash.
Rows are processed independently, so there is no shuffle.
"""

from dataclasses import dataclass
from hashlib import sha256
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.functions.values import evaluate_once
from hourahead.llm.frames import pack_columns, unpack_columns
from hourahead.llm.words import apply_arrow_udf, utf8_bytes

# Indices of the six pieces: the three parts of the text, and the sentinel for each.
PREFIX, MIDDLE, SUFFIX, PREFIX_MARK, MIDDLE_MARK, SUFFIX_MARK = range(6)

# The order in which each form renders its pieces.
FIM_LAYOUTS = {
    "plain": (PREFIX, MIDDLE, SUFFIX),
    "psm": (PREFIX_MARK, PREFIX, SUFFIX_MARK, SUFFIX, MIDDLE_MARK, MIDDLE),
    "spm": (SUFFIX_MARK, SUFFIX, PREFIX_MARK, PREFIX, MIDDLE_MARK, MIDDLE),
}


@dataclass(frozen=True)
class InfillingConfig:
    """Parameters of the FIM transformation.

    ``rate_pct`` percent of documents are transformed, and ``spm_pct`` percent of those use the
    suffix-first (SPM) layout. ``sentinels`` mark the start of the prefix, middle and suffix.
    """

    seed: int = 1
    rate_pct: int = 90
    spm_pct: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self):
        tokens = self.sentinels
        suffixes = {token[start:] for token in tokens for start in range(1, len(token))}
        has_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        if has_nested or any(
            token.startswith(suffix) for token in tokens for suffix in suffixes
        ):
            raise ValueError(
                "Sentinels that can overlap would make an output ambiguous."
            )

    @property
    def buffer(self) -> bytes:
        return "".join(self.sentinels).encode()


DEFAULT_INFILLING = InfillingConfig()


class _Piece(NamedTuple):
    """A range of ``length`` bytes at offset ``start`` in the text or the sentinel buffer."""

    start: Column | int
    length: Column | int
    is_sentinel: bool = False

    def split(self, offset: Column | int) -> tuple["_Piece", "_Piece"]:
        """Split into the first ``offset`` bytes and the remainder."""
        remainder = self._replace(
            start=self.start + offset, length=self.length - offset
        )
        return self._replace(length=offset), remainder


def apply_fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = DEFAULT_INFILLING,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split each full text at two code point offsets and move the middle part to the end.

    Adds ``n`` (the length in code points), ``form``, prefix_chars and middle_chars (null for the
    plain form), the piece table ``pieces`` and its rendered ``output``. Existing columns with those
    names are replaced.

    The split points and form are derived from the SHA-256 of the seed and ``key_col``, so they are
    independent of other rows and identical for duplicate rows. Null keys and texts are treated as
    empty. Empty texts stay plain, as do texts containing a sentinel, which couldn't be restored.
    If the split points are equal, the middle is empty. Empty input gives an empty result.
    """
    seeded_key = F.concat_ws(
        "", F.lit(f"{config.seed}:"), F.col(key_col).cast("string")
    )
    df = pack_columns(
        docs, text=F.coalesce(text_col, F.lit("")), digest=F.sha2(seeded_key, 256)
    )
    df = df.withColumn("n", F.length("text").cast("long"))
    rand_a, rand_b, rand_fim, rand_spm = (_digest_uint32(i) for i in range(4))
    cuts = rand_a % (F.col("n") + 1), rand_b % (F.col("n") + 1)
    is_plain = (F.col("n") == 0) | (rand_fim % 100 >= config.rate_pct)
    for sentinel in config.sentinels:
        is_plain |= F.col("text").contains(sentinel)
    form = (
        F.when(is_plain, "plain")
        .when(rand_spm % 100 < config.spm_pct, "spm")
        .otherwise("psm")
    )
    df = df.withColumns(
        {"low": F.least(*cuts), "high": F.greatest(*cuts), "form": form}
    )

    byte_offsets = {
        f"{cut}_bytes": F.octet_length(F.left("text", cut)) for cut in ("low", "high")
    }
    head, suffix = _Piece(0, F.octet_length("text")).split(F.col("high_bytes"))
    pieces = [*head.split(F.col("low_bytes")), suffix, *_sentinel_pieces(config)]
    tables = (
        F.when(F.col("form") == name, _build_piece_table([pieces[i] for i in layout]))
        for name, layout in FIM_LAYOUTS.items()
    )
    df = df.withColumns(byte_offsets).withColumn(
        "pieces", evaluate_once(F.coalesce(*tables))
    )
    is_transformed = F.col("form") != "plain"
    return unpack_columns(
        df,
        n=F.col("n"),
        form=F.col("form"),
        prefix_chars=F.when(is_transformed, F.col("low")),
        middle_chars=F.when(is_transformed, F.col("high") - F.col("low")),
        pieces=F.col("pieces"),
        output=render_pieces(F.col("pieces"), F.col("text"), config),
    )


def undo_fill_in_middle(
    df: DataFrame, config: InfillingConfig = DEFAULT_INFILLING
) -> DataFrame:
    """Invert ``apply_fill_in_middle`` using only the ``output`` and ``form`` columns.

    Adds ``restored_pieces``, a piece table over the output, and its rendered text ``restored``,
    replacing existing columns with those names. Both are null if the output is null, the form is
    null or unknown, or the output doesn't contain the form's sentinels in order. A model-generated
    middle may contain anything, including sentinels.
    """
    output = F.col("output")
    text_before = {
        f"mark{part}": F.when(
            output.contains(sentinel), F.substring_index(output, sentinel, 1)
        )
        for part, sentinel in enumerate(config.sentinels)
    }
    offsets = {name: F.octet_length(text) for name, text in text_before.items()}
    with_offsets = pack_columns(df, output=output, form=F.col("form"), **offsets)
    end = F.octet_length("output")
    pieces = F.when(
        (F.col("form") == "plain") & end.isNotNull(),
        _build_piece_table([_Piece(0, end)]),
    )
    for form in ("psm", "spm"):
        order = FIM_LAYOUTS[form][1::2]
        bounds = [*(F.col(f"mark{part}") for part in order), end]
        parts = [
            _Piece(start, stop - start).split(len(config.sentinels[part].encode()))[1]
            for part, start, stop in zip(order, bounds, bounds[1:])
        ]
        reordered = [parts[order.index(part)] for part in (PREFIX, MIDDLE, SUFFIX)]
        is_valid = (bounds[0] == 0) & (bounds[1] < bounds[2])
        pieces = pieces.when(
            (F.col("form") == form) & is_valid, _build_piece_table(reordered)
        )
    with_pieces = with_offsets.withColumn("pieces", evaluate_once(pieces))
    restored = render_pieces(F.col("pieces"), output, config)
    return unpack_columns(
        with_pieces, restored_pieces=F.col("pieces"), restored=restored
    )


def render_pieces(
    pieces: Column, text: Column, config: InfillingConfig = DEFAULT_INFILLING
) -> Column:
    """Render a piece table over ``text`` as a string, or return null if the table is null."""

    def render_piece(piece: Column) -> Column:
        buffer = F.when(piece["is_sentinel"], F.lit(config.buffer)).otherwise(
            utf8_bytes(text)
        )
        return F.substring(buffer, piece["start"] + 1, piece["length"]).cast("string")

    segments = (
        render_piece(F.get(pieces, i))
        for i in range(max(map(len, FIM_LAYOUTS.values())))
    )
    return F.when(pieces.isNotNull(), F.concat_ws("", *segments))


def streamed_sha256(
    pieces: Column, text: Column, config: InfillingConfig = DEFAULT_INFILLING
) -> Column:
    """Return the hex SHA-256 of the ``render_pieces`` output, streamed one piece at a time."""
    sentinels = config.buffer

    def hash_pieces(table: list[dict] | None, data: bytes) -> str | None:
        if table is None:
            return None
        digest = sha256()
        for piece in table:
            buffer = memoryview(sentinels if piece["is_sentinel"] else data)
            digest.update(buffer[piece["start"] : piece["start"] + piece["length"]])
        return digest.hexdigest()

    return apply_arrow_udf(hash_pieces, "string", pieces, utf8_bytes(text))


def _digest_uint32(index: int) -> Column:
    """Return the digest's 32-bit word at ``index`` as an unsigned integer."""
    return F.conv(F.substring("digest", 8 * index + 1, 8), 16, 10).cast("long")


def _sentinel_pieces(config: InfillingConfig) -> list[_Piece]:
    sizes = [len(sentinel.encode()) for sentinel in config.sentinels]
    return [
        _Piece(sum(sizes[:i]), size, is_sentinel=True) for i, size in enumerate(sizes)
    ]


def _build_piece_table(pieces: list[_Piece]) -> Column:
    def to_struct(piece: _Piece) -> Column:
        return F.struct(
            *(F.lit(value).alias(name) for name, value in piece._asdict().items())
        )

    return F.array(*map(to_struct, pieces))
