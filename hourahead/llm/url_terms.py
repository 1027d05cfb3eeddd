"""Weighted blocklist vocabularies for URL filtering."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

# A single term with this weight is enough to block a URL.
STRICT_WEIGHT = math.inf

# Boundary type -> (letter allowed directly before the term, letter allowed directly after it).
BOUNDARIES = {"word": (False, False), "start": (False, True), "anywhere": (True, True)}

# The vocabulary is broadcast to every executor and takes a few hundred MB at this size.
MAX_TERMS = 1_000_000


class Term(NamedTuple):
    text: str
    weight: float
    boundary: str = "word"


@dataclass(frozen=True)
class UrlVocabulary:
    """Weighted terms for blocking URLs.

    A URL is blocked by one strict term, or by multiple soft terms totalling at least ``soft_limit``.
    """

    terms: Sequence[Term]
    soft_limit: float = 2.0

    def __post_init__(self):
        if len(self.terms) > MAX_TERMS:
            raise ValueError(f"A vocabulary has at most {MAX_TERMS} terms.")
        for term in self.terms:
            if (
                len(term.text) < 3
                or not term.weight > 0
                or term.boundary not in BOUNDARIES
            ):
                raise ValueError(
                    f"{term} needs three characters, a weight and a known boundary."
                )

    @classmethod
    def from_table(cls, terms: DataFrame, soft_limit: float = 2.0) -> "UrlVocabulary":
        """Load a vocabulary from the columns term, weight (null: strict) and boundary (null: word)."""
        non_null_terms = terms.selectExpr("term", "double(weight)", "boundary").dropna(
            subset="term"
        )
        with_defaults = non_null_terms.fillna(
            {"weight": STRICT_WEIGHT, "boundary": "word"}
        )
        return cls(
            sorted(Term(*row) for row in with_defaults.take(MAX_TERMS + 1)), soft_limit
        )


def _make_terms(weight: float, boundary: str, texts: str) -> list[Term]:
    return [Term(text, weight, boundary) for text in texts.split()]


# Terms for adult, gambling, pharma, piracy, counterfeit and loan sites, in English, German, Spanish
# and French. Terms with more benign uses have lower weights and stricter boundaries.
DEFAULT_VOCABULARY = UrlVocabulary(
    [
        *_make_terms(
            STRICT_WEIGHT, "anywhere", "camgirl gangbang hentai livesex sexcam sexchat"
        ),
        *_make_terms(
            STRICT_WEIGHT,
            "anywhere",
            "casinoonline livecasino onlinecasino spielautomaten",
        ),
        *_make_terms(
            STRICT_WEIGHT,
            "start",
            "porn xxx casino sportsbook sportwetten tragamonedas tragaperras",
        ),
        *_make_terms(STRICT_WEIGHT, "start", "kamagra levitra viagra warez paydayloan"),
        *_make_terms(STRICT_WEIGHT, "word", "bdsm milf cialis"),
        *_make_terms(1.5, "start", "erotic erotik erotique escort fetish nude nsfw"),
        *_make_terms(
            1.5, "start", "apuestas baccarat betting blackjack gambling jackpot poker"
        ),
        *_make_terms(
            1.5, "start", "roulette keygen nulled phentermine tramadol xanax payday"
        ),
        *_make_terms(1.5, "word", "bets wetten pills pillen pilules pastillas"),
        *_make_terms(
            1.0, "word", "adult naked nackt desnudas sex sexe sexo sexy hookup webcams"
        ),
        *_make_terms(1.0, "word", "bet bingo lottery odds slots spins wager"),
        *_make_terms(
            1.0,
            "word",
            "crack cracked serials torrent torrents counterfeit replica replicas",
        ),
        *_make_terms(1.0, "word", "pharmacy steroids forex giveaway backlinks"),
        *_make_terms(
            0.5, "word", "bonus buy cheap billig barato discount free gratis gratuit"
        ),
        *_make_terms(0.5, "word", "girls hot instant loans prize unlimited"),
    ]
)
