"""Classify URLs by site rules, falling back to a weighted vocabulary when no rule matches."""

from collections.abc import Sequence
from itertools import groupby
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourahead.llm.frames import pack_columns, unpack_columns
from hourahead.llm.url_terms import (
    BOUNDARIES,
    DEFAULT_VOCABULARY,
    STRICT_WEIGHT,
    UrlVocabulary,
)
from hourahead.llm.words import apply_arrow_udf
from hourahead.session import BROADCAST_ROWS

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The greatest struct takes precedence, so "block" beats "allow" when the lengths tie.
_RANKED_RULE_SCHEMA = (
    "struct<length int, host_length int, verdict string, name string, path string>"
)


class SiteRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    return F.translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _extract_url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: UrlVocabulary = DEFAULT_VOCABULARY,
    url_col: str = "url",
) -> DataFrame:
    """Add or replace the columns host, path, rule, verdict, strict_terms and soft_terms.

    The longest matching rule sets the verdict, with ties going to the longer host and then to
    "block". If no rule matches, ``rule`` is null and the vocabulary is used. Terms are matched in
    one Aho-Corasick pass over the whole percent-decoded, lowercased URL, which is the only step
    that runs in Python. Each term counts at most once and must satisfy its boundary type, so
    ``sex`` does not match ``essex`` but ``casino`` matches ``casinos``.

    A URL that is null or lacks ``://`` has an empty host and path, and null URLs are allowed. Rows
    are classified independently, so duplicates, other nulls and empty input need no special
    handling. Pages are shuffled only if there are too many rules to broadcast.
    """
    automaton = ahocorasick.Automaton()
    for text, weight, boundary in vocabulary.terms:
        automaton.add_word(text.lower(), (text.lower(), weight, *BOUNDARIES[boundary]))
    automaton.make_automaton()
    broadcast_automaton = pages.sparkSession.sparkContext.broadcast(automaton)

    def find_terms(url: str) -> tuple[list[str], list[str], float]:
        matches = _match_bounded_terms(broadcast_automaton.value, unquote(url).lower())
        soft_weights = {
            term: weight for term, weight in matches if weight != STRICT_WEIGHT
        }
        return (
            [term for term, weight in matches if weight == STRICT_WEIGHT],
            list(soft_weights),
            sum(soft_weights.values()),
        )

    clean_url = F.make_valid_utf8(F.coalesce(F.col(url_col), F.lit("")))
    parsed_urls = pack_columns(
        pages, address=clean_url, host=url_host(clean_url), path=url_path(clean_url)
    )
    match_schema = "strict array<string>, soft array<string>, weight double"
    term_matches = apply_arrow_udf(find_terms, match_schema, F.col("address"))
    with_matches = _with_longest_rule(parsed_urls, rules).withColumn(
        "found", term_matches
    )
    reaches_soft_limit = (F.size("found.soft") > 1) & (
        F.col("found.weight") >= vocabulary.soft_limit
    )
    term_verdict = F.when(
        (F.size("found.strict") > 0) | reaches_soft_limit, "block"
    ).otherwise("allow")
    return unpack_columns(
        with_matches,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("longest.name"),
        verdict=F.coalesce("longest.verdict", term_verdict),
        strict_terms=F.col("found.strict"),
        soft_terms=F.col("found.soft"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)


def _match_bounded_terms(
    automaton: ahocorasick.Automaton, url: str
) -> list[tuple[str, float]]:
    """Return the sorted, distinct (term, weight) matches that satisfy their boundary type."""
    padded, matches = f" {url} ", set()
    for end_index, entry in automaton.iter(url) if len(automaton) else ():
        term, weight, allow_letter_before, allow_letter_after = entry
        prev_char = padded[end_index + 1 - len(term)]
        next_char = padded[end_index + 2]
        if (allow_letter_before or not prev_char.isalpha()) and (
            allow_letter_after or not next_char.isalpha()
        ):
            matches.add((term, weight))
    return sorted(matches)


def _with_longest_rule(parsed_urls: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Add the ``longest`` matching rule, using one join per rule host depth (number of labels)."""
    sites_by_depth: dict[int, list[dict]] = {}
    for site, site_rules in groupby(
        sorted(rules, key=lambda rule: rule.host), lambda rule: rule.host
    ):
        named_rules = ((verdict, site + path, path) for verdict, _, path in site_rules)
        ranked_rules = [
            (len(name), len(site), verdict, name, path)
            for verdict, name, path in named_rules
        ]
        sites_by_depth.setdefault(site.count(".") + 1, []).append(
            {"site": site, "rules": ranked_rules}
        )

    lookup_schema = to_arrow_schema(
        StructType.fromDDL(f"site string, rules array<{_RANKED_RULE_SCHEMA}>")
    )
    with_rule = parsed_urls.withColumn("longest", F.lit(None).cast(_RANKED_RULE_SCHEMA))
    for depth, sites in sites_by_depth.items():
        rule_lookup = parsed_urls.sparkSession.createDataFrame(
            pa.Table.from_pylist(sites, lookup_schema)
        )
        rule_lookup = (
            F.broadcast(rule_lookup) if len(rules) <= BROADCAST_ROWS else rule_lookup
        )
        with_join_key = with_rule.withColumn(
            "site", F.substring_index("host", ".", -depth)
        )
        matching_rules = F.filter(
            "rules", lambda rule: F.col("path").startswith(rule["path"])
        )
        longest_rule = F.greatest("longest", F.array_max(matching_rules)).alias(
            "longest"
        )
        with_rule = with_join_key.join(rule_lookup, "site", "left").select(
            *parsed_urls.columns, longest_rule
        )
    return with_rule
