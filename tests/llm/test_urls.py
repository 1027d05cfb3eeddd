"""Tests for URL classification by site rules and vocabulary terms. All URLs are synthetic."""

import re
from urllib.parse import unquote

import pytest

from hourahead.llm import queries, recipes
from hourahead.llm.url_terms import (
    DEFAULT_VOCABULARY,
    STRICT_WEIGHT,
    Term,
    UrlVocabulary,
)
from hourahead.llm.urls import SiteRule, classify_urls
from tests.compare import assert_rows
from tests.llm.corpora import (
    get_executed_plan,
    sample_dir,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

# url, host, path, rule, verdict
CASES = [
    ("https://a.com/", "a.com", "/", "com/", "allow"),
    ("https://a.com", "a.com", "", None, "allow"),
    ("http://casino.a.com/x", "casino.a.com", "/x", "com/", "allow"),
    (
        "http://Example.COM/en/1?x=/y#z",
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("ftp://net/fr/", "net", "/fr/", "net/fr/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("http://a.net?next=http://b.net/es/", "a.net", "", None, "allow"),
    ("x\n://ÉA.org/a\nb#c", "Éa.org", "/a\nb", None, "allow"),
    ("a.com/en/", "", "", None, "allow"),
    ("casino", "", "", None, "block"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://" + "a." * 50_000 + "com/", "a." * 50_000 + "com", "/", "com/", "allow"),
]

# path, verdict, strict terms, soft terms
TERM_CASES = [
    ("CASINO24", "block", ["casino"], []),
    ("c%61sino", "block", ["casino"], []),
    ("casinos", "block", ["casino"], []),
    ("bestonlinecasinos", "block", ["onlinecasino"], []),
    ("occasino/specialist/milford", "allow", [], []),
    ("x-ray/fast-track", "allow", [], []),
    ("?x=1&track=2", "allow", [], []),
    ("essex/freedom/roads", "allow", [], []),
    ("pills/pills/pills", "allow", [], ["pills"]),
    ("cheap-pills", "block", [], ["cheap", "pills"]),
    ("cheap-loans", "allow", [], ["cheap", "loans"]),
    ("?cheap=loans&free=prize", "block", [], ["cheap", "free", "loans", "prize"]),
]


def test_parses_host_and_path_and_applies_site_rules(spark):
    pages = add_conflicting_columns(
        table(spark, "url string", CASES), "host", "Verdict", "found"
    )
    classified = classify_urls(pages, recipes.SITE_RULES)
    assert_rows(classified.select("url", "host", "path", "rule", "verdict"), CASES)
    assert classified.first()["found"] == "mine"


def test_blocks_on_one_strict_or_multiple_soft_terms(spark):
    cases = [(f"http://a.org/{path}", *expected) for path, *expected in TERM_CASES]
    classified = classify_urls(table(spark, "url string", cases))
    assert_rows(
        classified.select("url", "verdict", "strict_terms", "soft_terms"), cases
    )


def test_block_rule_wins_ties_and_empty_vocabulary_blocks_nothing(spark):
    rules = [SiteRule("allow", "a.org", "/"), SiteRule("block", "a.org", "/")]
    pages = table(spark, "url string", [("http://a.org/",), ("http://casino.org/",)])
    classified = classify_urls(pages, rules, UrlVocabulary([]))
    assert_rows(
        classified.select("host", "verdict"),
        [("a.org", "block"), ("casino.org", "allow")],
    )


def test_handles_empty_input(spark):
    assert classify_urls(table(spark, "url string", [])).collect() == []


def test_loads_vocabulary_from_csv(spark, tmp_path):
    lines = ["term,weight,boundary", "Scam,,anywhere", "win,1,", "big,1.5,start"]
    (tmp_path / "terms.csv").write_text("\n".join(lines))
    vocabulary = UrlVocabulary.from_table(
        spark.read.csv(str(tmp_path / "terms.csv"), header=True)
    )
    cases = [("noscams", "block"), ("win/bigger", "block"), ("winter/big", "allow")]
    classified = classify_urls(table(spark, "url string", cases), vocabulary=vocabulary)
    assert_rows(classified.select("url", "verdict"), cases)
    with pytest.raises(ValueError, match="three characters"):
        UrlVocabulary([Term("x", 1.0)])


def reference_verdict(url: str | None) -> tuple:
    """Return (host, path, rule, verdict) by checking every rule and term."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in recipes.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    tokens = re.findall(r"[^\W\d_]+", unquote(url or "").lower())
    matchers = {
        "word": str.__eq__,
        "start": str.startswith,
        "anywhere": str.__contains__,
    }
    weights = [
        weight
        for term, weight, boundary in DEFAULT_VOCABULARY.terms
        if any(matchers[boundary](token, term) for token in tokens)
    ]
    is_blocked = STRICT_WEIGHT in weights or (len(weights) > 1 and sum(weights) >= 2)
    term_result = None, "block" if is_blocked else "allow"
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=term_result),
    )


def test_sample_page_verdicts_match_reference_without_shuffle(spark):
    classified = queries.url_verdicts(spark, sample_dir("sf0.1"))
    assert (
        "partitioning" not in get_executed_plan(classified)
        and get_executed_plan(classified).count("find_terms(") == 1
    )
    expected = [
        (page_id, *reference_verdict(url))
        for page_id, url, _ in read_sample_rows("pages", "sf0.1")
    ]
    assert_rows(
        classified.select("page_id", "host", "path", "rule", "verdict"), expected
    )
    assert [reference_verdict(url) for url, *_ in CASES] == [case[1:] for case in CASES]
