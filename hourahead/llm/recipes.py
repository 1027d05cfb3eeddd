"""Configuration for the predefined corpus jobs."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.llm.bpe import Vocabulary
from hourahead.llm.mixing import MixtureLevel, MixtureConfig
from hourahead.llm.tokenising import Tokenising
from hourahead.llm.urls import SiteRule
from hourahead.llm.words import split_words

N_SHARDS = 40

# Token id appended to each document in a packed sequence.
END_ID = 1

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)

# Sources by domain. Unlisted sources default to the general "web" domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10", "src11"),
}

MIXTURE = MixtureConfig(
    levels=(
        MixtureLevel(
            "domain", {"web": 0.45, "books": 0.25, "news": 0.2, "forums": 0.1}
        ),
        MixtureLevel(
            "lang", {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}, default=0.05
        ),
        MixtureLevel("source", {"src0": 4.0}),
    ),
    corpus_share=0.8,
    max_epochs=2.0,
    seed=42,
)


def with_domain_and_token_count(docs: DataFrame) -> DataFrame:
    """Add the columns that ``MIXTURE`` requires: domain (from source) and n_tokens (word count)."""
    domain: Column = F.lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    n_tokens = F.size(split_words(F.col("text"))).cast("long")
    return docs.withColumns({"domain": domain, "n_tokens": n_tokens})


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level vocabulary from ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def load_word_tokenising(tokenizer_dir: str | None = None) -> Tokenising:
    """Load the 49,000-token word-level tokenizer from ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Tokenising.from_file(path, END_ID, by_word=True)
