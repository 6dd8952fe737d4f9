"""URL filtering by site rules, falling back to a weighted vocabulary when no rule matches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    translate,
    when,
)

from chartlab.llm.tables import PAGES
from chartlab.llm.terms import TermMatcher
from chartlab.llm.texts import map_texts
from chartlab.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

# Terms typical of adult, gambling, drug-selling and piracy sites. A single match blocks a URL.
STRICT_TERMS = (
    *"hentai porn porno sexcam xxx".split(),
    *"casino casinos sportsbook".split(),
    *"cialis levitra viagra".split(),
    *"keygen warez".split(),
)

# Weights of terms that are common on such sites and link farms but also appear on legitimate ones.
SOFT_TERM_WEIGHTS = {
    **dict.fromkeys(
        "adult bet bets betting escort jackpot nude pills poker slots".split(), 0.7
    ),
    **dict.fromkeys(
        "ads backlinks crack dating loans payday replica sex spam".split(), 0.7
    ),
    **dict.fromkeys("bonus cam cash cheap click hot pharmacy prize win".split(), 0.4),
    **dict.fromkeys("buy deals discount farm free live online track x".split(), 0.3),
}


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str


class UrlVocabulary(NamedTuple):
    """Terms that block a URL: one strict term, or multiple soft terms reaching ``soft_limit``."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = SOFT_TERM_WEIGHTS
    soft_limit: float = 1.0


SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HITS_SCHEMA = "struct<strict_terms: array<string>, soft_terms: array<string>, soft_weight: double>"


def extract_url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns derived from ``url``.

    The longest matching rule applies, and block rules win ties. If no rule matches, the verdict
    comes from the vocabulary, based on ``strict_terms``, ``soft_terms`` and ``soft_weight``, which
    are also added. Each term counts once and matches anywhere in the percent-decoded URL where it
    is not adjacent to a letter.

    A URL that is null or has no ``://`` gets an empty host and path. Null URLs are allowed.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    rule_names = [
        when(_matches_rule(rule), rule.host + rule.path) for rule in sorted_rules
    ]
    rule_verdicts = [when(_matches_rule(rule), rule.verdict) for rule in sorted_rules]

    hits = col("verdict")
    reaches_soft_limit = (size(hits.soft_terms) > 1) & (
        hits.soft_weight >= vocabulary.soft_limit
    )
    vocabulary_verdict = when(
        (size(hits.strict_terms) > 0) | reaches_soft_limit, BLOCK
    ).otherwise(ALLOW)
    term_matches = map_texts(
        partial(_find_terms, vocabulary=vocabulary), _HITS_SCHEMA, "url"
    )
    parsed = pages.withColumns(
        {
            "host": extract_url_host("url"),
            "path": extract_url_path("url"),
            "verdict": term_matches,
        }
    )
    return parsed.withColumns(
        {
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(*rule_verdicts, vocabulary_verdict),
            **{
                name: hits[name]
                for name in ("strict_terms", "soft_terms", "soft_weight")
            },
        }
    )


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to term matching."""
    classified = classify_urls(
        read_table(spark, data_dir, PAGES).select("page_id", "url"), SITE_RULES
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        size("strict_terms").alias("n_strict"),
        size("soft_terms").alias("n_soft"),
        "soft_weight",
    )


def _matches_rule(rule: SiteRule) -> Column:
    matches_host = concat(lit("."), "host").endswith(f".{rule.host}")
    return matches_host & col("path").startswith(rule.path)


def _find_terms(urls: Sequence[bytes], vocabulary: UrlVocabulary) -> pa.Array:
    matcher = TermMatcher([*vocabulary.strict, *vocabulary.soft], str.isalpha)
    strict_terms, hits = set(vocabulary.strict), []
    for url in urls:
        terms = {term for _, _, term in matcher.find(unquote(url).lower())}
        soft_terms = sorted(terms - strict_terms)
        soft_weight = round(sum(vocabulary.soft[term] for term in soft_terms), 9)
        hits.append((sorted(terms & strict_terms), soft_terms, soft_weight))
    string_list_type = pa.list_(pa.string())
    fields = {
        "strict_terms": string_list_type,
        "soft_terms": string_list_type,
        "soft_weight": pa.float64(),
    }
    return pa.array(hits, pa.struct(fields))
