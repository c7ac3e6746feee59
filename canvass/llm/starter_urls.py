"""Synthetic labelled URLs, used as seed training data when users have no labels of their own.

URLs are generated from two keyword lists. Both classes share the same subdomains, domain suffixes
and path patterns, so the keywords are the only predictive signal.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from canvass.llm.filler import generate_pseudoword
from canvass.sources.tables import create_local_df

# Keywords for the site categories typically excluded from training corpora.
BLOCKED_KEYWORDS = {
    "gambling": "casino poker bets betting slots jackpot roulette blackjack lotto bookmaker",
    "drug shops": "pills viagra cialis steroids noprescription dietpills",
    "adult": "adult porn xxx escort camgirls nude erotic hookup",
    "piracy": "warez torrent keygen cracked nulled",
    "scams": "spam scam phishing payday giveaway replica getrich malware",
    "advertising": "ads adserver adclick popunder tracker tracking clickbait backlinks linkfarm",
}
# Keywords typical of benign sites.
BENIGN_KEYWORDS = """
    news daily journal science health history museum library school university research wiki docs forum city travel
    garden kitchen recipes music books photo design sport weather market bank shop cloud software open nature family
    energy theatre church council clinic better alphabet roads education free best online world home
""".split()

_SUBDOMAIN_PREFIXES = ("", "", "www.", "www.", "m.", "blog.", "en.", "app.")
_DOMAIN_SUFFIXES = (
    "com",
    "org",
    "net",
    "info",
    "io",
    "de",
    "fr",
    "es",
    "co.uk",
    "example.com",
    "example.org",
    "example.net",
)
_PATH_PREFIXES = (
    "",
    "/en",
    "/de",
    "/fr",
    "/es",
    "/blog",
    "/page",
    "/category",
    "/2019/05",
)


def generate_seed_urls(
    spark: SparkSession, size: int = 4000, seed: int = 42
) -> DataFrame:
    """Generate synthetic examples with ``url`` and ``blocked`` columns, a quarter of them labelled as blocked."""
    return create_local_df(
        spark, _generate_examples(random.Random(seed), size), "url string, blocked int"
    )


def _generate_examples(rng: random.Random, size: int) -> Iterator[tuple[str, int]]:
    blocked_words = " ".join(BLOCKED_KEYWORDS.values()).split()

    def sample_benign_words(count: int) -> list[str]:
        return [
            (
                rng.choice(BENIGN_KEYWORDS)
                if rng.random() < 0.5
                else generate_pseudoword(rng)
            )
            for _ in range(count)
        ]

    for i in range(size):
        is_blocked = i % 4 == 0
        domain = sample_benign_words(rng.choice((1, 2, 2, 3)))
        slug = sample_benign_words(rng.choice((0, 0, 1, 2, 3)))
        if is_blocked:
            target_words = slug if slug and rng.random() < 0.4 else domain
            target_words[rng.randrange(len(target_words))] = blocked_words[
                i // 4 % len(blocked_words)
            ]
        host = (
            rng.choice(_SUBDOMAIN_PREFIXES)
            + rng.choice(("-", "-", ".", "")).join(domain)
            + "."
            + rng.choice(_DOMAIN_SUFFIXES)
        )
        page = (
            "-".join(slug) or str(rng.randrange(10 ** rng.randint(1, 6)))
        ) + rng.choice(("", "/", ".html"))
        yield f"https://{host}{rng.choice(_PATH_PREFIXES)}/{page}", int(is_blocked)
