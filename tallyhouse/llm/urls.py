"""Classify pages by URL, using explicit allow/block rules first and then a weighted vocabulary.

A single Aho-Corasick automaton finds all terms in one pass over each URL, regardless of
vocabulary size. A term matches only when it is not adjacent to a letter, so "sussex" and
"alphabet" are not flagged. One strict term blocks a page. Soft terms also have legitimate uses,
so they block a page only when several distinct ones reach a combined weight threshold.

Rules and terms are embedded in the query plan, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.columns import ascii_lower, bind_once, coalesce_empty

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

_HITS_TYPE = pa.struct(
    {
        "strict_hits": pa.int64(),
        "soft_terms": pa.int64(),
        "soft_weight": pa.float64(),
        "terms": pa.string(),
    }
)


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Blocklist terms. Soft terms must reach both ``min_soft_terms`` and ``min_soft_weight``.

    Each distinct soft term counts once. A term listed as both strict and soft is treated as strict.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5


# Terms found in the URLs of adult, gambling, pharmacy, piracy and spam sites. Topic terms have
# weight 1. Promotional terms have weight 0.5, so two of them can't block without a topic term.
WEB_SPAM = Vocabulary(
    strict=(
        "porn",
        "porno",
        "xxx",
        "hentai",
        "camgirls",
        "viagra",
        "cialis",
        "warez",
        "keygen",
    ),
    soft={
        **dict.fromkeys(("adult", "sex", "nude", "escort", "webcam", "dating"), 1.0),
        **dict.fromkeys(
            ("casino", "poker", "slots", "bet", "bets", "betting", "jackpot"), 1.0
        ),
        **dict.fromkeys(
            ("pills", "pharmacy", "steroids", "payday", "loans", "replica"), 1.0
        ),
        **dict.fromkeys(("torrent", "crack", "spam", "ads", "popup", "backlinks"), 1.0),
        **dict.fromkeys(
            ("free", "cheap", "win", "bonus", "hot", "buy", "click", "track"), 0.5
        ),
    },
)


def classify_url(
    url: Column | str, rules: Sequence[Rule] = (), vocabulary: Vocabulary = WEB_SPAM
) -> Column:
    """Return a struct of the URL's ``host``, ``path``, ``rule``, ``verdict`` and vocabulary hits.

    The host follows the first ``://`` and is ASCII lower-cased. Host and path are empty if the URL
    is null or has no ``://``. The longest matching rule wins; ties go to the longer host, then to
    block rules. If no rule matches, the vocabulary is applied to the whole URL, percent-decoded
    and lower-cased. A null or empty URL has no hits and is allowed.

    ``strict_hits`` counts occurrences. ``soft_terms`` and ``soft_weight`` count each term once,
    and ``terms`` lists all matched terms.
    """
    hits = _vocabulary_hits(coalesce_empty(url), vocabulary)
    has_blocked_terms = (hits["strict_hits"] > 0) | (
        (hits["soft_terms"] >= vocabulary.min_soft_terms)
        & (hits["soft_weight"] >= vocabulary.min_soft_weight)
    )
    host = ascii_lower(regexp_extract(coalesce_empty(url), HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(coalesce_empty(url), HOST_AND_PATH_PATTERN, 2)
    rule = _longest_matching_rule(host, path, rules)
    return struct(
        host.alias("host"),
        path.alias("path"),
        concat(rule["host"], rule["path"]).alias("rule"),
        coalesce(
            rule["verdict"], when(has_blocked_terms, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        *(hits[field.name].alias(field.name) for field in _HITS_TYPE),
    )


def classify_pages(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary = WEB_SPAM
) -> DataFrame:
    """Return each row's ``page_id`` with the ``classify_url`` fields for its ``url``.

    Duplicate rows and null ids are classified normally, other columns are neither read nor
    returned, and empty input gives an empty result.
    """
    classified = pages.select(
        "page_id", classify_url("url", rules, vocabulary).alias("judged")
    )
    return classified.select("page_id", "judged.*")


def drop_blocked(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary = WEB_SPAM
) -> DataFrame:
    """Return the rows whose ``url`` is allowed, keeping all columns."""
    return pages.where(classify_url("url", rules, vocabulary)["verdict"] == ALLOW)


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule can only allow or block, not {sorted(invalid_verdicts)}"
        )
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict == ALLOW)
    )
    rules_array = array(
        *(struct(*map(lit, r._replace(host=r.host.lower()))) for r in sorted_rules)
    )

    def matches(rule: Column, dotted_host: Column, url_path: Column) -> Column:
        in_domain = dotted_host.endswith(concat(lit("."), rule["host"]))
        return in_domain & url_path.startswith(rule["path"])

    typed_rules = rules_array.cast(
        "array<struct<verdict:string,host:string,path:string>>"
    )
    return bind_once(
        array(concat(lit("."), host), path),
        lambda parts: get(
            F.filter(typed_rules, lambda rule: matches(rule, parts[0], parts[1])), 0
        ),
    )


def _vocabulary_hits(url: Column, vocabulary: Vocabulary) -> Column:
    strict_terms = {term.lower() for term in vocabulary.strict}
    soft_weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}

    def match_terms(
        automaton: ahocorasick.Automaton, raw_url: str
    ) -> tuple[int, int, float, str]:
        padded = f" {unquote(raw_url).lower()} "
        matches = [
            term
            for end_index, term in (
                automaton.iter(padded, 1, len(padded) - 1) if automaton else ()
            )
            if not (
                padded[end_index - len(term)].isalpha()
                or padded[end_index + 1].isalpha()
            )
        ]
        terms = sorted(set(matches))
        weights = [soft_weights[term] for term in terms if term not in strict_terms]
        return (
            sum(term in strict_terms for term in matches),
            len(weights),
            sum(weights),
            ",".join(terms),
        )

    @arrow_udf(from_arrow_type(_HITS_TYPE))
    def vocabulary_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in (*strict_terms, *soft_weights):
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            yield pa.array(
                [match_terms(automaton, raw_url) for raw_url in urls.to_pylist()],
                _HITS_TYPE,
            )

    return vocabulary_hits(url)
