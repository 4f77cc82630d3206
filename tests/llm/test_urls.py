"""Tests for URL filtering. All URLs here are fictitious."""

import random
import re

from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.urls import Rule, Vocabulary, drop_blocked, classify_pages
from tests.compare import assert_rows, create_df
from tests.llm.corpus import add_conflicting_columns


def create_pages_df(spark, urls):
    return add_conflicting_columns(
        create_df(spark, "page_id long, url string", list(enumerate(urls)))
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://A.Example.ORG/es/X?q": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/12#/x": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://xxx.example.com/fr/": ("xxx.example.com", "/fr/", "com/fr/", "allow"),
        "http://xxx.example.com/en/": ("xxx.example.com", "/en/", None, "block"),
        "x://É.test?to=http://example.com/de/": ("É.test", "", None, "allow"),
        "://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
    }

    classified_df = classify_pages(create_pages_df(spark, cases), URL_RULES)

    assert_rows(
        classified_df.select("page_id", "host", "path", "rule", "verdict"),
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )


def test_blocks_urls_with_one_strict_or_multiple_soft_terms(spark):
    allowed_urls = [
        "",
        "sussex.example/alphabet-casinos",
        "casino.example/casino",
        "free-hot.example",
    ]
    blocked_urls = [
        "a.example/%50orn",
        "CASINO4win.example",
        "a.example/" + "x/" * 500_000 + "warez",
    ]
    pages_df = create_pages_df(spark, [*allowed_urls, *allowed_urls, *blocked_urls])

    filtered_df = drop_blocked(pages_df)

    assert filtered_df.columns == pages_df.columns
    assert_rows(filtered_df.select("url"), [(url,) for url in allowed_urls * 2])


def test_hit_counts_match_per_term_regex_search(spark):
    vocabulary = Vocabulary(["aba", "b-b"], {"a": 0.5, "ab": 1, "a-b": 2, "aba": 9})
    rng = random.Random(0)
    urls = ["".join(rng.choices("aabb-1é", k=rng.randint(0, 12))) for _ in range(1000)]

    classified_df = classify_pages(create_pages_df(spark, urls), vocabulary=vocabulary)

    def reference_hits(url):
        def count_matches(term):
            return len(re.findall(f"(?<![abé])(?={term}(?![abé]))", url))

        soft_weights = [
            vocabulary.soft[term] for term in ("a", "ab", "a-b") if count_matches(term)
        ]
        return (
            sum(map(count_matches, vocabulary.strict)),
            len(soft_weights),
            sum(soft_weights),
        )

    assert_rows(
        classified_df.select("page_id", "strict_hits", "soft_terms", "soft_weight"),
        [(page_id, *reference_hits(url)) for page_id, url in enumerate(urls)],
    )


def test_tied_rules_block_and_empty_inputs_are_supported(spark):
    rules = [Rule("allow", "test"), Rule("block", "TEST")]
    empty_vocabulary = Vocabulary((), {})
    duplicates_df = create_df(
        spark, "page_id long, url string", [(None, "http://a.test/")] * 2
    )

    assert_rows(
        classify_pages(duplicates_df, rules, empty_vocabulary).select("verdict"),
        [("block",)] * 2,
    )
    assert classify_pages(create_pages_df(spark, [])).collect() == []
