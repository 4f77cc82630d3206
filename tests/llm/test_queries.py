"""Tests for the built-in LLM queries against the sample tables."""

import hashlib
import re
import zlib
from collections import Counter
from urllib.parse import urlsplit

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import queries
from tallyhouse.llm.urls import WEB_SPAM
from tests.compare import assert_rows, create_df
from tests.llm.corpus import DOCUMENT_SCHEMA, collect_by_id
from tests.llm.test_decontamination import reference_contamination


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 1, 3),
    ],
)
def test_held_out_recall_is_high_for_both_classes(
    spark, large_sample_feeds, query, label, fold, folds
):
    labels = queries.read_table(spark, large_sample_feeds, "labels").collect()

    scores = collect_by_id(query(spark, large_sample_feeds))

    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % folds == fold)
        for n, row in scores.items()
    )
    for label_value in (0, 1):
        class_scores = [
            scores[row.doc_id] for row in labels if row[label] == label_value
        ]
        correct = [row.predicted == label_value for row in class_scores if row.held_out]
        assert sum(correct) >= 0.9 * len(correct)


def test_simhash_groups_match_brute_force(spark, sample_feeds, tmp_path):
    def compute_fingerprint(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 2, 1) if words else 0)
        hash_bits = [
            f"{xxh64_intdigest(b' '.join(words[n : n + 3]), 42):064b}" for n in starts
        ]
        majority_bits = "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        )
        return int(majority_bits or "0", 2)

    docs = (
        queries.read_table(spark, sample_feeds, "documents")
        .select("doc_id", "text")
        .collect()
    )
    # Add synthetic near-duplicates, since those in the sample differ by more than three bits.
    docs += [(-1 - doc_id, f"{text} again") for doc_id, text in docs[:100]]
    create_df(spark, DOCUMENT_SCHEMA, docs).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints, groups = {
        doc_id: compute_fingerprint(text) for doc_id, text in docs
    }, []
    for doc_id, fingerprint in fingerprints.items():
        matches = [
            group
            for group in groups
            if any((fingerprints[n] ^ fingerprint).bit_count() <= 3 for n in group)
        ]
        groups = [group for group in groups if group not in matches] + [
            {doc_id}.union(*matches)
        ]

    assert len(groups) < len(set(fingerprints.values()))
    assert_rows(
        queries.simhash_groups(spark, str(tmp_path)),
        [
            (n, f"{fingerprints[n]:016x}", min(group), len(group))
            for group in groups
            for n in group
        ],
    )


def test_curriculum_mix_meets_targets_after_redistributing_capped_budget(
    spark, sample_feeds
):
    docs = queries.read_table(spark, sample_feeds, "documents").collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in docs:
        source_sizes[row.source] += len((row.text or "").encode().split())
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(source_sizes))
    }
    capped_targets = {}
    for _ in source_sizes:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped_targets
        )
        budget_per_weight = (
            1.5 * source_sizes.total() - sum(capped_targets.values())
        ) / uncapped_weight
        capped_targets = {
            s: 2 * size
            for s, size in source_sizes.items()
            if budget_per_weight * weights[s] > 2 * size
        }

    plan = queries.curriculum_mix(spark, sample_feeds).collect()

    for row in plan:
        sampled_sizes[row.source] += row.taken
    max_doc_sizes = {
        row.source: row.size for row in sorted(plan, key=lambda row: row.size)
    }
    assert capped_targets and len(plan) == len(docs)
    for row in plan:
        assert row.source_size == source_sizes[row.source] and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        assert row.target == pytest.approx(
            capped_targets.get(row.source, budget_per_weight * weights[row.source])
        )
        assert (
            abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )


def test_url_verdicts_use_longest_matching_rule_with_vocabulary_fallback(
    spark, sample_feeds
):
    def classify_by_vocabulary(url):
        words = set(re.findall("[a-z]+", url.lower()))
        soft_weights = [
            weight for term, weight in WEB_SPAM.soft.items() if term in words
        ]
        is_spam = words.intersection(WEB_SPAM.strict) or (
            len(soft_weights) >= 2 and sum(soft_weights) >= 1.5
        )
        return "block" if is_spam else "allow"

    pages = queries.read_table(spark, sample_feeds, "pages").collect()

    verdicts = collect_by_id(queries.url_verdicts(spark, sample_feeds), "page_id")

    for page in pages:
        url, actual = urlsplit(page.url), verdicts[page.page_id]
        matching_rules = {
            host + path: verdict
            for verdict, host, path in queries.URL_RULES
            if f".{url.netloc.lower()}".endswith(f".{host}")
            and url.path.startswith(path)
        }
        assert (actual.host, actual.path) == (url.netloc.lower(), url.path)
        assert actual.rule == max(matching_rules, key=len, default=None)
        assert actual.verdict == matching_rules.get(
            actual.rule, classify_by_vocabulary(page.url)
        )


def test_benchmark_overlap_matches_brute_force(spark, sample_feeds):
    docs = (
        queries.read_table(spark, sample_feeds, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = queries.read_table(spark, sample_feeds, "benchmark").collect()

    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    assert_rows(
        queries.benchmark_overlap(spark, sample_feeds),
        [
            (
                doc_id,
                word_count,
                hit_count,
                len(matched_ids),
                hash_item_ids(matched_ids),
                hit_count > 0,
            )
            for doc_id, word_count, hit_count, matched_ids in reference_contamination(
                docs, items
            )
        ],
    )


def test_learned_secret_formats_match_patterns_and_ignore_prose(spark, sample_feeds):
    findings = queries.secrets_found(spark, sample_feeds).collect()

    assert any(row.n_learned for row in findings)
    for row in findings:
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("learned")
        )
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert row.n_learned == row.n_hex


def test_secret_spans_cover_full_matches(spark, tmp_path):
    # These are fake credentials for testing.
    hex_key = "0123456789ab" * 2
    access_key = "AKIA" + "X" * 16
    cases = {
        None: "",
        "password=short": "",
        "é password=abcdef": "assign:2:17",
        f'😀 ToKeN\' : "{hex_key}"': "assign:2:36,hex:12:36",
        f"{access_key} apikey={access_key}": "access:0:20,assign:21:48,access:28:48",
    }
    docs_df = create_df(spark, DOCUMENT_SCHEMA, list(enumerate(cases)))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    findings = collect_by_id(queries.secrets_found(spark, str(tmp_path)))

    for doc_id, spans in enumerate(cases.values()):
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        assert findings[doc_id][1:6] == (
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
