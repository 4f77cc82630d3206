"""Detect and redact secrets using regex patterns and formats learned from labelled credentials.

Three regex patterns detect the obvious secrets. In addition, a probabilistic automaton is
inferred for each kind of labelled credential and used to score every long token in the corpus.
A token is classified as a secret if it is about as likely under a format as that format's training
examples, and far more likely than under a background model of ordinary corpus tokens. Keys seen
after ``token =`` therefore teach the model to detect similar keys that appear without context.

Span offsets are in code points, with ``end`` exclusive. Null text is treated as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, length, row_number, when, xxhash64

from tallyhouse.llm.automata import Automaton, infer_automaton, log_likelihood
from tallyhouse.llm.batches import as_bytes, map_slices, map_texts
from tallyhouse.llm.columns import coalesce_empty
from tallyhouse.storage.scratch import scratch_copy

# Regex and minimum length per kind: a value assigned to a sensitive name, a cloud access key id,
# and a long hex string. The secret is the last capture group, if it meets the minimum length.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# A token of 16 or more credential characters, allowing only interior dots and trailing padding.
TOKEN_PATTERN = r"([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2})"
CANDIDATE, LEARNED = "candidate", "learned"

MIN_EXAMPLES = 8
MAX_EXAMPLE_LENGTH = 512
MIN_LOG_ODDS = 12.0
# How far a secret may score below the least likely example, in log-probability per character.
LOG_LIKELIHOOD_TOLERANCE = 0.15

_PATTERNS_WITH_CANDIDATES = {**PATTERNS, CANDIDATE: (TOKEN_PATTERN, 16)}
_ASCII_SIZE = 128
_TOKEN_TRANSLATION_TABLE = re.sub(rb"[^A-Za-z0-9+/_.=-]", b"\0", bytes(range(256)))
_TRAINING_STATS_SCHEMA = pa.schema(
    {"kind": pa.string(), "value": pa.string(), "pair": pa.int64(), "count": pa.int64()}
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "log_odds": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    log_odds: float | None = None


class SecretFormat(NamedTuple):
    automaton: Automaton
    lengths: range
    least_per_character: float


@dataclass(frozen=True)
class SecretModel:
    """Learned ``formats`` by kind, plus ``background`` character bigram log-probabilities for
    ordinary tokens, where character 0 marks a token boundary.
    """

    formats: dict[str, SecretFormat]
    background: np.ndarray

    def log_odds(self, token: str) -> float:
        """Return the token's log odds under the best-fitting format versus the background model."""
        scores = [
            score
            for automaton, lengths, min_per_char in self.formats.values()
            if len(token) in lengths
            and (score := log_likelihood(automaton, token)) >= min_per_char * len(token)
        ]
        return (
            max(scores) - self.background[_encode_char_bigrams([token.encode()])].sum()
            if scores
            else -np.inf
        )


def fit_secret_model(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    examples_per_kind: int = 500,
    max_examples: int = 20_000,
) -> SecretModel:
    """Learn secret formats from the regex matches in ``docs`` and the optional ``credentials``.

    ``credentials`` has the columns ``kind`` and ``value``. Examples are deduplicated; nulls and
    values that don't match ``TOKEN_PATTERN`` are ignored. Up to ``examples_per_kind`` are sampled
    by hash, capped at ``max_examples`` in total. Kinds with fewer than ``MIN_EXAMPLES`` are
    skipped. The background model is fitted on the full corpus.
    """
    texts = docs.select(coalesce_empty("text").alias("text"))
    training_stats = map_slices(
        texts,
        _extract_training_stats,
        "kind string, value string, pair long, count long",
    )
    with scratch_copy(docs.sparkSession, training_stats) as stored_stats:
        labelled = stored_stats.select("kind", "value")
        if credentials is not None:
            labelled = labelled.union(credentials.select("kind", "value"))
        sample_window = Window.partitionBy("kind").orderBy(xxhash64("value"), "value")
        examples = (
            labelled.dropna()
            .filter(
                (length("value") <= MAX_EXAMPLE_LENGTH)
                & col("value").rlike(rf"^{TOKEN_PATTERN}\z")
            )
            .distinct()
            .withColumn("draw", row_number().over(sample_window))
            .filter(col("draw") <= examples_per_kind)
            .orderBy("draw", "kind")
            .limit(max_examples)
        )
        examples_by_kind: dict[str, list[str]] = {}
        for kind, value, _ in examples.collect():
            examples_by_kind.setdefault(kind, []).append(value)
        background = _fit_background_model(stored_stats.dropna(subset="pair"))
    formats = {
        kind: _fit_format(values)
        for kind, values in examples_by_kind.items()
        if len(values) >= MIN_EXAMPLES
    }
    return SecretModel(formats, background)


def secret_spans(
    text: Column | str, model: SecretModel, whole_matches: bool = False
) -> Column:
    """Return an array of all ``(kind, start, end, log_odds)`` spans in a text, sorted by start.

    The patterns and the learned formats match independently, so spans may overlap. Ties follow the
    order of ``PATTERNS``, then ``LEARNED``. Only learned spans have ``log_odds``. A span covers
    only the secret; with ``whole_matches``, an assignment's span starts at the assigned name.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        scanned = _scan(texts, whole_matches=whole_matches)
        return pa.array(
            [_score_matches(text, matches, model) for text, matches in scanned],
            _SPANS_TYPE,
        )

    return map_texts(text, detect_spans, _SPANS_TYPE)


def scan_secrets(
    docs: DataFrame, model: SecretModel, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row, without exposing the secret values.

    Duplicate rows and null ids are scanned normally, other columns are ignored, and empty input
    produces an empty result. Requires no shuffle.
    """
    return docs.select(
        "doc_id", secret_spans("text", model, whole_matches).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, marker: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, merging overlapping spans.

    All rows and other columns are preserved, and null text stays null.
    """

    def redact(text: str, matches: list[Span]) -> str:
        parts, cursor = [], 0
        for span in _score_matches(text, matches, model):
            if span.start >= cursor:
                parts += text[cursor : span.start], marker
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [redact(text, matches) for text, matches in _scan(texts)], pa.string()
        )

    redacted = map_texts("text", redact_batch, pa.string())
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def _scan(
    texts: pa.Array,
    patterns: dict = _PATTERNS_WITH_CANDIDATES,
    whole_matches: bool = False,
) -> list[tuple[str, list[Span]]]:
    """Return each text with its regex matches, grouped by kind."""
    scanned = [(text, []) for text in texts.to_pylist()]
    for kind, (pattern, min_length) in patterns.items():
        compiled = re.compile(pattern, re.ASCII)
        # Prefilter with Arrow, which finds matching texts quickly but doesn't return offsets.
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            text, spans = scanned[index]
            spans += [
                Span(kind, *match.span(0 if whole_matches else compiled.groups))
                for match in compiled.finditer(text)
                if len(match[compiled.groups]) >= min_length
            ]
    return scanned


def _score_matches(text: str, matches: list[Span], model: SecretModel) -> list[Span]:
    spans = []
    for span in matches:
        if span.kind != CANDIDATE:
            spans.append(span)
        elif (log_odds := model.log_odds(text[span.start : span.end])) >= MIN_LOG_ODDS:
            spans.append(Span(LEARNED, span.start, span.end, log_odds))
    return sorted(spans, key=lambda span: span.start)


def _fit_format(examples: list[str]) -> SecretFormat:
    automaton = infer_automaton(examples)
    lengths = range(min(map(len, examples)), max(map(len, examples)) + 1)
    min_per_char = min(
        log_likelihood(automaton, example) / len(example) for example in examples
    )
    return SecretFormat(automaton, lengths, min_per_char - LOG_LIKELIHOOD_TOLERANCE)


def _encode_char_bigrams(texts: list[bytes]) -> np.ndarray:
    """Encode each character bigram as an integer, mapping non-token characters to 0."""
    characters = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_TOKEN_TRANSLATION_TABLE), np.uint8
    )
    return characters[:-1].astype(np.uint16) * _ASCII_SIZE + characters[1:]


def _extract_training_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract regex-labelled values and character bigram counts in a single pass."""
    counts = np.zeros(_ASCII_SIZE**2, np.int64)
    for texts in (batch["text"] for batch in batches):
        counts += np.bincount(
            _encode_char_bigrams(as_bytes(texts)), minlength=len(counts)
        )
        labelled = [
            {"kind": span.kind, "value": text[span.start : span.end]}
            for text, spans in _scan(texts, PATTERNS)
            for span in spans
        ]
        yield pa.RecordBatch.from_pylist(labelled, _TRAINING_STATS_SCHEMA)
    bigram_rows = [
        {"pair": bigram, "count": count}
        for bigram, count in enumerate(counts.tolist())
        if count
    ]
    yield pa.RecordBatch.from_pylist(bigram_rows, _TRAINING_STATS_SCHEMA)


def _fit_background_model(bigram_counts: DataFrame) -> np.ndarray:
    counts = np.full(_ASCII_SIZE**2, 0.1)
    # Skip bigram 0, which only occurs between tokens.
    for bigram, total in (
        bigram_counts.filter("pair > 0").groupBy("pair").sum("count").collect()
    ):
        counts[bigram] += total
    transitions = counts.reshape(_ASCII_SIZE, _ASCII_SIZE)
    return np.log(transitions / transitions.sum(axis=1, keepdims=True)).ravel()
