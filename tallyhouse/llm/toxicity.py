"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and ordinary text.

A text's raw score is its per-word log-likelihood ratio: toxic model minus ordinary model.
Isotonic regression calibrates raw scores into probabilities. Negative ratios are clamped to 0,
because their magnitude reflects a text's language more than its tone.

Both models discount their bigram counts and back off to continuation counts (the number of
distinct words that precede a word). Toxic examples are scarce, so most n-grams appear in one
class or the other by chance. The models therefore pool the counts of rare n-grams: a rare
bigram's entire count goes to a shared backoff mass, and every other count is split by class only
to the extent that the evidence supports a difference. Evidence is measured in distinct contexts,
so duplicate texts add none. Each model's probabilities sum to 1 in every context.

Words are stemmed to their first ``STEM_CHARS`` characters, so inflections share counts in any
language. Stems are hashed into ``WORD_SLOTS`` buckets, which bounds the size of per-word tables.

The bigram table is unbounded: it grows with the labelled text, so it is estimated and stored in
Spark. Up to ``max_broadcast`` of the most frequent entries are broadcast, and the rest are joined
to the bigrams of the input texts. The broadcast cutoff does not affect scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    log,
    md5,
    shiftright,
    struct,
    unhex,
    when,
)
from xxhash import xxh32_intdigest

from tallyhouse.llm.batches import (
    BATCH_BYTES,
    as_bytes,
    map_slices,
    map_texts,
    tokenize,
)
from tallyhouse.llm.columns import coalesce_empty
from tallyhouse.llm.training import (
    MAX_LABELLED,
    Calibration,
    fit_isotonic,
    sample_labelled_texts,
)
from tallyhouse.operators.joins import join_dimension
from tallyhouse.storage.scratch import materialize, scratch_copy

THRESHOLD = 0.3
DISCOUNT = 0.75
STEM_CHARS = 6
WORD_BITS = 20
WORD_SLOTS = 2**WORD_BITS
# Bigrams that occur in fewer labelled rows than this are treated as rare.
MIN_BIGRAM_COUNT = 3
# Each broadcast bigram takes 16 bytes.
MAX_BROADCAST_BIGRAMS = 4_000_000
# Log-likelihood ratio at which an n-gram's observed class split and its prior get equal weight.
EVIDENCE_THRESHOLD = 10.0
# Words preceding a bigram are hashed into a bitmask of this size to estimate distinct contexts.
CONTEXT_BITS = 32

_FREQUENT, _SHARED, _CONTINUING = range(3)
_CLASSES = ("ordinary", "toxic")
_LOG_SUMS_TYPE = pa.struct(
    {"words": pa.int64(), **dict.fromkeys(_CLASSES, pa.float64())}
)
_OCCURRENCE_TYPE = pa.struct({"bigram": pa.int64(), "times": pa.int64()})


class BigramModels(NamedTuple):
    """Broadcast lookup tables for both models. Value columns are ordered (ordinary, toxic)."""

    bigrams: (
        np.ndarray
    )  # most frequent bigrams, sorted, ending in a sentinel above any bigram
    lifts: (
        np.ndarray
    )  # per bigram: multiplier on the backoff probability, from its own count
    backoff: np.ndarray  # per first word: weight of the continuation probabilities
    continuation: np.ndarray  # per second word: continuation probability

    def holds(self, bigrams: np.ndarray) -> np.ndarray:
        return self.bigrams[np.searchsorted(self.bigrams, bigrams)] == bigrams

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(second word | first word) for each bigram, using only the broadcast lifts."""
        index = np.searchsorted(self.bigrams, bigrams)
        lifts = np.where(
            (self.bigrams[index] == bigrams)[:, None], self.lifts[index], 1
        )
        first_words, second_words = np.divmod(bigrams, WORD_SLOTS)
        return (
            lifts.astype(np.float64)
            * self.backoff[first_words]
            * self.continuation[second_words]
        )


@dataclass(frozen=True)
class ToxicityModel:
    tables: Broadcast  # the fields of ``BigramModels``
    other_lifts: (
        DataFrame | None
    )  # lifts of the bigrams that were not broadcast, if any
    calibration: Calibration = Calibration()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_labelled: int = MAX_LABELLED,
    max_broadcast: int = MAX_BROADCAST_BIGRAMS,
) -> ToxicityModel:
    """Train on the full text of up to ``max_labelled`` documents labelled 0 or 1 in ``labels``.

    A bigram is counted once per row, so a repetitive text can't outweigh the others. If only one
    class is present, every text with words is assigned that class. With no labelled documents,
    every text scores 0.
    """
    spark = docs.sparkSession
    with scratch_copy(
        spark, sample_labelled_texts(docs, labels, label, max_labelled)
    ) as examples:
        with scratch_copy(spark, _count(examples)) as counts:
            model = _fit_bigram_models(counts, max_broadcast)
        raw_scores = _compute_log_likelihoods(examples, model).select(
            greatest(_log_likelihood_ratio(), lit(0)).alias("score"), "row.label"
        )
        return replace(model, calibration=fit_isotonic(raw_scores))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, the per-word log-likelihood of its full text under each model,
    a ``score`` from 0 to 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Scores depend only on the text. Log-likelihoods and score are 0 if it is null or has no words.
    Duplicate rows and null ids are scored normally, other columns are ignored, and empty input
    gives an empty result. No shuffle is needed if the whole model is broadcast.
    """
    scored = _compute_log_likelihoods(docs.select("doc_id", "text"), model).withColumn(
        "score", _calibrated_score(model)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "row.doc_id",
        "ordinary_log_likelihood",
        "toxic_log_likelihood",
        "score",
        predicted,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns."""
    return (
        _compute_log_likelihoods(docs, model)
        .filter(_calibrated_score(model) < threshold)
        .select("row.*")
    )


def _log_likelihood_ratio() -> Column:
    return col("toxic_log_likelihood") - col("ordinary_log_likelihood")


def _calibrated_score(model: ToxicityModel) -> Column:
    return when(
        col("words") > 0, model.calibration.of(_log_likelihood_ratio())
    ).otherwise(0.0)


def _compute_log_likelihoods(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row as a ``row`` struct, with its word count and per-word log-likelihoods."""
    tables = model.tables

    def sum_log_probs(texts: pa.Array) -> pa.Array:
        bigrams, text_indices = _extract_bigrams(texts)
        unique_bigrams, inverse = np.unique(bigrams, return_inverse=True)
        log_probs = np.log(BigramModels(*tables.value).probabilities(unique_bigrams))
        sums = [
            np.bincount(text_indices, column[inverse], len(texts))
            for column in log_probs.T
        ]
        word_counts = np.bincount(text_indices, minlength=len(texts))
        return pa.StructArray.from_arrays(
            [word_counts, *np.float64(sums)], fields=list(_LOG_SUMS_TYPE)
        )

    df = docs.select(
        struct("*").alias("row"),
        _text_digest(),
        map_texts("text", sum_log_probs, _LOG_SUMS_TYPE).alias("sums"),
    )
    totals = {name: col("sums")[name] for name in _CLASSES}
    if model.other_lifts is not None:
        df = join_dimension(df, _sum_non_broadcast_lifts(docs, model), "digest")
        totals = {
            name: total + coalesce(name, lit(0.0)) for name, total in totals.items()
        }
    word_count = greatest("sums.words", lit(1))
    per_word = [
        (total / word_count).alias(f"{name}_log_likelihood")
        for name, total in totals.items()
    ]
    return df.select("row", "sums.words", *per_word)


def _sum_non_broadcast_lifts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Sum the log-likelihood contributions of the non-broadcast lifts per text ``digest``."""
    tables = model.tables

    def count_missing_bigrams(texts: pa.Array) -> pa.Array:
        bigrams, text_indices = _extract_bigrams(texts)
        is_missing = ~BigramModels(*tables.value).holds(bigrams)
        packed_keys, counts = np.unique(
            (text_indices * WORD_SLOTS**2 + bigrams)[is_missing], return_counts=True
        )
        text_indices, bigrams = np.divmod(packed_keys, WORD_SLOTS**2)
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32),
            pa.StructArray.from_arrays(
                [bigrams, counts], fields=list(_OCCURRENCE_TYPE)
            ),
        )

    # Compute the digest first: in the same select as the generator, it would be redone per bigram.
    with_digest = docs.select(_text_digest(), "text")
    missing_bigrams = with_digest.select(
        "digest",
        inline(map_texts("text", count_missing_bigrams, pa.list_(_OCCURRENCE_TYPE))),
    )
    matched = join_dimension(
        missing_bigrams, model.other_lifts, "bigram", how="inner"
    ).distinct()
    return matched.groupBy("digest").agg(
        *(F.sum(col("times") * log(name)).alias(name) for name in _CLASSES)
    )


def _text_digest() -> Column:
    return unhex(md5(coalesce_empty("text"))).alias("digest")


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's bigram key (previous and current hash slots, packed) and text index."""
    tokens = tokenize(texts)
    stems = as_bytes(pc.utf8_slice_codeunits(tokens.terms, 0, STEM_CHARS))
    hashes = np.fromiter(map(xxh32_intdigest, stems), np.int64)
    slots = (hashes % WORD_SLOTS)[tokens.codes]
    text_indices = np.repeat(np.arange(len(texts)), tokens.counts)
    is_same_text = text_indices[:-1] == text_indices[1:]
    return (slots[:-1] << WORD_BITS | slots[1:])[is_same_text], text_indices[1:][
        is_same_text
    ]


def _count_bigrams_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bigrams, text_indices = _extract_bigrams(batch["text"])
        prev_words = np.where(
            np.diff(text_indices, prepend=-1), 0, np.roll(bigrams, 1) >> WORD_BITS
        )
        order = np.argsort(bigrams, kind="stable")
        bigrams = bigrams[order]
        text_indices = text_indices[order]
        prev_words = prev_words[order]
        is_new_bigram = np.diff(bigrams, prepend=-1) != 0
        is_first_in_text = (
            is_new_bigram | (np.diff(text_indices, prepend=-1) != 0)
        ).astype(np.int64)
        starts = np.flatnonzero(is_new_bigram)
        yield pa.record_batch(
            {
                "bigram": bigrams[starts],
                "total": np.add.reduceat(is_first_in_text, starts),
                "toxic": np.add.reduceat(
                    is_first_in_text * batch["label"].to_numpy()[text_indices], starts
                ),
                "contexts": np.bitwise_or.reduceat(
                    1 << prev_words % CONTEXT_BITS, starts
                ),
            }
        )


def _count(examples: DataFrame) -> DataFrame:
    """Aggregate ``total`` and ``toxic`` counts by ``key`` for three tables: frequent bigrams,
    shared backoff mass per first word, and continuation counts per second word.
    """
    bigram = col("bigram")
    total = col("total")
    toxic = col("toxic")
    aggregates = [F.sum(name).alias(name) for name in ("total", "toxic")]
    aggregates.append(bit_or("contexts").alias("contexts"))

    def make_entry(*fields: Column | int) -> Column:
        entry_schema = (
            "struct<table:int,key:long,total:double,toxic:double,contexts:long>"
        )
        return struct(*map(lit, fields)).cast(entry_schema)

    is_frequent = total >= MIN_BIGRAM_COUNT
    frequent_entry = when(
        is_frequent, make_entry(_FREQUENT, bigram, total, toxic, col("contexts"))
    )
    backoff_mass = when(is_frequent, DISCOUNT).otherwise(total)
    shared_entry = make_entry(
        _SHARED, shiftright(bigram, WORD_BITS), backoff_mass, 0, 0
    )
    # Each bigram adds 1 to its second word's continuation count, split by the bigram's class ratio.
    continuation_entry = make_entry(
        _CONTINUING, bigram % WORD_SLOTS, 1, toxic / total, 0
    )
    counts_schema = "bigram long, total long, toxic long, contexts long"
    return (
        map_slices(examples, _count_bigrams_in_batches, counts_schema, BATCH_BYTES)
        .groupBy("bigram")
        .agg(*aggregates)
        .select(inline(array(frequent_entry, shared_entry, continuation_entry)))
        .dropna(subset="table")
        .groupBy("table", "key")
        .agg(*aggregates)
    )


def _fit_bigram_models(counts: DataFrame, max_broadcast: int) -> ToxicityModel:
    def select_table(table_id: int, *columns: str) -> DataFrame:
        return counts.filter(col("table") == table_id).select("key", "total", *columns)

    words, continuation_counts, toxic_counts = _collect_sorted_arrays(
        select_table(_CONTINUING, "toxic")
    )
    base_rate = (toxic_counts.sum() + 0.5) / (continuation_counts.sum() + 1)
    word_toxic_share = np.full(WORD_SLOTS, base_rate)
    word_toxic_share[words] = _estimate_toxic_share(
        toxic_counts / continuation_counts, continuation_counts, base_rate
    )
    continuation = np.full((WORD_SLOTS, 2), DISCOUNT * max(len(words), 1) / WORD_SLOTS)
    continuation[words] += _scale_counts_by_class(
        continuation_counts - DISCOUNT, word_toxic_share[words], base_rate
    )
    continuation = (continuation / continuation.sum(axis=0)).astype(np.float32)

    # An unseen first word backs off entirely to the continuation probabilities.
    shared_mass = np.ones((WORD_SLOTS, 1), np.float32)
    words, backoff_mass = _collect_sorted_arrays(select_table(_SHARED))
    shared_mass[words, 0] = backoff_mass

    broadcast = counts.sparkSession.sparkContext.broadcast
    word_tables = broadcast((word_toxic_share, shared_mass, continuation))
    frequent_bigrams = materialize(
        _compute_bigram_lifts(
            select_table(_FREQUENT, "toxic", "contexts"), word_tables, base_rate
        )
    )
    word_tables.unpersist()

    total_mass = np.tile(shared_mass.astype(np.float64), 2)
    by_first_word = frequent_bigrams.groupBy(shiftright("bigram", WORD_BITS))
    words, *class_counts = _collect_sorted_arrays(
        by_first_word.sum("ordinary_count", "toxic_count")
    )
    total_mass[words] += np.column_stack(class_counts)

    cutoff = _find_broadcast_cutoff(frequent_bigrams, max_broadcast)
    broadcast_lifts, other_lifts = (
        frequent_bigrams.filter(condition).select("bigram", *_CLASSES)
        for condition in (col("total") > cutoff, col("total") <= cutoff)
    )
    bigrams, *lifts = _collect_sorted_arrays(broadcast_lifts)
    models = BigramModels(
        np.append(bigrams, WORD_SLOTS**2),
        np.vstack([np.column_stack(lifts), np.ones(2, np.float32)]),
        (shared_mass / total_mass).astype(np.float32),
        continuation,
    )
    return ToxicityModel(broadcast(tuple(models)), other_lifts if cutoff else None)


def _compute_bigram_lifts(
    frequent_bigrams: DataFrame, word_tables: Broadcast, base_rate: float
) -> DataFrame:
    """Compute each bigram's discounted count and lift per class. Lift columns are named by class."""

    def compute_lifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_toxic_share, shared_mass, continuation = word_tables.value
        for batch in batches:
            bigrams, total, toxic, contexts = (
                column.to_numpy() for column in batch.columns
            )
            first_words, second_words = np.divmod(bigrams, WORD_SLOTS)
            toxic_share = _estimate_toxic_share(
                toxic / total,
                np.bitwise_count(contexts),
                word_toxic_share[second_words],
            )
            class_counts = _scale_counts_by_class(
                total - DISCOUNT, toxic_share, base_rate
            )
            lifts = 1 + class_counts / (
                shared_mass[first_words] * continuation[second_words]
            )
            yield pa.record_batch(
                [bigrams, total, *class_counts.T, *lifts.T.astype(np.float32)],
                ["bigram", "total", "ordinary_count", "toxic_count", *_CLASSES],
            )

    counts_schema = (
        "bigram long, total double, ordinary_count double, toxic_count double"
    )
    return frequent_bigrams.mapInArrow(
        compute_lifts, f"{counts_schema}, ordinary float, toxic float"
    )


def _find_broadcast_cutoff(frequent_bigrams: DataFrame, max_broadcast: int) -> float:
    """Return the lowest count exceeded by at most ``max_broadcast`` bigrams, or 0 if all fit.

    No count exceeds the number of labelled rows, which bounds the size of the collected histogram.
    """
    running_count = 0
    for total, num_bigrams in sorted(
        frequent_bigrams.groupBy("total").count().collect(), reverse=True
    ):
        if (running_count := running_count + num_bigrams) > max_broadcast:
            return total
    return 0


def _collect_sorted_arrays(df: DataFrame) -> list[np.ndarray]:
    """Collect columns as NumPy arrays, sorted by the first. ``df`` must be of bounded size."""
    columns = [column.to_numpy() for column in df.toArrow().columns]
    order = np.argsort(columns[0])
    return [column[order] for column in columns]


def _estimate_toxic_share(
    observed: np.ndarray, num_contexts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Shrink the observed toxic share towards the prior, less so as their likelihood ratio grows."""
    observed = observed.clip(1e-9, 1 - 1e-9)
    kl_divergence = observed * np.log(observed / prior) + (1 - observed) * np.log(
        (1 - observed) / (1 - prior)
    )
    return prior + (observed - prior) / (
        1 + np.exp(EVIDENCE_THRESHOLD - num_contexts * kl_divergence)
    )


def _scale_counts_by_class(
    counts: np.ndarray, toxic_share: np.ndarray, base_rate: float
) -> np.ndarray:
    """Split counts into ordinary and toxic, rescaling each class to the size of the full corpus."""
    return (
        counts
        * np.stack([(1 - toxic_share) / (1 - base_rate), toxic_share / base_rate])
    ).T
