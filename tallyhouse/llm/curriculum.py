"""Mix sources with weights that vary during training, using only Spark SQL functions.

Training time runs from 0 to 1. A source's schedule lists its weights at evenly spaced times, with
linear interpolation between them. The schedule's integral determines how many words the source
contributes in total, and its running integral how many it should have contributed at each time.
Within a source, documents are ordered by hash, and that order repeats each epoch. Inverting the
schedule's CDF gives each document's position in training, and sorting by position interleaves
the sources in the scheduled proportions.

Only the sources table, with one row per source, is ever moved to a single partition.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    element_at,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import bind_once, coalesce_empty
from tallyhouse.llm.identity import join_document_rows, document_key
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.running import RunningTotal, with_running_totals
from tallyhouse.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Curriculum:
    """Mix settings. Build ``schedules`` with ``schedules_by_source`` or ``round_robin_schedules``.

    The mix contains ``budget`` times the corpus word count. Each source is capped at ``max_epochs``
    times its own word count; any shortfall is redistributed to the other sources by weight.
    """

    schedules: Column
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.budget < math.inf and 0 < self.max_epochs < math.inf):
            raise ValueError(
                "budget can't be negative, and max_epochs must be positive"
            )


def schedules_by_source(
    schedules: Mapping[str | None, Sequence[float]], default: Sequence[float] = (0,)
) -> Column:
    """Assign schedules by source name. By default, unlisted sources are excluded from the mix."""
    schedule = _schedule_knots(default)
    for name, weights in schedules.items():
        schedule = when(
            col("origin.source").eqNullSafe(name), _schedule_knots(weights)
        ).otherwise(schedule)
    return schedule


def round_robin_schedules(*schedules: Sequence[float]) -> Column:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("origin.source"))) - 1
    return array(*map(_schedule_knots, schedules))[rank % len(schedules)]


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Plan one row per document, range-sorted by first position, with unsampled documents last.

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` (the source's
    target word count), ``taken`` (words sampled, including repeats) and ``positions``.

    Documents are never split, so a source deviates from its target by at most half a document.
    Null and empty texts have size 0 and aren't sampled. Null is a valid source or id. Rows with
    the same id and text are deduplicated, keeping the minimum source. Other columns are ignored,
    empty input produces an empty plan, and the result is deterministic regardless of partitioning.
    """
    plan = materialize(_build_sampling_plan(docs, curriculum))
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "key").select(
        "key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "positions",
    )


def build_training_order(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the range-sorted training mix, with a full row for each time a document is sampled.

    Adds or replaces ``epoch`` (zero-based) and ``position``. Position ties are broken by id.
    """
    sampled = _build_sampling_plan(docs, curriculum).filter(size("positions") > 0)
    exploded = join_document_rows(
        docs, sampled.select("key", "deliveries", "positions")
    ).select("key", "row", posexplode("positions").alias("epoch", "position"))
    row = (
        col("row")
        .withField("epoch", col("epoch"))
        .withField("position", col("position"))
    )
    return exploded.orderBy("position", "key").select(row.alias("row")).select("row.*")


def _build_sampling_plan(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    # Wrap the source in a struct to make it a null-safe join key.
    word_count = regexp_count(coalesce_empty("text"), lit(WORD_PATTERN)).cast("long")
    metadata = struct(struct("source").alias("origin"), word_count.alias("size"))
    doc_sizes = materialize(
        docs.select(document_key(), metadata.alias("described"))
        .groupBy("key")
        .agg(F.min("described").alias("described"), count("*").alias("deliveries"))
        .select("key", "deliveries", "described.*")
    )
    sources = materialize(_compute_source_targets(doc_sizes, curriculum))
    sort_keys = [xxhash64(lit(curriculum.seed), "key"), col("key")]
    running_totals = with_running_totals(
        doc_sizes, sort_keys, RunningTotal("queued", col("size"), ("origin",))
    )

    # Schedule each document at the time its source's cumulative word target reaches its midpoint.
    midpoint = col("queued") - col("size") / 2
    epochs = sequence(lit(0), lit(math.ceil(curriculum.max_epochs) - 1))
    word_offsets = transform(
        epochs, lambda epoch: epoch * col("source_size") + midpoint
    )
    sampled_offsets = F.filter(
        word_offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_offsets, lambda offset: _inverse_schedule_cdf(offset / col("target"))
    )
    return join_dimension(running_totals, sources, "origin").select(
        "key",
        "deliveries",
        "origin",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    )


def _compute_source_targets(doc_sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute each source's size, ``weights``, their running integral ``areas``, and ``target``.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Assuming only the
    first k are capped gives a candidate level, in words per unit weight, for the remaining sources.
    The actual level is the maximum over all k.
    """
    weight = element_at("areas", -1)
    cap = col("source_size") * float(curriculum.max_epochs)
    global_window = Window.partitionBy()
    by_cap_ratio = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "origin")
    capped_words = (
        F.sum(cap).over(by_cap_ratio.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    by_cap_ratio_desc = Window.orderBy(
        try_divide(cap, weight).desc_nulls_first(), desc("origin")
    )
    uncapped_weight = F.sum(weight).over(
        by_cap_ratio_desc.rowsBetween(Window.unboundedPreceding, 0)
    )
    word_budget = F.sum("source_size").over(global_window) * float(curriculum.budget)
    return (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weights", curriculum.schedules)
        .withColumn("areas", _running_integral(col("weights")))
        .withColumn(
            "level",
            coalesce(try_divide(word_budget - capped_words, uncapped_weight), lit(0)),
        )
        .withColumn("target", least(cap, weight * F.max("level").over(global_window)))
    )


def _schedule_knots(weights: Sequence[float]) -> Column:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "a schedule needs one or more finite weights, none of them negative"
        )
    return lit([float(weight) for weight in weights] * (2 if len(weights) == 1 else 1))


def _running_integral(weights: Column) -> Column:
    steps = size(weights) - 1

    def append_area(areas: Column, knot: Column) -> Column:
        trapezoid = (weights[knot - 1] + weights[knot]) / (2 * steps)
        return concat(areas, array(element_at(areas, -1) + trapezoid))

    return aggregate(
        sequence(lit(1), steps), lit([0.0]).cast("array<double>"), append_area
    )


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Return the training time at which a source reaches ``fraction`` (> 0) of its target."""
    weights, areas = col("weights"), col("areas")
    steps = size(weights) - 1
    target_area = fraction * element_at(areas, -1)

    def solve_in_step(step: Column) -> Column:
        # Solve weight * x + slope * x^2 / 2 = remaining_area, in a form that allows a zero slope.
        weight = weights[step]
        slope = weights[step + 1] - weights[step]
        remaining_area = (target_area - areas[step]) * steps
        weight_at_target = sqrt(
            greatest(weight * weight + 2 * slope * remaining_area, lit(0.0))
        )
        return (step + 2 * remaining_area / (weight + weight_at_target)) / steps

    return bind_once(
        size(F.filter(areas, lambda area: area < target_area)) - 1, solve_in_step
    )
