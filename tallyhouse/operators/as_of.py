"""The as-of join: give each event the version that was in force when it happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.dates import seconds_between
from tallyhouse.operators.history import with_valid_to
from tallyhouse.operators.joins import join_dimension
from tallyhouse.storage.scratch import materialize

# Cutting this much finer than needed makes one cut enough for most histories.
HEADROOM = 4
# Bounds the rows that one cut makes of a long-lived version.
MAX_SLICES_PER_SPLIT = 10_000


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    versions_per_slice: int = 64,
) -> DataFrame:
    """Attach the version of the event's key with the greatest ``valid_from`` up to ``at``.

    Every event comes out once, with nulls if no version was in force. A key's ``valid_from``
    values must be distinct and non-null.

    A join on the key alone compares each event with every version of that key. So a history
    with more than ``versions_per_slice`` is cut into equal slices of time, and a slice that is
    still crowded is cut again. An event meets only the versions that overlap its own slice.
    """
    moment = col(at)
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    spans = materialize(with_valid_to(versions, key))
    on = [key]
    while not (
        crowded := _plan_skewed_slice_splits(spans, on, versions_per_slice)
    ).isEmpty():
        # Stored, the grids have a known size. They are few, so as a rule they are broadcast.
        grids = materialize(crowded)
        cut = f"_slice_{len(on)}"
        overlapped = sequence(
            _slice_index(valid_from), _slice_index(coalesce(valid_to, "_grid.end"))
        )
        spans = materialize(
            join_dimension(spans, grids, *on)
            .withColumn(cut, explode(overlapped))
            .drop("_grid")
        )
        events = (
            join_dimension(events, grids, *on)
            .withColumn(cut, _slice_index(moment))
            .drop("_grid")
        )
        on.append(cut)
    in_force = (moment >= valid_from) & (valid_to.isNull() | (moment < valid_to))
    return join_dimension(events, spans, *on, where=in_force).drop(*on[1:], "valid_to")


def _plan_skewed_slice_splits(spans: DataFrame, on: list[str], limit: int) -> DataFrame:
    """How to cut each slice with too many versions: from its first change to its last."""
    count = F.count("*")
    grid = struct(
        F.min("valid_to").alias("start"),
        F.max("valid_from").alias("end"),
        least(ceil(count * HEADROOM / limit), lit(MAX_SLICES_PER_SPLIT)).alias(
            "slices"
        ),
    )
    # Two versions can't be parted, as both overlap the slice in which one replaces the other.
    is_crowded = count > max(limit, 2)
    return (
        spans.groupBy(*on)
        .agg(when(is_crowded, grid).alias("_grid"))
        .dropna(subset="_grid")
    )


def _slice_index(moment: Column) -> Column:
    """Times off the grid go to its nearest slice, and rows without a grid to slice 0."""
    start = col("_grid.start")
    end = col("_grid.end")
    slices = col("_grid.slices")
    on_grid = least(greatest(moment, start), end)
    position = floor(
        seconds_between(start, on_grid) / seconds_between(start, end) * slices
    )
    return coalesce(position, lit(0))
