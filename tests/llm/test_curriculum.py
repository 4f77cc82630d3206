from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.curriculum import (
    Curriculum,
    schedules_by_source,
    round_robin_schedules,
    plan_mix,
    build_training_order,
)
from tests.compare import create_df, collect_rows
from tests.llm.corpus import assert_no_python_udfs, random_text, add_conflicting_columns

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def create_corpus_df(spark, **doc_counts):
    sources = [
        None if name == "null" else name
        for name, n in doc_counts.items()
        for _ in range(n)
    ]
    return create_df(
        spark,
        SOURCED_DOCUMENT_SCHEMA,
        [(n, random_text(n, 5 + n % 11), s) for n, s in enumerate(sources)],
    )


def reference_capped_targets(sizes, weights, word_budget, max_epochs):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (word_budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            over_cap := [
                s for s in uncapped if scale * weights[s] > max_epochs * sizes[s]
            ]
        ):
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


@pytest.mark.parametrize("budget", [0.2, 1.5, 3])
def test_sources_are_sampled_by_weight_up_to_epoch_cap(spark, budget):
    docs = create_corpus_df(spark, B=20, a=300, b=60, é=90, null=150)
    schedules = round_robin_schedules((4, 3, 2), (1,), (1, 3, 1))

    plan = plan_mix(docs, Curriculum(schedules, budget, max_epochs=2)).collect()

    sizes, sampled_words = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    weights = {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}
    targets = reference_capped_targets(sizes, weights, budget * sizes.total(), 2)
    assert len(plan) == 620
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert all(
        abs(sampled_words[source] - targets[source]) <= 15 / 2 for source in sizes
    )
    assert all(row.taken <= 2 * row.size for row in plan)


def test_training_order_follows_each_schedule_throughout(spark):
    schedules = {"early": (4, 0, 0), "late": (0, 1, 2), "twice": (2, 0, 0, 2)}
    docs = add_conflicting_columns(
        create_corpus_df(spark, early=200, late=200, twice=200, unnamed=5)
    )

    mix_df = build_training_order(
        docs, Curriculum(schedules_by_source(schedules), budget=1.2)
    )

    rows = mix_df.collect()
    assert mix_df.columns == [*docs.columns, "epoch", "position"]
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert {row.source for row in rows} == set(schedules) and {
        row.epoch for row in rows
    } == {0, 1}
    times = np.linspace(0, 1, 20_001)
    for source, weights in schedules.items():
        cum_weights = np.cumsum(
            np.interp(times, np.linspace(0, 1, len(weights)), weights)
        )
        source_rows = [row for row in rows if row.source == source]
        cum_words = np.cumsum([len(row.text.split()) for row in source_rows])
        expected = np.interp(
            [row.position for row in source_rows],
            times,
            cum_weights / cum_weights[-1] * cum_words[-1],
        )
        assert np.abs(cum_words - expected).max() <= 16
    assert_no_python_udfs(mix_df)


def test_edge_case_results_are_independent_of_partitioning(spark):
    rows = [(1, None, "a"), (2, "", "empty"), (None, "x\ty\nz", "a"), (3, "p q", "a")]
    rows += [(3, "p q", "a"), (3, "r", "a"), (4, "w " * 200_000, None)]
    docs = create_df(spark, SOURCED_DOCUMENT_SCHEMA, rows)
    curriculum = Curriculum(round_robin_schedules((1,)), budget=2)
    columns = "doc_id", "size", "source_size", "taken"

    plan_df = plan_mix(docs, curriculum)
    repartitioned_plan_df = plan_mix(docs.repartition(5), curriculum)

    assert plan_df.collect() == repartitioned_plan_df.collect()
    assert collect_rows(plan_df, *columns) == Counter(
        [(1, 0, 6, 0), (2, 0, 0, 0), (None, 3, 6, 6), (3, 2, 6, 4), (3, 1, 6, 2)]
        + [(4, 200_000, 200_000, 400_000)]
    )


def test_empty_input_returns_empty_plan(spark):
    assert (
        plan_mix(
            create_corpus_df(spark), Curriculum(round_robin_schedules((1,)))
        ).collect()
        == []
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        round_robin_schedules((1, -1))
