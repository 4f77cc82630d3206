"""Select the models and sources that a job runs on."""

from __future__ import annotations

from collections.abc import Iterable

from tallyhouse.plans.catalog import MODELS
from tallyhouse.sources.schemas import FEEDS

LABELS = sorted({label for model in MODELS.values() for label in model.labels})


def select_tables(
    labels: Iterable[str] = (),
    *,
    upstream: bool = False,
    downstream: bool = False,
    sources: bool = False,
) -> list[str]:
    """Return the names of the models matching any given name, layer or tag, in build order.

    Selects all models if ``labels`` is empty. ``upstream`` adds their ancestors, ``downstream``
    adds their descendants, and ``sources`` adds the feeds that the selected models read.
    """
    selected = {
        name for label in labels for name in _get_models_by_label(label)
    } or set(MODELS)
    ancestors = set(selected)
    descendants = set(selected)
    if upstream:
        for model in reversed(MODELS.values()):
            if model.name in ancestors:
                ancestors.update(model.parents)
    if downstream:
        for model in MODELS.values():
            if descendants.intersection(model.parents):
                descendants.add(model.name)

    models = [name for name in MODELS if name in ancestors | descendants]
    parents = {parent for name in models for parent in get_parents(name)}
    return [name for name in FEEDS if sources and name in parents] + models


def sort_topologically(names: Iterable[str]) -> list[str]:
    """Return the distinct names with sources first, then models in dependency order."""
    return sorted(set(names), key=[*FEEDS, *MODELS].index)


def get_parents(name: str) -> tuple[str, ...]:
    return () if name in FEEDS else MODELS[name].parents


def _get_models_by_label(label: str) -> list[str]:
    names = [name for name, model in MODELS.items() if label in model.labels]
    if not names:
        raise ValueError(f"no model has the name, layer or tag {label!r}")
    return names
