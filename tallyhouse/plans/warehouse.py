"""Locate, read and refresh the warehouse tables of one target."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.staging import Staging
from tallyhouse.plans.catalog import DIMENSION_KEYS, MODELS, SORT_COLUMNS_BY_LAYOUT
from tallyhouse.settings import Run
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.schemas import FEEDS
from tallyhouse.storage.tables import (
    PartitionSpec,
    Table,
    partition_by_day,
    partition_by_month,
)


@dataclass(frozen=True)
class Warehouse:
    """The tables of one target, stored under ``<root>/<target>_<layer>/<table>``.

    Status lookups are read from ``lookup_location``, which defaults to the feed location.
    """

    feeds: Feeds
    root: str
    run: Run
    lookup_location: str | None = None
    _tables: dict[str, Table] = field(default_factory=dict, repr=False, compare=False)

    @property
    def spark(self) -> SparkSession:
        return self.feeds.spark

    @cached_property
    def staging(self) -> Staging:
        return Staging(self.feeds, customers_since=self.run.dev_since)

    def table(self, name: str) -> Table:
        """Return the table backing a materialized model."""
        layout = MODELS[name].layout
        if (
            self.run.daily_partitions
            and layout
            and layout == partition_by_month(layout.source)
        ):
            layout = partition_by_day(layout.source)
        return self.table_in(MODELS[name].layer, name, layout)

    def table_in(
        self, layer: str, name: str, layout: PartitionSpec | None = None
    ) -> Table:
        path = f"{self.root}/{self.run.schema(layer)}/{name}"
        table = Table(
            self.spark,
            path,
            layout,
            SORT_COLUMNS_BY_LAYOUT.get(layout, ()),
            DIMENSION_KEYS,
        )
        return self._tables.setdefault(path, table)

    def read(self, name: str) -> DataFrame:
        """Read a source, a staging view or a materialized model."""
        if name in FEEDS:
            return self.feeds.current_with_copies(FEEDS[name])
        return self.compute(name) if MODELS[name].is_view else self.table(name).read()

    def compute(self, name: str) -> DataFrame:
        """Compute a model's full refresh output directly from the feeds."""
        return MODELS[name].rows(self)

    def header(self, name: str) -> DataFrame:
        """Like ``compute``, but omit columns joined from other feeds. Referencing one raises."""
        return (MODELS[name].header or MODELS[name].rows)(self)

    def refresh(self, name: str) -> None:
        """Refresh one model from the current state of its parents."""
        model = MODELS[name]
        if model.is_view:
            self.publish(name)
        elif model.load:
            model.load(self.table(name), self)
        else:
            self.rebuild(name)

    def rebuild(self, name: str) -> DataFrame:
        """Recompute a materialized model from the feeds, overwrite its table and read it back."""
        self.table(name).overwrite(self.compute(name))
        return self.read(name)

    def publish(self, name: str) -> DataFrame:
        """Register a model as the temp view ``<target>_<layer>__<name>``."""
        df = self.read(name)
        df.createOrReplaceTempView(f"{self.run.schema(MODELS[name].layer)}__{name}")
        return df

    def publish_all(self) -> None:
        """Register temp views for the staging views and every table that has been built."""
        for name, model in MODELS.items():
            if model.is_view or self.table(name).exists():
                self.publish(name)
