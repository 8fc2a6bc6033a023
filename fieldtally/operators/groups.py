"""Chain several per-key transformations over a single shuffle."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count
from pyspark.sql.types import LongType
from pyspark.sql.window import WindowSpec

from fieldtally.operators.joins import join_on
from fieldtally.operators.skew import Key, KeyOrColumns

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Groups:
    """Rows grouped by ``key`` and split into hot and non-hot keys. Create instances with ``of``.

    The ``ordinary`` groups are repartitioned by key once, and every step reuses that partitioning. The
    ``hot`` groups, if any, are not repartitioned by key and rely on map-side aggregation instead.
    """

    key: Key
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: KeyOrColumns) -> "Groups":
        """Group ``df`` by ``key``. It is read once per split, so it should be materialized or cheap to compute."""
        key = Key.of(df, key)
        if not key.is_skewed:
            return cls(key, df.repartition(*key.columns), None)
        return cls(
            key, df.filter(~key.is_hot).repartition(*key.columns), df.filter(key.is_hot)
        )

    @property
    def rows(self) -> DataFrame:
        """The rows of all groups."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def reduce(self, aggregation: Step) -> "Groups":
        """Apply an aggregation that does not cross group boundaries, such as ``DataFrame.distinct``."""
        return self._each(aggregation, aggregation)

    def join(self, lookup_df: DataFrame, how: str) -> "Groups":
        """Join to ``lookup_df``, which must have at most one row per key."""
        # Safe to broadcast: there is one row per hot key, and the number of hot keys is bounded.
        return self._each(
            lambda df: df.join(lookup_df, self.key.columns, how),
            lambda df: df.join(
                broadcast(lookup_df.filter(self.key.is_hot)), self.key.columns, how
            ),
        )

    def with_totals(self, **aggregates: Column) -> "Groups":
        """Add the given group-level aggregates to every row. Rows with a null key form their own group."""

        def join_totals(df: DataFrame) -> DataFrame:
            totals_df = df.groupBy(self.key.columns).agg(
                *[agg.alias(name) for name, agg in aggregates.items()]
            )
            # Safe to broadcast: there is one row per hot key, and the number of hot keys is bounded.
            return join_on(
                df, broadcast(totals_df), self.key.columns, "inner", nulls_match=True
            )

        window_aggs = {
            name: agg.over(self._window()) for name, agg in aggregates.items()
        }
        return self._each(lambda df: df.withColumns(window_aggs), join_totals)

    def without_loners(self, differing_in: str | None = None) -> "Groups":
        """Drop groups with only one row, or only one distinct value in the column ``differing_in``.

        This is a prefilter for duplicate-key detection: nearly all keys are unique, and one sort is
        cheaper than aggregating each of them. Hot groups pass through unfiltered, so the caller must
        still apply its own check.
        """
        window = self._window()
        if differing_in:
            has_multiple = F.min(differing_in).over(window) != F.max(differing_in).over(
                window
            )
        else:
            has_multiple = count("*").over(window) > 1
        return replace(
            self,
            ordinary=self.ordinary.withColumn("_kept", has_multiple)
            .filter("_kept")
            .drop("_kept"),
        )

    def _each(self, ordinary_step: Step, hot_step: Step) -> "Groups":
        return Groups(
            self.key,
            ordinary_step(self.ordinary),
            None if self.hot is None else hot_step(self.hot),
        )

    def _window(self) -> WindowSpec:
        # Spark radix-sorts a single integer key, which needs no comparisons.
        if [self.ordinary.schema[name].dataType for name in self.key.columns] == [
            LongType()
        ]:
            return Window.partitionBy(*self.key.columns)
        # IDs share a common prefix, so a leading hash makes the sort much cheaper.
        return Window.partitionBy(self.key.fingerprint, *self.key.columns)
