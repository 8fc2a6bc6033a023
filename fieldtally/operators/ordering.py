"""Running totals, row numbers and exact percentiles over groups of any size.

A window function sorts each group in a single task, which works for all but the hot groups. Those are
range-partitioned into evenly sized slices instead. Windows run within each slice, and one subtotal
per slice carries the result over to the next.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.window import WindowSpec

from fieldtally.functions.columns import ColumnOrName, as_column, row_index_in_partition
from fieldtally.operators.groups import Groups, Step
from fieldtally.operators.joins import join_on
from fieldtally.operators.skew import Key, KeyOrColumns
from fieldtally.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_GLOBAL_GROUP_COLUMN = "_only_group"


@dataclass(frozen=True)
class ScanAggregate:
    """An aggregate that can be merged from the partial results of consecutive slices of a group."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    last_row: int = -1

    def over(self, value: ColumnOrName, window: WindowSpec) -> Column:
        """Aggregate ``value`` over ``window``, using a frame that ends at ``last_row``."""
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, self.last_row)
        )

    def result(self, window: WindowSpec, carry: Column) -> Column:
        """Return the final aggregate for a row of ``window``. ``carry`` is null unless its group spans slices."""
        partial = self.over(self.value, window)
        return (
            self.merge(carry, partial)
            if self.last_row < 0
            else coalesce(carry, partial)
        )


def _add(first: Column, second: Column) -> Column:
    return coalesce(first, lit(0)) + coalesce(second, lit(0))


def sum_before(value: ColumnOrName) -> ScanAggregate:
    """Sum ``value`` over the preceding rows in the group; 0 for the first row."""
    return ScanAggregate(as_column(value), F.sum, _add)


def count_before() -> ScanAggregate:
    """Count the preceding rows in the group."""
    return sum_before(lit(1))


def max_before(value: ColumnOrName) -> ScanAggregate:
    """Take the maximum ``value`` over the preceding rows in the group; null for the first row."""
    return ScanAggregate(as_column(value), F.max, greatest)


def sum_of_group(value: ColumnOrName) -> ScanAggregate:
    """Sum ``value`` over all rows in the group."""
    return ScanAggregate(as_column(value), F.sum, _add, Window.unboundedFollowing)


def min_of_group(value: ColumnOrName) -> ScanAggregate:
    """Take the minimum ``value`` over all rows in the group."""
    return ScanAggregate(as_column(value), F.min, least, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and ordered within each group. Create instances with one of the class methods.

    ``sliced`` holds the hot groups and ``whole`` the rest; either may be ``None``. Rows that tie on
    ``order`` end up in the same slice, so the sort key should be nearly unique.
    """

    whole: DataFrame | None
    sliced: DataFrame | None
    key: Key
    order: Sequence[ColumnOrName]
    scanned: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, key: KeyOrColumns, order_by: Sequence[ColumnOrName]
    ) -> "OrderedGroups":
        """Group ``df`` by ``key`` and order each group."""
        return cls.within(Groups.of(df, key), order_by)

    @classmethod
    def within(
        cls, groups: Groups, order_by: Sequence[ColumnOrName]
    ) -> "OrderedGroups":
        """Order the rows within existing ``groups``."""
        key = groups.key
        sliced_df = (
            None
            if groups.hot is None
            else materialize(
                _assign_range_slices(groups.hot, [*key.columns, *order_by])
            )
        )
        return cls(
            groups.ordinary.withColumn(_SLICE_COLUMN, key.fingerprint),
            sliced_df,
            key,
            order_by,
        )

    @classmethod
    def of_all(cls, df: DataFrame, order_by: Sequence[ColumnOrName]) -> "OrderedGroups":
        """Order all of ``df`` as a single group."""
        sliced_df = materialize(
            _assign_range_slices(df, order_by).withColumn(_GLOBAL_GROUP_COLUMN, lit(0))
        )
        return cls(None, sliced_df, Key(sliced_df, _GLOBAL_GROUP_COLUMN), order_by)

    @property
    def rows(self) -> DataFrame:
        """All rows, including any columns added by ``scan``."""
        return self.reduce(lambda df: df)

    def reduce(self, aggregation: Step) -> DataFrame:
        """Apply an aggregation within the groups. Only the hot groups are shuffled again."""
        dfs = [
            df.drop(_SLICE_COLUMN, _GLOBAL_GROUP_COLUMN)
            for df in (self.whole, self.sliced)
            if df is not None
        ]
        return reduce(DataFrame.unionByName, map(aggregation, dfs))

    def scan(self, **aggregates: ScanAggregate) -> "OrderedGroups":
        """Add one column per aggregate. Later scans may reference these columns."""
        partition_cols = [_SLICE_COLUMN, *self.key.columns]
        window = Window.partitionBy(partition_cols).orderBy(*self.order)
        whole_df, sliced_df = self.whole, self.sliced
        if whole_df is not None:
            whole_df = whole_df.withColumns(
                {
                    name: agg.result(window, lit(None))
                    for name, agg in aggregates.items()
                }
            )
        if sliced_df is not None:
            # Only a slice's first and last group can span slices, so this broadcasts at most two rows per slice.
            carries_df = broadcast(self._carries(aggregates))
            if not self.scanned:
                # Hash partitioning on the slice ID would give some tasks several slices and others none.
                sliced_df = sliced_df.repartitionById(
                    len(sliced_df.inputFiles()) + 1, _SLICE_COLUMN
                )
            sliced_df = (
                join_on(sliced_df, carries_df, partition_cols, "left", nulls_match=True)
                .withColumns(
                    {
                        name: agg.result(window, col(f"_carried_{name}"))
                        for name, agg in aggregates.items()
                    }
                )
                .drop(*[f"_carried_{name}" for name in aggregates])
            )
        return replace(self, whole=whole_df, sliced=sliced_df, scanned=True)

    def _carries(self, aggregates: Mapping[str, ScanAggregate]) -> DataFrame:
        """Compute the carry-over aggregates for each slice of a group that spans multiple slices."""
        subtotals_df = self.sliced.groupBy(_SLICE_COLUMN, *self.key.columns).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        window = Window.partitionBy(self.key.columns)
        carry_cols = [
            agg.over(name, window.orderBy(_SLICE_COLUMN)).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ]
        return (
            subtotals_df.select(
                _SLICE_COLUMN,
                *self.key.columns,
                *carry_cols,
                count("*").over(window).alias("_parts"),
            )
            .filter("_parts > 1")
            .drop("_parts")
        )


def _assign_range_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition ``df`` and add a slice ID. The boundaries are non-deterministic, so materialize the result."""
    return df.repartitionByRange(*order_by).withColumn(
        _SLICE_COLUMN, spark_partition_id()
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "sort_position"
) -> DataFrame:
    """Add a 1-based global row number in the given order, using a single distributed sort."""
    sliced_df = materialize(
        _assign_range_slices(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, row_index_in_partition())
    )
    # Safe to collect: one count per shuffle partition.
    slice_sizes = dict(sliced_df.groupBy(_SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=1,
    )
    return sliced_df.withColumn(
        output_col, lit(list(offsets))[col(_SLICE_COLUMN)] + col(output_col)
    ).drop(_SLICE_COLUMN)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``output_col``.

    Spark also applies the window group limit before the shuffle, so each task sends at most ``n``
    rows of a hot group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def weighted_percentiles(
    weighted_df: DataFrame,
    key: KeyOrColumns,
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact percentiles per group, weighting each row by its ``count`` column.

    Uses the nearest-rank method: percentile p of n values is at position ceiling(n * p / 100), so the median
    for even n is the lower middle value. ``extra_aggs`` are additional aggregates over the weighted rows.
    """

    def build_histogram(df: DataFrame) -> DataFrame:
        return df.groupBy(df.drop("count").columns).agg(F.sum("count").alias("count"))

    ordered_groups = OrderedGroups.within(
        Groups.of(weighted_df, key).reduce(build_histogram), [value_col]
    ).scan(_below=sum_before("count"), _all=sum_of_group("count"))
    scaled_cumulative_count = (col("_below") + col("count")) * 100
    percentile_aggs = [
        F.min(
            when(scaled_cumulative_count >= col("_all") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return ordered_groups.reduce(
        lambda df: df.groupBy(ordered_groups.key.columns).agg(
            *extra_aggs, *percentile_aggs
        )
    )
