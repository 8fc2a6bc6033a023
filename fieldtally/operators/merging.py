"""Merge new rows into an incremental table."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, spark_partition_id

from fieldtally.functions.columns import ColumnOrName
from fieldtally.operators.joins import join_on
from fieldtally.operators.ordering import top_n_per_group
from fieldtally.sources.incremental import BatchId, IncrementalTable
from fieldtally.sources.scratch import materialize, scratch_scope

# Reduces rows to one per key. Must be associative and commutative, so batching and order do not affect the result.
Combiner = Callable[[DataFrame, Sequence[str]], DataFrame]

# Number of ranges used to summarise a batch's keys when filtering the scan of the target table.
_NUM_KEY_RANGES = 16


def add_up(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Combine rows by ``key``, summing every non-key column."""
    return rows.groupBy(*key).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name not in key]
    )


def keep_first(*order_by: ColumnOrName) -> Combiner:
    """Return a combiner that keeps the first row per key, sorted by ``order_by``."""
    return lambda rows, key: top_n_per_group(rows, key, order_by, 1, "_place").drop(
        "_place"
    )


def build_key_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate that matches every value of ``column`` in the materialized ``batch_df``.

    Using several ranges stops a few old keys among many new ones from forcing a scan of everything in between.
    """
    value = col(column)
    data_type = batch_df.schema[column].dataType
    partitions = (
        batch_df.select(column)
        .repartitionByRange(_NUM_KEY_RANGES, column)
        .groupBy(spark_partition_id())
    )
    # Collect the bounds as strings, because not all dates and timestamps round-trip through Python.
    ranges = partitions.agg(
        F.min(value).cast("string"),
        F.max(value).cast("string"),
        bool_or(value.isNull()),
    ).collect()
    bounds = [
        (lit(low).cast(data_type), lit(high).cast(data_type))
        for _, low, high, _ in ranges
        if low is not None
    ]
    predicates = [value.between(*pair) for pair in bounds]
    return reduce(
        or_,
        predicates,
        value.isNull() if any(has_null for *_, has_null in ranges) else lit(False),
    )


def merge_into(
    table: IncrementalTable,
    updates_df: DataFrame,
    combine: Combiner,
    batch_id: BatchId = None,
) -> None:
    """Combine ``updates_df`` with the existing rows for the same keys, and upsert only those keys."""
    if table.has_applied(batch_id):
        return
    updates_df = combine(updates_df.select(table.schema.names), table.key)
    if not table.exists():
        table.replace(updates_df, batch_id)
        return
    with scratch_scope():
        # Materializing gives Spark accurate size statistics, so a small batch is joined without shuffling the table.
        updates_df = materialize(updates_df)
        candidates_df = table.read(build_key_range_filter(updates_df, table.key[0]))
        existing_df = join_on(
            candidates_df, updates_df, table.key, "left_semi", nulls_match=True
        )
        table.upsert(combine(existing_df.unionByName(updates_df), table.key), batch_id)
