"""Skew-aware equi-joins that spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fieldtally.functions.columns import all_of
from fieldtally.operators.partitioning import (
    is_broadcastable,
    get_shuffle_partitions,
    deterministic_salt,
)
from fieldtally.operators.skew import Key, KeyOrColumns
from fieldtally.sources.scratch import materialize

# Rows per side in one tile of a many-to-many join.
TILE_ROWS = 2_000

# The prefilter has 4,096 slots of up to 8,192 two-byte hash tags, so tags take at most 64 MB for any number of keys.
_SLOT_BITS = 12
_MARK_BITS = 13


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, optionally null-safe, keeping one copy of the join keys."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``keys`` occur in ``keys_df``, plus some false positives, without shuffling ``df``.

    This avoids shuffling most of the wide rows in the exact join that follows. Matching is null-safe, and
    ``keys_df`` should be materialized. The false positive rate is 3% per million keys in ``keys_df``, so the
    benefit diminishes at tens of millions of keys.
    """
    if is_broadcastable(df):
        return df
    fingerprint = Key(df, *keys).fingerprint
    slot = pmod(fingerprint, lit(2**_SLOT_BITS))
    tag = shiftrightunsigned(fingerprint, 64 - _MARK_BITS).cast("short")
    filter_df = keys_df.groupBy(slot.alias("_slot")).agg(
        collect_set(tag).alias("_marks")
    )
    return df.join(
        broadcast(filter_df),
        (slot == col("_slot")) & array_contains("_marks", tag),
        "left_semi",
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: KeyOrColumns,
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``fact_df``, which may be skewed on ``key``, to a ``lookup_df`` with one or a few rows per key.

    Uses a plain join if either side is within Spark's broadcast threshold or no key is hot. Otherwise
    each hot key is salted in proportion to its row count, and only the hot keys' rows in ``lookup_df``
    are replicated, once per salt.

    Streaming inputs always use a plain join because their keys are not known in advance. Adaptive
    query execution (AQE) splits the skewed partitions in each micro-batch.
    """
    key = Key.of(fact_df, key)
    if (
        fact_df.isStreaming
        or is_broadcastable(lookup_df)
        or is_broadcastable(fact_df)
        or not key.is_skewed
    ):
        return join_on(fact_df, lookup_df, key.columns, how, nulls_match)
    salted_df = fact_df.withColumn(
        "_salt", when(key.is_hot, deterministic_salt(fact_df, key.pieces)).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), key.pieces - 1))
    )
    return join_on(
        salted_df, replicated_df, [*key.columns, "_salt"], how, nulls_match
    ).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join.

    The matches for a large key are split into a grid of tiles with about ``tile_rows`` rows per side,
    and the tiles are joined in parallel. Both inputs are read twice, so they should be materialized.
    """
    fingerprint = xxhash64(
        *[col(key).cast(left.schema[key].dataType) for key in keys]
    ).alias("_key")
    tagged_keys_df = left.select(fingerprint, lit(True).alias("_left")).union(
        right.select(fingerprint, lit(False))
    )
    grid_sizes_df = materialize(
        tagged_keys_df.groupBy("_key")
        .agg(
            ceil(count_if("_left") / tile_rows).alias("_rows"),
            ceil(count_if(~col("_left")) / tile_rows).alias("_columns"),
        )
        .filter("_rows > 1 OR _columns > 1")
    )
    if grid_sizes_df.isEmpty():
        return left.join(right, list(keys))

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        num_salts, num_replicas = (
            greatest(f"{axis}s", lit(1)).cast("int")
            for axis in (salt_axis, replica_axis)
        )
        return (
            lookup_join(df.select("*", fingerprint), grid_sizes_df, ["_key"])
            .withColumn(salt_axis, deterministic_salt(df, num_salts))
            .withColumn(replica_axis, explode(sequence(lit(0), num_replicas - 1)))
            .drop(*grid_sizes_df.columns)
            # An explicit partition count stops AQE from coalescing tiles based on their small input size.
            .repartition(get_shuffle_partitions(df), *keys, "_row", "_column")
        )

    joined_df = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row").hint("merge"), [*keys, "_row", "_column"]
    )
    return joined_df.drop("_row", "_column")
