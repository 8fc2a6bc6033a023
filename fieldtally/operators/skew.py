"""Detect hot keys, which have too many rows for a single task, before a shuffle."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, lit, pmod, when, xxhash64

from fieldtally.operators.partitioning import (
    get_broadcast_threshold,
    is_broadcastable,
    get_shuffle_partitions,
)

# A key is hot when it exceeds HOT_KEY_FRACTION of an average shuffle partition. It is then divided into
# splits of SPLIT_FRACTION of a partition, which are small enough to fill the partitions evenly.
HOT_KEY_FRACTION = 1 / 4
SPLIT_FRACTION = 1 / 16

# Assumed row size. A key is never hot if its rows, at this size, fit within the broadcast threshold.
_ROW_BYTES = 256

# Keys are counted in 64 frequent-items sketches of 256 counters, which are merged in parallel. They
# find every key with at least 0.01% of the rows, and cap the number of hot keys at 16,384.
_NUM_SKETCHES = 64
_NUM_COUNTERS = 256


class Key:
    """A set of key ``columns`` and their hot values in ``rows``.

    Hot keys are detected lazily, in one pass over the key columns, and detection is skipped if ``rows``
    is small. They only affect partitioning and never change a result, so a key built on a materialized
    table can be reused for any DataFrame derived from that table.
    """

    def __init__(self, rows: DataFrame, *columns: str) -> None:
        self.columns = list(columns)
        self._rows = rows

    @classmethod
    def of(cls, rows: DataFrame, key: "KeyOrColumns") -> "Key":
        """Return ``key`` if it is already a ``Key``, otherwise build one from those columns of ``rows``."""
        return key if isinstance(key, Key) else cls(rows, *key)

    @cached_property
    def fingerprint(self) -> Column:
        """A 64-bit hash of the key columns."""
        return xxhash64(
            *[col(name).cast(self._rows.schema[name].dataType) for name in self.columns]
        )

    @property
    def is_skewed(self) -> bool:
        """Whether there are any hot keys."""
        return bool(self._pieces_by_fingerprint)

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row has a hot key. Null is treated like any other value."""
        return self.fingerprint.isin(list(self._pieces_by_fingerprint))

    @cached_property
    def pieces(self) -> Column:
        """The number of splits for a row's key; 1 unless the key is hot."""
        entries = ", ".join(
            f"{key_hash}L, {num_splits}"
            for key_hash, num_splits in self._pieces_by_fingerprint.items()
        )
        return when(self.is_hot, expr(f"map({entries})")[self.fingerprint]).otherwise(1)

    @cached_property
    def _pieces_by_fingerprint(self) -> dict[int, int]:
        if is_broadcastable(self._rows):
            return {}
        top_k = call_function(
            "approx_top_k", self.fingerprint, lit(_NUM_COUNTERS), lit(_NUM_COUNTERS)
        )
        sketches = (
            self._rows.groupBy(pmod(self.fingerprint, lit(_NUM_SKETCHES)))
            .agg(top_k.alias("frequent"), F.count("*").alias("rows"))
            .take(_NUM_SKETCHES)
        )
        total_rows = sum(sketch.rows for sketch in sketches)
        rows_per_partition = total_rows / get_shuffle_partitions(self._rows)
        hot_threshold = max(
            HOT_KEY_FRACTION * rows_per_partition,
            get_broadcast_threshold(self._rows) / _ROW_BYTES,
        )
        counts = sorted(
            (
                (count, key_hash)
                for sketch in sketches
                for key_hash, count in sketch.frequent
            ),
            reverse=True,
        )
        return {
            key_hash: math.ceil(count / (SPLIT_FRACTION * rows_per_partition))
            for count, key_hash in counts
            if count > hot_threshold
        }


KeyOrColumns = Key | Sequence[str]
