"""Helpers for choosing a partitioning based on data size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, spark_partition_id, xxhash64

from fieldtally.sources.scratch import IterationCheckpointer, materialize

# Minimum size on disk that justifies the overhead of launching a task.
_MIN_TASK_BYTES = 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. It is based on file sizes and is far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's broadcast threshold."""
    return estimated_bytes(df) <= get_broadcast_threshold(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def deterministic_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return an evenly distributed salt in ``[0, num_salts)`` that is stable across task retries.

    The input partition ID is added so that exact duplicates are also spread across salts.
    """
    return pmod(
        xxhash64(*df.columns) % num_salts + spark_partition_id(), num_salts
    ).cast("int")


def settle(
    df: DataFrame, checkpointer: IterationCheckpointer | None = None
) -> DataFrame:
    """Materialize the result of one iteration and coalesce it to a partition count that fits its size.

    Later iterations over a shrinking graph then run without a shuffle. Do not use this for the input of a join
    that fans out rows. With a ``checkpointer``, the result replaces the previous checkpoint.
    """
    materialized_df = checkpointer.store(df) if checkpointer else materialize(df)
    return materialized_df.coalesce(
        estimated_bytes(materialized_df) // _MIN_TASK_BYTES + 1
    )
