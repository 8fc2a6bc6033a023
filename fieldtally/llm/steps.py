"""Helpers for running a job in steps that are materialised in the shared checkpoint directory."""

import functools
import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from fieldtally.sources.scratch import scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_DICTIONARY_CONF = "parquet.enable.dictionary"


def store(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to Parquet and read it back, so that it is computed once and survives executor loss."""
    return _write(frame, scratch_folder(frame.sparkSession))


def store_high_cardinality(frame: DataFrame) -> DataFrame:
    """Checkpoint like ``store``, but with Parquet dictionary encoding disabled.

    For high-cardinality columns, Parquet would build dictionaries only to discard them.
    """
    conf = frame.sparkSession.conf
    previous_value = conf.get(_PARQUET_DICTIONARY_CONF, None)
    conf.set(_PARQUET_DICTIONARY_CONF, "false")
    try:
        return store(frame)
    finally:
        if previous_value is None:
            conf.unset(_PARQUET_DICTIONARY_CONF)
        else:
            conf.set(_PARQUET_DICTIONARY_CONF, previous_value)


def stores_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to checkpoint its result and then delete its intermediate checkpoints."""

    @functools.wraps(job)
    def wrapper(frame: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        folder = scratch_folder(frame.sparkSession)
        with scratch_scope():
            return _write(job(frame, *args, **kwargs), folder)

    return wrapper


def _write(frame: DataFrame, folder: str) -> DataFrame:
    """Write ``frame`` to Parquet under ``folder`` and read it back.

    The shuffle files of a checkpointed step are never read again, so Spark may clean them up immediately.
    """
    spark, path = frame.sparkSession, f"{folder}/rows"
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(frame.schema).parquet(path)


def bounded_sample(frame: DataFrame, rows: int) -> DataFrame:
    """Sample at most ``rows`` rows for model fitting. Sampling is hash-based, so it is independent of partitioning."""
    row_hash = xxhash64(*frame.columns)
    modulus = max(1, frame.count() // (2 * rows))
    return frame.filter(pmod(row_hash, lit(modulus)) == 0).orderBy(row_hash).limit(rows)


class _PickleByValue:
    """Wrapper that unpickles as ``model``, even in a process that cannot import the model's class."""

    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the Python workers."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
