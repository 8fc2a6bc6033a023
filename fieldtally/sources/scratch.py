"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from fieldtally.sources.files import ManagedFolder

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _create_local_temp_folder()


@cache
def _create_local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='fieldtally-')}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a new shared scratch path, deleted when the enclosing scope ends or, without one, at application exit."""
    folder = ManagedFolder(
        spark, f"{get_checkpoint_folder(spark)}/fieldtally-{uuid.uuid4().hex}"
    )
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back, so it is computed only once.

    The copy survives executor loss and truncates the lineage. Unlike an RDD checkpoint, it also gives
    the planner accurate size statistics and allows column pruning downstream.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints the results of an iterative computation, retaining only the latest."""

    def __init__(self, spark: SparkSession) -> None:
        self._parent = scratch_folder(spark)
        self._newest: ManagedFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and delete the previous checkpoint, invalidating any DataFrame that reads it."""
        spark = df.sparkSession
        previous_folder = self._newest
        self._newest = ManagedFolder(spark, f"{self._parent}/{uuid.uuid4().hex}")
        df.write.parquet(f"{self._newest.path}/rows")
        if previous_folder:
            previous_folder.remove()
        return spark.read.schema(df.schema).parquet(f"{self._newest.path}/rows")
