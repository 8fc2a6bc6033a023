"""A Parquet table that supports appends and upserts with exactly-once batch semantics."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from fieldtally.operators.joins import join_on
from fieldtally.schemas import LONG, BOOLEAN, make_schema
from fieldtally.sources.files import ManagedFolder
from fieldtally.sources.tables import empty_table
from fieldtally.sources.versions import Versions, version_number

BatchId = int | str | None


class IncrementalTable:
    """A merge-on-read table stored as a base snapshot folder plus one delta folder per later change.

    Reads return the latest row for each ``key``, using null-safe key comparison. Writes with an already
    applied ``batch`` ID are skipped, which makes the table an idempotent sink for ``foreachBatch``. Files are
    sorted by ``order`` (the key by default) so that selective reads can skip data using Parquet statistics.

    The table is compacted once the number of deltas reaches both ``merge_every`` and the number of base files.
    This limits the amortized cost to one rewritten file per batch, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        merge_every: int = 16,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self._order = list(order or key)
        self._merge_every = merge_every
        self._versions = Versions(spark, path)
        self._written_here: list[ManagedFolder] = []

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.newest() is not None

    def has_applied(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has already been committed."""
        return batch is not None and bool(self._folders_of(batch))

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current rows.

        ``predicate`` is pushed down to every scan, so on a keyed table it must reference only key columns.
        """
        live_folders = self._live_folders()
        if not live_folders:
            return empty_table(self.spark, self.schema)
        if not self.key or len(live_folders) == 1:
            return self._scan(live_folders, predicate).select(self.schema.names)
        delta_df = self._scan(live_folders[1:], predicate)
        key_window = Window.partitionBy(self.key).orderBy(desc("_version"), "_removed")
        latest_df = delta_df.withColumn("_age", row_number().over(key_window)).filter(
            "_age = 1 AND NOT _removed"
        )
        base_df = join_on(
            self._scan(live_folders[:1], predicate),
            delta_df,
            self.key,
            "left_anti",
            nulls_match=True,
        )
        return base_df.select(self.schema.names).union(
            latest_df.select(self.schema.names)
        )

    def read_batch(self, batch: BatchId) -> DataFrame:
        """Return the rows that the latest ``append`` committed for ``batch``, in this run or before a crash."""
        return self._scan(self._folders_of(batch)[:1]).select(self.schema.names)

    def replace(self, rows: DataFrame, batch: BatchId = None) -> None:
        """Overwrite the table with ``rows``."""
        if not self.has_applied(batch):
            superseded_folders = self._live_folders()
            self._commit(self._present(rows), "whole", batch)
            # Retain the versions just superseded for in-flight readers and batch replay.
            while (
                superseded_folders
                and self._written_here
                and self._written_here[0].path < superseded_folders[0]
            ):
                self._written_here.pop(0).remove()

    def append(self, rows: DataFrame, batch: BatchId = None) -> None:
        """Append ``rows`` to a table without a key."""
        self.upsert(rows, batch)

    def upsert(
        self, rows: DataFrame, batch: BatchId = None, remove: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``remove``, then upsert ``rows``, which must be unique by key."""
        live_folders = self._live_folders()
        if not live_folders:
            self.replace(rows, batch)
        elif not self.has_applied(batch):
            delta_df = self._present(rows)
            if remove is not None:
                tombstones_df = remove.select(*self.key, lit(True).alias("_removed"))
                delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
            self._commit(delta_df, "change", batch)
            if len(live_folders) >= self._merge_every and len(live_folders) >= len(
                self._scan(live_folders[:1]).inputFiles()
            ):
                self.replace(
                    self.read().repartitionByRange(*self._order)
                    if self._order
                    else self.read()
                )

    def _present(self, rows: DataFrame) -> DataFrame:
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        return rows.select(*columns, lit(False).alias("_removed"))

    def _folders_of(self, batch: BatchId) -> list[str]:
        folders = [
            path
            for path in self._versions.folders()
            if _parse_folder_name(path)[1] == _encode_batch_id(batch)
        ]
        return list(filter(self._versions.is_committed, folders))

    def _live_folders(self) -> list[str]:
        """Return the folders of the latest base snapshot and its deltas, oldest first."""
        folders = self._versions.folders()
        live_folders = []
        for versions_back, folder in enumerate(reversed(folders)):
            if version_number(folder) != version_number(folders[-1]) - versions_back:
                break
            if self._versions.is_committed(folder):
                live_folders.insert(0, folder)
                if _parse_folder_name(folder)[0] == "whole":
                    return live_folders
        if live_folders:
            raise FileNotFoundError(
                f"{live_folders[0]} builds on a folder that was removed."
            )
        return live_folders

    def _scan(
        self, folders: Sequence[str], predicate: Column | None = None
    ) -> DataFrame:
        storage_schema = make_schema(self.schema, _removed=BOOLEAN, _version=LONG)
        df = self.spark.read.schema(storage_schema).parquet(
            *[f"{folder}/rows" for folder in folders]
        )
        return df if predicate is None else df.filter(predicate)

    def _commit(self, rows: DataFrame, commit_type: str, batch: BatchId) -> None:
        rows = rows.sortWithinPartitions(self._order) if self._order else rows
        with self._versions.new(f"-{commit_type}-{_encode_batch_id(batch)}") as folder:
            version = lit(version_number(folder.path)).cast("long")
            rows.withColumn("_version", version).write.parquet(f"{folder.path}/rows")
        # A stream replays only its last batch. A batch with a string ID can be resubmitted at any time,
        # so its folder is excluded from cleanup as the record that it was applied.
        if not isinstance(batch, str):
            self._written_here.append(folder)


def _encode_batch_id(batch: BatchId) -> str:
    return "" if batch is None else quote(str(batch), safe="")


def _parse_folder_name(folder: str) -> list[str]:
    return folder.rpartition("/")[2].split("-", 2)[1:]
