"""The Parquet data lake that stores the full history of scored invoices."""

import uuid
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from fieldtally.functions.columns import widen_to_decimal
from fieldtally.functions.times import parse_timestamp_day
from fieldtally.schemas import MESSAGE_POSITION, SCORED_INVOICE, make_schema
from fieldtally.sources import files
from fieldtally.sources.incremental import IncrementalTable
from fieldtally.sources.tables import empty_table
from fieldtally.sources.versions import Versions

HISTORY_TABLE = "invoices"
DAY_COLUMN = "billing_day"
LOAD_COLUMN = "load"

# Folder suffix for a history version that is a full copy of another lake.
COMPACTED_SUFFIX = "-compacted"

# Inclusive (start, end) range of billing days.
Period = tuple[date, date]


class LakeSchemaError(ValueError):
    """Raised when a file in the lake does not match the declared schema."""


class Lake:
    """A data lake folder shared by the scoring stream and the batch jobs.

    The streaming file sink writes to the root folder and maintains a commit log. Bulk loads are stored as
    versions of ``history``, and streams with a second sink append to ``batches``. With ``keep_origin``,
    each row also includes the partition and offset of its source message (null for backfilled rows).

    A plain Parquet reader sees only the root folder. For other engines, pass the files from ``manifest`` or use
    a ``PlainLake``.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_origin: bool = False
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = (
            make_schema(MESSAGE_POSITION, SCORED_INVOICE)
            if keep_origin
            else SCORED_INVOICE
        )
        self.history = Versions(spark, f"{path}/_history")
        self.batches = IncrementalTable(spark, f"{path}/_batches", self.schema)
        self._checked_files: set[str] = set()

    def snapshot(self, period: Period | None = None) -> DataFrame:
        """Validate the file schemas and return a snapshot of the committed rows.

        The file list is resolved at call time, so every action on the result sees the same rows
        even while a stream is appending. Orphaned files from failed writes are excluded.
        If ``period`` is given, invoices are filtered to it, with partition pruning on a compacted lake.
        """
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"There is no lake at {self.path}.")
        source_dfs = []
        if history_path := self.history.find(HISTORY_TABLE):
            source_dfs.append(
                self._read_checked(history_path, SCORED_INVOICE, self.schema)
            )
        if self._has_own_files():
            source_dfs.append(self._read_checked(self.path, self.schema))
        snapshot_df = _filter_by_period(self.batches.read(), period)
        for source_df in source_dfs:
            snapshot_df = snapshot_df.unionByName(
                _filter_by_period(source_df, period).drop(DAY_COLUMN, LOAD_COLUMN)
            )
        return snapshot_df

    def load_history(self, scored_df: DataFrame) -> None:
        """Overwrite the history with ``scored_df``, preserving streamed rows."""
        self.history.write({HISTORY_TABLE: scored_df.select(SCORED_INVOICE.names)})

    def append(self, scored_df: DataFrame, batch_id: int | str) -> None:
        """Append ``scored_df`` unless ``batch_id`` has already been committed."""
        self.batches.append(scored_df, batch_id)

    def manifest(self) -> list[str]:
        """List the Parquet files that together contain every committed row exactly once."""
        return sorted(self.snapshot().inputFiles())

    def is_streamed_to(self) -> bool:
        """Return whether the lake has been written to outside its history."""
        return self._has_own_files() or self.batches.exists()

    def is_compacted_copy(self) -> bool:
        """Return whether the history is a full copy of another lake, including its streamed rows."""
        return (self.history.newest() or "").endswith(COMPACTED_SUFFIX)

    def _has_own_files(self) -> bool:
        return files.exists(
            self.spark, f"{self.path}/_spark_metadata"
        ) or files.has_data_files(self.spark, self.path)

    def _read_checked(self, folder: str, *allowed_schemas: StructType) -> DataFrame:
        """Read ``folder``, validating each file's schema once.

        Validation is per file because one valid file could mask invalid ones in a merged schema.
        """
        df = self.spark.read.schema(self.schema).parquet(folder)
        unchecked_files = sorted(set(df.inputFiles()) - self._checked_files)
        for file in files.one_file_per_schema(self.spark, unchecked_files):
            actual_columns = _columns(self.spark.read.parquet(file).schema)
            if actual_columns not in map(_columns, allowed_schemas):
                raise LakeSchemaError(
                    f"{file} has the columns {actual_columns}, not {_columns(self.schema)}."
                )
        self._checked_files.update(unchecked_files)
        return df


class PlainLake(Lake):
    """A lake that any Parquet reader can read in full from its root path.

    The history and each batch are stored in separate ``load=NAME`` partitions. Each load is written to a sibling
    staging folder and committed by renaming it into the lake. This requires a file system with atomic directory
    renames, such as HDFS. Loads are never overwritten.
    """

    def load_history(self, scored_df: DataFrame) -> None:
        """Load the history. Reloading the same rows is a no-op; loading different rows raises ``ValueError``."""
        history_df = empty_table(self.spark, self.schema).unionByName(
            scored_df.select(SCORED_INVOICE.names), allowMissingColumns=True
        )
        folder = self._folder("history")
        if not files.exists(self.spark, folder):
            self._add(history_df, folder)
        elif _checksum(
            self.spark.read.schema(self.schema).parquet(folder)
        ) != _checksum(history_df):
            raise ValueError(
                f"{self.path} has another history. Build a new lake, and point the readers to it."
            )

    def append(self, scored_df: DataFrame, batch_id: int | str) -> None:
        folder = self._folder(f"batch-{batch_id}")
        if not files.exists(self.spark, folder):
            self._add(scored_df.select(self.schema.names), folder)

    def _folder(self, load_name: str) -> str:
        return f"{self.path}/{LOAD_COLUMN}={quote(load_name, safe='')}"

    def _add(self, df: DataFrame, folder: str) -> None:
        if not self._checked_files:
            self._check_layout()
        staging = files.ManagedFolder(
            self.spark, f"{self.path.rstrip('/')}-staging-{uuid.uuid4().hex}"
        )
        try:
            df.write.parquet(f"{staging.path}/rows")
            staging.hand_over("rows", folder)
        finally:
            staging.remove()

    def _check_layout(self) -> None:
        entries = files.list_folder(self.spark, self.path)
        if not all(map(_is_load_partition, entries)):
            raise ValueError(
                f"{self.path} holds more than plain loads, so outside readers would not see all of it."
            )
        if entries:
            self._read_checked(f"{self.path}/{entries[0]}", self.schema)


def open_lake(
    spark: SparkSession, path: str, keep_origin: bool = False, plain: bool = False
) -> Lake:
    """Open the lake at ``path``. An existing ``PlainLake`` keeps its layout regardless of ``plain``."""
    lake_cls = (
        PlainLake
        if plain or any(map(_is_load_partition, files.list_folder(spark, path)))
        else Lake
    )
    return lake_cls(spark, path, keep_origin)


def _is_load_partition(name: str) -> bool:
    return name.startswith(f"{LOAD_COLUMN}=")


def _checksum(df: DataFrame) -> tuple:
    """Compute an order-independent checksum. Rows are hashed as JSON to distinguish nulls in different columns."""
    return tuple(
        df.agg(
            count("*"), F.sum(widen_to_decimal(xxhash64(to_json(struct("*")))))
        ).first()
    )


def _columns(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _filter_by_period(df: DataFrame, period: Period | None) -> DataFrame:
    if period is None:
        return df
    billing_day = (
        col(DAY_COLUMN).cast("date")
        if DAY_COLUMN in df.columns
        else parse_timestamp_day("billing_date")
    )
    return df.filter(billing_day.between(*period))
