"""Atomic writes using numbered version folders and commit markers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from fieldtally.sources import files

_COMMIT_MARKER = "_COMMITTED"
_VERSION_DIGITS = 10

# Partition column that separates tables written in a single pass.
_TABLE_COLUMN = "table"


def version_number(path: str) -> int:
    """Parse the version number from a version folder path."""
    return int(path.rpartition("/")[2][:_VERSION_DIGITS])


class Versions:
    """A versioned output that supports a single writer and concurrent readers.

    A rerun adds a version instead of overwriting files, so readers never see partial
    results and a failed write leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def folders(self) -> list[str]:
        """List all version folders, including uncommitted ones, oldest first."""
        names = files.list_folder(self.spark, self.path)
        return [
            f"{self.path}/{name}" for name in names if name[:_VERSION_DIGITS].isdigit()
        ]

    def is_committed(self, folder: str) -> bool:
        """Return whether ``folder`` has a commit marker."""
        return files.exists(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def newest(self) -> str | None:
        """Return the folder of the latest committed version, if any."""
        return next(filter(self.is_committed, reversed(self.folders())), None)

    def find(self, name: str) -> str | None:
        """Return the path of ``name`` in the latest committed version that contains it, if any."""
        for folder in filter(self.is_committed, reversed(self.folders())):
            for path in (f"{folder}/{name}", f"{folder}/{_TABLE_COLUMN}={name}"):
                if files.exists(self.spark, path):
                    return path
        return None

    @contextmanager
    def new(self, suffix: str = "") -> Iterator[files.ManagedFolder]:
        """Yield the next version's folder and commit it if the block exits without error."""
        next_version = max(map(version_number, self.folders()), default=0) + 1
        folder = files.ManagedFolder(
            self.spark, f"{self.path}/{next_version:0{_VERSION_DIGITS}d}{suffix}"
        )
        yield folder
        files.create_marker_file(self.spark, f"{folder.path}/{_COMMIT_MARKER}")

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the given Parquet tables in one atomic commit."""
        with self.new() as folder:
            for name, df in tables.items():
                df.write.parquet(f"{folder.path}/{name}")

    def split(
        self, df: DataFrame, condition: Column, matched_table: str, unmatched_table: str
    ) -> None:
        """Split ``df`` on ``condition``, replacing ``matched_table`` and ``unmatched_table`` in a single pass."""
        with self.new() as folder:
            routed_df = df.withColumn(
                _TABLE_COLUMN, when(condition, matched_table).otherwise(unmatched_table)
            )
            routed_df.write.mode("append").partitionBy(_TABLE_COLUMN).parquet(
                folder.path
            )
            for path in (
                f"{folder.path}/{_TABLE_COLUMN}={name}"
                for name in (matched_table, unmatched_table)
            ):
                if not files.exists(self.spark, path):
                    df.limit(0).write.parquet(path)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read the latest committed version of ``table``. Passing ``schema`` avoids reading a Parquet footer."""
        path = self.find(table)
        if path is None:
            raise FileNotFoundError(
                f"No complete version in {self.path} holds {table}."
            )
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            path
        )
