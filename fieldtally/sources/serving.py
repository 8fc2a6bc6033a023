"""Serving targets where the audit publishes its two dashboard tables."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from fieldtally.schemas import (
    DUPLICATE_INVOICES,
    SUBCONTRACTOR_KPIS,
    TIMESTAMP_NTZ,
    make_schema,
)
from fieldtally.sources.lake import Period
from fieldtally.sources.scratch import materialize, scratch_scope
from fieldtally.sources.versions import Versions

KPI_TABLE = "subcontractor_kpis"
DUPLICATES_TABLE = "duplicate_invoices"
SERVING_TABLES = {
    KPI_TABLE: make_schema(SUBCONTRACTOR_KPIS, batch_timestamp=TIMESTAMP_NTZ),
    DUPLICATES_TABLE: make_schema(DUPLICATE_INVOICES, batch_timestamp=TIMESTAMP_NTZ),
}


class Serving(Protocol):
    """A storage backend for the tables in ``SERVING_TABLES``."""

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Create any missing tables and overwrite all their contents in one atomic commit."""

    def read(self, table: str) -> DataFrame:
        """Return the published rows of ``table``."""

    def for_period(self, period: Period) -> "Serving":
        """Return a serving target for ``period``, with tables named separately from the all-time tables."""


def _period_name(period: Period) -> str:
    return "_".join(day.isoformat().replace("-", "") for day in period)


def range_partition_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """Build SQL range predicates from ascending ``boundaries``. Every value, including null, matches exactly one."""
    literals = ["'{}'".format(boundary.replace("'", "''")) for boundary in boundaries]
    if not literals:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(literals)
    ]
    return [
        f"({column} < {literals[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} >= {literals[-1]}",
    ]


class ParquetServing:
    """Serving tables stored as Parquet, for file-based query engines."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = Versions(spark, path)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        self._versions.write(
            {name: df.to(SERVING_TABLES[name]) for name, df in tables.items()}
        )

    def read(self, table: str) -> DataFrame:
        return self._versions.read(table, SERVING_TABLES[table])

    def for_period(self, period: Period) -> Serving:
        return ParquetServing(
            self._versions.spark, f"{self._versions.path}/period_{_period_name(period)}"
        )


class JdbcServing:
    """Serving tables stored in a SQL database.

    Executors load staging tables in parallel, then a single transaction copies the rows into the
    target tables. This preserves table definitions, indexes and grants, and dashboards never see
    an empty or partially written table. ``options`` are Spark JDBC options, such as ``user``,
    ``password``, ``batchsize`` and ``numPartitions``. Reads of large tables are range-partitioned by ID.
    ``suffix`` is appended to every table name.
    """

    LOAD_ATTEMPTS = 3
    LEAST_ROWS_PER_READER = 100_000

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        suffix: str = "",
    ) -> None:
        self._spark = spark
        self._url = url
        self._suffix = suffix
        self._options = {
            "numPartitions": "16",
            "batchsize": "10000",
            "fetchsize": "10000",
            **(options or {}),
        }

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        with scratch_scope(), ExitStack() as cleanup:
            staging_tables = {
                name: self._stage(name, df, cleanup) for name, df in tables.items()
            }
            with self._transaction() as statement:
                quote = (
                    statement.getConnection().getMetaData().getIdentifierQuoteString()
                )
                for name, staging in staging_tables.items():
                    columns = ", ".join(
                        f"{quote}{column}{quote}"
                        for column in SERVING_TABLES[name].names
                    )
                    statement.execute(f"DELETE FROM {name}{self._suffix}")
                    statement.execute(
                        f"INSERT INTO {name}{self._suffix} ({columns}) SELECT {columns} FROM {staging}"
                    )

    def read(self, table: str) -> DataFrame:
        options = {**self._options, "preferTimestampNTZ": "true"}
        name = table + self._suffix
        columns = SERVING_TABLES[table].names
        predicates = self._even_ranges(name, columns[0])
        return self._spark.read.jdbc(
            self._url, name, predicates=predicates, properties=options
        ).select(columns)

    def for_period(self, period: Period) -> Serving:
        return JdbcServing(
            self._spark, self._url, self._options, f"_{_period_name(period)}"
        )

    def _even_ranges(self, table: str, key: str) -> list[str]:
        """Return predicates that split ``table`` into evenly sized ``key`` ranges, using the database's collation."""
        row_count, boundaries = self._count(table), []
        num_partitions = min(
            row_count // self.LEAST_ROWS_PER_READER, int(self._options["numPartitions"])
        )
        with self._transaction() as statement:
            quote = statement.getConnection().getMetaData().getIdentifierQuoteString()
            column = f"{quote}{key}{quote}"
            sorted_keys_sql = f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
            for partition_index in range(1, num_partitions):
                offset = partition_index * row_count // num_partitions
                result = statement.executeQuery(
                    f"{sorted_keys_sql} OFFSET {offset} ROWS FETCH NEXT 1 ROWS ONLY"
                )
                # Escaping other characters is database-specific; skipping a boundary only makes a partition larger.
                if result.next() and re.fullmatch(
                    r"[\w /-]+", boundary := result.getString(1), re.ASCII
                ):
                    boundaries.append(boundary)
        return range_partition_predicates(column, boundaries)

    def _load(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self._url, table, mode="append", properties=self._options)

    def _stage(self, table: str, df: DataFrame, cleanup: ExitStack) -> str:
        """Load ``df`` into a new staging table and return its name."""
        df = materialize(df.to(SERVING_TABLES[table]))
        expected_count = df.count()
        self._load(df.limit(0), table + self._suffix)
        # If an executor is lost just after committing, the task retry inserts duplicate rows.
        for _ in range(self.LOAD_ATTEMPTS):
            staging = f"{table}_{uuid.uuid4().hex[:12]}"
            self._load(df.limit(0), staging)
            cleanup.callback(self._drop, staging)
            self._load(df, staging)
            if self._count(staging) == expected_count:
                return staging
        raise RuntimeError(
            f"Could not load exactly {expected_count} rows for {table}; it is left as it was."
        )

    def _count(self, table: str) -> int:
        with self._transaction() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    def _drop(self, staging: str) -> None:
        with self._transaction() as statement:
            statement.execute(f"DROP TABLE {staging}")

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a ``java.sql.Statement`` in a transaction that commits on success and rolls back on error."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()
