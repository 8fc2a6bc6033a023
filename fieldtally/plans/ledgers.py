"""Persisted tables holding the current version of each invoice and each job.

Conflict resolution depends only on the records themselves, so upserts are idempotent and batches
can be merged in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from fieldtally.functions.columns import all_not_null
from fieldtally.functions.payloads import decode
from fieldtally.functions.times import parse_timestamp
from fieldtally.operators.merging import keep_first, merge_into
from fieldtally.schemas import (
    BOOLEAN,
    INTERVENTION,
    INVOICE,
    MESSAGE_POSITION,
    TIMESTAMP_NTZ,
    make_schema,
)
from fieldtally.sources.incremental import IncrementalTable
from fieldtally.sources.scratch import scratch_folder
from fieldtally.sources.tables import read_tables


class InvoiceLedger:
    """Invoices deduplicated by id, keeping the version with the latest parseable billing date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = IncrementalTable(spark, path, INVOICE, key=["invoice_id"])

    def merge(self, invoices: DataFrame) -> None:
        """Upsert invoices, breaking billing date ties by the invoice columns in ascending order."""
        keep_latest = keep_first(
            parse_timestamp("billing_date").desc_nulls_last(), *INVOICE.names
        )
        merge_into(
            self._table, invoices.filter(all_not_null("invoice_id")), keep_latest
        )

    def read(self) -> DataFrame:
        """Return the current version of every invoice."""
        return self._table.read()


def upsert_invoice_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the invoice messages into a ledger of the stored invoices and return the result."""
    invoices, messages = read_tables(spark, data_dir, "invoices", "invoice_messages")
    ledger = InvoiceLedger(spark, scratch_folder(spark))
    ledger.merge(invoices)
    ledger.merge(decode(messages, INVOICE))
    return ledger.read()


class JobRegister:
    """Jobs deduplicated by id, keeping the latest message and falling back to the initially loaded row."""

    _STORED = make_schema(
        INTERVENTION, MESSAGE_POSITION, received_at=TIMESTAMP_NTZ, registered=BOOLEAN
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = IncrementalTable(
            spark, path, self._STORED, key=["intervention_id"]
        )

    def load(self, interventions: DataFrame) -> None:
        """Load the initial snapshot of jobs registered before topic consumption began."""
        null_metadata = {
            name: lit(None).cast(self._STORED[name].dataType)
            for name in (*MESSAGE_POSITION.names, "received_at")
        }
        self._merge(
            interventions.withColumns({**null_metadata, "registered": lit(True)})
        )

    def merge(self, messages: DataFrame) -> None:
        """Decode raw topic messages and upsert the jobs they contain."""
        self._merge(decode(messages, INTERVENTION).withColumn("registered", lit(False)))

    def read(self) -> DataFrame:
        """Return every job with its upsert ``outcome``: ``inserted``, ``updated`` or ``kept``."""
        outcome = (
            when(~col("registered"), "inserted")
            .when(all_not_null("received_at"), "updated")
            .otherwise("kept")
        )
        return self._table.read().select(*INTERVENTION.names, outcome.alias("outcome"))

    def _merge(self, versions: DataFrame) -> None:
        merge_into(
            self._table,
            versions.filter(all_not_null("intervention_id")),
            self._last_version,
        )

    @staticmethod
    def _last_version(versions: DataFrame, key_cols: list[str]) -> DataFrame:
        value_cols = [name for name in INTERVENTION.names if name not in key_cols]
        latest_version = F.max(
            struct("received_at", *MESSAGE_POSITION.names, *value_cols)
        )
        return (
            versions.groupBy(key_cols)
            .agg(
                latest_version.alias("last"), bool_or("registered").alias("registered")
            )
            .select(*key_cols, "last.*", "registered")
        )


def upsert_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the job messages into the job register and return the result."""
    interventions, messages = read_tables(
        spark, data_dir, "interventions", "intervention_messages"
    )
    register = JobRegister(spark, scratch_folder(spark))
    register.load(interventions)
    register.merge(messages)
    return register.read()
