"""Incremental settlement: each run pays newly owed amounts and claws back overpayments after corrections."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct

from fieldtally.functions.columns import all_not_null, is_true, sum_or_zero
from fieldtally.functions.numbers import are_valid_numbers, cents
from fieldtally.functions.payloads import decode
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.functions.times import parse_timestamp_micros, timestamp_literal
from fieldtally.operators.groups import Groups
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.skew import Key
from fieldtally.plans.register import job_key
from fieldtally.schemas import (
    INTERVENTION,
    INVOICE,
    INVOICE_IDS,
    PAYMENT,
    double_field_names,
)
from fieldtally.sources.incremental import IncrementalTable
from fieldtally.sources.scratch import materialize, scratch_folder
from fieldtally.sources.tables import read_table, read_tables

_JOB_BILLER_KEY = ("intervention_id", "subcontractor_id")

# The remaining invoice columns sort after these, so they only break ties between invoices with the same amount owed.
_DECISION_COLUMNS = (*INVOICE_IDS, *double_field_names(INVOICE))


def _job_biller_pairs(*tables: DataFrame) -> DataFrame:
    """Union the job and subcontractor id pairs. Null keys never match, so drop them to avoid a null hot key."""
    ids = reduce(DataFrame.union, [table.select(*_JOB_BILLER_KEY) for table in tables])
    return ids.filter(all_not_null(*_JOB_BILLER_KEY))


class SettlementShuffleKeys:
    """Shuffle keys for a settlement, with the hot keys detected in ``invoices`` and ``jobs``.

    Hot key detection requires a scan of the ids, so runs on subsets of the same tables should share one instance.
    """

    def __init__(
        self, invoices: Sequence[DataFrame], jobs: Sequence[DataFrame]
    ) -> None:
        self.job = job_key(_job_biller_pairs(*invoices, *jobs))
        self.job_and_biller = Key(
            _job_biller_pairs(*invoices).filter(self.job.is_hot), *_JOB_BILLER_KEY
        )


def _group_matching_bills(
    invoices: DataFrame, assignments: DataFrame, shuffle_keys: SettlementShuffleKeys
) -> Groups:
    """Return the invoices whose job and subcontractor match a row in ``assignments``, grouped by job.

    A plain join would also partition by subcontractor, requiring a second shuffle to compare a job's invoices.
    """
    group_key = shuffle_keys.job
    is_assignment = isnull("invoice_id")
    has_match = bool_or(is_assignment).over(
        Window.partitionBy(group_key.fingerprint, *_JOB_BILLER_KEY)
    )
    unioned = Groups.of(
        invoices.unionByName(assignments, allowMissingColumns=True), group_key
    ).ordinary
    non_hot_rows = (
        unioned.withColumn("is_named", has_match)
        .filter(col("is_named") & ~is_assignment)
        .drop("is_named")
    )
    if not group_key.is_skewed:
        return Groups(group_key, non_hot_rows, None)
    hot_rows = lookup_join(
        invoices.filter(group_key.is_hot),
        assignments.filter(group_key.is_hot).distinct(),
        shuffle_keys.job_and_biller,
        "inner",
    )
    return Groups(group_key, non_hot_rows, hot_rows)


def _first_current_bill_per_job(invoices: DataFrame, group_key: Key) -> DataFrame:
    """Deduplicate invoices to their latest version, then return the earliest per job as a ``bill`` struct."""
    newest_first = struct(
        -col("billed_at"), struct("billed_at", *_DECISION_COLUMNS).alias("bill")
    )
    return (
        # Ids share a common prefix, so a leading hash column makes the sort much cheaper.
        invoices.groupBy(
            group_key.fingerprint.alias("job_hash"), "intervention_id", "invoice_id"
        )
        .agg(F.min(newest_first)["bill"].alias("bill"))
        .groupBy("job_hash", "intervention_id")
        .agg(F.min("bill").alias("bill"))
    )


def compute_amounts_owed(
    invoices: DataFrame,
    jobs: DataFrame,
    rules: Rules = DEFAULT_THRESHOLDS,
    shuffle_keys: SettlementShuffleKeys | None = None,
) -> DataFrame:
    """Return the ids and ``owed_cents`` of the payable invoice for each job that has one.

    An invoice is eligible if it is valid and its subcontractor matches any version of the job. Only its latest
    version is used. A job's earliest such invoice is payable unless a rule flags it; ties are broken in column order.
    """
    valid_invoices = (
        invoices.filter(all_not_null(*INVOICE_IDS) & are_valid_numbers("billed_amount"))
        .select(
            parse_timestamp_micros("billing_date").alias("billed_at"),
            *_DECISION_COLUMNS,
        )
        .filter(all_not_null("billed_at"))
    )
    assignments = _job_biller_pairs(jobs)
    shuffle_keys = shuffle_keys or SettlementShuffleKeys([invoices], [jobs])
    return (
        _group_matching_bills(valid_invoices, assignments, shuffle_keys)
        .reduce(lambda df: _first_current_bill_per_job(df, shuffle_keys.job))
        .rows.select("bill.*")
        .filter(~is_true(rules.flagged()))
        .select(*INVOICE_IDS, cents("billed_amount").alias("owed_cents"))
    )


class PaymentLedger:
    """Append-only ledger of the payments and clawbacks from all settlement runs."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_THRESHOLDS
    ) -> None:
        self._table = IncrementalTable(spark, path, PAYMENT)
        self._rules = rules

    def settle(
        self,
        run_no: int,
        invoices: DataFrame,
        jobs: DataFrame,
        shuffle_keys: SettlementShuffleKeys | None = None,
    ) -> None:
        """Append the differences between the amounts owed on all ``invoices`` to date and the amounts already paid.

        A negative ``paid_cents`` is a clawback. Idempotent: a ``run_no`` already in the ledger appends nothing.
        Passing precomputed ``shuffle_keys`` skips hot key detection and never affects the result.
        """
        entries = self._balances(
            compute_amounts_owed(invoices, jobs, self._rules, shuffle_keys)
        ).filter("paid_cents != 0")
        self._table.append(entries.withColumn("run_no", lit(run_no)), f"run{run_no}")

    def read(self) -> DataFrame:
        """Return all ledger entries."""
        return self._table.read()

    def _balances(self, amounts: DataFrame) -> DataFrame:
        """Return ``owed_cents`` and the ``paid_cents`` needed to settle each owed or previously paid invoice."""
        if not self._table.exists():
            # There is one row per invoice and no earlier entries to aggregate, so skip the shuffle.
            return amounts.withColumn("paid_cents", col("owed_cents"))
        payments = self.read().select(*INVOICE_IDS, "paid_cents")
        total_owed = sum_or_zero("owed_cents")
        return (
            amounts.unionByName(payments, allowMissingColumns=True)
            .groupBy(*INVOICE_IDS)
            .agg(
                total_owed.alias("owed_cents"),
                (total_owed - sum_or_zero("paid_cents")).alias("paid_cents"),
            )
        )


def payment_ledger(
    spark: SparkSession, data_dir: str, interim_at: datetime = datetime(2025, 4, 16)
) -> DataFrame:
    """Return the ledger after three runs: history only, with messages before ``interim_at``, and with all messages."""
    invoices, jobs = read_tables(spark, data_dir, "invoices", "interventions")
    jobs = jobs.select(*_JOB_BILLER_KEY)
    new_invoices = materialize(
        decode(read_table(spark, data_dir, "invoice_messages"), INVOICE)
    )
    new_jobs = materialize(
        decode(
            read_table(spark, data_dir, "intervention_messages"),
            INTERVENTION,
            _JOB_BILLER_KEY,
        )
    )

    shuffle_keys = SettlementShuffleKeys([invoices, new_invoices], [jobs, new_jobs])
    ledger = PaymentLedger(spark, scratch_folder(spark))
    for run_no, is_received in enumerate(
        (lit(False), col("received_at") < timestamp_literal(interim_at), lit(True)), 1
    ):
        ledger.settle(
            run_no,
            invoices.union(new_invoices.filter(is_received).select(invoices.columns)),
            jobs.union(new_jobs.filter(is_received).select(jobs.columns)),
            shuffle_keys,
        )
    return ledger.read()
