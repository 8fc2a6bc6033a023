"""Adjustments to issued invoices: corrections and credit notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, struct, when

from fieldtally.functions.columns import (
    all_not_null,
    sum_or_zero,
    with_computed_columns,
)
from fieldtally.functions.numbers import are_valid_numbers, cents
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.functions.times import parse_timestamp
from fieldtally.operators.groups import Groups
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import top_n_per_group
from fieldtally.operators.skew import Key
from fieldtally.schemas import INVOICE, INVOICE_IDS
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import read_table


def find_corrections(
    invoices_df: DataFrame, rules: Rules = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find invoices that were reissued later, and compare their first and last versions.

    An invoice is identified by its invoice, intervention and subcontractor IDs. Its ``effect`` is
    ``cleared`` if the correction removed a flag, ``flagged`` if it added one, and ``neutral`` otherwise.
    Among versions with the same timestamp, the lowest amount counts as the earliest.
    """
    valid_df = invoices_df.filter(
        all_not_null(*INVOICE_IDS) & are_valid_numbers("billed_amount")
    )
    versions_df = valid_df.select(
        *INVOICE_IDS, "billing_date", "billed_amount", rules.flagged().alias("flagged")
    )
    version = struct("billed_at", cents("billed_amount").alias("cents"), "flagged")

    def get_first_and_last_versions(df: DataFrame) -> DataFrame:
        parsed_df = with_computed_columns(
            df, billed_at=parse_timestamp("billing_date")
        ).filter(all_not_null("billed_at"))
        return parsed_df.groupBy(*INVOICE_IDS).agg(
            F.min(version).alias("first"), F.max(version).alias("last")
        )

    was_flagged = col("first.flagged")
    is_flagged = col("last.flagged")
    effect = (
        when(was_flagged == is_flagged, "neutral")
        .when(was_flagged, "cleared")
        .otherwise("flagged")
    )
    return (
        Groups.of(versions_df, Key(valid_df, "invoice_id"))
        .without_loners(differing_in="billing_date")
        .reduce(get_first_and_last_versions)
        .rows.filter("last.billed_at > first.billed_at")
        .select(
            *INVOICE_IDS,
            col("first.billed_at").alias("issued_at"),
            col("last.billed_at").alias("corrected_at"),
            col("first.cents").alias("issued_cents"),
            col("last.cents").alias("corrected_cents"),
            effect.alias("effect"),
        )
    )


def invoice_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected invoices in ``data_dir``, with the changes to their amounts and flags."""
    return find_corrections(read_table(spark, data_dir, "invoices"))


def match_credit_notes(invoices_df: DataFrame) -> DataFrame:
    """Reconcile credit notes (negative amounts) against charges for the same intervention and subcontractor.

    The ``finding`` is ``reduced`` or ``cancelled`` if charges cover the credit. ``over_credited`` and
    ``nothing_charged`` indicate a missing invoice or a wrong intervention ID. A credit note with a null
    intervention or subcontractor ID matches no charge. Exact duplicates count once, and only the latest
    version of a corrected invoice or credit note is used.
    """
    account_keys = ["intervention_id", "subcontractor_id"]
    amount_cents = cents("billed_amount")
    is_credit = col("billed_amount") < 0
    entries_df = invoices_df.filter(
        are_valid_numbers("billed_amount") & (is_credit | all_not_null(*account_keys))
    ).select(INVOICE.names)
    # Credit notes are rare. Materialize first so Spark can choose the join strategy from the actual size.
    credited_accounts_df = materialize(
        entries_df.filter(is_credit).select(account_keys).distinct()
    )

    credited = col("credited_cents")
    charged = col("charged_cents")
    finding = (
        when(charged == 0, "nothing_charged")
        .when(credited > charged, "over_credited")
        .when(credited == charged, "cancelled")
        .otherwise("reduced")
    )
    # Rows with a null invoice ID are separate documents, so they are deduplicated on all columns.
    document_key = struct(
        "invoice_id",
        is_credit,
        when(~all_not_null("invoice_id"), struct(*INVOICE.names)),
    )
    versions_df = lookup_join(
        entries_df, credited_accounts_df, account_keys, "left_semi", nulls_match=True
    )
    latest_first = [parse_timestamp("billing_date").desc(), desc("billed_amount")]
    return (
        top_n_per_group(
            versions_df.withColumn("document", document_key),
            [*account_keys, "document"],
            latest_first,
            1,
            "age",
        )
        .groupBy(account_keys)
        .agg(
            count_if(is_credit).alias("credit_notes"),
            F.sum(when(is_credit, -amount_cents)).alias("credited_cents"),
            sum_or_zero(when(~is_credit, amount_cents)).alias("charged_cents"),
        )
        .withColumn("finding", finding)
    )


def credit_note_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the credit notes in ``data_dir`` against their matching charges."""
    return match_credit_notes(read_table(spark, data_dir, "invoices"))
