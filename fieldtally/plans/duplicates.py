"""Exact and fuzzy detection of duplicate billing and duplicate subcontractor registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fieldtally.functions.columns import (
    all_not_null,
    floor_div,
    is_true,
    with_computed_columns,
)
from fieldtally.functions.numbers import are_valid_numbers
from fieldtally.functions.text import normalize_name, normalize_id
from fieldtally.functions.times import DAY, parse_timestamp_micros
from fieldtally.operators.components import connected_components
from fieldtally.operators.groups import Groups
from fieldtally.operators.joins import lookup_join, tiled_join
from fieldtally.operators.similarity import find_pairs_within_one_edit
from fieldtally.operators.skew import Key
from fieldtally.plans.register import job_key, join_registered_jobs
from fieldtally.schemas import INVOICE, INVOICE_IDS
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import read_table, read_tables

# Columns that must match for two invoices to count as the same charge.
_CHARGE_KEY = ["subcontractor_id", "billed_amount"]


def duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Return jobs invoiced more than once across all history, with their subcontractors and total amount.

    A message delivered twice counts twice, and the total includes the first, legitimate invoice.
    Rows with a null job id form one group.
    """
    has_invoice_id = all_not_null("invoice_id").alias("numbered")
    bills = invoices.select(
        "intervention_id", "subcontractor_id", "billed_amount", has_invoice_id
    )
    return (
        Groups.of(bills, job_key(invoices))
        .without_loners()
        .reduce(_totals_per_job)
        .rows.filter("invoice_count > 1")
    )


def _totals_per_job(bills: DataFrame) -> DataFrame:
    # Pre-aggregate by job and subcontractor so that collect_list never holds more ids than it outputs.
    return (
        bills.groupBy("intervention_id", "subcontractor_id")
        .agg(
            count_if("numbered").alias("invoice_count"),
            F.sum("billed_amount").alias("total_billed"),
        )
        .groupBy("intervention_id")
        .agg(
            F.sum("invoice_count").alias("invoice_count"),
            array_join(sort_array(collect_list("subcontractor_id")), ",").alias(
                "subcontractor_ids"
            ),
            F.sum("total_billed").alias("total_billed"),
        )
    )


def explain_duplicates(invoices: DataFrame) -> DataFrame:
    """Break down each job's duplicate invoices by cause.

    ``redelivered`` counts exact copies, ``revised`` other versions of the same invoice, ``rebilled``
    additional invoices from the same subcontractor, and ``other_billers`` additional subcontractors.
    """
    bills = invoices.filter(all_not_null("invoice_id", "intervention_id")).select(
        INVOICE.names
    )
    return (
        Groups.of(bills, job_key(bills))
        .without_loners()
        .reduce(_duplicate_causes_per_job)
        .rows
    )


def _duplicate_causes_per_job(bills: DataFrame) -> DataFrame:
    # Each aggregation collapses one kind of duplicate, so none has to buffer a job's distinct values.
    return (
        bills.groupBy(INVOICE.names)
        .agg(count("*").alias("rows"))
        .groupBy(*INVOICE_IDS)
        .agg(F.sum("rows").alias("rows"), count("*").alias("versions"))
        .groupBy("intervention_id")
        .agg(
            F.sum("rows").alias("invoice_count"),
            (F.sum("rows") - F.sum("versions")).alias("redelivered"),
            (F.sum("versions") - count("*")).alias("revised"),
            count("*").alias("bills"),
            count_distinct(struct("subcontractor_id")).alias("billers"),
        )
        .filter("invoice_count > 1")
        .withColumns(
            {
                "rebilled": col("bills") - col("billers"),
                "other_billers": col("billers") - 1,
            }
        )
        .drop("bills", "billers")
    )


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the stored invoices by job and cause."""
    return explain_duplicates(read_table(spark, data_dir, "invoices"))


def _recurring_charges(invoices: DataFrame, bucket_micros: int) -> DataFrame:
    """Return bills whose subcontractor charged the same amount for another job id, once per time bucket.

    When a bucket is as wide as the match window, only a bill's first and last timestamps in it affect matching.
    """
    charges = invoices.filter(
        all_not_null(*INVOICE_IDS) & are_valid_numbers("billed_amount")
    ).select(
        *INVOICE_IDS,
        "billed_amount",
        "billing_date",
        xxhash64(*_CHARGE_KEY).alias("charge")
    )
    recurring_groups = Groups.of(charges, ["charge"]).without_loners(
        differing_in="intervention_id"
    )
    return (
        with_computed_columns(
            recurring_groups.rows, billed_at=parse_timestamp_micros("billing_date")
        )
        .filter(all_not_null("billed_at"))
        .groupBy(
            "invoice_id",
            "intervention_id",
            *_CHARGE_KEY,
            floor_div("billed_at", bucket_micros).alias("period")
        )
        .agg(F.min("billed_at").alias("first_at"), F.max("billed_at").alias("last_at"))
    )


def find_fuzzy_duplicates(invoices: DataFrame, within_days: int = 14) -> DataFrame:
    """Find pairs of invoices that bill the same work under nearly identical job ids.

    Both have the same subcontractor and amount and were issued at most ``within_days`` apart. Their
    raw job ids differ, but are within edit distance 1 after normalizing case and padding.
    """
    max_gap_micros = within_days * DAY
    bills = materialize(_recurring_charges(invoices, max_gap_micros + 1))
    normalized_ids = bills.select(
        *_CHARGE_KEY,
        col("intervention_id").alias("id"),
        normalize_id("intervention_id").alias("text")
    )
    similar_pairs = find_pairs_within_one_edit(normalized_ids.distinct(), _CHARGE_KEY)
    similar_pairs = materialize(
        similar_pairs.withColumnsRenamed(
            {"id_a": "intervention_id", "id_b": "other_job"}
        )
    )

    adjacent_buckets = explode(sequence(col("period") - 1, col("period") + 1))
    candidates = lookup_join(
        bills, similar_pairs, [*_CHARGE_KEY, "intervention_id"], "inner"
    ).withColumn("period", adjacent_buckets)
    other_bills = bills.toDF(
        "other_invoice",
        "other_job",
        *_CHARGE_KEY,
        "period",
        "other_first",
        "other_last"
    )
    gap_micros = greatest(
        col("first_at") - col("other_last"), col("other_first") - col("last_at")
    )
    is_ordered = col("invoice_id") < col("other_invoice")
    return (
        tiled_join(
            materialize(candidates), other_bills, [*_CHARGE_KEY, "other_job", "period"]
        )
        .filter(
            (gap_micros <= max_gap_micros) & (col("invoice_id") != col("other_invoice"))
        )
        .select(
            "subcontractor_id",
            least("invoice_id", "other_invoice").alias("invoice_a"),
            greatest("invoice_id", "other_invoice").alias("invoice_b"),
            when(is_ordered, col("intervention_id"))
            .otherwise(col("other_job"))
            .alias("intervention_a"),
            when(is_ordered, col("other_job"))
            .otherwise(col("intervention_id"))
            .alias("intervention_b"),
            "billed_amount",
        )
        .distinct()
    )


def disguised_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored invoices that duplicate another under a slightly different job id."""
    return find_fuzzy_duplicates(read_table(spark, data_dir, "invoices"))


def cluster_duplicate_cases(invoices: DataFrame, interventions: DataFrame) -> DataFrame:
    """Cluster bills that are transitively connected by a shared invoice id or job into cases.

    A bill is a distinct pair of an invoice id and a registered job. A case has at least two bills
    and is identified by its minimum invoice id.
    """
    id_pairs = invoices.filter(col("invoice_id") != "").select(
        "invoice_id", "intervention_id"
    )
    shared_job_groups = Groups.of(id_pairs, job_key(invoices)).without_loners(
        differing_in="invoice_id"
    )
    shared_invoice_groups = Groups.of(
        id_pairs, Key(invoices, "invoice_id")
    ).without_loners(differing_in="intervention_id")
    candidates = materialize(
        shared_job_groups.rows.unionByName(shared_invoice_groups.rows).distinct()
    )
    bills = materialize(join_registered_jobs(candidates, interventions))

    # Bills for the same job always share a case. Only reused invoice ids, which are rare, need a graph.
    edges = (
        Groups.of(bills, ["invoice_id"])
        .with_totals(other=F.min("intervention_id"))
        .rows
    )
    components = connected_components(
        edges.select(col("intervention_id").alias("node"), "other")
    )
    sized_components = (
        Groups.of(components, ["component"]).with_totals(case_jobs=count("*")).rows
    )
    clustered_bills = lookup_join(
        bills,
        sized_components.withColumnRenamed("node", "intervention_id"),
        job_key(bills),
    ).withColumns(
        {
            "component": coalesce("component", "intervention_id"),
            "case_jobs": coalesce("case_jobs", lit(1)),
        }
    )
    return (
        Groups.of(materialize(clustered_bills), ["component"])
        .with_totals(case_id=F.min("invoice_id"), case_bills=count("*"))
        .rows.filter("case_bills > 1")
        .select("invoice_id", "intervention_id", "case_id", "case_bills", "case_jobs")
    )


def duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bills that belong to an investigation case."""
    return cluster_duplicate_cases(
        *read_tables(spark, data_dir, "invoices", "interventions")
    )


def find_similar_subcontractors(subcontractors: DataFrame) -> DataFrame:
    """Find subcontractor pairs whose names, normalized to letters and digits, are within edit distance 1."""
    normalized_names = subcontractors.select(
        struct("subcontractor_id", "zone").alias("id"),
        normalize_name("name").alias("text"),
    ).filter(col("text") != "")
    return find_pairs_within_one_edit(normalized_names).select(
        col("id_a.subcontractor_id").alias("subcontractor_a"),
        col("id_b.subcontractor_id").alias("subcontractor_b"),
        "distance",
        is_true(col("id_a.zone") == col("id_b.zone")).alias("same_zone"),
    )


def lookalike_subcontractors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subcontractors that may be registered twice, which would split their anomalies across two ids."""
    return find_similar_subcontractors(read_table(spark, data_dir, "subcontractors"))
