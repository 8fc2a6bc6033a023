"""Match orphan invoices, which reference no registered job, to the most likely unbilled jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, struct, when

from fieldtally.functions.columns import all_not_null
from fieldtally.functions.numbers import are_valid_numbers
from fieldtally.functions.times import HOUR, parse_timestamp_micros
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import (
    OrderedGroups,
    count_before,
    max_before,
    sum_before,
)
from fieldtally.plans.register import job_key, partition_jobs_by_id
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import read_tables

_MATCH_KEY = ["subcontractor_id", "hours"]

# Event types, in tie-break order for events with the same timestamp.
_JOB_STARTS, _BILL, _JOB_EXPIRES = range(3)


def _orphan_invoices(invoices: DataFrame, interventions: DataFrame) -> DataFrame:
    """Return the billing time (``at``) and ``hours`` of the earliest orphan row per subcontractor and invoice id."""
    # Adding zero normalizes -0.0 to 0.0.
    billing_struct = struct(
        parse_timestamp_micros("billing_date").alias("at"),
        (col("real_duration") + 0.0).alias("hours"),
    )
    valid_invoices = (
        invoices.filter(
            all_not_null("subcontractor_id", "invoice_id")
            & are_valid_numbers("real_duration")
        )
        .select(
            "intervention_id",
            "subcontractor_id",
            "invoice_id",
            billing_struct.alias("bill"),
        )
        .filter(all_not_null("bill.at"))
    )
    return (
        lookup_join(
            valid_invoices,
            partition_jobs_by_id(interventions, lit(True).alias("registered")),
            job_key(invoices),
        )
        .filter("registered IS NULL")
        .groupBy("subcontractor_id", "invoice_id")
        .agg(F.min("bill").alias("bill"))
        .select("subcontractor_id", "invoice_id", "bill.*")
    )


def _unbilled_jobs(invoices: DataFrame, interventions: DataFrame) -> DataFrame:
    valid_jobs = interventions.filter(
        all_not_null("subcontractor_id") & are_valid_numbers("real_duration")
    )
    hours = (col("real_duration") + 0.0).alias("hours")
    start = parse_timestamp_micros("start_time").alias("start")
    jobs = partition_jobs_by_id(valid_jobs, "subcontractor_id", hours, start).filter(
        all_not_null("start")
    )
    return jobs.join(
        invoices.select("intervention_id").distinct(), "intervention_id", "left_anti"
    )


def match_orphans(
    invoices: DataFrame, interventions: DataFrame, within_hours: int = 720
) -> DataFrame:
    """Return each orphan invoice with its candidate job count (``candidates``) and its ``matched_job``, if any.

    A job is a candidate if no invoice references it, it has the orphan's subcontractor and actual duration, and it
    started at most ``within_hours`` before the billing time. Matching is greedy and one-to-one: the smallest time
    gap first, with ties broken by invoice id and job id.

    Candidate pairs are never enumerated. For the time-ordered events of one subcontractor and duration, the rule is
    equivalent to bracket matching: a job opens a bracket and an invoice closes one, so each invoice matches the
    latest preceding job at the same nesting depth. This takes two ordered scans.
    """
    if within_hours < 0:
        raise ValueError("within_hours cannot be negative.")
    max_gap_micros = within_hours * HOUR
    event_type = col("kind")
    job_events = (
        _unbilled_jobs(invoices, interventions)
        .withColumn("kind", explode(lit([_JOB_STARTS, _JOB_EXPIRES])))
        .withColumn(
            "at",
            col("start")
            + when(event_type == _JOB_EXPIRES, max_gap_micros).otherwise(0),
        )
        .drop("start")
    )
    invoice_events = _orphan_invoices(invoices, interventions).withColumn(
        "kind", lit(_BILL)
    )
    events = materialize(
        job_events.unionByName(invoice_events, allowMissingColumns=True)
    )

    is_start, is_invoice, is_expiry = (
        (event_type == code).cast("int") for code in (_JOB_STARTS, _BILL, _JOB_EXPIRES)
    )
    events_with_depth = materialize(
        OrderedGroups.of(
            events, _MATCH_KEY, ["at", "kind", "invoice_id", desc("intervention_id")]
        )
        .scan(
            place=count_before(),
            candidates=sum_before(is_start - is_expiry),
            depth=sum_before(is_start - is_invoice),
        )
        .rows.filter(event_type != _JOB_EXPIRES)
        .withColumn("depth", col("depth") + is_start)
    )
    matched_job = when(
        col("at") - col("job.at") <= max_gap_micros, col("job.intervention_id")
    )
    return (
        OrderedGroups.of(events_with_depth, [*_MATCH_KEY, "depth"], ["place"])
        .scan(
            job=max_before(
                when(
                    event_type == _JOB_STARTS, struct("place", "at", "intervention_id")
                )
            )
        )
        .rows.filter(event_type == _BILL)
        .select(
            "subcontractor_id",
            "invoice_id",
            "candidates",
            matched_job.alias("matched_job"),
        )
    )


def match_orphan_invoices(
    spark: SparkSession, data_dir: str, within_hours: int = 720
) -> DataFrame:
    """Match each stored invoice that references no registered job to its most likely unbilled job."""
    return match_orphans(
        *read_tables(spark, data_dir, "invoices", "interventions"), within_hours
    )
