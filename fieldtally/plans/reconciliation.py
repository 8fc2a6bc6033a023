"""Reconcile invoices against the job register instead of relying on their self-reported values."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit, when

from fieldtally.functions.columns import all_not_null, is_true, sum_or_zero
from fieldtally.functions.numbers import are_positive, are_valid_numbers, cents
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.functions.times import (
    HOUR,
    parse_timestamp_day,
    parse_timestamp_micros,
    parse_timestamp,
)
from fieldtally.operators.groups import Groups
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import weighted_percentiles
from fieldtally.plans.invoicing import contract_rates, with_contract
from fieldtally.plans.register import job_key, partition_jobs_by_id
from fieldtally.schemas import INVOICE, INVOICE_IDS
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import read_tables

JOB_STATUSES = ("completed", "failed", "re_iterated")

# Inclusive upper bounds, in days, of the "recent" and "due" age bands. Older unbilled work is "overdue".
RECENT_DAYS = 7
DUE_DAYS = 30


def match_to_jobs(
    invoices: DataFrame,
    interventions: DataFrame,
    subcontractors: DataFrame,
    rules: Rules = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Assign each invoice a ``verdict`` and compare its billed hours with the job register.

    The verdict is the first matching case: ``no_job``, ``no_contract``, ``other_biller`` (another
    subcontractor did the job), ``billed_early`` (billed before the job ended) or ``matched``.
    """
    parsed_invoices = invoices.select(
        *INVOICE_IDS,
        "billed_duration",
        parse_timestamp("billing_date").alias("billed_at"),
    )
    jobs = partition_jobs_by_id(
        interventions,
        col("subcontractor_id").alias("done_by"),
        col("real_duration").alias("job_hours"),
        parse_timestamp("end_time").alias("ended_at"),
    ).withColumn("registered", lit(True))
    verdict = (
        when(col("registered").isNull(), "no_job")
        .when(~col("has_contract"), "no_contract")
        .when(col("done_by") != col("subcontractor_id"), "other_biller")
        .when(col("billed_at") < col("ended_at"), "billed_early")
        .otherwise("matched")
    )
    enriched_invoices = with_contract(
        parsed_invoices, subcontractors.select("subcontractor_id")
    )
    over_job_hours = rules.overbilling(worked="job_hours")
    return lookup_join(enriched_invoices, jobs, job_key(invoices)).select(
        *INVOICE_IDS,
        verdict.alias("verdict"),
        "job_hours",
        over_job_hours.alias("over_job_hours"),
    )


def invoice_job_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every input invoice against the job register and the contract list."""
    return match_to_jobs(
        *read_tables(spark, data_dir, "invoices", "interventions", "subcontractors")
    )


def accrue_unbilled(
    interventions: DataFrame,
    invoices: DataFrame,
    subcontractors: DataFrame,
    closing_date: date,
) -> DataFrame:
    """Aggregate unbilled jobs by subcontractor and age band, and value them at the contract rate."""
    age_days = datediff(lit(closing_date), parse_timestamp_day("end_time"))
    age_band = (
        when(age_days <= RECENT_DAYS, "recent")
        .when(age_days <= DUE_DAYS, "due")
        .when(age_days > DUE_DAYS, "overdue")
    )
    jobs = partition_jobs_by_id(
        interventions, "subcontractor_id", "end_time", "real_duration"
    )
    billed_job_ids = (
        invoices.select("intervention_id").distinct().withColumn("billed", lit(True))
    )
    hours = when(are_positive("real_duration"), col("real_duration"))
    # Both sides are reduced to distinct keys first, so neither join is skewed by a hot key.
    return (
        jobs.join(billed_job_ids, "intervention_id", "left")
        .filter("billed IS NULL")
        .groupBy(
            "subcontractor_id", coalesce(age_band, lit("unknown")).alias("age_band")
        )
        .agg(count("*").alias("jobs"), sum_or_zero(hours).alias("unbilled_hours"))
        .join(
            contract_rates(subcontractors).filter(are_valid_numbers("contract_rate")),
            "subcontractor_id",
            "left",
        )
        .withColumn("accrued_amount", col("unbilled_hours") * col("contract_rate"))
        .drop("contract_rate")
    )


def unbilled_work_accruals(
    spark: SparkSession, data_dir: str, closing_date: date = date(2025, 4, 1)
) -> DataFrame:
    """Return quarter-close accruals for registered jobs that have not been billed yet."""
    return accrue_unbilled(
        *read_tables(spark, data_dir, "interventions", "invoices", "subcontractors"),
        closing_date,
    )


def sum_billed_by_status(invoices: DataFrame, interventions: DataFrame) -> DataFrame:
    """Sum each subcontractor's billed amounts by job status, after dropping exact duplicates."""
    valid_invoices = invoices.filter(
        are_valid_numbers("billed_amount") & all_not_null("intervention_id")
    ).select(INVOICE.names)
    status = col("status")

    def sum_cents_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("cents")))

    return (
        Groups.of(valid_invoices, job_key(valid_invoices))
        .reduce(DataFrame.distinct)
        .join(partition_jobs_by_id(interventions, "status"), "inner")
        .rows.withColumn("cents", cents("billed_amount"))
        .groupBy("subcontractor_id")
        .agg(
            count("*").alias("bills"),
            count_if(status == "failed").alias("failed_bills"),
            *[
                sum_cents_if(status == name).alias(f"{name}_cents")
                for name in JOB_STATUSES
            ],
            sum_cents_if(~is_true(status.isin(*JOB_STATUSES))).alias("other_cents"),
        )
    )


def failed_work_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input invoices' totals per subcontractor, broken down by job status."""
    return sum_billed_by_status(
        *read_tables(spark, data_dir, "invoices", "interventions")
    )


def compute_billing_delays(invoices: DataFrame, interventions: DataFrame) -> DataFrame:
    """Compute exact percentiles of the hours from a job's end to its first invoice, per subcontractor."""
    first_billing_times = invoices.groupBy("intervention_id").agg(
        F.min(parse_timestamp_micros("billing_date")).alias("billed_at")
    )
    jobs = partition_jobs_by_id(
        interventions,
        "subcontractor_id",
        parse_timestamp_micros("end_time").alias("ended_at"),
    )
    delays = materialize(
        jobs.join(first_billing_times, "intervention_id")
        .select(
            "subcontractor_id",
            ((col("billed_at") - col("ended_at")) / HOUR).alias("delay"),
        )
        .filter(all_not_null("delay"))
    )
    return weighted_percentiles(
        delays.withColumn("count", lit(1)),
        ["subcontractor_id"],
        "delay",
        {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99},
        F.sum("count").alias("jobs"),
        sum_or_zero(when(col("delay") < 0, col("count"))).alias("billed_early"),
    )


def billing_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subcontractor's billing delay percentiles for the input invoices."""
    return compute_billing_delays(
        *read_tables(spark, data_dir, "invoices", "interventions")
    )
