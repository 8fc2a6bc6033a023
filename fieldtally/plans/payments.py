"""Payment run: decide which invoices to pay, hold or refuse so that no job is paid twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, struct, when

from fieldtally.functions.columns import all_not_null, is_true, sum_or_zero
from fieldtally.functions.numbers import are_valid_numbers, cents
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.functions.times import parse_timestamp_month, parse_timestamp
from fieldtally.operators.groups import Groups
from fieldtally.operators.ordering import OrderedGroups, max_before, min_of_group
from fieldtally.plans.register import job_key, partition_jobs_by_id
from fieldtally.schemas import INVOICE, INVOICE_IDS
from fieldtally.sources.scratch import scratch_folder, scratch_scope
from fieldtally.sources.tables import read_tables
from fieldtally.sources.versions import Versions


def decide_payments(
    invoices: DataFrame, interventions: DataFrame, rules: Rules = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Deduplicate invoice rows and add ``decision`` and ``payable_cents`` columns.

    The decision is the first matching case:

    - ``invalid``: an id is null, or the date or amount is invalid;
    - ``superseded``: a later valid version of the invoice bills the same job;
    - ``no_job``: the job register has no matching job for this subcontractor;
    - ``duplicate``: another remaining row for the same job was issued first;
    - ``hold``: a scoring rule flags the invoice;
    - ``pay``: none of the above apply.
    """
    parsed_invoices = invoices.select(
        *INVOICE.names,
        parse_timestamp("billing_date").alias("billed_at"),
        F.hash(*INVOICE.names).alias("tie_break"),
    )
    invoices_by_job = (
        Groups.of(parsed_invoices, job_key(invoices))
        .reduce(DataFrame.distinct)
        .join(
            partition_jobs_by_id(
                interventions, col("subcontractor_id").alias("done_by")
            ),
            "left",
        )
    )

    is_valid = all_not_null(*INVOICE_IDS, "billed_at") & are_valid_numbers(
        "billed_amount"
    )
    is_superseded = (col("latest.invoice_id") == col("invoice_id")) & (
        col("latest.billed_at") > col("billed_at")
    )
    rejection_reason = (
        when(~is_valid, "invalid")
        .when(is_superseded, "superseded")
        .when(~is_true(col("subcontractor_id") == col("done_by")), "no_job")
    )
    sort_key = struct("billed_at", *INVOICE.names)
    outcome = (
        when(sort_key > col("first_claim"), "duplicate")
        .when(rules.flagged(), "hold")
        .otherwise("pay")
    )
    # Each invoice's versions are sorted newest first, so the max over preceding rows finds any later version.
    return (
        OrderedGroups.within(
            invoices_by_job, ["invoice_id", desc("billed_at"), "tie_break"]
        )
        .scan(latest=max_before(when(is_valid, struct("invoice_id", "billed_at"))))
        .scan(first_claim=min_of_group(when(rejection_reason.isNull(), sort_key)))
        .rows.select(
            *INVOICE.names, coalesce(rejection_reason, outcome).alias("decision")
        )
        .withColumn(
            "payable_cents",
            when(col("decision") == "pay", cents("billed_amount")).otherwise(0),
        )
    )


def run_payments(
    invoices: DataFrame,
    interventions: DataFrame,
    output: Versions,
    rules: Rules = DEFAULT_THRESHOLDS,
) -> None:
    """Write payable invoices to the ``pay`` table, and held or refused invoices to ``withheld``."""
    with scratch_scope():
        output.split(
            decide_payments(invoices, interventions, rules),
            col("decision") == "pay",
            "pay",
            "withheld",
        )


def payment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run payments on the input invoices and return the union of the ``pay`` and ``withheld`` tables."""
    output = Versions(spark, scratch_folder(spark))
    run_payments(*read_tables(spark, data_dir, "invoices", "interventions"), output)
    return output.read("pay").unionByName(output.read("withheld"))


def build_monthly_statements(payment_decisions: DataFrame) -> DataFrame:
    """Count and sum paid, held and refused invoices per subcontractor and billing month.

    Superseded versions are excluded because their replacements are already counted.
    """
    decision = col("decision")
    conditions = {
        "paid": decision == "pay",
        "held": decision == "hold",
        "refused": ~decision.isin("pay", "hold"),
    }
    agg_exprs = []
    for outcome, condition in conditions.items():
        agg_exprs.append(count_if(condition).alias(f"{outcome}_bills"))
        agg_exprs.append(
            sum_or_zero(when(condition, col("cents"))).alias(f"{outcome}_cents")
        )
    return (
        payment_decisions.filter(decision != "superseded")
        .withColumn("cents", cents("billed_amount"))
        .groupBy(
            "subcontractor_id",
            parse_timestamp_month("billing_date").alias("billing_month"),
        )
        .agg(*agg_exprs)
    )


def subcontractor_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subcontractor's monthly statement of paid, held and refused invoices."""
    return build_monthly_statements(
        decide_payments(*read_tables(spark, data_dir, "invoices", "interventions"))
    )
