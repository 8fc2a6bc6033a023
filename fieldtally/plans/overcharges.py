"""Overcharge analysis by subcontractor and by invoice."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit, when

from fieldtally.functions.columns import all_not_null
from fieldtally.functions.numbers import are_positive, are_valid_numbers, cents
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import (
    OrderedGroups,
    count_before,
    top_n_per_group,
    weighted_percentiles,
    sum_before,
    sum_of_group,
)
from fieldtally.operators.skew import Key
from fieldtally.plans.register import biller_key, job_key, partition_jobs_by_id
from fieldtally.schemas import HOURS_AND_RATES, INVOICE, INVOICE_IDS
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import read_table, read_tables


def _overcharge_cents() -> Column:
    return cents("billed_amount") - cents("expected_amount")


def check_arithmetic(
    invoices: DataFrame, rules: Rules = DEFAULT_THRESHOLDS, tolerance: float = 0.01
) -> DataFrame:
    """Find subcontractors with amounts above billed hours times applied rate, which neither anomaly rule checks."""
    excess = col("billed_amount") - col("billed_duration") * col("rate_applied")
    is_inflated = excess > tolerance
    return (
        invoices.filter(
            are_valid_numbers("billed_amount", "billed_duration", "rate_applied")
        )
        .groupBy("subcontractor_id")
        .agg(
            count("*").alias("checked_rows"),
            count_if(is_inflated).alias("inflated_rows"),
            count_if(is_inflated & ~rules.flagged()).alias("unflagged_rows"),
            F.sum(when(is_inflated, excess)).alias("excess_amount"),
        )
        .filter("inflated_rows > 0")
    )


def amount_arithmetic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subcontractors whose stored invoices charge more than billed hours times applied rate."""
    return check_arithmetic(read_table(spark, data_dir, "invoices"))


def break_down_overcharges(
    invoices: DataFrame, rules: Rules = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Split the recoverable amount on flagged invoices into excess hours, excess rate and their joint effect.

    Exact duplicates are dropped. Underbilling on hours or rate never offsets overbilling on the other.
    """
    extra_hours = greatest(col("billed_duration") - col("real_duration"), lit(0.0))
    extra_rate = greatest(col("rate_applied") - col("contract_rate"), lit(0.0))
    return (
        invoices.filter(are_positive(*HOURS_AND_RATES) & rules.flagged())
        .select(INVOICE.names)
        .distinct()
        .groupBy("subcontractor_id")
        .agg(
            count("*").alias("flagged_bills"),
            F.sum(extra_hours * col("contract_rate")).alias("hours_excess"),
            F.sum(extra_rate * col("real_duration")).alias("rate_excess"),
            F.sum(extra_hours * extra_rate).alias("joint_excess"),
        )
        .withColumn(
            "total_excess",
            col("hours_excess") + col("rate_excess") + col("joint_excess"),
        )
    )


def overcharge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recoverable amount on the stored invoices by subcontractor and cause."""
    return break_down_overcharges(read_table(spark, data_dir, "invoices"))


def find_largest_overcharges(invoices: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each subcontractor's ``top_n`` invoices by overcharge (billed minus expected amount)."""
    overcharges = (
        invoices.filter(
            all_not_null("subcontractor_id", "invoice_id") & (_overcharge_cents() > 0)
        )
        .groupBy("subcontractor_id", "invoice_id")
        .agg(F.max(_overcharge_cents()).alias("overcharge_cents"))
    )
    sort_order = [desc("overcharge_cents"), "invoice_id"]
    return top_n_per_group(
        overcharges, ["subcontractor_id"], sort_order, top_n, "sort_position"
    ).select("subcontractor_id", "sort_position", "invoice_id", "overcharge_cents")


def top_overcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stored invoices with the largest overcharge for each subcontractor."""
    return find_largest_overcharges(read_table(spark, data_dir, "invoices"))


def rank_overchargers(invoices: DataFrame) -> DataFrame:
    """Rank subcontractors by amount overcharged, with the cumulative share of the total. Exact duplicates are dropped."""
    per_subcontractor = (
        invoices.filter(all_not_null("subcontractor_id") & (_overcharge_cents() > 0))
        .select(INVOICE.names)
        .distinct()
        .groupBy("subcontractor_id")
        .agg(F.sum(_overcharge_cents()).alias("overcharge_cents"))
    )
    ranked = OrderedGroups.of_all(
        per_subcontractor, [desc("overcharge_cents"), "subcontractor_id"]
    ).scan(
        ahead=count_before(),
        cents_ahead=sum_before("overcharge_cents"),
        all_cents=sum_of_group("overcharge_cents"),
    )
    return ranked.rows.select(
        "subcontractor_id",
        "overcharge_cents",
        (col("ahead") + 1).alias("sort_position"),
        ((col("cents_ahead") + col("overcharge_cents")) / col("all_cents")).alias(
            "running_share"
        ),
    )


def overcharge_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subcontractors by their overcharges on the stored invoices, to help prioritize recovery."""
    return rank_overchargers(read_table(spark, data_dir, "invoices"))


def find_peer_outliers(
    invoices: DataFrame,
    interventions: DataFrame,
    subcontractors: DataFrame,
    mad_threshold: int = 5,
) -> DataFrame:
    """Find invoices more than ``mad_threshold`` median absolute deviations (MAD) above their peer group's median.

    A peer group is the invoices with the same job type and zone. The median and MAD are both exact, and
    are computed from a histogram of amounts rather than from individual invoices.
    """
    peer_cols = ["intervention_type", "zone"]
    amounts = invoices.filter(are_valid_numbers("billed_amount")).withColumn(
        "billed_cents", cents("billed_amount")
    )
    zones = subcontractors.select("subcontractor_id", "zone").filter(
        all_not_null("zone")
    )
    job_types = partition_jobs_by_id(
        interventions.filter(all_not_null("intervention_type")), "intervention_type"
    )
    invoices_with_zone = lookup_join(
        amounts.select(*INVOICE_IDS, "billed_cents"),
        zones,
        biller_key(invoices),
        "inner",
    )
    enriched_invoices = materialize(
        lookup_join(invoices_with_zone, job_types, job_key(invoices), "inner")
    )

    histogram = materialize(
        enriched_invoices.groupBy(*peer_cols, "billed_cents").count()
    )
    peer_key = Key(histogram, *peer_cols)
    medians = weighted_percentiles(
        histogram, peer_key, "billed_cents", {"median_cents": 50}
    )
    deviation = col("billed_cents") - col("median_cents")
    abs_deviations = lookup_join(histogram, medians, peer_key, "inner").withColumn(
        "distance", F.abs(deviation)
    )
    median = F.max("median_cents").alias("median_cents")
    peer_stats = weighted_percentiles(
        abs_deviations, peer_key, "distance", {"deviation_cents": 50}, median
    )
    peer_stats = materialize(peer_stats.filter("deviation_cents > 0"))
    return (
        lookup_join(enriched_invoices, peer_stats, peer_cols, "inner")
        .filter(deviation > mad_threshold * col("deviation_cents"))
        .select(
            *INVOICE_IDS, *peer_cols, "billed_cents", "median_cents", "deviation_cents"
        )
    )


def peer_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored invoices with unusually high amounts for their job type and zone."""
    return find_peer_outliers(
        *read_tables(spark, data_dir, "invoices", "interventions", "subcontractors")
    )
