"""Billing and anomaly KPIs per subcontractor.

Rows are not deduplicated: exact duplicates and duplicate billings are all counted. Rows with a null
subcontractor id form their own group.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    grouping,
    grouping_id,
    lit,
    when,
)

from fieldtally.functions.columns import is_true, sum_or_zero
from fieldtally.functions.numbers import cents
from fieldtally.functions.payloads import decode
from fieldtally.functions.rules import HIGH_RISK_SCORE, DEFAULT_THRESHOLDS, Rules
from fieldtally.functions.times import parse_timestamp_month
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.merging import add_up, merge_into
from fieldtally.plans.register import job_key, partition_jobs_by_id
from fieldtally.schemas import (
    LONG,
    INVOICE,
    DOUBLE,
    SUBCONTRACTOR_KPIS,
    STRING,
    make_schema,
)
from fieldtally.sources.incremental import BatchId, IncrementalTable
from fieldtally.sources.tables import read_tables

# State stored for incremental KPI updates. Unlike a mean, each of these aggregates is additive.
_KPI_TOTALS_SCHEMA = make_schema(
    subcontractor_id=STRING,
    records=LONG,
    total_invoices=LONG,
    total_billed=DOUBLE,
    total_expected=DOUBLE,
    total_score=DOUBLE,
    anomaly_count=LONG,
    overbilling_count=LONG,
    wrong_rate_count=LONG,
)


def compute_kpi_totals(scored: DataFrame) -> DataFrame:
    """Aggregate the sums and counts for each subcontractor's KPIs, including the row count (``records``)."""
    return scored.groupBy("subcontractor_id").agg(
        count("*").alias("records"),
        count("invoice_id").alias("total_invoices"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("expected_amount").alias("total_expected"),
        F.sum("anomaly_score").alias("total_score"),
        count_if(col("anomaly_score") > 0).alias("anomaly_count"),
        count_if("is_overbilling").alias("overbilling_count"),
        count_if("is_wrong_rate").alias("wrong_rate_count"),
    )


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the KPIs from the output of ``compute_kpi_totals``."""
    mean_score = col("total_score") / col("records")
    return totals.withColumn("avg_anomaly_score", mean_score).select(
        SUBCONTRACTOR_KPIS.names
    )


def subcontractor_kpis(scored: DataFrame) -> DataFrame:
    """Compute invoice and anomaly counts, amounts and mean score per subcontractor, in batch or streaming mode."""
    return kpis_from_totals(compute_kpi_totals(scored))


class KpiStore:
    """Persisted KPIs, updated incrementally from new invoices."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._totals = IncrementalTable(
            spark, path, _KPI_TOTALS_SCHEMA, key=["subcontractor_id"]
        )

    def add(self, scored: DataFrame, batch_id: BatchId) -> None:
        """Merge a batch of scored invoices into the totals, unless ``batch_id`` was already applied."""
        merge_into(self._totals, compute_kpi_totals(scored), add_up, batch_id)

    def read(self) -> DataFrame:
        """Return the KPIs over all batches added so far."""
        return kpis_from_totals(self._totals.read())


def compute_risk_transitions(
    history: DataFrame,
    new_invoices: DataFrame,
    rules: Rules = DEFAULT_THRESHOLDS,
    threshold: float = HIGH_RISK_SCORE,
) -> DataFrame:
    """Return the subcontractors that ``entered``, ``left`` or ``stayed`` on the high-risk list after ``new_invoices``."""

    def select_scores(invoices: DataFrame, is_new: bool) -> DataFrame:
        return invoices.select(
            "subcontractor_id",
            rules.anomaly_score().alias("score"),
            lit(is_new).alias("is_new"),
        )

    def meets_threshold(score_col: str) -> Column:
        return is_true(col(score_col) >= threshold)

    was_high_risk = meets_threshold("score_before")
    is_high_risk = meets_threshold("score_after")
    return (
        select_scores(history, False)
        .unionByName(select_scores(new_invoices, True))
        .groupBy("subcontractor_id")
        .agg(
            avg(when(~col("is_new"), col("score"))).alias("score_before"),
            avg("score").alias("score_after"),
            count_if("is_new").alias("new_records"),
        )
        .filter(was_high_risk | is_high_risk)
        .withColumn(
            "movement",
            when(~was_high_risk, "entered")
            .when(~is_high_risk, "left")
            .otherwise("stayed"),
        )
    )


def risk_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the high-risk list before and after adding the invoice messages to the stored invoices."""
    invoices, messages = read_tables(spark, data_dir, "invoices", "invoice_messages")
    return compute_risk_transitions(invoices, decode(messages, INVOICE))


def build_kpi_cube(
    invoices: DataFrame,
    interventions: DataFrame,
    subcontractors: DataFrame,
    rules: Rules = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build a KPI cube over subcontractor zone, job type and billing month, with all subtotals.

    ``total_level`` is a bitmask of the rolled-up dimensions (zone = 4, type = 2, month = 1), which
    distinguishes a subtotal from a null dimension value.
    """
    invoice_facts = invoices.select(
        "intervention_id",
        "subcontractor_id",
        parse_timestamp_month("billing_date").alias("billing_month"),
        lit(1).alias("records"),
        rules.flagged().cast("int").alias("anomaly_count"),
        cents("billed_amount").alias("billed_cents"),
    )
    id_col = "subcontractor_id"
    type_col = "intervention_type"
    month_col = "billing_month"
    sum_exprs = [
        sum_or_zero(name).alias(name)
        for name in ("records", "anomaly_count", "billed_cents")
    ]
    # Pre-aggregate to one row per subcontractor and type/month subtotal, so a plain count is a distinct count.
    per_subcontractor = (
        lookup_join(
            invoice_facts,
            partition_jobs_by_id(interventions, type_col),
            job_key(invoices),
        )
        .groupBy(id_col, type_col, month_col)
        .agg(*sum_exprs)
        .repartition(id_col)
        .groupingSets(
            [
                [id_col, type_col, month_col],
                [id_col, type_col],
                [id_col, month_col],
                [id_col],
            ],
            id_col,
            type_col,
            month_col,
        )
        .agg(grouping_id().cast("int").alias("level"), *sum_exprs)
    )
    # Each subcontractor belongs to a single zone, so the distinct counts are additive across zones.
    group_cols = ["level", type_col, month_col]
    return (
        per_subcontractor.join(subcontractors.select(id_col, "zone"), id_col, "left")
        .groupingSets([["zone", *group_cols], group_cols], "zone", *group_cols)
        .agg(
            (col("level") + 4 * grouping("zone")).alias("total_level"),
            count(id_col).alias("billers"),
            *sum_exprs
        )
        .select(
            "total_level",
            "zone",
            type_col,
            month_col,
            "records",
            "billers",
            "anomaly_count",
            "billed_cents",
        )
    )


def kpis_by_zone_type_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs of the stored invoices by zone, job type and month."""
    return build_kpi_cube(
        *read_tables(spark, data_dir, "invoices", "interventions", "subcontractors")
    )
