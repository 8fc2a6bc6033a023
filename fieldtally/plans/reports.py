"""Dashboard panel queries over the serving tables.

Row order is stored in ``sort_position`` so that it is preserved across parallel writes and reads.
Ties are broken by id, nulls first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from fieldtally.functions.rules import HIGH_RISK_SCORE, DEFAULT_THRESHOLDS
from fieldtally.operators.ordering import with_global_row_number
from fieldtally.plans.audit import QUARTER_CLOSE_RUN_AT, publish, scratch_serving
from fieldtally.schemas import DUPLICATE_INVOICES
from fieldtally.sources.serving import DUPLICATES_TABLE, KPI_TABLE, Serving
from fieldtally.sources.tables import read_table


def score_ranking(serving: Serving) -> DataFrame:
    """Rank all subcontractors by mean anomaly score, descending."""
    scores = serving.read(KPI_TABLE).select("subcontractor_id", "avg_anomaly_score")
    return with_global_row_number(
        scores, [desc("avg_anomaly_score"), "subcontractor_id"]
    )


def billed_vs_expected(serving: Serving) -> DataFrame:
    """Return billed and expected totals per subcontractor, ranked by billed total descending, nulls first."""
    totals = serving.read(KPI_TABLE).select(
        "subcontractor_id", "total_billed", "total_expected"
    )
    # Floating-point sums depend on row order, so round them to keep the ranking deterministic.
    return with_global_row_number(
        totals, [F.round("total_billed", 2).desc_nulls_first(), "subcontractor_id"]
    )


def anomaly_breakdown(serving: Serving) -> DataFrame:
    """Return each subcontractor's anomaly counts by rule, ranked by anomaly count descending."""
    counts = serving.read(KPI_TABLE).select(
        "subcontractor_id", "overbilling_count", "wrong_rate_count", "anomaly_count"
    )
    return with_global_row_number(counts, [desc("anomaly_count"), "subcontractor_id"])


def duplicate_listing(serving: Serving) -> DataFrame:
    """Return jobs billed more than once, ranked by invoice count descending."""
    duplicates = serving.read(DUPLICATES_TABLE).select(DUPLICATE_INVOICES.names)
    return with_global_row_number(
        duplicates, [desc("invoice_count"), "intervention_id"]
    )


def invoice_total(serving: Serving) -> DataFrame:
    """Return the number of invoices processed, or null if the KPI table is empty."""
    return serving.read(KPI_TABLE).agg(F.sum("total_invoices").alias("total"))


def high_risk(serving: Serving, threshold: float = HIGH_RISK_SCORE) -> DataFrame:
    """Return subcontractors whose mean anomaly score is at least ``threshold``."""
    return (
        serving.read(KPI_TABLE)
        .filter(col("avg_anomaly_score") >= threshold)
        .select(
            "subcontractor_id", "total_invoices", "anomaly_count", "avg_anomaly_score"
        )
    )


def high_risk_ranking(
    serving: Serving, threshold: float = HIGH_RISK_SCORE
) -> DataFrame:
    """Rank high-risk subcontractors by mean anomaly score, descending."""
    return with_global_row_number(
        high_risk(serving, threshold), [desc("avg_anomaly_score"), "subcontractor_id"]
    )


def preview(serving: Serving, rows: int = 10) -> DataFrame:
    """Return the rows with the lowest ids from both serving tables, for spot-checking a completed audit."""

    def preview_table(table: str, key_col: str, count_col: str) -> DataFrame:
        preview_df = serving.read(table).select(
            lit(table).alias("table_name"),
            col(key_col).alias("row_key"),
            col(count_col).alias("invoice_count"),
            "total_billed",
        )
        return preview_df.orderBy("row_key").limit(rows)

    return preview_table(KPI_TABLE, "subcontractor_id", "total_invoices").unionByName(
        preview_table(DUPLICATES_TABLE, "intervention_id", "invoice_count")
    )


PANELS = {
    "score-ranking": score_ranking,
    "billed-vs-expected": billed_vs_expected,
    "anomaly-breakdown": anomaly_breakdown,
    "duplicates": duplicate_listing,
    "invoice-total": invoice_total,
    "high-risk": high_risk_ranking,
    "preview": preview,
}


def _publish_tables(spark: SparkSession, data_dir: str, *tables: str) -> Serving:
    serving = scratch_serving(spark)
    publish(
        DEFAULT_THRESHOLDS.score(read_table(spark, data_dir, "invoices")),
        serving,
        QUARTER_CLOSE_RUN_AT,
        tables,
    )
    return serving


def report_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the input invoices and rank subcontractors by mean anomaly score."""
    return score_ranking(_publish_tables(spark, data_dir, KPI_TABLE))


def report_billed_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the input invoices and return each subcontractor's billed and expected totals."""
    return billed_vs_expected(_publish_tables(spark, data_dir, KPI_TABLE))


def report_anomaly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the input invoices and return each subcontractor's anomaly counts by rule."""
    return anomaly_breakdown(_publish_tables(spark, data_dir, KPI_TABLE))


def report_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the input invoices and return the jobs billed more than once."""
    return duplicate_listing(_publish_tables(spark, data_dir, DUPLICATES_TABLE))


def report_invoice_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the input invoices and return the total invoice count."""
    return invoice_total(_publish_tables(spark, data_dir, KPI_TABLE))


def report_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the input invoices and return the high-risk subcontractors."""
    return high_risk_ranking(_publish_tables(spark, data_dir, KPI_TABLE))


def preview_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the input invoices and return the first ten rows of each serving table."""
    return preview(_publish_tables(spark, data_dir, KPI_TABLE, DUPLICATES_TABLE))
