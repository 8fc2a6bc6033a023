"""Daily batch audit that builds the KPI and duplicates serving tables from the full lake."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fieldtally.functions.columns import sum_or_zero
from fieldtally.functions.times import timestamp_literal
from fieldtally.plans.duplicates import duplicate_invoices
from fieldtally.plans.kpis import (
    kpis_from_totals,
    compute_kpi_totals,
    subcontractor_kpis,
)
from fieldtally.plans.lake_upkeep import create_history_lake
from fieldtally.sources.lake import Lake, Period
from fieldtally.sources.scratch import materialize, scratch_folder
from fieldtally.sources.serving import (
    DUPLICATES_TABLE,
    KPI_TABLE,
    ParquetServing,
    Serving,
)

log = logging.getLogger(__name__)

# Default batch timestamp for the queries, fixed so that their results are reproducible.
QUARTER_CLOSE_RUN_AT = datetime(2025, 4, 1, 2)

_BUILDERS = {KPI_TABLE: subcontractor_kpis, DUPLICATES_TABLE: duplicate_invoices}


def publish(
    scored_df: DataFrame,
    serving: Serving,
    run_at: datetime,
    tables: Sequence[str] = tuple(_BUILDERS),
) -> None:
    """Build serving tables from scored invoices and replace them together, with ``run_at`` as the batch timestamp."""
    _replace_serving_tables(
        serving, {name: _BUILDERS[name](scored_df) for name in tables}, run_at
    )


def _replace_serving_tables(
    serving: Serving, tables: Mapping[str, DataFrame], run_at: datetime
) -> None:
    serving.replace(
        {
            name: df.withColumn("batch_timestamp", timestamp_literal(run_at))
            for name, df in tables.items()
        }
    )


def run_audit(
    lake: Lake,
    serving: Serving,
    run_at: datetime | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Replace both serving tables from a single committed lake snapshot and return the run's totals.

    Rows that the scoring stream appends concurrently are picked up by the next run. The audit covers
    all history by default. An audit limited to a ``period`` misses duplicates that cross its boundaries,
    so it publishes to period-specific tables and leaves the others unchanged.
    """
    target = serving.for_period(period) if period else serving
    return audit_snapshot(lake.snapshot(period), target, run_at or datetime.now())


def audit_snapshot(
    scored_df: DataFrame, serving: Serving, run_at: datetime
) -> DataFrame:
    """Publish both tables from a lake snapshot and return its row count with totals read back from the tables."""
    totals = materialize(compute_kpi_totals(scored_df))
    _replace_serving_tables(
        serving,
        {
            KPI_TABLE: kpis_from_totals(totals),
            DUPLICATES_TABLE: duplicate_invoices(scored_df),
        },
        run_at,
    )
    log.info("Published the audit as of %s", run_at)

    kpis = serving.read(KPI_TABLE).select(
        "total_invoices", "anomaly_count", "total_billed"
    )
    duplicates = serving.read(DUPLICATES_TABLE).select(
        "invoice_count", col("total_billed").alias("billed_again")
    )
    published_df = kpis.unionByName(duplicates, allowMissingColumns=True)
    return published_df.unionByName(
        totals.select("records"), allowMissingColumns=True
    ).agg(
        sum_or_zero("records").alias("records_found"),
        count("total_invoices").alias("kpi_rows"),
        count("invoice_count").alias("duplicates_found"),
        sum_or_zero("total_invoices").alias("total_invoices"),
        sum_or_zero("invoice_count").alias("duplicated_invoices"),
        sum_or_zero("anomaly_count").alias("anomaly_count"),
        F.sum("total_billed").alias("total_billed"),
        F.sum("billed_again").alias("duplicated_billed"),
    )


def scratch_serving(spark: SparkSession) -> Serving:
    """Create an empty serving target in the shared scratch folder."""
    return ParquetServing(spark, scratch_folder(spark))


def batch_audit(
    spark: SparkSession,
    data_dir: str,
    serving: Serving | None = None,
    run_at: datetime = QUARTER_CLOSE_RUN_AT,
) -> DataFrame:
    """Audit the stored invoices and return the totals."""
    return run_audit(
        create_history_lake(spark, data_dir), serving or scratch_serving(spark), run_at
    )


def _publish_table(
    lake: Lake, table: str, serving: Serving | None, run_at: datetime
) -> DataFrame:
    serving = serving or scratch_serving(lake.spark)
    publish(lake.snapshot(), serving, run_at, [table])
    return serving.read(table)


def publish_subcontractor_kpis(
    spark: SparkSession,
    data_dir: str,
    serving: Serving | None = None,
    run_at: datetime = QUARTER_CLOSE_RUN_AT,
) -> DataFrame:
    """Publish the KPI table for the stored invoices and read it back."""
    return _publish_table(
        create_history_lake(spark, data_dir), KPI_TABLE, serving, run_at
    )


def publish_duplicate_invoices(
    spark: SparkSession,
    data_dir: str,
    serving: Serving | None = None,
    run_at: datetime = QUARTER_CLOSE_RUN_AT,
) -> DataFrame:
    """Publish the duplicates table for the stored invoices and read it back."""
    return _publish_table(
        create_history_lake(spark, data_dir), DUPLICATES_TABLE, serving, run_at
    )
