"""Pipelines that run the scoring stream and then the audit on the same lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldtally.plans.audit import QUARTER_CLOSE_RUN_AT, run_audit, scratch_serving
from fieldtally.plans.lake_upkeep import create_history_lake
from fieldtally.plans.reports import high_risk
from fieldtally.sources.lake import Lake
from fieldtally.sources.scratch import scratch_folder
from fieldtally.sources.serving import DUPLICATES_TABLE, Serving
from fieldtally.sources.topics import Topic, archived_topic
from fieldtally.streaming.runs import StreamRun
from fieldtally.streaming.scoring import start_scoring

# Run timestamp for an audit that follows a month of messages.
NEXT_MONTH_RUN_AT = datetime(2025, 5, 1, 2)


def catch_up_and_audit(
    topic: Topic,
    lake: Lake,
    checkpoint: str,
    serving: Serving,
    run_at: datetime | None = None,
) -> DataFrame:
    """Score the messages received since the last run, audit the whole lake, and return the audit totals."""
    start_scoring(topic, lake, StreamRun(checkpoint, drain=True)).awaitTermination()
    return run_audit(lake, serving, run_at)


def end_to_end_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw messages through the lake and serving tables, and return the high-risk subcontractors."""
    lake = Lake(spark, scratch_folder(spark))
    serving = scratch_serving(spark)
    topic = archived_topic(data_dir, "invoice_messages")
    catch_up_and_audit(topic, lake, scratch_folder(spark), serving, NEXT_MONTH_RUN_AT)
    return high_risk(serving)


def audit_rerun_after_arrivals(
    spark: SparkSession, data_dir: str, run_at: datetime = NEXT_MONTH_RUN_AT
) -> DataFrame:
    """Audit the historical invoices, ingest the messages, rerun the audit, and return the duplicates table."""
    lake = create_history_lake(spark, data_dir)
    serving = scratch_serving(spark)
    run_audit(lake, serving, QUARTER_CLOSE_RUN_AT)
    catch_up_and_audit(
        archived_topic(data_dir, "invoice_messages"),
        lake,
        scratch_folder(spark),
        serving,
        run_at,
    )
    return serving.read(DUPLICATES_TABLE)
