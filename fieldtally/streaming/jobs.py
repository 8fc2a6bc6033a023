"""Consumers of the field-job topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions.columns import all_not_null
from fieldtally.functions.payloads import decode, encode
from fieldtally.functions.times import format_iso_timestamp
from fieldtally.operators.joins import lookup_join
from fieldtally.plans.invoicing import contract_rates, draft_invoice_columns
from fieldtally.schemas import INTERVENTION, INVOICE, MESSAGE_POSITION, make_schema
from fieldtally.sources.scratch import scratch_folder
from fieldtally.sources.tables import read_table
from fieldtally.sources.topics import FolderTopic, Topic, archived_topic
from fieldtally.streaming.runs import StreamRun, scratch_run


class LandedJobs:
    """Parquet landing table with one typed row per job message, including duplicates and revisions."""

    _STORED = make_schema(MESSAGE_POSITION, INTERVENTION)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def start(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        """Decode and append every message."""
        jobs = decode(topic.read_stream(self._spark, run.checkpoint), INTERVENTION)
        return run.append_to(self._path, jobs.select(self._STORED.names))

    def read(self) -> DataFrame:
        """Return the messages ingested so far."""
        return self._spark.read.schema(self._STORED).parquet(self._path)


def stream_land_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived job messages into a landing table and return its rows."""
    landing_table = LandedJobs(spark, scratch_folder(spark))
    landing_table.start(
        archived_topic(data_dir, "intervention_messages"), scratch_run(spark)
    ).awaitTermination()
    return landing_table.read()


def start_drafting(
    job_topic: Topic, subcontractors: DataFrame, invoice_topic: Topic, run: StreamRun
) -> StreamingQuery:
    """Publish a draft invoice at the contract rate for every message with a job ID, dated by its arrival time."""
    messages = job_topic.read_stream(subcontractors.sparkSession, run.checkpoint)
    jobs = decode(
        messages,
        INTERVENTION,
        only=["intervention_id", "subcontractor_id", "real_duration"],
    ).filter(all_not_null("intervention_id"))
    drafts = lookup_join(
        jobs, contract_rates(subcontractors), ["subcontractor_id"]
    ).withColumns(draft_invoice_columns(format_iso_timestamp("received_at")))
    return run.start(
        invoice_topic.stream_writer(drafts.withColumn("value", encode(INVOICE)))
    )


def stream_draft_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft invoices from the job messages and read them back from the output topic."""
    job_topic = archived_topic(data_dir, "intervention_messages")
    invoice_topic = FolderTopic(scratch_folder(spark))
    start_drafting(
        job_topic,
        read_table(spark, data_dir, "subcontractors"),
        invoice_topic,
        scratch_run(spark),
    ).awaitTermination()
    return decode(invoice_topic.read(spark), INVOICE).drop("received_at")
