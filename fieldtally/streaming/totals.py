"""Streaming aggregates that are updated incrementally as invoices arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions.columns import all_not_null, sum_or_zero
from fieldtally.functions.numbers import cents
from fieldtally.functions.payloads import decode
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.functions.times import parse_timestamp
from fieldtally.operators.merging import add_up, merge_into
from fieldtally.operators.sketches import trim_counters
from fieldtally.plans.kpis import subcontractor_kpis
from fieldtally.schemas import (
    LONG,
    DATE,
    HOURS_AND_RATES,
    INVOICE,
    SUBCONTRACTOR_KPIS,
    STRING,
    make_schema,
)
from fieldtally.sources.incremental import IncrementalTable
from fieldtally.sources.scratch import materialize, scratch_folder
from fieldtally.sources.tables import read_table
from fieldtally.sources.topics import Topic, archived_topic
from fieldtally.streaming.runs import StreamRun, scratch_run, state_on_disk


def stream_biller_messages(
    spark: SparkSession, topic: Topic, run: StreamRun
) -> DataFrame:
    """Stream invoice messages with a non-null biller ID, decoding the fields that the rules need."""
    messages = topic.read_stream(spark, run.checkpoint)
    return decode(
        messages, INVOICE, only=["subcontractor_id", *HOURS_AND_RATES]
    ).filter(all_not_null("subcontractor_id"))


class RunningKpis:
    """Maintain a KPI table that matches a batch audit of all messages received so far."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_THRESHOLDS
    ) -> None:
        self._table = IncrementalTable(
            spark, path, SUBCONTRACTOR_KPIS, key=["subcontractor_id"]
        )
        self._rules = rules

    def start(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        """Start a streaming query that upserts the subcontractor KPIs changed by each micro-batch."""
        invoices = decode(topic.read_stream(self._table.spark, run.checkpoint), INVOICE)
        with state_on_disk(self._table.spark):
            return run.for_each_update(
                subcontractor_kpis(self._rules.score(invoices)), self._table.upsert
            )

    def read(self) -> DataFrame:
        """Return the current KPIs."""
        return self._table.read()


def stream_running_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived invoice messages and return the resulting KPI table."""
    kpis = RunningKpis(spark, scratch_folder(spark))
    kpis.start(
        archived_topic(data_dir, "invoice_messages"), scratch_run(spark)
    ).awaitTermination()
    return kpis.read()


class DailyTotals:
    """Maintain totals per billing day and zone. Late invoices update their billing day, with no lateness limit.

    ``late_records`` counts the messages received more than 24 hours after their billing time.
    """

    _STORED = make_schema(
        billing_day=DATE,
        zone=STRING,
        records=LONG,
        anomaly_count=LONG,
        late_records=LONG,
        billed_cents=LONG,
    )

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_THRESHOLDS
    ) -> None:
        self._table = IncrementalTable(
            spark, path, self._STORED, key=["billing_day", "zone"]
        )
        self._rules = rules

    def start(
        self, topic: Topic, subcontractors: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        """Start a streaming query that adds each message with a parseable billing date to that day's totals."""
        zones = subcontractors.select("subcontractor_id", "zone")
        invoices = decode(topic.read_stream(self._table.spark, run.checkpoint), INVOICE)

        def merge_batch(batch_invoices: DataFrame, batch_id: int) -> None:
            # Aggregate before joining to avoid skew: each biller then has at most one row per day.
            totals_with_zone = self._per_biller_and_day(batch_invoices).join(
                zones, "subcontractor_id", "left"
            )
            merge_into(self._table, totals_with_zone, add_up, batch_id)

        return run.for_each_batch(invoices, merge_batch)

    def read(self) -> DataFrame:
        """Return the current totals. The zone is null for unknown billers."""
        return self._table.read()

    def _per_biller_and_day(self, invoices: DataFrame) -> DataFrame:
        is_late = col("received_at") - col("billed_at") > expr("INTERVAL 24 HOURS")
        return (
            invoices.withColumn("billed_at", parse_timestamp("billing_date"))
            .filter(all_not_null("billed_at"))
            .groupBy(
                "subcontractor_id", col("billed_at").cast("date").alias("billing_day")
            )
            .agg(
                count("*").alias("records"),
                count_if(self._rules.flagged()).alias("anomaly_count"),
                count_if(is_late).alias("late_records"),
                sum_or_zero(cents("billed_amount")).alias("billed_cents"),
            )
        )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived invoice messages and return the resulting daily totals."""
    totals = DailyTotals(spark, scratch_folder(spark))
    subcontractors = read_table(spark, data_dir, "subcontractors")
    totals.start(
        archived_topic(data_dir, "invoice_messages"), subcontractors, scratch_run(spark)
    ).awaitTermination()
    return totals.read()


class HeavyBillers:
    """Track the billers with the most flagged invoices in a sketch of at most ``capacity`` counters.

    Estimates never overcount, and undercount by less than 1 / ``capacity`` of the total anomaly count.
    """

    # The row with a null subcontractor_id holds the exact total anomaly count.
    _STORED = make_schema(subcontractor_id=STRING, count=LONG)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = DEFAULT_THRESHOLDS,
        capacity: int = 1_000,
    ) -> None:
        self._summary = IncrementalTable(spark, path, self._STORED)
        self._capacity = capacity
        self._rules = rules

    def start(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        """Start a streaming query that merges each micro-batch of flagged messages into the sketch."""
        flagged_messages = stream_biller_messages(
            self._summary.spark, topic, run
        ).filter(self._rules.flagged())
        return run.for_each_batch(
            flagged_messages.select("subcontractor_id"), self._add
        )

    def read(self, min_share: float = 0.01) -> DataFrame:
        """Return every biller with at least ``min_share`` of all anomalies, and possibly some just below that threshold."""
        summary = self._summary.read()
        total_anomalies = (
            summary.filter("subcontractor_id IS NULL")
            .agg(sum_or_zero("count"))
            .first()[0]
        )
        is_candidate = (
            col("count") >= (min_share - 1 / self._capacity) * total_anomalies
        )
        return summary.filter(all_not_null("subcontractor_id") & is_candidate).select(
            "subcontractor_id",
            col("count").alias("estimated_anomalies"),
            lit(total_anomalies).cast("long").alias("all_anomalies"),
        )

    def _add(self, flagged_messages: DataFrame, batch_id: int) -> None:
        batch_counts = flagged_messages.rollup("subcontractor_id").count()
        merged_counts = materialize(
            add_up(batch_counts.unionByName(self._summary.read()), ["subcontractor_id"])
        )
        counters = trim_counters(
            merged_counts.filter("subcontractor_id IS NOT NULL"), self._capacity
        )
        self._summary.replace(
            counters.unionByName(merged_counts.filter("subcontractor_id IS NULL")),
            batch_id,
        )


def approx_heavy_billers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billers that account for approximately 1% or more of the flagged invoice messages."""
    billers = HeavyBillers(spark, scratch_folder(spark))
    billers.start(
        archived_topic(data_dir, "invoice_messages"), scratch_run(spark)
    ).awaitTermination()
    return billers.read()
