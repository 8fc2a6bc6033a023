"""Streaming invoice alerts: contract violations, high-risk sliding windows, and duplicate billing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions.columns import all_not_null
from fieldtally.functions.numbers import are_valid_numbers
from fieldtally.functions.payloads import decode
from fieldtally.functions.rules import HIGH_RISK_SCORE, DEFAULT_THRESHOLDS, Rules
from fieldtally.functions.times import from_micros, to_micros
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.merging import add_up, merge_into, build_key_range_filter
from fieldtally.operators.ordering import OrderedGroups, sum_before
from fieldtally.plans.invoicing import with_contract
from fieldtally.schemas import (
    LONG,
    INVOICE,
    DOUBLE,
    MESSAGE_POSITION,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from fieldtally.sources.incremental import IncrementalTable
from fieldtally.sources.scratch import materialize, scratch_folder
from fieldtally.sources.tables import read_table
from fieldtally.sources.topics import Topic, archived_topic
from fieldtally.streaming.runs import StreamRun, scratch_run
from fieldtally.streaming.totals import stream_biller_messages


class ContractAlerts:
    """Flag invoices that fail validation against the contract on file, ignoring the contract rate they state.

    The ``finding`` is ``unknown_biller``, ``no_rate`` if the rate on file is missing or invalid, or
    ``over_contract``.
    """

    _STORED = make_schema(
        MESSAGE_POSITION,
        invoice_id=STRING,
        subcontractor_id=STRING,
        rate_applied=DOUBLE,
        rate_on_file=DOUBLE,
        finding=STRING,
    )

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_THRESHOLDS
    ) -> None:
        self._spark = spark
        self._path = path
        self._rules = rules

    def start(
        self, topic: Topic, subcontractors: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        """Validate every message that has a subcontractor ID and append those with a finding."""
        messages = topic.read_stream(self._spark, run.checkpoint)
        invoices = decode(
            messages, INVOICE, only=["invoice_id", "subcontractor_id", "rate_applied"]
        )
        contract_rates = subcontractors.select(
            "subcontractor_id", col("contract_rate").alias("rate_on_file")
        )
        finding = (
            when(~col("has_contract"), "unknown_biller")
            .when(~are_valid_numbers("rate_on_file"), "no_rate")
            .when(
                are_valid_numbers("rate_applied")
                & self._rules.wrong_rate(agreed="rate_on_file"),
                "over_contract",
            )
        )
        alerts = (
            with_contract(
                invoices.filter(all_not_null("subcontractor_id")), contract_rates
            )
            .withColumn("finding", finding)
            .filter(all_not_null("finding"))
        )
        return run.append_to(self._path, alerts.select(self._STORED.names))

    def read(self) -> DataFrame:
        """Return the alerts written so far."""
        return self._spark.read.schema(self._STORED).parquet(self._path)


def stream_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archived invoice messages against the contracts on file and return the alerts."""
    alerts = ContractAlerts(spark, scratch_folder(spark))
    topic = archived_topic(data_dir, "invoice_messages")
    alerts.start(
        topic, read_table(spark, data_dir, "subcontractors"), scratch_run(spark)
    ).awaitTermination()
    return alerts.read()


class RiskAlerts:
    """Flag sliding arrival-time windows in which a subcontractor's average anomaly score is high-risk.

    An alert is raised as soon as a window qualifies, and retracted if later messages pull the average below the
    threshold. Each batch increments the per-window count and total score in the table. The stream is therefore
    stateless and needs no watermark, so late messages are never dropped.
    """

    _STORED = make_schema(
        start=LONG, end=LONG, subcontractor_id=STRING, records=LONG, total_score=DOUBLE
    )

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_THRESHOLDS
    ) -> None:
        self._table = IncrementalTable(
            spark, path, self._STORED, key=["start", "end", "subcontractor_id"]
        )
        self._rules = rules

    def start(
        self,
        topic: Topic,
        run: StreamRun,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> StreamingQuery:
        """Aggregate every message that has a subcontractor ID into its sliding windows."""
        window = F.window("received_at", length, slide)

        def merge_batch(messages: DataFrame, batch_id: int) -> None:
            windowed = messages.select(
                "subcontractor_id",
                window,
                self._rules.anomaly_score().alias("total_score"),
            )
            bounds = {bound: to_micros(f"window.{bound}") for bound in ("start", "end")}
            merge_into(
                self._table,
                windowed.withColumns({**bounds, "records": lit(1)}),
                add_up,
                batch_id,
            )

        return run.for_each_batch(
            stream_biller_messages(self._table.spark, topic, run), merge_batch
        )

    def read(self, min_records: int = 3) -> DataFrame:
        """Return the active alerts for windows with at least ``min_records`` messages, including open windows."""
        bounds = [
            from_micros(bound).alias(f"window_{bound}") for bound in ("start", "end")
        ]
        avg_score = col("total_score") / col("records")
        high_risk = self._table.read().filter(
            (col("records") >= min_records) & (avg_score >= HIGH_RISK_SCORE)
        )
        return high_risk.select(
            "subcontractor_id", *bounds, "records", avg_score.alias("avg_anomaly_score")
        )


def stream_sliding_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour windows in which a subcontractor's average score reaches the high-risk threshold."""
    alerts = RiskAlerts(spark, scratch_folder(spark))
    alerts.start(
        archived_topic(data_dir, "invoice_messages"), scratch_run(spark)
    ).awaitTermination()
    return alerts.read()


class DuplicateAlerts:
    """Flag new invoices for jobs that were already billed, in the stream or in the historical data.

    Invoices are keyed by job ID and invoice ID, so redeliveries and corrections raise no alerts. Within a
    job, historical invoices rank first, followed by new ones ordered by earliest arrival and invoice ID.
    """

    _BILL = ["intervention_id", "invoice_id"]
    # ``first_seen`` is null for historical invoices.
    _SIGHTING = make_schema(
        intervention_id=STRING, invoice_id=STRING, first_seen=TIMESTAMP_NTZ
    )
    _ALERT = make_schema(_SIGHTING, earlier_bills=LONG)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._sightings = IncrementalTable(
            spark, f"{path}/sightings", self._SIGHTING, order=self._BILL
        )
        self._alerts = IncrementalTable(
            spark, f"{path}/alerts", self._ALERT, key=self._BILL
        )

    def start(self, topic: Topic, history: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start consuming the topic. The invoices in ``history`` are loaded on the first start only."""
        if not self._sightings.exists():
            historical_invoices = history.filter(all_not_null(*self._BILL)).select(
                self._BILL
            )
            self._sightings.replace(
                historical_invoices.withColumn("first_seen", lit(None))
            )
        invoices = decode(
            topic.read_stream(history.sparkSession, run.checkpoint),
            INVOICE,
            only=self._BILL,
        )
        return run.for_each_batch(invoices.filter(all_not_null(*self._BILL)), self._add)

    def read(self) -> DataFrame:
        """Return one alert per new invoice that is not the first for its job, with the count of earlier invoices."""
        return self._alerts.read()

    def _add(self, messages: DataFrame, batch_id: int) -> None:
        self._sightings.append(
            messages.groupBy(self._BILL).agg(F.min("received_at").alias("first_seen")),
            batch_id,
        )
        batch_df = self._sightings.read_batch(batch_id)
        candidates = self._sightings.read(
            build_key_range_filter(batch_df, "intervention_id")
        )
        affected_jobs = batch_df.groupBy("intervention_id").agg(
            F.min("first_seen").alias("since")
        )
        first_seen = when(count("first_seen") == count("*"), F.min("first_seen"))
        invoices = (
            lookup_join(candidates, affected_jobs, ["intervention_id"], "inner")
            .groupBy(*self._BILL, "since")
            .agg(first_seen.alias("first_seen"), count("*").alias("sightings"))
        )
        # Invoices that precede a job's earliest arrival in this batch keep their rank, so collapse them into one count.
        needs_rerank = col("first_seen") >= col("since")
        rerank_cols = [
            when(needs_rerank, col(name)).alias(name)
            for name in ("first_seen", "invoice_id", "sightings")
        ]
        invoice_counts = materialize(
            invoices.groupBy("intervention_id", *rerank_cols).count()
        )
        ranked = (
            OrderedGroups.of(
                invoice_counts, ["intervention_id"], ["first_seen", "invoice_id"]
            )
            .scan(earlier_bills=sum_before("count"))
            .rows.filter(all_not_null("invoice_id"))
        )
        self._alerts.upsert(
            ranked.filter("earlier_bills > 0"),
            batch_id,
            remove=ranked.filter("sightings > 1"),
        )


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed invoices whose job had already been billed."""
    alerts = DuplicateAlerts(spark, scratch_folder(spark))
    history = read_table(spark, data_dir, "invoices")
    alerts.start(
        archived_topic(data_dir, "invoice_messages"), history, scratch_run(spark)
    ).awaitTermination()
    return alerts.read()
