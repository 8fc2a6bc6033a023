"""Streaming jobs that score messages from the invoice topic and write them to the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    length,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions.columns import all_not_null
from fieldtally.functions.payloads import decode, decode_with_defects
from fieldtally.functions.repairs import decode_with_repairs
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.operators.joins import join_on
from fieldtally.plans.lake_upkeep import backfill
from fieldtally.schemas import (
    INVOICE,
    INVOICE_IDS,
    MESSAGE,
    MESSAGE_POSITION,
    SCORED_INVOICE,
    STRING,
    TIMESTAMP_NTZ,
    double_field_names,
    make_schema,
)
from fieldtally.sources.incremental import IncrementalTable
from fieldtally.sources.lake import LOAD_COLUMN, Lake, PlainLake
from fieldtally.sources.scratch import materialize, scratch_folder, scratch_scope
from fieldtally.sources.tables import empty_table, read_table
from fieldtally.sources.topics import Topic, archived_topic
from fieldtally.sources.versions import Versions, version_number
from fieldtally.streaming.runs import StreamRun, scratch_run, state_on_disk

# Caps how many copies of one invoice reach the final deduplication task, however often it is resent.
_DEDUP_SALT_BUCKETS = 4_096

# The timestamp distinguishes messages that share an offset because their topic was reset.
_DELIVERY_SCHEMA = make_schema(MESSAGE_POSITION, received_at=TIMESTAMP_NTZ)
_RELEASED_SCHEMA = make_schema(_DELIVERY_SCHEMA, SCORED_INVOICE)


def score_into_lake(
    invoices: DataFrame, lake: Lake, run: StreamRun, rules: Rules = DEFAULT_THRESHOLDS
) -> StreamingQuery:
    """Score a stream of decoded invoices and append every row to the lake."""
    scored = rules.score(invoices).select(lake.schema.names)
    # The file sink's metadata log would hide all other files in a plain lake from its readers.
    return (
        run.for_each_batch(scored, lake.append)
        if isinstance(lake, PlainLake)
        else run.append_to(lake.path, scored)
    )


def start_scoring(
    topic: Topic, lake: Lake, run: StreamRun, rules: Rules = DEFAULT_THRESHOLDS
) -> StreamingQuery:
    """Write one scored row per message, with no shuffle or state. Undecodable messages have all-null fields."""
    return score_into_lake(
        decode(topic.read_stream(lake.spark, run.checkpoint), INVOICE), lake, run, rules
    )


def stream_score_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all archived invoice messages and return a snapshot of the lake."""
    lake = Lake(spark, scratch_folder(spark))
    start_scoring(
        archived_topic(data_dir, "invoice_messages"), lake, scratch_run(spark)
    ).awaitTermination()
    return lake.snapshot()


def start_scoring_once(
    topic: Topic,
    lake: Lake,
    run: StreamRun,
    rules: Rules = DEFAULT_THRESHOLDS,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Deduplicate, score and write invoices, so that retries do not show up as duplicate billing.

    Messages are duplicates if all decoded fields are equal; those without an invoice ID are dropped.
    SHA-256 digests stay in state indefinitely unless ``forget_after`` sets a TTL such as ``30 days``.
    A TTL bounds the state without data loss: an invoice resent after it expires is simply written again.
    """
    # Adding zero normalizes -0.0 to 0.0; they compare equal but serialize differently.
    fields = [
        (col(name) + 0.0).alias(name) if name in double_field_names(INVOICE) else name
        for name in INVOICE.names
    ]
    invoices = (
        decode(topic.read_stream(lake.spark, run.checkpoint), INVOICE)
        .filter(all_not_null("invoice_id"))
        .withColumn("digest", unhex(sha2(to_json(struct(*fields)), 256)))
        .withColumn(
            "lane", pmod(F.hash(*MESSAGE_POSITION.names), lit(_DEDUP_SALT_BUCKETS))
        )
    )
    with state_on_disk(lake.spark):
        return score_into_lake(
            _deduplicate_invoices(invoices, forget_after), lake, run, rules
        )


def _deduplicate_invoices(invoices: DataFrame, forget_after: str | None) -> DataFrame:
    # Spark shuffles all duplicates before dropping any, so deduplicate on a salted key first to limit retry-storm skew.
    if forget_after is None:
        return invoices.dropDuplicates(["digest", "lane"]).dropDuplicates(["digest"])
    # The watermark uses processing time, so no message is ever dropped as late.
    watermarked = invoices.withColumn("seen_at", current_timestamp()).withWatermark(
        "seen_at", forget_after
    )
    return watermarked.dropDuplicatesWithinWatermark(
        ["digest", "lane"]
    ).dropDuplicatesWithinWatermark(["digest"])


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and score the archived invoice messages, and return a snapshot of the lake."""
    lake = Lake(spark, scratch_folder(spark))
    start_scoring_once(
        archived_topic(data_dir, "invoice_messages"), lake, scratch_run(spark)
    ).awaitTermination()
    return lake.snapshot()


class Quarantine:
    """Dead-letter table for invalid invoice messages, retaining their raw payloads for repair.

    The ``reason`` is the first match among ``empty``, ``malformed`` (not a JSON object),
    ``wrong_type`` (a non-numeric value in a numeric field) and ``missing_id``.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_THRESHOLDS
    ) -> None:
        self._table = IncrementalTable(spark, path, make_schema(MESSAGE, reason=STRING))
        self._replays = Versions(spark, f"{path}/replays")
        self._rules = rules

    def start(self, topic: Topic, lake: Lake, run: StreamRun) -> StreamingQuery:
        """Score valid messages and write them to the lake; route all others to the quarantine."""
        reason = coalesce("defect", when(~all_not_null(*INVOICE_IDS), "missing_id"))
        validated = (
            decode_with_defects(topic.read_stream(lake.spark, run.checkpoint), INVOICE)
            .withColumn("reason", reason)
            .withColumn("value", when(all_not_null("reason"), col("value")))
        )

        def route_batch(messages: DataFrame, batch_id: int) -> None:
            messages.persist()
            try:
                lake.append(
                    self._rules.score(messages.filter("reason IS NULL")), batch_id
                )
                self._table.append(messages.filter("reason IS NOT NULL"), batch_id)
            finally:
                messages.unpersist()

        return run.for_each_batch(validated, route_batch)

    def replay(self, lake: Lake) -> None:
        """Move messages that ``decode_with_repairs`` can fix into the lake exactly once. The rest stay quarantined.

        Released rows are committed before they are appended to the lake, so the next replay completes one that crashed.
        Unless the lake is a ``PlainLake``, its stream must be stopped during the replay.
        """
        self._deliver_newest(lake)
        with scratch_scope():
            repaired = decode_with_repairs(self.read(), INVOICE).filter(
                col("well_formed") & all_not_null(*INVOICE_IDS)
            )
            released = materialize(
                self._rules.score(repaired).select(_RELEASED_SCHEMA.names)
            )
            if not released.isEmpty():
                self._replays.write({"rows": released})
                self._deliver_newest(lake)

    def _deliver_newest(self, lake: Lake) -> None:
        if latest_version := self._replays.newest():
            lake.append(
                self._replays.read("rows", _RELEASED_SCHEMA),
                f"replay{version_number(latest_version)}",
            )

    def released(self) -> DataFrame:
        """Return the repaired and scored messages from all committed replays."""
        spark = self._replays.spark
        paths = [
            f"{folder}/rows"
            for folder in self._replays.folders()
            if self._replays.is_committed(folder)
        ]
        return (
            spark.read.schema(_RELEASED_SCHEMA).parquet(*paths)
            if paths
            else empty_table(spark, _RELEASED_SCHEMA)
        )

    def read(self) -> DataFrame:
        """Return the rejected messages that are still quarantined."""
        return join_on(
            self._table.read(),
            self.released(),
            _DELIVERY_SCHEMA.names,
            "left_anti",
            nulls_match=True,
        )

    def summary(self) -> DataFrame:
        """Return the quarantined messages with each raw payload replaced by its size in bytes."""
        payload_size = coalesce(length("value"), lit(0)).cast("long")
        return self.read().withColumn("payload_bytes", payload_size).drop("value")


def stream_quarantine_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice messages that the stream rejects, with their rejection reason and payload size."""
    quarantine = Quarantine(spark, scratch_folder(spark))
    lake = Lake(spark, scratch_folder(spark))
    quarantine.start(
        archived_topic(data_dir, "invoice_messages"), lake, scratch_run(spark)
    ).awaitTermination()
    return quarantine.summary()


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected invoice message after attempted repair, flagging those ``replayed`` into the lake."""
    quarantine = Quarantine(spark, scratch_folder(spark))
    lake = Lake(spark, scratch_folder(spark), keep_origin=True)
    quarantine.start(
        archived_topic(data_dir, "invoice_messages"), lake, scratch_run(spark)
    ).awaitTermination()
    quarantine.replay(lake)
    fields = [*MESSAGE_POSITION.names, *INVOICE.names]
    released = quarantine.released().select(
        *fields, lit(True).alias("replayed"), "anomaly_score"
    )
    return released.union(
        decode_with_repairs(quarantine.read(), INVOICE).select(
            *fields, lit(False), lit(None)
        )
    )


def lake_for_outside_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a plain lake as ordinary Parquet after a backfill, the quarantine stream and a second backfill."""
    lake = PlainLake(spark, scratch_folder(spark), keep_origin=True)
    history = read_table(spark, data_dir, "invoices")
    quarantine = Quarantine(spark, scratch_folder(spark))
    backfill(history, lake)
    quarantine.start(
        archived_topic(data_dir, "invoice_messages"), lake, scratch_run(spark)
    ).awaitTermination()
    backfill(history, lake)
    return spark.read.parquet(lake.path).drop(LOAD_COLUMN)
