"""Detect submission bursts and anomaly streaks in each biller's message sequence.

A late message can merge two bursts or split a streak, so results are never final. Each micro-batch
recomputes and replaces only the stored sequences that its messages can affect. A sequence's end
time, in microseconds, is part of its key, so the filter for recent sequences is pushed down to the
scan of every stored folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when
from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions.columns import floor_div, is_true
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.functions.times import MINUTE, from_micros, to_micros
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import OrderedGroups, sum_before
from fieldtally.plans.register import biller_key
from fieldtally.schemas import LONG, BOOLEAN, MESSAGE_POSITION, STRING, make_schema
from fieldtally.sources.incremental import IncrementalTable
from fieldtally.sources.scratch import materialize, scratch_folder
from fieldtally.sources.topics import Topic, archived_topic
from fieldtally.streaming.runs import StreamRun, scratch_run
from fieldtally.streaming.totals import stream_biller_messages

_BILLER_COLUMN = "subcontractor_id"
_POSITION_SCHEMA = make_schema(make_schema(at=LONG), MESSAGE_POSITION)
_SUBMISSION_SCHEMA = make_schema(
    _POSITION_SCHEMA, subcontractor_id=STRING, flagged=BOOLEAN
)


def _stream_submissions(
    spark: SparkSession, topic: Topic, run: StreamRun, rules: Rules
) -> DataFrame:
    return stream_biller_messages(spark, topic, run).select(
        to_micros("received_at").alias("at"),
        *MESSAGE_POSITION.names,
        _BILLER_COLUMN,
        rules.flagged().alias("flagged"),
    )


class SubmissionBursts:
    """Sessionize each biller's messages into bursts, with at most ``gap_minutes`` between consecutive messages."""

    _RUN = make_schema(
        subcontractor_id=STRING, first=LONG, last=LONG, records=LONG, anomaly_count=LONG
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = DEFAULT_THRESHOLDS,
        gap_minutes: int = 10,
    ) -> None:
        self._runs = IncrementalTable(
            spark, path, self._RUN, key=["last", _BILLER_COLUMN]
        )
        self._rules = rules
        self._gap = gap_minutes * MINUTE

    def start(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        """Start a streaming query that extends and merges the stored bursts."""
        return run.for_each_batch(
            _stream_submissions(self._runs.spark, topic, run, self._rules), self._add
        )

    def read(self, min_records: int = 3) -> DataFrame:
        """Return bursts of at least ``min_records`` messages, with their anomaly counts."""
        bursts = self._runs.read().filter(col("records") >= min_records)
        first_at = from_micros("first").alias("first_at")
        last_at = from_micros("last").alias("last_at")
        return bursts.select(
            _BILLER_COLUMN, first_at, last_at, "records", "anomaly_count"
        )

    def _add(self, messages: DataFrame, batch_id: int) -> None:
        # Messages in the same gap-sized time bucket always belong to the same burst. Pre-aggregating
        # leaves one row per bucket to sort, regardless of the biller's message volume.
        partial_bursts = materialize(
            messages.groupBy(_BILLER_COLUMN, floor_div("at", self._gap).alias("period"))
            .agg(
                F.min("at").alias("first"),
                F.max("at").alias("last"),
                count("*").alias("records"),
                count_if("flagged").alias("anomaly_count"),
            )
            .drop("period")
        )
        affected_ranges = partial_bursts.groupBy(_BILLER_COLUMN).agg(
            (F.min("first") - self._gap).alias("since"),
            (F.max("last") + self._gap).alias("until"),
        )
        lower_bound = partial_bursts.agg(F.min("first") - self._gap).first()[0]
        affected_bursts = (
            self._runs.read(col("last") >= lower_bound)
            .join(affected_ranges, _BILLER_COLUMN)
            .filter("last >= since AND first <= until")
            .select(self._RUN.names)
        )
        self._runs.upsert(
            self._joined_up(partial_bursts.unionByName(affected_bursts)),
            batch_id,
            remove=affected_bursts,
        )

    def _joined_up(self, partial_bursts: DataFrame) -> DataFrame:
        biller_window = Window.partitionBy(_BILLER_COLUMN).orderBy("first")
        previous_end = F.max("last").over(
            biller_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = is_true(col("first") - previous_end <= self._gap)
        return (
            partial_bursts.withColumn("begins_at", when(~is_within_gap, col("first")))
            .withColumn("first", F.max("begins_at").over(biller_window))
            .groupBy(_BILLER_COLUMN, "first")
            .agg(
                F.max("last").alias("last"),
                *[F.sum(name).alias(name) for name in ("records", "anomaly_count")],
            )
        )


def stream_submission_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bursts in which a biller sent three or more invoice messages in quick succession."""
    bursts = SubmissionBursts(spark, scratch_folder(spark))
    bursts.start(
        archived_topic(data_dir, "invoice_messages"), scratch_run(spark)
    ).awaitTermination()
    return bursts.read()


def _position_struct() -> Column:
    return struct(*_POSITION_SCHEMA.names)


class AnomalyStreaks:
    """Track streaks of consecutive flagged messages per biller. Only an unflagged message ends a streak.

    Messages are ordered by time, then partition, then offset.
    """

    _STREAK = make_schema(
        subcontractor_id=STRING,
        first=_POSITION_SCHEMA,
        last=_POSITION_SCHEMA,
        length=LONG,
        ended_by=_POSITION_SCHEMA,
    )

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_THRESHOLDS
    ) -> None:
        self._messages = IncrementalTable(
            spark, f"{path}/messages", _SUBMISSION_SCHEMA, order=["at"]
        )
        self._streaks = IncrementalTable(
            spark, f"{path}/streaks", self._STREAK, key=["ended_by", "first"]
        )
        self._rules = rules

    def start(self, topic: Topic, run: StreamRun) -> StreamingQuery:
        """Start a streaming query that updates the stored streaks."""
        return run.for_each_batch(
            _stream_submissions(self._streaks.spark, topic, run, self._rules), self._add
        )

    def read(self, min_length: int = 3) -> DataFrame:
        """Return streaks of at least ``min_length`` messages, including those still open."""
        return (
            self._streaks.read()
            .filter(col("length") >= min_length)
            .select(
                col("first.msg_partition").alias("first_partition"),
                col("first.msg_offset").alias("first_offset"),
                _BILLER_COLUMN,
                from_micros("first.at").alias("first_at"),
                from_micros("last.at").alias("last_at"),
                col("length").alias("streak_length"),
            )
        )

    def _add(self, messages: DataFrame, batch_id: int) -> None:
        self._messages.append(messages, batch_id)
        new_messages = self._messages.read_batch(batch_id)

        first_new_positions = new_messages.groupBy(_BILLER_COLUMN).agg(
            F.min(_position_struct()).alias("since")
        )
        lower_bound = new_messages.agg(F.min("at")).first()[0]
        recent_streaks = self._streaks.read(
            col("ended_by.at").isNull() | (col("ended_by.at") >= lower_bound)
        )
        affected_streaks = materialize(
            lookup_join(
                recent_streaks, first_new_positions, [_BILLER_COLUMN], "inner"
            ).filter("ended_by IS NULL OR ended_by > since")
        )

        # A streak that extends past the first new message is rebuilt from its stored messages. One that
        # precedes all new messages can only be extended or closed, so it stays a single aggregated row.
        overlapping_starts = affected_streaks.filter("last > since").select(
            _BILLER_COLUMN, col("first").alias("since")
        )
        replay_starts = materialize(
            first_new_positions.unionByName(overlapping_starts)
            .groupBy(_BILLER_COLUMN)
            .agg(F.min("since").alias("since"))
        )
        stored_messages = self._messages.read(
            col("at") >= replay_starts.agg(F.min("since.at")).first()[0]
        )
        key_columns = biller_key(stored_messages)
        length = col("flagged").cast("long")
        replayed = (
            lookup_join(stored_messages, replay_starts, key_columns, "inner")
            .filter(_position_struct() >= col("since"))
            .select(
                _BILLER_COLUMN,
                _position_struct().alias("first"),
                _position_struct().alias("last"),
                length.alias("length"),
            )
        )
        segments = replayed.unionByName(
            affected_streaks.filter("last < since").select(replayed.columns)
        )
        breaks_before = sum_before((col("length") == 0).cast("int"))
        streaks = (
            OrderedGroups.of(segments, key_columns, ["first"])
            .scan(breaks_before=breaks_before)
            .reduce(self._joined_up)
        )
        self._streaks.upsert(streaks, batch_id, remove=affected_streaks)

    @staticmethod
    def _joined_up(segments: DataFrame) -> DataFrame:
        """Merge segments into streaks. A segment with a ``length`` of 0 represents an unflagged message."""
        is_flagged = col("length") > 0
        return (
            segments.groupBy(_BILLER_COLUMN, "breaks_before")
            .agg(
                F.min(when(is_flagged, col("first"))).alias("first"),
                F.max(when(is_flagged, col("last"))).alias("last"),
                F.sum("length").alias("length"),
                F.max(when(~is_flagged, col("first"))).alias("ended_by"),
            )
            .filter("length > 0")
        )


def stream_anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaks of three or more consecutive flagged invoice messages."""
    streaks = AnomalyStreaks(spark, scratch_folder(spark))
    streaks.start(
        archived_topic(data_dir, "invoice_messages"), scratch_run(spark)
    ).awaitTermination()
    return streaks.read()
