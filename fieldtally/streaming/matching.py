"""Stream-stream join of invoice and job messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fieldtally.functions.columns import all_not_null, floor_div
from fieldtally.functions.payloads import decode
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.functions.times import DAY, to_micros
from fieldtally.operators.joins import lookup_join, tiled_join
from fieldtally.schemas import (
    LONG,
    BOOLEAN,
    INTERVENTION,
    INVOICE,
    DOUBLE,
    MESSAGE_POSITION,
    STRING,
    make_schema,
)
from fieldtally.sources.incremental import IncrementalTable
from fieldtally.sources.scratch import materialize, scratch_folder
from fieldtally.sources.topics import Topic, archived_topic
from fieldtally.streaming.runs import StreamRun, scratch_run

_MESSAGE_SCHEMA = make_schema(
    MESSAGE_POSITION,
    side=STRING,
    intervention_id=STRING,
    at=LONG,
    hours=DOUBLE,
    batch=LONG,
)
_PAIR_SCHEMA = make_schema(
    invoice_partition=LONG, invoice_offset=LONG, job_partition=LONG, job_offset=LONG
)
_MATCH_SCHEMA = make_schema(
    _PAIR_SCHEMA, intervention_id=STRING, outcome=STRING, over_job_hours=BOOLEAN
)

# Outcome assigned to a message while it is unmatched, by join side.
_UNMATCHED_OUTCOMES = {"invoice": "no_job", "job": "no_invoice"}


def _select_join_side(messages: DataFrame, side: str) -> DataFrame:
    """Select the messages for one join side and prefix their non-key columns with its name."""
    columns = ["msg_partition", "msg_offset", "at", "hours", "batch"]
    prefixed = [
        col(name).alias(f"{side}_{name.removeprefix('msg_')}") for name in columns
    ]
    return messages.filter(col("side") == side).select("intervention_id", *prefixed)


class JobMatches:
    """A full outer join of both topics on the job ID, for messages at most ``within_days`` apart.

    Spark's stream-stream outer join needs a watermark, so it would drop late messages and delay unmatched
    ones for a week. Here a message is emitted as unmatched immediately, and that row is retracted
    when a match arrives. Each batch reads only the stored messages near its own time range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = DEFAULT_THRESHOLDS,
        within_days: int = 7,
    ) -> None:
        self._messages = IncrementalTable(spark, f"{path}/messages", _MESSAGE_SCHEMA)
        self._matches = IncrementalTable(
            spark, f"{path}/matches", _MATCH_SCHEMA, key=_PAIR_SCHEMA.names
        )
        self._reach = within_days * DAY
        self._rules = rules

    def start(
        self, invoice_topic: Topic, job_topic: Topic, run: StreamRun
    ) -> StreamingQuery:
        """Consume both topics in a single streaming query."""

        def read_side(
            side: str, topic: Topic, schema: StructType, hours_col: str
        ) -> DataFrame:
            messages = topic.read_stream(self._matches.spark, run.checkpoint)
            return decode(messages, schema, only=["intervention_id", hours_col]).select(
                *MESSAGE_POSITION.names,
                lit(side).alias("side"),
                "intervention_id",
                to_micros("received_at").alias("at"),
                col(hours_col).alias("hours"),
            )

        combined = read_side(
            "invoice", invoice_topic, INVOICE, "billed_duration"
        ).unionByName(read_side("job", job_topic, INTERVENTION, "real_duration"))
        return run.for_each_batch(
            combined.filter(all_not_null("intervention_id")), self._add
        )

    def read(self) -> DataFrame:
        """Return one row per ``matched`` pair and per currently unmatched message (``no_job`` or ``no_invoice``)."""
        return self._matches.read()

    def _add(self, messages: DataFrame, batch_id: int) -> None:
        self._messages.append(messages.withColumn("batch", lit(batch_id)), batch_id)
        batch_df = self._messages.read_batch(batch_id)
        pairs = materialize(self._new_pairs(batch_df, batch_id))

        upserts = pairs.withColumn("outcome", lit("matched"))
        deletes = pairs.limit(0)
        for side, outcome in _UNMATCHED_OUTCOMES.items():
            join_keys = [f"{side}_partition", f"{side}_offset"]
            matched = pairs.select(*join_keys, f"{side}_batch").distinct()
            unmatched = (
                _select_join_side(batch_df, side)
                .join(matched, join_keys, "left_anti")
                .withColumn("outcome", lit(outcome))
            )
            upserts = upserts.unionByName(unmatched, allowMissingColumns=True)
            deletes = deletes.unionByName(
                matched.filter(col(f"{side}_batch") < batch_id),
                allowMissingColumns=True,
            )
        self._matches.upsert(upserts, batch_id, remove=deletes)

    def _new_pairs(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the matching pairs with at least one message from the current batch."""
        if batch_id == 0:
            return self._pairs(batch_df, batch_df)
        min_time, max_time = batch_df.agg(
            F.min("at") - self._reach, F.max("at") + self._reach
        ).first()
        candidates = self._messages.read().filter(
            (col("batch") < batch_id) & col("at").between(min_time, max_time)
        )
        job_ids = batch_df.select("intervention_id").distinct()
        prior_df = materialize(
            lookup_join(candidates, job_ids, ["intervention_id"], "left_semi")
        )
        return self._pairs(batch_df, batch_df.unionByName(prior_df)).unionByName(
            self._pairs(prior_df, batch_df)
        )

    def _pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Join the invoices in ``left_df`` to the jobs in ``right_df`` on job ID, within the time tolerance."""
        # With this bucket size, an invoice's join window spans at most two adjacent time buckets.
        bucket_size = 2 * self._reach + 1
        first_bucket, last_bucket = (
            floor_div(col("invoice_at") + shift, bucket_size)
            for shift in (-self._reach, self._reach)
        )
        invoices = _select_join_side(left_df, "invoice").withColumn(
            "period", explode(sequence(first_bucket, last_bucket))
        )
        jobs = _select_join_side(right_df, "job").withColumn(
            "period", floor_div("job_at", bucket_size)
        )
        over_job_hours = self._rules.overbilling("invoice_hours", "job_hours").alias(
            "over_job_hours"
        )
        return (
            tiled_join(invoices, jobs, ["intervention_id", "period"])
            .filter(F.abs(col("invoice_at") - col("job_at")) <= self._reach)
            .select(
                *_PAIR_SCHEMA.names,
                "invoice_batch",
                "job_batch",
                "intervention_id",
                over_job_hours,
            )
        )


def stream_match_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched invoice and job messages, plus the unmatched messages from either topic."""
    matches = JobMatches(spark, scratch_folder(spark))
    invoice_topic = archived_topic(data_dir, "invoice_messages")
    job_topic = archived_topic(data_dir, "intervention_messages")
    matches.start(invoice_topic, job_topic, scratch_run(spark)).awaitTermination()
    return matches.read()
