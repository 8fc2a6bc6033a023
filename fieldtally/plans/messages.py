"""Topic health checks: payload schema drift, delivery lag and offset gaps."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, min_by, shiftright, when
from pyspark.sql.types import StructType

from fieldtally.functions.columns import (
    all_not_null,
    floor_div,
    sum_or_zero,
    with_computed_columns,
)
from fieldtally.functions.payloads import (
    decode,
    decode_with_defects,
    extract_field_types,
)
from fieldtally.functions.times import DAY, SECOND, parse_timestamp, to_micros
from fieldtally.operators.ordering import (
    OrderedGroups,
    max_before,
    weighted_percentiles,
)
from fieldtally.schemas import INTERVENTION, INVOICE
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import read_table, read_tables

# Offsets are checked for completeness in blocks of 2 ** 12.
_OFFSET_BLOCK_BITS = 12


def decode_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every invoice message into typed columns, reporting decoding errors in ``defect``."""
    return decode_with_defects(
        read_table(spark, data_dir, "invoice_messages"), INVOICE
    ).drop("value")


def profile_payloads(
    messages: DataFrame, topic: str, expected_schema: StructType
) -> DataFrame:
    """Return the message count and first and last seen times for each payload field and JSON type in a topic."""
    return (
        extract_field_types(messages.select("received_at", "value"))
        .groupBy("field_name", "json_type")
        .agg(
            col("field_name").isin(expected_schema.names).alias("declared"),
            count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .select(lit(topic).alias("topic"), "*")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed on both topics, since decoding silently drops unexpected ones."""
    invoice_messages, job_messages = read_tables(
        spark, data_dir, "invoice_messages", "intervention_messages"
    )
    return profile_payloads(invoice_messages, "invoices", INVOICE).unionByName(
        profile_payloads(job_messages, "interventions", INTERVENTION)
    )


def find_offset_gaps(messages_by_topic: Mapping[str, DataFrame]) -> DataFrame:
    """Find the offset ranges missing between consecutive messages in each topic partition.

    Offsets are unique, so a count shows whether a block is contiguous. Contiguous blocks (nearly all
    of them) are reduced to one row each; only blocks with gaps are scanned message by message.
    """
    partition_cols = ["topic", "msg_partition"]
    block_id = shiftright("msg_offset", _OFFSET_BLOCK_BITS).alias("block")
    offsets = reduce(
        DataFrame.unionByName,
        [
            messages.select(
                lit(topic).alias("topic"),
                "msg_partition",
                block_id,
                "msg_offset",
                "received_at",
            )
            for topic, messages in messages_by_topic.items()
        ],
    )
    blocks = materialize(
        offsets.groupBy(*partition_cols, "block").agg(
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            min_by("received_at", "msg_offset").alias("received_at"),
            (count("*") > F.max("msg_offset") - F.min("msg_offset")).alias("complete"),
        )
    )
    block_window = Window.partitionBy(*partition_cols, "block").orderBy("msg_offset")
    within_blocks = offsets.join(
        blocks.filter("NOT complete"), [*partition_cols, "block"], "left_semi"
    ).withColumns(
        {"first": col("msg_offset"), "previous": lag("msg_offset").over(block_window)}
    )
    between_blocks = (
        OrderedGroups.of(blocks, partition_cols, ["first"])
        .scan(previous=max_before("last"))
        .rows
    )
    missing_count = col("first") - col("previous") - 1
    return (
        within_blocks.unionByName(between_blocks, allowMissingColumns=True)
        .filter(missing_count > 0)
        .select(
            *partition_cols,
            (col("previous") + 1).alias("first_missing"),
            (col("first") - 1).alias("last_missing"),
            missing_count.alias("missing_count"),
            col("received_at").alias("resumed_at"),
        )
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps on both topics, since the streams skip lost messages without failing."""
    invoice_messages, job_messages = read_tables(
        spark, data_dir, "invoice_messages", "intervention_messages"
    )
    return find_offset_gaps(
        {"invoices": invoice_messages, "interventions": job_messages}
    )


def measure_lag(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag from billing to receipt, in whole seconds, per billing day.

    ``max_seconds`` is the maximum lag, after which the day's totals stopped changing. ``postdated`` counts the
    messages received before their billing time, and ``over_a_day`` those received more than 24 hours after it,
    at microsecond precision. Messages without a parseable billing time are excluded.
    """
    invoices = with_computed_columns(
        decode(messages, INVOICE, only=["billing_date"]),
        billed_at=parse_timestamp("billing_date"),
    )
    lag_micros = to_micros("received_at") - to_micros("billed_at")
    billing_day = col("billed_at").cast("date").alias("billing_day")
    lag_histogram = materialize(
        invoices.filter(all_not_null("billed_at"))
        .groupBy(
            billing_day,
            floor_div(lag_micros, SECOND).alias("lag"),
            (lag_micros > DAY).alias("is_late"),
        )
        .count()
    )
    return weighted_percentiles(
        lag_histogram,
        ["billing_day"],
        "lag",
        {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99, "max_seconds": 100},
        F.sum("count").alias("messages"),
        sum_or_zero(when(col("lag") < 0, col("count"))).alias("postdated"),
        sum_or_zero(when(col("is_late"), col("count"))).alias("over_a_day"),
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delivery lag of invoice messages, which shows how long late data affects daily totals."""
    return measure_lag(read_table(spark, data_dir, "invoice_messages"))
