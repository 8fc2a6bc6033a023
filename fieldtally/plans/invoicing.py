"""Invoice generation from field jobs: contract lookup, pricing, drafts, labelled test data and replay."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    lit,
    overlay,
    sequence,
    when,
)

from fieldtally.functions.columns import is_true, deterministic_uniform
from fieldtally.functions.numbers import are_positive, price
from fieldtally.functions.payloads import decode, encode
from fieldtally.functions.text import encode_as_digits, is_well_formed
from fieldtally.operators.joins import lookup_join
from fieldtally.plans.register import biller_key, distinct_jobs
from fieldtally.schemas import ANOMALY_TYPES, INVOICE
from fieldtally.sources.scratch import scratch_folder
from fieldtally.sources.tables import read_table, read_tables
from fieldtally.sources.topics import FolderTopic, Topic

# Fraction of jobs that get an injected anomaly, and the multiplier ranges for inflating hours and rates.
ANOMALY_SHARE = 0.20
OVERBILLING_FACTORS = (1.3, 2.0)
WRONG_RATE_FACTORS = (1.2, 1.8)


def with_contract(df: DataFrame, subcontractors: DataFrame) -> DataFrame:
    """Left join the subcontractor columns and add ``has_contract``. No rows are dropped or duplicated."""
    contract_cols = [
        name for name in subcontractors.columns if name != "subcontractor_id"
    ]
    joined_df = lookup_join(
        df, subcontractors.withColumn("has_contract", lit(True)), ["subcontractor_id"]
    )
    return joined_df.select(
        *df.columns, *contract_cols, is_true("has_contract").alias("has_contract")
    )


def attach_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every row of the job register with its subcontractor's initial contract."""
    return with_contract(
        *read_tables(spark, data_dir, "interventions", "subcontractors")
    )


def reprice(invoices: DataFrame) -> DataFrame:
    """Recompute each invoice's amounts from its own hours and rates, ignoring the stated amounts."""
    return invoices.select(
        "invoice_id",
        "intervention_id",
        "subcontractor_id",
        price("billed_duration", "rate_applied").alias("priced_billed"),
        price("real_duration", "contract_rate").alias("priced_expected"),
    )


def price_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the billed and expected amounts of every stored invoice, rounded to the cent."""
    return reprice(read_table(spark, data_dir, "invoices"))


def contract_rates(subcontractors: DataFrame) -> DataFrame:
    """Select each subcontractor's id and initial contract rate."""
    return subcontractors.select("subcontractor_id", "contract_rate")


def join_jobs_to_rates(
    interventions: DataFrame, subcontractors: DataFrame
) -> DataFrame:
    """Return deduplicated jobs with their subcontractor, duration and contract rate, if any."""
    jobs = distinct_jobs(interventions, "subcontractor_id", "real_duration")
    return lookup_join(jobs, contract_rates(subcontractors), biller_key(interventions))


def draft_invoice_columns(billing_date: Column) -> dict[str, Column]:
    """Return the column expressions that derive a correct invoice from a job and its contract rate.

    The invoice id encodes the job id, so it is unique and deterministic across batch and streaming
    runs without a shared counter. Its first digit distinguishes well-formed job ids from all others.
    """
    job_id = col("intervention_id")
    invoice_id = when(
        is_well_formed("intervention_id"), overlay(job_id, lit("INV1"), 1, 3)
    ).otherwise(concat(lit("INV2"), encode_as_digits(job_id)))
    amount = price("real_duration", "contract_rate")
    return {
        "invoice_id": invoice_id,
        "billed_amount": amount,
        "expected_amount": amount,
        "billed_duration": col("real_duration"),
        "rate_applied": col("contract_rate"),
        "billing_date": billing_date,
        "anomaly_type": lit(None).cast("string"),
    }


def draft(
    interventions: DataFrame, subcontractors: DataFrame, billing_date: str
) -> DataFrame:
    """Generate the correct invoice for every job, regardless of status."""
    jobs = join_jobs_to_rates(interventions, subcontractors)
    return jobs.withColumns(draft_invoice_columns(lit(billing_date))).select(
        INVOICE.names
    )


def draft_invoices(
    spark: SparkSession, data_dir: str, billing_date: str = "2025-04-01T00:00:00"
) -> DataFrame:
    """Generate a correctly priced invoice for every registered job."""
    return draft(
        *read_tables(spark, data_dir, "interventions", "subcontractors"), billing_date
    )


def with_anomalies(
    jobs: DataFrame, seed: int, fraction: float = ANOMALY_SHARE
) -> DataFrame:
    """Generate labelled bills from jobs with contract rates, to test detection rules on real hours and rates.

    A ``fraction`` of the jobs gets one of three equally likely anomalies: inflated hours, an inflated
    rate, or a duplicate bill. Sampling depends only on the seed and the job id.
    """

    def sample_uniform(salt: str) -> Column:
        return deterministic_uniform(seed, salt, "intervention_id")

    def inflate(column: str, anomaly: str, factor_range: tuple[float, float]) -> Column:
        low, high = factor_range
        inflated_value = F.round(
            col(column) * (low + (high - low) * sample_uniform("factor")), 2
        )
        return when(col("anomaly") == anomaly, inflated_value).otherwise(col(column))

    anomaly_type = lit(list(ANOMALY_TYPES))[
        floor(sample_uniform("kind") * len(ANOMALY_TYPES)).cast("int")
    ]
    is_duplicated = is_true(col("anomaly") == "duplicate")
    return (
        jobs.filter(are_positive("real_duration", "contract_rate"))
        .withColumn("anomaly", when(sample_uniform("chosen") < fraction, anomaly_type))
        .withColumn(
            "billed_duration",
            inflate("real_duration", "overbilling", OVERBILLING_FACTORS),
        )
        .withColumn(
            "rate_applied", inflate("contract_rate", "wrong_rate", WRONG_RATE_FACTORS)
        )
        .withColumn("bill_no", explode(sequence(lit(1), 1 + is_duplicated.cast("int"))))
        .select(
            "intervention_id",
            "bill_no",
            "subcontractor_id",
            F.round(col("billed_duration") * col("rate_applied"), 2).alias(
                "billed_amount"
            ),
            F.round(col("real_duration") * col("contract_rate"), 2).alias(
                "expected_amount"
            ),
            "billed_duration",
            "real_duration",
            "rate_applied",
            "contract_rate",
            when(~is_duplicated | (col("bill_no") == 2), col("anomaly")).alias(
                "anomaly_type"
            ),
        )
    )


def inject_anomalies(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate labelled bills with known anomalies from the registered jobs."""
    return with_anomalies(
        join_jobs_to_rates(
            *read_tables(spark, data_dir, "interventions", "subcontractors")
        ),
        seed,
    )


def publish_rows(df: DataFrame, topic: Topic) -> None:
    """Publish each row to ``topic`` as one JSON message."""
    topic.publish(df.select(encode(df.schema).alias("value")))


def replay_history(
    spark: SparkSession, data_dir: str, topics: Mapping[str, Topic]
) -> None:
    """Publish each input table named in ``topics`` to its topic."""
    for table, topic in topics.items():
        publish_rows(read_table(spark, data_dir, table), topic)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored jobs and invoices to their topics and return the published messages."""
    topics = {
        table: FolderTopic(scratch_folder(spark))
        for table in ("interventions", "invoices")
    }
    replay_history(spark, data_dir, topics)

    def read_messages(table: str, id_field: str) -> DataFrame:
        messages = (
            topics[table].read(spark).withColumn("text", col("value").cast("string"))
        )
        return decode(messages, INVOICE, only=[id_field]).select(
            lit(table).alias("topic"),
            col(id_field).alias("record_id"),
            col("text").alias("value"),
        )

    return read_messages("interventions", "intervention_id").unionByName(
        read_messages("invoices", "invoice_id")
    )
