"""Approximate queries backed by compact, persisted sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
    when,
    xxhash64,
)

from fieldtally.functions.columns import all_not_null
from fieldtally.functions.numbers import are_valid_numbers
from fieldtally.functions.payloads import decode
from fieldtally.functions.times import parse_timestamp
from fieldtally.operators.sketches import (
    KEYS_PER_BLOCK,
    build_bloom_filter,
    with_bloom_membership,
)
from fieldtally.schemas import INVOICE, MESSAGE_POSITION
from fieldtally.sources.scratch import scratch_folder
from fieldtally.sources.tables import read_table, read_tables
from fieldtally.sources.versions import Versions

# 2 ** 14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def daily_sketches(invoices: DataFrame) -> DataFrame:
    """Compute the invoice count and HyperLogLog sketches of job and subcontractor ids per billing day."""

    def build_hll_sketch(column: str) -> Column:
        # Hash first: the sketch would skip empty strings, which count as ids here.
        return hll_sketch_agg(
            when(all_not_null(column), xxhash64(column)), SKETCH_PRECISION
        )

    return (
        invoices.filter(all_not_null(parse_timestamp("billing_date")))
        .groupBy(substring("billing_date", 1, 10).alias("day"))
        .agg(
            count("*").alias("records"),
            build_hll_sketch("intervention_id").alias("jobs"),
            build_hll_sketch("subcontractor_id").alias("billers"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct jobs and subcontractors per day, per month and overall (``all``).

    A day may have several sketches, so sketches of late-arriving invoices can simply be appended to the table.
    """
    periods = array("day", substring("day", 1, 7), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("jobs")).alias("distinct_jobs"),
            hll_sketch_estimate(hll_union_agg("billers")).alias("distinct_billers"),
        )
    )


def approx_distinct_jobs(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Write daily sketches of the stored invoices and use them to estimate distinct jobs and subcontractors."""
    store = Versions(spark, summary_dir or scratch_folder(spark))
    store.write(
        {"daily_sketches": daily_sketches(read_table(spark, data_dir, "invoices"))}
    )
    return estimate_distinct_counts(store.read("daily_sketches"))


def estimate_amount_quantiles(
    invoices: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate billed amount quantiles per subcontractor; each is an amount it actually billed."""
    quantiles = percentile_approx(
        "billed_amount",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    quantile_cols = [
        col("quantiles")[i].alias(f"p{percentile}_amount")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        invoices.filter(are_valid_numbers("billed_amount"))
        .groupBy("subcontractor_id")
        .agg(count("*").alias("records"), quantiles.alias("quantiles"))
        .select("subcontractor_id", "records", *quantile_cols)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subcontractor's median and tail amounts, for setting manual approval thresholds."""
    return estimate_amount_quantiles(read_table(spark, data_dir, "invoices"))


class BilledJobsBloomFilter:
    """A persisted Bloom filter of all billed job ids, using under three bytes per job.

    The filter is stored as a table of blocks, so it never has to fit in memory on a single machine.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = Versions(spark, path)

    def build(self, invoices: DataFrame) -> None:
        """Rebuild the stored filter from ``invoices``, sized for their approximate distinct job count."""
        num_jobs = invoices.agg(approx_count_distinct("intervention_id")).first()[0]
        num_blocks = num_jobs // KEYS_PER_BLOCK + 1
        bloom_df = build_bloom_filter(invoices, "intervention_id", num_blocks)
        self._store.write(
            {"filter": bloom_df.withColumn("blocks", lit(num_blocks).cast("long"))}
        )

    def screen(self, invoices: DataFrame) -> DataFrame:
        """Add a ``maybe_billed`` flag, which has no false negatives and few false positives."""
        bloom_df = self._store.read("filter")
        first_row = bloom_df.select("blocks").first()
        num_blocks = first_row.blocks if first_row else 1
        return with_bloom_membership(
            invoices,
            "intervention_id",
            bloom_df.drop("blocks"),
            num_blocks,
            "maybe_billed",
        )


def approx_already_billed(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Flag invoice messages whose job may already be billed, so that only those need an exact lookup."""
    invoices, messages = read_tables(spark, data_dir, "invoices", "invoice_messages")
    bloom_filter = BilledJobsBloomFilter(spark, summary_dir or scratch_folder(spark))
    bloom_filter.build(invoices)
    incoming_invoices = decode(messages, INVOICE, only=["intervention_id"]).filter(
        all_not_null("intervention_id")
    )
    return bloom_filter.screen(
        incoming_invoices.select(*MESSAGE_POSITION.names, "intervention_id")
    )
