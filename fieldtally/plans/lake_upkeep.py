"""Lake maintenance: backfill, compaction and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.functions.times import parse_timestamp_day
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.partitioning import get_shuffle_partitions, deterministic_salt
from fieldtally.schemas import DATE, MESSAGE_POSITION, make_schema
from fieldtally.sources.lake import (
    COMPACTED_SUFFIX,
    DAY_COLUMN,
    HISTORY_TABLE,
    Lake,
    PlainLake,
)
from fieldtally.sources.scratch import materialize, scratch_folder, scratch_scope
from fieldtally.sources.tables import read_table

# Files are as large as these limits allow without leaving shuffle partitions idle.
MIN_ROWS_PER_FILE = 250_000
MAX_ROWS_PER_FILE = 4_000_000


def backfill(
    invoices: DataFrame, lake: Lake, rules: Rules = DEFAULT_THRESHOLDS
) -> None:
    """Score stored invoices and load them as the lake's history. Idempotent: reruns add no duplicates."""
    lake.load_history(rules.score(invoices))


def create_history_lake(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_THRESHOLDS
) -> Lake:
    """Create a scratch lake backfilled with the invoices in ``data_dir``."""
    lake = Lake(spark, scratch_folder(spark))
    backfill(read_table(spark, data_dir, "invoices"), lake, rules)
    return lake


def score_backfill(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Backfill a scratch lake and return every invoice with its flags and score."""
    return create_history_lake(spark, data_dir, rules).snapshot()


def compact(source: Lake, target: Lake, rows_per_file: int | None = None) -> DataFrame:
    """Rewrite all of ``source`` as the history of ``target``, partitioned by billing day.

    Each partition gets as few files as its row count allows, and large partitions are salted to use one
    task per file. Rows without a parseable date go to the null partition. The new version is committed only
    if its row count matches the source. Returns the row, anomaly and file counts and billed total per day.
    """
    if source.path == target.path or target.is_streamed_to():
        raise ValueError(
            "Compact into another lake that no stream or archive writes to, or rows would count twice."
        )
    if isinstance(target, PlainLake):
        raise ValueError(
            "A plain lake takes only backfills and streams; compact into an ordinary one."
        )
    snapshot = source.snapshot().withColumn(
        DAY_COLUMN, parse_timestamp_day("billing_date")
    )
    source_count = snapshot.count()
    rows_per_file = rows_per_file or min(
        max(source_count // get_shuffle_partitions(snapshot), MIN_ROWS_PER_FILE),
        MAX_ROWS_PER_FILE,
    )
    with scratch_scope(), target.history.new(COMPACTED_SUFFIX) as version:
        files_per_day = materialize(
            snapshot.groupBy(DAY_COLUMN).agg(
                ceil(count("*") / rows_per_file).alias("files")
            )
        )
        path = f"{version.path}/{HISTORY_TABLE}"
        (
            lookup_join(snapshot, files_per_day, [DAY_COLUMN], nulls_match=True)
            .withColumn(
                "file",
                when(col("files") > 1, deterministic_salt(snapshot, col("files"))),
            )
            .repartition(get_shuffle_partitions(snapshot), DAY_COLUMN, "file")
            .select(snapshot.columns)
            .write.partitionBy(DAY_COLUMN)
            .option("maxRecordsPerFile", 2 * rows_per_file)
            .parquet(path)
        )
        compacted = source.spark.read.schema(
            make_schema(source.schema, **{DAY_COLUMN: DATE})
        ).parquet(path)
        compacted_count = compacted.count()
        if source_count != compacted_count:
            raise RuntimeError(
                f"Compaction turned {source_count} rows into {compacted_count}; nothing was committed."
            )
    return compacted.groupBy(DAY_COLUMN).agg(
        count("*").alias("record_count"),
        count_if(col("anomaly_score") > 0).alias("anomaly_count"),
        F.sum("billed_amount").alias("total_billed"),
        count_distinct("_metadata.file_name").alias("file_count"),
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and compact a scratch lake, returning statistics per billing day."""
    return compact(
        create_history_lake(spark, data_dir), Lake(spark, scratch_folder(spark))
    )


def count_by_flags(scored: DataFrame) -> DataFrame:
    """Count rows and non-null invoice ids for each combination of the two anomaly flags."""
    return scored.groupBy("is_overbilling", "is_wrong_rate", "anomaly_score").agg(
        count("*").alias("record_count"), count("invoice_id").alias("invoice_count")
    )


def reconcile(messages: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Reconcile lake rows with topic messages, per topic partition. The lake must retain source offsets.

    ``missing`` messages were skipped or have not been consumed yet, and can still be replayed. ``expired``
    messages exist only in the lake. ``stored_again`` counts duplicate rows, and is 0 unless checkpointed
    progress was lost.
    """
    topic_count = col("sent")
    lake_count = col("kept")
    tagged_offsets = messages.select(
        *MESSAGE_POSITION.names, lit(True).alias("in_topic")
    ).union(lake_rows.select(*MESSAGE_POSITION.names, lit(False)))
    missing_offset = when(lake_count == 0, col("msg_offset"))
    return (
        tagged_offsets.groupBy(MESSAGE_POSITION.names)
        .agg(
            count_if("in_topic").alias("sent"), count_if(~col("in_topic")).alias("kept")
        )
        .groupBy("msg_partition")
        .agg(
            F.sum(topic_count).alias("messages"),
            F.sum(lake_count).alias("stored_rows"),
            count(missing_offset).alias("missing"),
            F.min(missing_offset).alias("first_missing"),
            F.max(missing_offset).alias("last_missing"),
            count_if(topic_count == 0).alias("expired"),
            F.sum(greatest(lake_count - 1, lit(0))).alias("stored_again"),
        )
    )
