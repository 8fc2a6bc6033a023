"""Incremental compaction whose cost scales with the new invoices rather than the size of the lake."""

from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions.times import parse_timestamp_day
from fieldtally.sources.files import stream_files
from fieldtally.sources.lake import DAY_COLUMN, Lake, PlainLake
from fieldtally.streaming.runs import StreamRun


def start_archiving(source: Lake, archive: Lake, run: StreamRun) -> StreamingQuery:
    """Copy the rows that the scoring stream appends to ``source`` into large files partitioned by billing day.

    Run once a day in drain mode, this reads only that day's small files. Adaptive query execution
    writes one new file for a small partition and splits a large one across several. Bulk loads are
    not copied: backfill the archive directly.
    """
    if source.path == archive.path:
        raise ValueError(
            "Archive into another lake; in the same one, every row would count twice."
        )
    if archive.is_compacted_copy():
        raise ValueError(
            "A compacted lake has the streamed rows already; archiving into it would count them twice."
        )
    if isinstance(source, PlainLake) or isinstance(archive, PlainLake):
        raise ValueError(
            "A plain lake can neither be followed nor be an archive; compact it instead."
        )
    if source.batches.exists():
        raise ValueError(
            "A lake that is filled beside a quarantine cannot be followed; compact it instead."
        )
    appended = stream_files(source.spark, source.path, source.schema)
    by_day = appended.withColumn(DAY_COLUMN, parse_timestamp_day("billing_date")).hint(
        "rebalance", DAY_COLUMN
    )
    return run.start(
        by_day.writeStream.format("parquet")
        .partitionBy(DAY_COLUMN)
        .option("path", archive.path)
    )
