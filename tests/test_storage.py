"""Tests for scratch space, versioned outputs, incremental tables and the lake."""

import random
import shutil
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, raise_error

from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.plans.lake_upkeep import backfill, compact, reconcile
from fieldtally.schemas import LONG, INVOICE, MESSAGE_POSITION, STRING, make_schema
from fieldtally.sources.files import ManagedFolder
from fieldtally.sources.incremental import IncrementalTable
from fieldtally.sources.lake import HISTORY_TABLE, Lake, LakeSchemaError
from fieldtally.sources.scratch import materialize, scratch_scope
from fieldtally.sources.tables import read_table, stream_table
from fieldtally.sources.versions import Versions
from fieldtally.streaming.runs import scratch_run
from fieldtally.streaming.scoring import score_into_lake
from tests.support import (
    assert_rows_equal,
    make_df,
    parse_time,
    get_physical_plan,
    collect_sorted_rows,
)

ENTRY_SCHEMA = make_schema(key=STRING, value=LONG)


def create_entries_df(spark, entries):
    return make_df(
        spark,
        ENTRY_SCHEMA,
        *[{"key": key, "value": value} for key, value in entries.items()],
    ).coalesce(1)


def test_scratch_uses_session_checkpoint_dir_and_is_cleaned_up_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "someone-elses").mkdir()
    with scratch_scope():
        materialized_df = materialize(session.range(3))
        assert materialized_df.count() == 3 and all(
            str(tmp_path) in file for file in materialized_df.inputFiles()
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["someone-elses"]


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_failed_write_leaves_all_tables_unchanged(spark, tmp_path):
    output = Versions(spark, str(tmp_path))
    output.write({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="disk full"):
        output.write(
            {
                "a": spark.range(5),
                "b": spark.range(1).filter(raise_error("disk full").isNull()),
            }
        )
    assert (output.read("a").count(), output.read("b").count()) == (1, 2)

    output.write({"a": spark.range(7)})
    assert (output.read("a").count(), output.read("b").count()) == (7, 2)
    with pytest.raises(FileNotFoundError):
        output.read("c")


def test_split_overwrites_both_tables_even_if_one_is_empty(spark, tmp_path):
    output = Versions(spark, str(tmp_path))
    output.split(spark.range(3), col("id") < 1, "low", "high")
    assert (
        collect_sorted_rows(output.read("low")),
        collect_sorted_rows(output.read("high")),
    ) == ([(0,)], [(1,), (2,)])
    output.split(spark.range(5, 6), col("id") < 1, "low", "high")
    assert (
        collect_sorted_rows(output.read("low")),
        collect_sorted_rows(output.read("high")),
    ) == ([], [(5,)])


def test_incremental_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    rng, keys, expected = random.Random(6), [None, "", *"abcdef"], {}
    table = IncrementalTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"], merge_every=2)
    for batch_id in range(13):
        deletes, upserts = dict.fromkeys(rng.sample(keys, 3)), dict.fromkeys(
            rng.sample(keys, 2), batch_id
        )
        table.upsert(
            create_entries_df(spark, upserts),
            batch_id,
            remove=create_entries_df(spark, deletes),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts

        reopened = IncrementalTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"])
        reopened.upsert(create_entries_df(spark, {"replayed": 0}), batch_id)
        assert_rows_equal(reopened.read(), expected.items())


def test_repeated_appends_limit_folder_count_and_preserve_folders_from_earlier_runs(
    spark, tmp_path
):
    IncrementalTable(spark, str(tmp_path), ENTRY_SCHEMA).append(
        create_entries_df(spark, {"a": 0}), 0
    )
    [earlier_run_folder] = tmp_path.iterdir()
    table = IncrementalTable(spark, str(tmp_path), ENTRY_SCHEMA, merge_every=3)
    for batch_id in range(1, 30):
        table.append(create_entries_df(spark, {"a": batch_id % 2}), batch_id)
        assert_rows_equal(table.read_batch(batch_id), [("a", batch_id % 2)])
    assert_rows_equal(table.read(), [("a", 0), ("a", 1)] * 15)
    assert len(list(tmp_path.iterdir())) < 18 and earlier_run_folder.exists()


def test_failed_append_is_ignored_and_missing_commit_raises(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), ENTRY_SCHEMA)
    table.append(create_entries_df(spark, {"a": 0}), 0)
    with pytest.raises(Exception, match="disk full"):
        table.append(
            create_entries_df(spark, {"b": 1}).filter(
                raise_error("disk full").isNull()
            ),
            1,
        )
    assert_rows_equal(table.read(), [("a", 0)])
    table.append(create_entries_df(spark, {"b": 1}), 1)
    assert_rows_equal(table.read(), [("a", 0), ("b", 1)])

    shutil.rmtree(min(tmp_path.iterdir()))
    with pytest.raises(FileNotFoundError):
        table.read()


def test_late_replay_of_named_batch_is_idempotent(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), ENTRY_SCHEMA, merge_every=2)
    batch_names = [f"2025-04/day {day}: *" for day in range(8)]
    for name in batch_names + batch_names[:1]:
        table.append(create_entries_df(spark, {name: 1}), name)
    assert_rows_equal(table.read(), [(name, 1) for name in batch_names])


def test_snapshot_includes_streamed_and_backfilled_rows_but_ignores_orphan_files(
    spark, odd_dir, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    invoices_df = read_table(spark, odd_dir, "invoices")
    scored_rows = collect_sorted_rows(DEFAULT_THRESHOLDS.score(invoices_df))
    score_into_lake(
        stream_table(spark, odd_dir, "invoices"), lake, scratch_run(spark)
    ).awaitTermination()
    shutil.copy(next(tmp_path.glob("part-*")), tmp_path / "part-crashed.parquet")
    pre_backfill_df = lake.snapshot()
    backfill(invoices_df, lake)

    assert_rows_equal(pre_backfill_df, scored_rows)
    assert_rows_equal(lake.snapshot(), scored_rows * 2)


def test_backfill_overwrites_previous_backfill(spark, odd_dir, tmp_path):
    lake = Lake(spark, str(tmp_path))
    invoices_df = read_table(spark, odd_dir, "invoices")
    strict_thresholds = Rules(1.0, 1.0)
    backfill(invoices_df, lake)
    backfill(invoices_df, lake, strict_thresholds)
    assert_rows_equal(
        lake.snapshot(), collect_sorted_rows(strict_thresholds.score(invoices_df))
    )


def test_lake_reads_batch_written_parquet_folder(spark, tmp_path):
    DEFAULT_THRESHOLDS.score(make_df(spark, INVOICE, {}, {})).write.parquet(
        str(tmp_path / "lake")
    )
    assert Lake(spark, str(tmp_path / "lake")).snapshot().count() == 2
    (tmp_path / "lake" / "_SUCCESS").unlink()
    assert Lake(spark, str(tmp_path / "lake")).snapshot().count() == 2


def test_empty_lake_returns_no_rows_and_missing_lake_raises(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    assert lake.snapshot().count() == 0
    (tmp_path / "_spark_metadata").mkdir()
    assert (lake.snapshot().count(), lake.snapshot().schema) == (0, lake.schema)
    with pytest.raises(FileNotFoundError):
        Lake(spark, str(tmp_path / "typo")).snapshot()


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("anomaly_type"),
        lambda df: df.withColumn("note", lit("x")),
        lambda df: df.withColumn("anomaly_score", lit(1)),
    ],
    ids=["missing", "extra", "retyped"],
)
def test_lake_rejects_schema_mismatch_in_any_file(spark, tmp_path, change):
    lake = Lake(spark, str(tmp_path))
    lake.history.write(
        {HISTORY_TABLE: change(DEFAULT_THRESHOLDS.score(make_df(spark, INVOICE, {})))}
    )
    with pytest.raises(LakeSchemaError):
        lake.snapshot()

    mixed_lake = Lake(spark, str(tmp_path / "mixed"))
    valid_df = DEFAULT_THRESHOLDS.score(make_df(spark, INVOICE, {}))
    valid_df.write.parquet(mixed_lake.path)
    assert mixed_lake.snapshot().count() == 1
    for df in (change(valid_df), valid_df):
        df.write.mode("append").parquet(mixed_lake.path)
    with pytest.raises(LakeSchemaError):
        mixed_lake.snapshot()


def test_compaction_preserves_rows_and_splits_only_large_partitions(
    cluster_like, odd_dir, tmp_path
):
    source = Lake(cluster_like, str(tmp_path / "source"))
    target = Lake(cluster_like, str(tmp_path / "target"))
    backfill(read_table(cluster_like, odd_dir, "invoices").repartition(20), source)
    for _ in range(2):
        partition_stats = compact(source, target, rows_per_file=120).collect()
        assert_rows_equal(target.snapshot(), collect_sorted_rows(source.snapshot()))

    assert all(
        stats.file_count == 1 for stats in partition_stats if stats.record_count <= 120
    )
    assert max(partition_stats, key=lambda stats: stats.record_count).file_count > 1
    assert {None, date(1, 1, 1), date(9999, 12, 31)} < {
        stats.billing_day for stats in partition_stats
    }
    with pytest.raises(ValueError):
        compact(source, source)


def test_period_snapshot_of_compacted_lake_uses_partition_pruning(
    spark, odd_dir, tmp_path
):
    source = Lake(spark, str(tmp_path / "source"))
    target = Lake(spark, str(tmp_path / "target"))
    backfill(read_table(spark, odd_dir, "invoices"), source)
    compact(source, target)
    start_date, end_date = period = date(2025, 1, 8), date(2025, 1, 22)
    dated_rows = [
        (row, parse_time(row[INVOICE.names.index("billing_date")]))
        for row in collect_sorted_rows(source.snapshot())
    ]
    expected = [
        row
        for row, billed_at in dated_rows
        if billed_at and start_date <= billed_at.date() <= end_date
    ]

    assert len(expected) > 100
    assert_rows_equal(source.snapshot(period), expected)
    assert_rows_equal(target.snapshot(period), expected)
    assert "PartitionFilters: [isnotnull(billing_day" in get_physical_plan(
        target.snapshot(period)
    )


def test_reconciliation_finds_missing_expired_and_duplicate_messages(spark):
    def make_positions_df(*positions):
        return make_df(
            spark,
            MESSAGE_POSITION,
            *[dict(zip(MESSAGE_POSITION.names, position)) for position in positions],
        )

    topic_df = make_positions_df((0, 5), (0, 6), (0, 7), (0, 9), (1, 5))
    lake_df = make_positions_df((0, 4), (0, 5), (0, 5), (0, 7), (1, 5), (2, 0))
    expected = [
        (0, 4, 4, 2, 6, 9, 1, 1),
        (1, 1, 1, 0, None, None, 0, 0),
        (2, 0, 1, 0, None, None, 1, 0),
    ]
    assert_rows_equal(reconcile(topic_df, lake_df), expected)
