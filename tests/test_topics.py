"""Tests for topics and the scoring stream's handling of startup, restarts and data loss."""

import json
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldtally.plans.audit import audit_snapshot, run_audit, scratch_serving
from fieldtally.plans.invoicing import publish_rows
from fieldtally.plans.lake_upkeep import backfill, compact
from fieldtally.schemas import INVOICE, MESSAGE, MESSAGE_POSITION
from fieldtally.sources.lake import Lake
from fieldtally.sources.topics import DataLossError, FolderTopic, KafkaTopic
from fieldtally.streaming.archiving import start_archiving
from fieldtally.streaming.runs import StreamRun, scratch_run
from fieldtally.streaming.scoring import start_scoring
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
)


class ScoringJobHarness:
    """Test harness that runs the scoring job against a folder-backed topic."""

    def __init__(self, spark, base_dir):
        self.folder = base_dir / "topic"
        self.folder.mkdir()
        self.checkpoint = base_dir / "checkpoint"
        self.topic = FolderTopic(str(self.folder))
        self.lake = Lake(spark, str(base_dir / "lake"), keep_origin=True)

    def send(self, *positions):
        payload = json.dumps({"invoice_id": "INV1", "intervention_id": "INT1"}).encode()
        return add_parquet_file(
            self.folder,
            MESSAGE,
            [
                dict(zip(MESSAGE_POSITION.names, position), value=payload)
                for position in positions
            ],
        )

    def drain(self, **options):
        run = StreamRun(str(self.checkpoint), drain=True)
        start_scoring(replace(self.topic, **options), self.lake, run).awaitTermination()
        return collect_sorted_rows(self.lake.snapshot().select(MESSAGE_POSITION.names))


@pytest.fixture
def site(spark, tmp_path):
    return ScoringJobHarness(spark, tmp_path)


def test_messages_are_stored_exactly_once_across_restarts(site):
    site.send((0, 1), (0, 2))
    assert site.drain(starting_offsets="earliest") == [(0, 1), (0, 2)]
    site.send((0, 3))
    site.send((1, 1))
    for _ in range(2):
        assert site.drain(starting_offsets="earliest", max_files_per_batch=1) == [
            (0, 1),
            (0, 2),
            (0, 3),
            (1, 1),
        ]


def test_backlog_is_skipped_only_on_first_start(site):
    site.send((0, 1), (0, 5))
    assert site.drain() == []
    site.send((0, 6), (1, 0))
    assert site.drain() == [(0, 6), (1, 0)]


def test_restart_resumes_from_checkpoint_regardless_of_starting_offsets(site):
    site.send((0, 1))
    assert site.drain(starting_offsets="earliest") == [(0, 1)]
    site.send((0, 2))
    assert site.drain(starting_offsets="latest") == [(0, 1), (0, 2)]


def test_messages_that_expire_after_batch_planning_are_skipped(site):
    site.drain()
    site.send((0, 1))
    site.drain()
    # Deliberately corrupt the file so the job fails after planning the batch that reads it.
    expiring_file = site.send((0, 2))
    expiring_file.write_bytes(b"not parquet")
    with pytest.raises(StreamingQueryException):
        site.drain()
    expiring_file.unlink()
    site.send((0, 3))
    assert site.drain() == [(0, 1), (0, 3)]


def test_messages_are_stored_after_offset_reset(site):
    site.send((0, 499), (0, 500))
    site.drain()
    site.send((0, 0), (0, 1), (0, 2))
    assert site.drain() == [(0, 0), (0, 1), (0, 2)]


@pytest.mark.parametrize("read_files_expire", [False, True])
def test_fail_on_data_loss_raises_only_if_unread_messages_expired(
    site, read_files_expire
):
    strict_options = {"starting_offsets": "earliest", "fail_on_data_loss": True}
    for offset in (0, 1):
        consumed_file = site.send((0, offset))
        assert site.drain(**strict_options)[-1] == (0, offset)
        if read_files_expire:
            consumed_file.unlink()
    site.send((0, 2)).unlink()
    site.send((0, 3))
    with pytest.raises(DataLossError):
        site.drain(**strict_options)
    assert site.drain() == [(0, 0), (0, 1), (0, 3)]


def test_audit_and_manifest_include_all_rows_of_backfilled_lake_with_keep_origin(
    spark, site
):
    site.send((0, 1))
    site.drain(starting_offsets="earliest")
    for lake in (site.lake, Lake(spark, site.lake.path)):
        backfill(make_df(spark, INVOICE, {}, {}), lake)
        assert_rows_equal(
            site.lake.snapshot().select(MESSAGE_POSITION.names),
            [(0, 1), (None, None), (None, None)],
        )
    assert run_audit(site.lake, scratch_serving(spark)).first().records_found == 3
    assert sum(pq.read_table(file).num_rows for file in site.lake.manifest()) == 3


def test_compacting_and_archiving_into_same_lake_is_rejected(spark, site, tmp_path):
    site.send((0, 1))
    site.drain(starting_offsets="earliest")
    compacted, archived = (
        Lake(spark, str(tmp_path / name), keep_origin=True)
        for name in ("compacted", "archived")
    )
    compact(site.lake, compacted)
    start_archiving(site.lake, archived, scratch_run(spark)).awaitTermination()
    with pytest.raises(ValueError, match="twice"):
        start_archiving(site.lake, compacted, scratch_run(spark))
    with pytest.raises(ValueError, match="twice"):
        compact(site.lake, archived)
    assert compacted.snapshot().count() == archived.snapshot().count() == 1


def test_audit_reads_consistent_snapshot_during_concurrent_appends(spark, site):
    site.send((0, 1), (0, 2))
    topic = replace(site.topic, starting_offsets="earliest")
    stream = start_scoring(
        topic, site.lake, StreamRun(str(site.checkpoint), interval="50 milliseconds")
    )
    try:
        stream.processAllAvailable()
        snapshot_df = site.lake.snapshot()
        site.send((0, 3))
        while site.lake.snapshot().count() < 3:
            stream.processAllAvailable()
        totals_df = audit_snapshot(
            snapshot_df, scratch_serving(spark), datetime(2025, 4, 1)
        )
        assert stream.isActive
    finally:
        stream.stop()
    assert_rows_equal(
        totals_df.select("records_found", "total_invoices", "duplicated_invoices"),
        [(2, 2, 2)],
    )


def test_archiving_compacts_new_small_files_exactly_once(spark, site, tmp_path):
    archive = Lake(spark, str(tmp_path / "archive"), keep_origin=True)
    run = scratch_run(spark)

    def archive_and_list_files():
        start_archiving(site.lake, archive, run).awaitTermination()
        assert_rows_equal(archive.snapshot(), collect_sorted_rows(site.lake.snapshot()))
        return set(archive.snapshot().inputFiles())

    for offset in range(3):
        site.send((0, offset))
    site.drain(starting_offsets="earliest")
    initial_files = archive_and_list_files()
    site.send((0, 3))
    site.drain()
    assert (
        len(site.lake.snapshot().inputFiles()),
        len(initial_files),
        len(archive_and_list_files() - initial_files),
    ) == (4, 1, 1)


def test_published_messages_get_new_offsets_and_can_be_consumed(spark, site):
    invoices_df = make_df(spark, INVOICE, *[{"invoice_id": "INV1"}] * 20)
    publish_rows(invoices_df, site.topic)
    assert site.drain() == []
    publish_rows(invoices_df, site.topic)
    assert len(set(site.drain())) == 20


def test_invalid_starting_offsets_are_rejected():
    with pytest.raises(ValueError):
        FolderTopic("somewhere", starting_offsets="newest")


def test_kafka_options():
    topic = KafkaTopic(
        "broker:9092", "invoices", options={"kafka.security.protocol": "SSL"}
    )
    connection_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "invoices",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert topic.reader_options() == connection_options | read_options
    assert topic.writer_options() == connection_options | {"topic": "invoices"}
    assert (
        replace(topic, max_messages_per_batch=9).reader_options()[
            "maxOffsetsPerTrigger"
        ]
        == "9"
    )


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = spark.sql(
        "SELECT NULL AS key, X'7B7D' AS value, 3 AS partition, 7L AS offset, "
        "TIMESTAMP '2025-04-01 10:00:00' AS timestamp"
    )
    messages_df = KafkaTopic.as_messages(records_df)
    assert messages_df.schema.simpleString() == MESSAGE.simpleString()
    assert_rows_equal(messages_df, [(3, 7, datetime(2025, 4, 1, 10), b"{}")])
