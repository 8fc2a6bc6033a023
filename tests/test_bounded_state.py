"""Tests that streaming state and per-batch reads stay bounded as history grows."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fieldtally.operators.merging import add_up, merge_into
from fieldtally.schemas import LONG, MESSAGE, STRING, make_schema
from fieldtally.sources.incremental import IncrementalTable
from fieldtally.sources.lake import Lake
from fieldtally.sources.topics import FolderTopic
from fieldtally.streaming.alerts import DuplicateAlerts, RiskAlerts
from fieldtally.streaming.runs import scratch_run
from fieldtally.streaming.scoring import start_scoring_once
from fieldtally.streaming.sequences import AnomalyStreaks, SubmissionBursts
from tests.support import (
    add_parquet_file,
    job_group,
    collect_sorted_rows,
    count_input_rows,
)


def write_message_batch(topic_dir, received_at, records):
    metadata = {"msg_partition": received_at.day, "received_at": received_at}
    payloads = [json.dumps(record).encode() for record in records]
    add_parquet_file(
        topic_dir,
        MESSAGE,
        [
            {**metadata, "msg_offset": n, "value": value}
            for n, value in enumerate(payloads)
        ],
    )


def send(topic_dir, day, *invoice_ids, year=2025):
    """Publish overbilled invoices for one subcontractor, received on ``day`` of April, and return the topic."""
    fields = {"subcontractor_id": "SUB1", "billed_duration": 2.0, "real_duration": 1.0}
    write_message_batch(
        topic_dir,
        datetime(year, 4, day),
        [{"invoice_id": invoice_id, **fields} for invoice_id in invoice_ids],
    )
    return FolderTopic(str(topic_dir), "earliest")


def count_state_rows(query):
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_deduplicates_within_retention_window_and_stores_late_invoices(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    run = scratch_run(spark)
    for day, invoice_ids in ((30, "aab"), (1, "bcc")):
        topic = send(tmp_path / "topic", day, *invoice_ids)
        start_scoring_once(topic, lake, run, forget_after="1 day").awaitTermination()
    assert collect_sorted_rows(lake.snapshot().select("invoice_id")) == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_expired_invoices_are_evicted_from_state(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    topic = send(tmp_path / "topic", 1, *"aab")
    assert (
        count_state_rows(
            start_scoring_once(
                topic, lake, scratch_run(spark), forget_after="0 seconds"
            )
        )
        == 0
    )
    assert lake.snapshot().count() == 2


def test_risk_alerts_are_stateless_and_tolerate_far_future_timestamps(spark, tmp_path):
    alerts = RiskAlerts(spark, str(tmp_path / "alerts"))
    run = scratch_run(spark)
    for year, invoice_ids in ((2052, "z"), (2025, "ab"), (2025, "c")):
        assert (
            count_state_rows(
                alerts.start(send(tmp_path / "topic", 1, *invoice_ids, year=year), run)
            )
            == 0
        )
    assert (
        collect_sorted_rows(alerts.read().select("records", "avg_anomaly_score"))
        == [(3, 0.5)] * 4
    )


def test_merge_reads_stay_bounded_as_table_grows(spark, tmp_path):
    def measure_rows_read(num_rows):
        table = IncrementalTable(
            spark,
            str(tmp_path / str(num_rows)),
            make_schema(key=STRING, value=LONG),
            ["key"],
        )
        initial_df = spark.range(0, num_rows, numPartitions=1).selectExpr(
            "format_string('INV%08d', id) AS key", "1L AS value"
        )
        table.replace(initial_df.sortWithinPartitions(F.hash("key")))
        updates_df = spark.range(0, num_rows, num_rows - 1).selectExpr(
            "format_string('INV%08d', id) AS key", "1L AS value"
        )
        with job_group(spark) as group_id:
            merge_into(table, updates_df, add_up)
        assert table.read().filter("value = 2").count() == 2
        return count_input_rows(spark, group_id)

    assert measure_rows_read(1_000_000) < 1.2 * measure_rows_read(100_000)


@pytest.mark.parametrize("live_table", [RiskAlerts, SubmissionBursts, AnomalyStreaks])
def test_micro_batch_reads_stay_bounded_as_history_grows(spark, tmp_path, live_table):
    def measure_rows_read(num_billers):
        topic_dir = tmp_path / f"topic-{num_billers}"
        run = scratch_run(spark)
        table = live_table(spark, f"{topic_dir}-table")
        topic = FolderTopic(str(topic_dir), "earliest", max_files_per_batch=1)
        for day in (1, 5):
            # Each biller sends an overbilled invoice and then a correct one.
            base_records = [
                {"subcontractor_id": f"S{biller}", "real_duration": 1}
                for biller in range(num_billers)
            ]
            records = [
                {**record, "billed_duration": hours}
                for record in base_records
                for hours in (2, 1)
            ]
            write_message_batch(topic_dir, datetime(2025, 4, day), records)
        table.start(topic, run).awaitTermination()
        query = table.start(send(topic_dir, 20, *"abc"), run)
        query.awaitTermination()
        return count_input_rows(spark, query.runId)

    assert 0 < measure_rows_read(1_000) < 1.2 * measure_rows_read(100)


def test_duplicate_alert_reads_stay_bounded_as_billing_history_grows(spark, tmp_path):
    def measure_rows_read(num_jobs):
        topic_dir = tmp_path / f"topic-{num_jobs}"
        run = scratch_run(spark)
        alerts = DuplicateAlerts(spark, f"{topic_dir}-table")
        topic = FolderTopic(str(topic_dir), "earliest")
        invoice_exprs = (
            "format_string('INT%08d', id) AS intervention_id",
            "'INV0' AS invoice_id",
        )
        history_df = spark.range(0, num_jobs, numPartitions=1).selectExpr(
            *invoice_exprs
        )
        for day in (1, 2):
            write_message_batch(
                topic_dir,
                datetime(2025, 4, day),
                [{"intervention_id": "INT00000007", "invoice_id": f"INV{day}"}],
            )
            query = alerts.start(topic, history_df, run)
            query.awaitTermination()
        assert sorted(
            collect_sorted_rows(alerts.read().select("invoice_id", "earlier_bills"))
        ) == [("INV1", 1), ("INV2", 2)]
        return count_input_rows(spark, query.runId)

    assert 0 < measure_rows_read(1_000_000) < 1.2 * measure_rows_read(100_000)
