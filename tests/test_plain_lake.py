"""Test that a PlainLake returns the same rows to every Parquet reader."""

import json
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from fieldtally.functions.rules import DEFAULT_THRESHOLDS
from fieldtally.plans.lake_upkeep import backfill
from fieldtally.schemas import INVOICE, INVOICE_IDS, MESSAGE
from fieldtally.sources.lake import Lake, LakeSchemaError, PlainLake, open_lake
from fieldtally.sources.topics import FolderTopic
from fieldtally.streaming.runs import scratch_run
from fieldtally.streaming.scoring import Quarantine, start_scoring
from tests.support import add_parquet_file, assert_rows_equal, make_df


def assert_all_readers_find(lake, invoice_ids):
    expected = [(invoice_id,) for invoice_id in invoice_ids]
    assert_rows_equal(lake.snapshot().select("invoice_id"), expected)
    assert_rows_equal(lake.spark.read.parquet(lake.path).select("invoice_id"), expected)
    assert_rows_equal(pq.read_table(lake.path, columns=["invoice_id"]), expected)
    assert_rows_equal(
        duckdb.sql(
            f"SELECT invoice_id FROM '{lake.path}/**/*.parquet'"
        ).to_arrow_table(),
        expected,
    )


@pytest.mark.parametrize("quarantining", [True, False])
def test_backfilled_and_streamed_rows_are_written_exactly_once(
    spark, tmp_path, quarantining
):
    history = make_df(spark, INVOICE, {"invoice_id": "old"}, {"invoice_id": "old"})
    path = str(tmp_path / "lake")
    backfill(history, PlainLake(spark, path, keep_origin=True))
    lake = open_lake(spark, path, keep_origin=True)
    run = scratch_run(spark)
    start_stream = (
        Quarantine(spark, str(tmp_path / "quarantine")).start
        if quarantining
        else start_scoring
    )
    for offset, payload in enumerate(
        [dict.fromkeys(INVOICE_IDS, "new"), {"invoice_id": "partial"}]
    ):
        message = {
            "msg_partition": 0,
            "msg_offset": offset,
            "received_at": datetime(2025, 4, 1),
        }
        add_parquet_file(
            tmp_path / "topic",
            MESSAGE,
            [{**message, "value": json.dumps(payload).encode()}],
        )
        start_stream(
            FolderTopic(str(tmp_path / "topic"), "earliest"), lake, run
        ).awaitTermination()
    backfill(history, lake)
    assert_all_readers_find(
        lake, ["old", "old", "new"] + ([] if quarantining else ["partial"])
    )


def test_failed_batch_leaves_no_output_and_retries_are_idempotent(spark, tmp_path):
    lake = PlainLake(spark, str(tmp_path / "lake"))
    scored = DEFAULT_THRESHOLDS.score(make_df(spark, INVOICE, {"invoice_id": "a"}))
    lake.append(scored, 0)
    with pytest.raises(Exception, match="lost"):
        lake.append(
            scored.withColumn("invoice_id", raise_error("lost").cast("string")), 1
        )
    assert_all_readers_find(lake, ["a"])
    lake.append(scored, 1)
    lake.append(scored, 1)
    assert_all_readers_find(lake, ["a", "a"])
    assert [entry.name for entry in tmp_path.iterdir()] == ["lake"]


def test_rejects_writes_with_conflicting_history_schema_or_layout(spark, tmp_path):
    history = make_df(spark, INVOICE, {"invoice_id": "a"})
    plain_path = str(tmp_path / "plain")
    other_path = str(tmp_path / "other")
    backfill(history, PlainLake(spark, plain_path, keep_origin=True))
    with pytest.raises(ValueError, match="another history"):
        backfill(
            make_df(spark, INVOICE, {"intervention_id": "a"}),
            PlainLake(spark, plain_path, keep_origin=True),
        )
    with pytest.raises(LakeSchemaError):
        PlainLake(spark, plain_path).append(DEFAULT_THRESHOLDS.score(history), 0)
    backfill(history, Lake(spark, other_path))
    with pytest.raises(ValueError, match="more than plain loads"):
        backfill(history, PlainLake(spark, other_path))
