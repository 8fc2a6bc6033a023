"""Tests that every streaming job matches its batch result despite restarts, late messages and a crash."""

import random
from pathlib import Path
from tempfile import TemporaryDirectory

import pytest

from fieldtally.functions.payloads import decode
from fieldtally.functions.terms_sql import (
    FLAGS_AND_SCORE,
    INVOICE_FIELDS,
    INVOICE_MESSAGES,
)
from fieldtally.models.overcharging import OverchargeModel, OverchargeProbabilities
from fieldtally.schemas import INVOICE, MESSAGE
from fieldtally.sources.lake import Lake
from fieldtally.sources.scratch import scratch_folder
from fieldtally.sources.tables import read_table
from fieldtally.sources.topics import FolderTopic
from fieldtally.streaming import (
    alerts_sql,
    jobs_sql,
    matching_sql,
    scoring_sql,
    sequences_sql,
    totals_sql,
)
from fieldtally.streaming.alerts import ContractAlerts, DuplicateAlerts, RiskAlerts
from fieldtally.streaming.jobs import LandedJobs, start_drafting
from fieldtally.streaming.matching import JobMatches
from fieldtally.streaming.runs import StreamRun
from fieldtally.streaming.scoring import Quarantine, start_scoring, start_scoring_once
from fieldtally.streaming.sequences import AnomalyStreaks, SubmissionBursts
from fieldtally.streaming.totals import DailyTotals, RunningKpis
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    read_table_rows,
)

NUM_BATCHES = 4

ACCEPTED_MESSAGES_SQL = f"""
SELECT {INVOICE_FIELDS}, {FLAGS_AND_SCORE}
FROM {INVOICE_MESSAGES} ANTI JOIN ({scoring_sql.QUARANTINED_MESSAGES_SQL}) USING (msg_partition, msg_offset)
"""


def split_into_batches(messages):
    """Batch messages by arrival time, assigning about 20% to a random batch and inserting one empty batch."""
    rng = random.Random(8)
    batches = [[] for _ in range(NUM_BATCHES)]
    for i, message in enumerate(
        sorted(messages, key=lambda message: message["received_at"])
    ):
        on_time_index = i * NUM_BATCHES // len(messages)
        batches[
            rng.randrange(NUM_BATCHES) if rng.random() < 0.2 else on_time_index
        ].append(message)
    return [*batches[:2], [], *batches[2:]]


def run_with_restarts(spark, data_dir, start_stream, input_names):
    """Restart the stream for each batch, and replay the second batch by deleting its commit to simulate a crash."""
    with TemporaryDirectory() as temp_dir:
        topic_dirs = {
            name: Path(temp_dir, name)
            for name in input_names
            if name.endswith("_messages")
        }
        batches = {
            name: split_into_batches(read_table_rows(data_dir, name))
            for name in topic_dirs
        }
        sources = [
            (
                FolderTopic(str(topic_dirs[name]), "earliest")
                if name in topic_dirs
                else read_table(spark, data_dir, name)
            )
            for name in input_names
        ]
        run = StreamRun(f"{temp_dir}/checkpoint", drain=True)
        for batch_index in range(NUM_BATCHES + 1):
            for name, topic_dir in topic_dirs.items():
                add_parquet_file(topic_dir, MESSAGE, batches[name][batch_index])
            start_stream(*sources, run).awaitTermination()
            if batch_index == 1:
                for commit_file in ("1", ".1.crc"):
                    Path(run.checkpoint, "commits", commit_file).unlink()
                start_stream(*sources, run).awaitTermination()


def live_table(table_cls, *input_names):
    def query(spark, data_dir):
        path = scratch_folder(spark)
        run_with_restarts(
            spark,
            data_dir,
            lambda *args: table_cls(spark, path).start(*args),
            input_names,
        )
        return table_cls(spark, path).read()

    query.__name__ = table_cls.__name__
    return query


def make_lake_query(start_stream):
    def query(spark, data_dir):
        lake = Lake(spark, scratch_folder(spark))
        run_with_restarts(
            spark,
            data_dir,
            lambda topic, run: start_stream(topic, lake, run),
            ["invoice_messages"],
        )
        return lake.snapshot()

    query.__name__ = start_stream.__name__
    return query


def start_with_quarantine(topic, lake, run):
    return Quarantine(lake.spark, f"{run.checkpoint}-quarantine").start(
        topic, lake, run
    )


def quarantined(spark, data_dir):
    lake = Lake(spark, scratch_folder(spark))
    quarantine = Quarantine(spark, scratch_folder(spark))
    run_with_restarts(
        spark,
        data_dir,
        lambda topic, run: quarantine.start(topic, lake, run),
        ["invoice_messages"],
    )
    return quarantine.summary()


def drafted(spark, data_dir):
    invoice_topic = FolderTopic(scratch_folder(spark))
    input_names = ["intervention_messages", "subcontractors"]
    run_with_restarts(
        spark,
        data_dir,
        lambda job_topic, contracts_df, run: start_drafting(
            job_topic, contracts_df, invoice_topic, run
        ),
        input_names,
    )
    return decode(invoice_topic.read(spark), INVOICE).drop("received_at")


REFERENCE_SQL_BY_QUERY = {
    make_lake_query(start_scoring): scoring_sql.SCORED_MESSAGES_SQL,
    make_lake_query(start_scoring_once): scoring_sql.DISTINCT_SCORED_MESSAGES_SQL,
    make_lake_query(start_with_quarantine): ACCEPTED_MESSAGES_SQL,
    quarantined: scoring_sql.QUARANTINED_MESSAGES_SQL,
    drafted: jobs_sql.STREAMED_DRAFTS_SQL,
    live_table(LandedJobs, "intervention_messages"): jobs_sql.LANDED_JOBS_SQL,
    live_table(RunningKpis, "invoice_messages"): totals_sql.RUNNING_KPIS_SQL,
    live_table(
        DailyTotals, "invoice_messages", "subcontractors"
    ): totals_sql.DAILY_TOTALS_SQL,
    live_table(
        ContractAlerts, "invoice_messages", "subcontractors"
    ): alerts_sql.CONTRACT_ALERTS_SQL,
    live_table(RiskAlerts, "invoice_messages"): alerts_sql.RISK_ALERTS_SQL,
    live_table(
        DuplicateAlerts, "invoice_messages", "invoices"
    ): alerts_sql.DUPLICATE_ALERTS_SQL,
    live_table(SubmissionBursts, "invoice_messages"): sequences_sql.BURSTS_SQL,
    live_table(AnomalyStreaks, "invoice_messages"): sequences_sql.STREAKS_SQL,
    live_table(
        JobMatches, "invoice_messages", "intervention_messages"
    ): matching_sql.JOB_MATCHES_SQL,
}


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_stream_matches_batch_result_after_recovery(query, tables, answer, data_dir):
    assert_matches_sql(answer, data_dir, REFERENCE_SQL_BY_QUERY[query])


def test_model_scoring_resumes_and_single_class_retraining_clears_model(spark, odd_dir):
    history_df = read_table(spark, odd_dir, "invoices")
    model = OverchargeModel(spark, scratch_folder(spark))
    model.train(history_df)
    predictions = OverchargeProbabilities(spark, scratch_folder(spark))
    run_with_restarts(
        spark,
        odd_dir,
        lambda topic, run: predictions.start(topic, model, run),
        ["invoice_messages"],
    )
    invoices_df = decode(read_table(spark, odd_dir, "invoice_messages"), INVOICE)
    expected_df = invoices_df.withColumn("probability", model.probability()).select(
        predictions.read().columns
    )
    assert_rows_equal(predictions.read(), collect_sorted_rows(expected_df))
    assert not predictions.read().filter("probability IS NOT NULL").isEmpty()

    model.train(history_df.filter("anomaly_type IS NULL"))
    assert invoices_df.filter(model.probability().isNotNull()).isEmpty()
