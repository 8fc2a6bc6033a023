"""End-to-end tests for the command-line interface."""

from datetime import date

import pytest

from fieldtally.catalog import discover_queries
from fieldtally.cli import LIVE_TABLES, build_parser, main, open_topic
from fieldtally.functions.terms_sql import BILLED_AT, INVOICE_MESSAGES
from fieldtally.plans import (
    audit_sql,
    ledgers_sql,
    quality_sql,
    rates_sql,
    reports_sql,
    settlement_sql,
    thresholds_sql,
)
from fieldtally.sources.topics import KafkaTopic
from fieldtally.sources.versions import Versions
from fieldtally.streaming import scoring_sql, totals_sql
from tests.support import assert_matches_sql, collect_sorted_rows, read_table_rows


@pytest.fixture
def cli(spark, odd_dir, tmp_path):
    """Return a command runner that replaces DATA with the input directory and ~ with a temporary directory."""
    return lambda command: main(
        [
            arg.replace("DATA", odd_dir).replace("~", str(tmp_path))
            for arg in command.split()
        ]
    )


@pytest.fixture
def assert_output(spark, cli, odd_dir, tmp_path):
    def run_and_compare(command, sql):
        output_dir = tmp_path / f"output-{len(list(tmp_path.iterdir()))}"
        cli(f"{command} --output {output_dir}")
        assert_matches_sql(spark.read.parquet(str(output_dir)).toArrow(), odd_dir, sql)

    return run_and_compare


def test_pipeline_from_replay_to_report(cli, assert_output, capsys):
    cli("replay --data DATA --job-topic ~/jobs --invoice-topic ~/invoices")
    cli(
        "score --invoice-topic ~/invoices --lake ~/lake --checkpoint ~/progress --starting-offsets earliest --drain"
    )
    cli("compact --lake ~/lake --into ~/compact")
    cli("census --lake ~/compact")
    assert "record_count|invoice_count" in capsys.readouterr().out
    assert_output(
        "audit --lake ~/compact --serving ~/serving --run-at 2025-04-01T02:00",
        audit_sql.AUDIT_TOTALS_SQL,
    )
    assert_output(
        "report high-risk --serving ~/serving", reports_sql.HIGH_RISK_RANKING_SQL
    )


def test_audit_filters_archive_by_date_range(cli, assert_output):
    drain_args = "--starting-offsets earliest --drain"
    cli(
        f"score --invoice-topic DATA/invoice_messages.parquet --lake ~/lake --checkpoint ~/a {drain_args}"
    )
    cli("archive --lake ~/lake --into ~/archive --checkpoint ~/b")
    february_sql = f"(FROM {INVOICE_MESSAGES} WHERE {BILLED_AT}::DATE BETWEEN '2025-02-01' AND '2025-02-28')"
    audit_command = (
        "audit --lake ~/archive --serving ~/serving --period 2025-02-01 2025-02-28"
    )
    assert_output(audit_command, audit_sql.audit_totals_sql(february_sql))


def test_drained_topic_reconciles_with_lake(cli, assert_output):
    path_args = "--invoice-topic DATA/invoice_messages.parquet --lake ~/lake"
    cli(
        f"score {path_args} --checkpoint ~/progress --starting-offsets earliest --drain --keep-origin"
    )
    expected_sql = """
    SELECT msg_partition, count(*) AS messages, count(*) AS stored_rows, 0::BIGINT AS missing,
           NULL::BIGINT AS first_missing, NULL::BIGINT AS last_missing, 0::BIGINT AS expired, 0::BIGINT AS stored_again
    FROM invoice_messages GROUP BY msg_partition"""
    assert_output(f"reconcile {path_args}", expected_sql)


def test_draft_invoices_have_no_anomalies(spark, cli, tmp_path):
    drain_args = "--starting-offsets earliest --drain"
    input_args = "--job-topic DATA/intervention_messages.parquet --data DATA"
    cli(f"draft {input_args} --invoice-topic ~/drafts --checkpoint ~/a {drain_args}")
    cli(
        f"score --invoice-topic ~/drafts --lake ~/lake --checkpoint ~/b --drop-redeliveries {drain_args}"
    )
    drafts_df = spark.read.parquet(str(tmp_path / "lake")).filter(
        "real_duration >= 0 AND contract_rate >= 0"
    )
    assert drafts_df.count() > 100 and drafts_df.filter("anomaly_score > 0").isEmpty()


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_follow_and_show_support_every_live_table(cli, name, tmp_path, capsys):
    (tmp_path / "topic").mkdir()
    input_args = "--invoice-topic ~/topic --job-topic ~/topic --data DATA --lake ~/lake --model ~/model"
    cli(f"follow {name} --state ~/state --checkpoint ~/progress --drain {input_args}")
    cli(f"show {name} --state ~/state")
    assert capsys.readouterr().out.startswith("+-")


@pytest.mark.parametrize(
    "name, inputs, sql",
    [
        ("ledger", ["invoices", "invoice_messages"], ledgers_sql.INVOICE_LEDGER_SQL),
        (
            "register",
            ["interventions", "intervention_messages"],
            ledgers_sql.JOB_REGISTER_SQL,
        ),
        ("rates", ["subcontractors", "contract_renewals"], rates_sql.RATE_PERIODS_SQL),
        ("kpis", ["invoice_messages", "invoice_messages"], totals_sql.RUNNING_KPIS_SQL),
    ],
    ids=["ledger", "register", "rates", "kpis"],
)
def test_merge_applies_input_batches(cli, assert_output, name, inputs, sql):
    for table in inputs:
        cli(
            f"merge {name} --state ~/state --input DATA/{table}.parquet --batch {table}"
        )
    assert_output(f"show {name} --state ~/state", sql)


def test_validate_excludes_invalid_invoices_from_clean_output(
    spark, cli, odd_dir, tmp_path
):
    cli("validate --data DATA --into ~")
    valid_sql = f"FROM invoices EXCEPT ALL SELECT * EXCLUDE (problems) FROM ({quality_sql.INVALID_INVOICES_SQL})"
    assert_matches_sql(
        Versions(spark, str(tmp_path)).read("clean").toArrow(), odd_dir, valid_sql
    )


def test_no_job_is_paid_twice(spark, cli, tmp_path):
    cli("pay --data DATA --into ~")
    paid_jobs_df = Versions(spark, str(tmp_path)).read("pay").select("intervention_id")
    assert paid_jobs_df.count() == paid_jobs_df.distinct().count() > 0


def test_settle_is_idempotent_across_runs(cli, assert_output):
    cli("settle --data DATA --state ~/ledger --run-no 1")
    cli("settle --data DATA --state ~/ledger --run-no 2")
    first_run_sql = f"FROM ({settlement_sql.PAYMENT_ENTRIES_SQL}) WHERE run_no = 1"
    assert_output("show payments --state ~/ledger", first_run_sql)


def test_later_commands_preserve_plain_parquet_lake_format(
    spark, cli, odd_dir, tmp_path
):
    lake_args = "--lake ~/lake --keep-origin"
    topic_args = "--invoice-topic DATA/invoice_messages.parquet"
    cli(f"backfill --data DATA {lake_args} --plain")
    cli(
        f"follow quarantine {topic_args} {lake_args} --state ~/held --checkpoint ~/progress --starting-offsets earliest --drain"
    )
    accepted = spark.read.parquet(str(tmp_path / "lake")).drop("load").toArrow()
    assert_matches_sql(accepted, odd_dir, scoring_sql.HISTORY_AND_ACCEPTED_SQL)

    cli(f"repair --state ~/held {lake_args}")
    cli("show quarantine --state ~/held --output ~/left")
    stored_count = sum(
        spark.read.parquet(str(tmp_path / subdir)).count()
        for subdir in ("lake", "left")
    )
    assert stored_count == sum(
        len(read_table_rows(odd_dir, table))
        for table in ("invoices", "invoice_messages")
    )


def test_queries_are_listed_and_run_by_name(cli, assert_output, capsys):
    with pytest.raises(SystemExit):
        cli("query --help")
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_queries())
    assert_output(
        "query threshold_sweep --data DATA", thresholds_sql.THRESHOLD_SWEEP_SQL
    )


def test_query_accepts_named_parameters_and_rejects_unknown_ones(spark, cli, tmp_path):
    cli(
        "query forecast_zone_spend --data DATA --set last_day=2025-02-28 --set days_ahead=2 --output ~/forecast"
    )
    days_df = (
        spark.read.parquet(str(tmp_path / "forecast")).select("forecast_day").distinct()
    )
    assert collect_sorted_rows(days_df) == [(date(2025, 3, 1),), (date(2025, 3, 2),)]
    with pytest.raises(
        SystemExit, match="takes first_day, last_day, days_ahead, not seed"
    ):
        cli("query forecast_zone_spend --data DATA --set seed=1")


def test_missing_input_error_names_required_option(cli):
    with pytest.raises(SystemExit, match="daily-totals needs --data"):
        cli(
            "follow daily-totals --state ~/state --checkpoint ~/progress --invoice-topic ~"
        )


def test_parses_kafka_url_and_connection_file(tmp_path):
    (tmp_path / "options").write_text("# security\n\nkafka.client.id = a=b\n")
    command = "score --invoice-topic kafka://a:1,b:2/invoices --lake l --checkpoint c"
    args = build_parser().parse_args(
        [*command.split(), "--connection-file", f"{tmp_path}/options"]
    )
    assert open_topic(args.invoice_topic, args) == KafkaTopic(
        "a:1,b:2", "invoices", options={"kafka.client.id": "a=b"}
    )
