"""Check scans and shuffles in the heaviest jobs' physical plans, which comparing small results cannot verify."""

import re

import pytest

from fieldtally.functions.payloads import decode
from fieldtally.functions.rules import DEFAULT_THRESHOLDS
from fieldtally.plans.duplicates import duplicate_causes, duplicate_invoices
from fieldtally.plans.fieldwork import rework_chains, technician_daily_hours
from fieldtally.plans.invoicing import attach_contract, price_invoices
from fieldtally.plans.kpis import subcontractor_kpis
from fieldtally.plans.lake_upkeep import create_history_lake
from fieldtally.plans.overcharges import amount_arithmetic_audit
from fieldtally.plans.payments import subcontractor_statements
from fieldtally.plans.reconciliation import failed_work_billed, invoice_job_match
from fieldtally.plans.risk import rolling_subcontractor_risk
from fieldtally.schemas import INVOICE
from fieldtally.sources.tables import read_table
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    """Return a session with auto-broadcast joins disabled, in which no sample job or technician is a hot key."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def scored(spark, sample_dir):
    return create_history_lake(spark, sample_dir).snapshot()


def count_plan_operators(df, operator):
    return len(
        re.findall(rf"^\(\d+\) {operator}\b", get_physical_plan(df), re.MULTILINE)
    )


def get_scanned_columns(df):
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return set(re.findall(r"(\w+):", schema))


def test_scoring_parses_each_payload_once_and_never_shuffles(spark, sample_dir):
    invoices = decode(read_table(spark, sample_dir, "invoice_messages"), INVOICE)
    flagged = DEFAULT_THRESHOLDS.score(invoices).filter(
        "anomaly_score > 0 AND invoice_id IS NOT NULL"
    )
    assert get_physical_plan(flagged).count("from_json") == 1
    assert count_plan_operators(
        flagged, "Exchange"
    ) == 0 and "Python" not in get_physical_plan(flagged)


def test_kpis_use_partial_aggregation_and_one_shuffle(scored):
    kpis = subcontractor_kpis(scored)
    assert count_plan_operators(
        kpis, "Exchange"
    ) == 1 and "partial_sum" in get_physical_plan(kpis)
    assert len(get_scanned_columns(kpis)) == 7


def test_duplicate_detection_scans_four_columns_and_shuffles_once(scored):
    duplicates = duplicate_invoices(scored)
    assert count_plan_operators(duplicates, "Exchange") == 1
    assert get_scanned_columns(duplicates) == {
        "invoice_id",
        "intervention_id",
        "subcontractor_id",
        "billed_amount",
    }


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (price_invoices, 0),
        (duplicate_causes, 1),
        (technician_daily_hours, 1),
        (rework_chains, 1),
        (failed_work_billed, 3),
        (subcontractor_statements, 3),
        (invoice_job_match, 4),
    ],
)
def test_operations_on_same_key_share_a_shuffle(
    without_broadcasts, sample_dir, job, shuffles
):
    assert (
        count_plan_operators(job(without_broadcasts, sample_dir), "Exchange")
        == shuffles
    )


def test_contracts_are_broadcast_only_below_threshold(
    spark, without_broadcasts, sample_dir
):
    broadcast_df = attach_contract(spark, sample_dir)
    shuffled_df = attach_contract(without_broadcasts, sample_dir)
    assert (
        count_plan_operators(broadcast_df, "BroadcastHashJoin"),
        count_plan_operators(broadcast_df, "Exchange"),
    ) == (1, 0)
    assert count_plan_operators(
        shuffled_df, "BroadcastHashJoin"
    ) == 0 and "_salt" in get_physical_plan(shuffled_df)


def test_numeric_filters_are_pushed_down(spark, sample_dir):
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*)",
        get_physical_plan(amount_arithmetic_audit(spark, sample_dir)),
    )
    assert "LessThan(billed_amount,1.0E7)" in pushed_filters


def test_date_used_in_filter_and_group_by_is_parsed_once(spark, sample_dir):
    assert (
        get_physical_plan(rolling_subcontractor_risk(spark, sample_dir)).count("RLIKE")
        == 1
    )
