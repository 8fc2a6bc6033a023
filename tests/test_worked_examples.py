"""Small test cases with hand-calculated expected results."""

import json
import math
from datetime import date, datetime

import pytest

from fieldtally.models.drift import measure_drift
from fieldtally.plans.adjustments import find_corrections, match_credit_notes
from fieldtally.plans.messages import measure_lag
from fieldtally.plans.payments import subcontractor_statements
from fieldtally.plans.rates import verified_subcontractor_risk
from fieldtally.schemas import INVOICE, MESSAGE
from tests.support import assert_rows_equal, make_df, write_tables


def bill(invoice_id, job_id, amount, day=1, **overrides):
    """Build an invoice from subcontractor A for two hours at a rate of 50, issued on the given day of March 2025."""
    ids = {"invoice_id": invoice_id, "intervention_id": job_id, "subcontractor_id": "A"}
    work_fields = {
        "billed_duration": 2.0,
        "real_duration": 2.0,
        "rate_applied": 50.0,
        "contract_rate": 50.0,
    }
    return (
        ids
        | work_fields
        | {"billed_amount": amount, "billing_date": f"2025-03-{day:02d}T00:00:00"}
        | overrides
    )


def job(name, hours=2.0):
    work_fields = {"start_time": "2025-02-20T08:00:00", "real_duration": hours}
    return {"intervention_id": name, "subcontractor_id": "A"} | work_fields


def test_credit_notes_match_latest_version_of_each_charge(spark):
    corrected = [
        bill("I1", "J1", 120.0),
        bill("I1", "J1", 100.0, day=2),
        bill("C1", "J1", -150.0, day=3),
    ]
    same_invoice_id = [
        bill("I2", "J2", 80.0),
        bill("I2", "J2", -80.0, day=2),
        bill("I2", "J2", -80.0, day=2),
    ]
    null_invoice_ids = [
        bill(None, "J3", 30.0),
        bill(None, "J3", 40.0),
        bill("C3", "J3", -50.0),
    ]
    null_join_keys = [
        bill("I4", None, 70.0),
        bill("C4", None, -70.0),
        bill("C5", "J1", -5.0, subcontractor_id=None),
    ]
    assert_rows_equal(
        match_credit_notes(
            make_df(
                spark,
                INVOICE,
                *corrected,
                *same_invoice_id,
                *null_invoice_ids,
                *null_join_keys,
            )
        ),
        [
            ("J1", "A", 1, 15_000, 10_000, "over_credited"),
            ("J2", "A", 1, 8_000, 8_000, "cancelled"),
            ("J3", "A", 1, 5_000, 7_000, "reduced"),
            (None, "A", 1, 7_000, 0, "nothing_charged"),
            ("J1", None, 1, 500, 0, "nothing_charged"),
        ],
    )


def test_corrections_compare_first_and_last_versions(spark):
    cleared = [
        bill("I1", "J1", 150.0, billed_duration=3.0),
        bill("I1", "J1", 110.0, day=2),
    ]
    cleared += [bill("I1", "J1", 100.0, day=5)]
    uncorrected = [
        bill("I2", "J2", 100.0),
        bill("I2", "J2", 100.0),
        bill("I2", "J3", 100.0, day=9),
    ]
    expected = [
        (
            "I1",
            "J1",
            "A",
            datetime(2025, 3, 1),
            datetime(2025, 3, 5),
            15_000,
            10_000,
            "cleared",
        )
    ]
    assert_rows_equal(
        find_corrections(make_df(spark, INVOICE, *cleared, *uncorrected)), expected
    )


def test_lag_is_grouped_by_billing_day_and_lateness_has_subsecond_precision(spark):
    arrival_times = [datetime(2025, 2, 28, 23, 59), datetime(2025, 3, 2)]
    arrival_times += [datetime(2025, 3, 2, 0, 0, 0, 500_000), datetime(2025, 3, 4)]
    payload = json.dumps(bill("I1", "J1", 100.0)).encode()
    lag_df = measure_lag(
        make_df(
            spark,
            MESSAGE,
            *[{"received_at": ts, "value": payload} for ts in arrival_times],
        )
    )
    result_df = lag_df.select(
        "billing_day",
        "messages",
        "postdated",
        "over_a_day",
        "p50_seconds",
        "max_seconds",
    )
    assert_rows_equal(result_df, [(date(2025, 3, 1), 4, 1, 2, 86_400, 259_200)])


@pytest.mark.parametrize(
    "before, now",
    [(3_000.0, 300_000.0), (-5.0, 0.0), (None, math.nan), (math.inf, -math.inf)],
)
def test_drift_is_detected_when_amounts_change_bin(spark, before, now):
    baseline_df, current_df = (
        make_df(spark, INVOICE, *[bill("I1", "J1", amount)] * 10)
        for amount in (before, now)
    )
    drifted_df = (
        measure_drift(baseline_df, current_df)
        .filter("drifted")
        .select("feature", "stability_index")
    )
    # The smoothed proportions of the two bins swap between 10.5 / 11 and 0.5 / 11.
    assert_rows_equal(drifted_df, [("billed_amount", 2 * 10 / 11 * math.log(21))])


def test_statement_totals_paid_held_and_rejected_invoices(spark, tmp_path):
    paid = [bill("I1", "J1", 120.0), bill("I1", "J1", 100.0, day=2)]
    held = [bill("I2", "J2", 150.0, billed_duration=3.0)]
    rejected = [bill("I3", "J1", 7.0, day=9), bill("I4", "J9", 1.0)]
    data_dir = write_tables(
        tmp_path, invoices=paid + held + rejected, interventions=[job("J1"), job("J2")]
    )
    assert_rows_equal(
        subcontractor_statements(spark, data_dir).drop("billing_month"),
        [("A", 1, 10_000, 1, 15_000, 2, 800)],
    )


def test_job_and_contract_records_override_invoice_values(spark, tmp_path):
    false_negatives = [
        bill("I1", "short", 100.0),
        bill("I2", "J1", 160.0, rate_applied=80.0, contract_rate=80.0),
    ]
    false_positive = bill("I3", "J1", 100.0, real_duration=1.0)
    unmatched_invoice = bill("I4", "J9", 100.0)
    data_dir = write_tables(
        tmp_path,
        invoices=[*false_negatives, false_positive, unmatched_invoice],
        interventions=[job("J1"), job("short", hours=1.0)],
        subcontractors=[
            {
                "subcontractor_id": "A",
                "contract_rate": 50.0,
                "contract_start_date": "2024-01-01",
            }
        ],
    )
    assert_rows_equal(
        verified_subcontractor_risk(spark, data_dir), [("A", 4, 3, 0.125, 0.25, 2, 1)]
    )
