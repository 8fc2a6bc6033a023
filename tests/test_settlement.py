"""Tests for the payment ledger across settlement runs, using hand-calculated expected entries."""

import json
from datetime import datetime
from unittest.mock import patch

import pytest

from fieldtally.plans.settlement import (
    SettlementShuffleKeys,
    PaymentLedger,
    compute_amounts_owed,
    payment_ledger,
)
from fieldtally.plans.settlement_sql import PAYMENT_ENTRIES_SQL
from fieldtally.schemas import INTERVENTION, INVOICE
from fieldtally.sources.incremental import IncrementalTable
from fieldtally.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    job_group,
    get_physical_plan,
    count_input_rows,
    write_tables,
)


def bill(invoice_id, job_id, day, amount, **overrides):
    ids = {"invoice_id": invoice_id, "intervention_id": job_id, "subcontractor_id": "S"}
    return {
        **ids,
        "billing_date": f"2025-03-{day:02d}T08:00:00",
        "billed_amount": amount,
        **overrides,
    }


def messages(day, *payloads):
    metadata = {"msg_partition": day, "received_at": datetime(2025, 4, day)}
    return [
        {**metadata, "msg_offset": i, "value": json.dumps(payload).encode()}
        for i, payload in enumerate(payloads)
    ]


def registered(*job_ids):
    return [{"intervention_id": job_id, "subcontractor_id": "S"} for job_id in job_ids]


def test_later_runs_pay_deltas_and_reverse_overpayments(spark, tmp_path):
    def settle(run_no, invoices, job_ids):
        jobs_df = make_df(
            spark,
            INTERVENTION,
            *[
                {"intervention_id": job_id, "subcontractor_id": "S"}
                for job_id in job_ids
            ],
        )
        PaymentLedger(spark, str(tmp_path)).settle(
            run_no, make_df(spark, INVOICE, *invoices), jobs_df
        )

    initial = [
        bill("a", "J", 1, 120.0),
        bill("b", "K", 1, 50.0),
        bill("c", "K", 2, 60.0),
        bill("d", "L", 1, 2.675),
    ]
    initial += [bill("e", "M", 1, 10.0)] * 2
    flagged = bill("e", "M", 3, 10.0, rate_applied=90.0, contract_rate=50.0)
    corrected = [*initial, bill("a", "J", 3, 100.0), bill("b", "K", 3, 50.0), flagged]
    settle(1, initial, "JKM")
    settle(2, corrected, "JKLM")
    settle(1, initial, "JKM")
    settle(3, corrected, "JKLM")
    expected = [
        (1, "a", "J", "S", 12_000, 12_000),
        (1, "b", "K", "S", 5_000, 5_000),
        (1, "e", "M", "S", 1_000, 1_000),
        (2, "a", "J", "S", 10_000, -2_000),
        (2, "b", "K", "S", 0, -5_000),
        (2, "c", "K", "S", 6_000, 6_000),
        (2, "d", "L", "S", 268, 268),
        (2, "e", "M", "S", 0, -1_000),
    ]
    assert_rows_equal(PaymentLedger(spark, str(tmp_path)).read(), expected)


def test_invoices_are_shuffled_once_with_text_columns_pruned(cluster_like):
    invoices = [
        bill(f"i{i}", f"J{i}", 1, 10.0, anomaly_type="duplicate") for i in range(200)
    ]
    jobs = [
        {"intervention_id": f"J{i}", "subcontractor_id": "ST"[i % 2]}
        for i in range(200)
    ]
    owed_df = compute_amounts_owed(
        make_df(cluster_like, INVOICE, *invoices),
        make_df(cluster_like, INTERVENTION, *jobs),
    )
    after_shuffle, *before_shuffle = get_physical_plan(owed_df).split("Exchange ")
    assert len(before_shuffle) == 1
    assert "billing_date" not in after_shuffle and "anomaly_type" not in after_shuffle
    assert_rows_equal(
        owed_df, [(f"i{i}", f"J{i}", "S", 1_000) for i in range(0, 200, 2)]
    )


def test_amounts_owed_are_correct_for_hot_key(cluster_like):
    invoices = [
        bill(f"i{i:03d}", job_id, 2, 10.0)
        for i in range(200)
        for job_id in ("N/A", f"J{i}")
    ]
    jobs = [
        {"intervention_id": row["intervention_id"], "subcontractor_id": "S"}
        for row in invoices
    ]
    for job_id in ("N/A", "J0"):
        invoices += [
            bill("i000", job_id, 3, 30.0),
            bill("i001", job_id, 1, 5.0, subcontractor_id="T"),
        ]
    owed_df = compute_amounts_owed(
        make_df(cluster_like, INVOICE, *invoices),
        make_df(cluster_like, INTERVENTION, *jobs),
    )
    unchanged = [(f"i{i:03d}", f"J{i}", "S", 1_000) for i in range(1, 200)]
    assert_rows_equal(
        owed_df, [("i001", "N/A", "S", 1_000), ("i000", "J0", "S", 3_000), *unchanged]
    )


@pytest.mark.parametrize(
    "hot_bills, invoice_passes, job_passes", [(0, 4, 4), (200, 8, 7)]
)
def test_hot_key_detection_is_shared_across_three_runs(
    cluster_like, tmp_path, hot_bills, invoice_passes, job_passes
):
    jobs = registered(*[f"J{i}" for i in range(200)])
    invoices = [bill(f"i{i}", f"J{i}", 1, 10.0 * (i < 5)) for i in range(200)]
    invoices += [bill(f"h{i}", "J0", 2, 20.0) for i in range(hot_bills)]
    data_dir = write_tables(tmp_path, invoices=invoices, interventions=jobs)
    with job_group(cluster_like) as group:
        ledger_df = payment_ledger(cluster_like, data_dir)
    ledger_rows_read = 2 * ledger_df.count()
    assert (
        count_input_rows(cluster_like, group)
        <= invoice_passes * len(invoices) + job_passes * len(jobs) + ledger_rows_read
    )
    assert_matches_sql(ledger_df.toArrow(), data_dir, PAYMENT_ENTRIES_SQL)


def test_ledger_handles_malformed_rows_and_new_hot_key_in_last_run(
    cluster_like, tmp_path
):
    # The malformed invoices and the non-object JSON payload are synthetic test data.
    malformed = [
        bill(None, "J", 1, 1.0),
        bill("x", None, 1, 1.0),
        bill("x", "J", 1, 1.0, subcontractor_id=None),
    ]
    malformed += [bill("a", "J", 9, amount) for amount in (None, float("nan"))]
    malformed += [
        bill("x", "J", 1, 1.0, billing_date=raw_date)
        for raw_date in (None, "", "2025-02-30T08:00:00")
    ]
    history = [
        bill("a", "J", 2, 10.0),
        bill("", "", 2, -3.0),
        bill("free", "K", 2, 0.0),
        bill("b", "L", 2, 7.0),
    ]
    hot_key_invoices = [bill(f"f{i:03d}", "J", 1, 4.0) for i in range(200)]
    data_dir = write_tables(
        tmp_path,
        invoices=[*history, *malformed] * 2,
        interventions=[*registered("J", "J", "K", ""), {"intervention_id": "J"}],
        invoice_messages=messages(10, *history, *malformed, "text")
        + messages(20, *hot_key_invoices),
        intervention_messages=messages(10, *registered("L", "L", None)),
    )
    expected = [
        (1, "a", "J", "S", 1_000, 1_000),
        (1, "", "", "S", -300, -300),
        (2, "b", "L", "S", 700, 700),
        (3, "a", "J", "S", 0, -1_000),
        (3, "f000", "J", "S", 400, 400),
    ]
    assert_rows_equal(payment_ledger(cluster_like, data_dir), expected)


def test_amounts_shuffle_is_skipped_only_when_ledger_is_empty(cluster_like, tmp_path):
    invoices_df = make_df(
        cluster_like,
        INVOICE,
        *[bill(f"i{i}", f"J{i}", 1, float(i)) for i in range(200)] * 2,
    )
    jobs_df = make_df(
        cluster_like, INTERVENTION, *registered(*[f"J{i}" for i in range(200)])
    )
    shuffle_keys = SettlementShuffleKeys([invoices_df], [jobs_df])

    def count_shuffles(run_no):
        with patch.object(
            IncrementalTable,
            "append",
            autospec=True,
            side_effect=IncrementalTable.append,
        ) as append_spy:
            PaymentLedger(cluster_like, str(tmp_path)).settle(
                run_no, invoices_df, jobs_df, shuffle_keys
            )
        _, entries_df, _ = append_spy.call_args.args
        return get_physical_plan(entries_df).count("Exchange ")

    assert [count_shuffles(7), count_shuffles(1)] == [1, 2]
    expected = [(7, f"i{i}", f"J{i}", "S", 100 * i, 100 * i) for i in range(1, 200)]
    assert_rows_equal(PaymentLedger(cluster_like, str(tmp_path)).read(), expected)


def test_many_null_job_ids_do_not_trigger_second_scan(cluster_like, tmp_path):
    job_ids = [f"J{i}" for i in range(200)] + [None] * 200
    data_dir = write_tables(
        tmp_path,
        invoices=[bill("i", job_id, 1, 10.0) for job_id in job_ids],
        interventions=registered(*job_ids),
    )
    owed_df = compute_amounts_owed(
        *read_tables(cluster_like, data_dir, "invoices", "interventions")
    )
    assert get_physical_plan(owed_df).count("ReadSchema") == 2
    assert_rows_equal(
        owed_df, [("i", job_id, "S", 1_000) for job_id in job_ids if job_id]
    )
