"""Tests for invoice drafting, anomaly injection and message replay."""

import json
import math
import re
from collections import Counter
from statistics import fmean

import pytest

from fieldtally.plans.invoicing import (
    draft_invoices,
    inject_anomalies,
    publish_events,
    join_jobs_to_rates,
    with_anomalies,
)
from fieldtally.schemas import ANOMALY_TYPES
from fieldtally.sources.tables import INPUT_TABLES, read_tables
from tests.support import (
    arrow_table,
    assert_rows_equal,
    all_positive,
    parse_payload,
    collect_sorted_rows,
    parametrize_query,
    fetch_sql_rows,
    read_table_rows,
)

RATED_JOBS_SQL = """
SELECT DISTINCT intervention_id, subcontractor_id, real_duration, contract_rate
FROM interventions JOIN subcontractors USING (subcontractor_id)
"""


@parametrize_query(draft_invoices, "sample", "odd")
def test_draft_invoice_ids_are_unique_and_well_formed(answer):
    invoice_ids = answer["invoice_id"].to_pylist()
    assert len(set(invoice_ids)) == len(invoice_ids) and all(
        re.fullmatch("INV[0-9]+", invoice_id) for invoice_id in invoice_ids
    )


@parametrize_query(inject_anomalies)
def test_invoice_values_match_anomaly_labels(answer, data_dir):
    jobs = {
        job_id: fields
        for job_id, *fields in fetch_sql_rows(data_dir, RATED_JOBS_SQL)
        if all_positive(*fields[1:])
    }
    invoices = answer.to_pylist()
    assert sorted(
        invoice["intervention_id"] for invoice in invoices if invoice["bill_no"] == 1
    ) == sorted(jobs)
    for invoice in invoices:
        biller, hours, rate = jobs[invoice["intervention_id"]]
        label = invoice["anomaly_type"]
        assert (
            invoice["subcontractor_id"],
            invoice["real_duration"],
            invoice["contract_rate"],
        ) == (biller, hours, rate)
        assert invoice["bill_no"] == (2 if label == "duplicate" else 1)
        for billed, baseline, anomaly_type, min_factor, max_factor in (
            (invoice["billed_duration"], hours, "overbilling", 1.3, 2.0),
            (invoice["rate_applied"], rate, "wrong_rate", 1.2, 1.8),
        ):
            assert (
                (
                    baseline * min_factor - 0.005
                    <= billed
                    <= baseline * max_factor + 0.005
                )
                if label == anomaly_type
                else billed == baseline
            )
        assert invoice["billed_amount"] == pytest.approx(
            invoice["billed_duration"] * invoice["rate_applied"], abs=0.01
        )
        assert invoice["expected_amount"] == pytest.approx(hours * rate, abs=0.01)

    label_counts = Counter(invoice["anomaly_type"] for invoice in invoices)
    assert all(
        abs(label_counts[name] - len(jobs) / 15) <= 1.25 * math.sqrt(len(jobs)) + 1
        for name in ANOMALY_TYPES
    )


@parametrize_query(inject_anomalies, "sample")
def test_injection_is_uniform_and_depends_on_seed_not_partitioning(
    spark, answer, data_dir
):
    overbilled = [
        invoice
        for invoice in answer.to_pylist()
        if invoice["anomaly_type"] == "overbilling"
    ]
    assert fmean(
        invoice["billed_duration"] / invoice["real_duration"] for invoice in overbilled
    ) == pytest.approx(1.65, abs=0.03)

    repartitioned_df = join_jobs_to_rates(
        *read_tables(spark, data_dir, "interventions", "subcontractors")
    ).repartition(7)
    assert collect_sorted_rows(
        with_anomalies(repartitioned_df, seed=42)
    ) == collect_sorted_rows(answer)
    assert collect_sorted_rows(
        with_anomalies(repartitioned_df, seed=43)
    ) != collect_sorted_rows(answer)


@parametrize_query(publish_events)
@pytest.mark.parametrize("topic", ["invoices", "interventions"])
def test_replayed_messages_decode_to_source_rows(answer, data_dir, topic):
    schema = INPUT_TABLES[topic]
    messages = [message for message in answer.to_pylist() if message["topic"] == topic]
    decoded = [parse_payload(message["value"], schema) for message in messages]
    assert all(
        list(json.loads(message["value"])) == schema.names for message in messages
    )
    assert [message["record_id"] for message in messages] == [
        row[schema.names[0]] for row in decoded
    ]
    assert_rows_equal(
        arrow_table(decoded, schema),
        [tuple(row.values()) for row in read_table_rows(data_dir, topic)],
        tolerance=0,
    )
