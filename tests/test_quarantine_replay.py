"""Test the repair and exactly-once replay of quarantined messages."""

import json
import math
import re
from datetime import datetime

import pytest

from fieldtally.schemas import INVOICE, INVOICE_IDS, MESSAGE, double_field_names
from fieldtally.sources.lake import Lake, PlainLake
from fieldtally.sources.topics import FolderTopic
from fieldtally.streaming.runs import scratch_run
from fieldtally.streaming.scoring import Quarantine, replay_quarantine
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    parse_payload,
    parametrize_query,
    read_table_rows,
    write_tables,
)

# Synthetic test payloads, intentionally malformed.
ID_FIELDS_JSON = '"invoice_id": "I", "intervention_id": "J", "subcontractor_id": "S"'
REPAIRABLE_PAYLOADS = [
    f' [ {{{ID_FIELDS_JSON}, "billed_duration": NaN, "real_duration": 1}} ]\n',
    f'{{{ID_FIELDS_JSON}, "rate_applied": "60,5", "contract_rate": "-007", "billed_amount": null}}',
    f'[{{{ID_FIELDS_JSON.upper()}, "BILLED_AMOUNT": "1.25", "real_duration": 2e0, "REAL_DURATION": true}}]',
]
UNREPAIRABLE_PAYLOADS = [
    *(
        f'{{{ID_FIELDS_JSON}, "billed_amount": {amount}}}'
        for amount in ('" 4"', '"4."', '"1e3"', '"4\\n"', '"٤"', "true", "[1]")
    ),
    *(
        f"[{{{ID_FIELDS_JSON}}}, {{{ID_FIELDS_JSON}}}]",
        f"[[{{{ID_FIELDS_JSON}}}]]",
        f"[{{{ID_FIELDS_JSON}}}",
        json.dumps([f"{{{ID_FIELDS_JSON}}}"]),
        "[]",
        "null",
        "",
    ),
    f'{{{ID_FIELDS_JSON.upper()}, "invoice_id": null}}',
    f'{{{ID_FIELDS_JSON.upper()}, "BILLED_AMOUNT": ""}}',
    f"{{{ID_FIELDS_JSON.title()}}}",
]


def messages(payloads, day=1):
    return [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "received_at": datetime(2025, 4, day),
            "value": payload.encode(),
        }
        for offset, payload in enumerate(payloads)
    ]


def is_valid_payload(payload):
    return (
        isinstance(payload, dict)
        and all(payload.get(name) is not None for name in INVOICE_IDS)
        and all(
            type(payload.get(name)) in (int, float, type(None))
            for name in double_field_names(INVOICE)
        )
    )


def repair_payload(payload):
    if isinstance(payload, list) and len(payload) == 1:
        payload = payload[0]
    if not isinstance(payload, dict):
        return None
    fields = {
        name: payload.get(name, payload.get(name.upper())) for name in INVOICE.names
    }
    for name in double_field_names(INVOICE):
        if isinstance(fields[name], str) and re.fullmatch(
            r"-?[0-9]+([.,][0-9]+)?", fields[name]
        ):
            fields[name] = float(fields[name].replace(",", "."))
    return fields


def exceeds_threshold(billed, expected, factor):
    return (
        None not in (billed, expected)
        and not math.isnan(expected)
        and (math.isnan(billed) or billed > expected * factor)
    )


def expected_outcomes(data_dir):
    for message in read_table_rows(data_dir, "invoice_messages"):
        try:
            payload = json.loads((message["value"] or b"").decode())
        except ValueError:
            payload = None
        if not is_valid_payload(payload):
            fields = parse_payload(json.dumps(repair_payload(payload)), INVOICE)
            replayed = is_valid_payload(repair_payload(payload))
            is_overbilled = exceeds_threshold(
                fields["billed_duration"], fields["real_duration"], 1.15
            )
            has_wrong_rate = exceeds_threshold(
                fields["rate_applied"], fields["contract_rate"], 1.10
            )
            score = (is_overbilled + has_wrong_rate) / 2 if replayed else None
            yield message["msg_partition"], message[
                "msg_offset"
            ], *fields.values(), replayed, score


@parametrize_query(replay_quarantine)
def test_replay_matches_python_reference(answer, data_dir):
    assert_rows_equal(answer, expected_outcomes(data_dir))


def test_repairs_only_unambiguous_payloads(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, invoice_messages=messages(REPAIRABLE_PAYLOADS + UNREPAIRABLE_PAYLOADS)
    )
    expected = list(expected_outcomes(data_dir))
    assert [replayed for *_, replayed, _ in expected] == [True] * len(
        REPAIRABLE_PAYLOADS
    ) + [False] * len(UNREPAIRABLE_PAYLOADS)
    assert_rows_equal(replay_quarantine(spark, data_dir), expected)


@pytest.mark.parametrize("layout", [Lake, PlainLake])
def test_replay_is_exactly_once_after_crash_and_offset_reset(
    spark, tmp_path, monkeypatch, layout
):
    lake = layout(spark, str(tmp_path / "lake"), keep_origin=True)
    quarantine = Quarantine(spark, str(tmp_path / "q"))
    topic = FolderTopic(str(tmp_path / "topic"), "earliest")
    run = scratch_run(spark)

    def ingest_payloads(payloads, day):
        add_parquet_file(tmp_path / "topic", MESSAGE, messages(payloads, day))
        quarantine.start(topic, lake, run).awaitTermination()

    def raise_connection_error(*_):
        raise ConnectionError

    ingest_payloads(REPAIRABLE_PAYLOADS + UNREPAIRABLE_PAYLOADS, day=1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(lake, "append", raise_connection_error)
        quarantine.replay(lake)
    ingest_payloads(REPAIRABLE_PAYLOADS[:1], day=2)
    quarantine.replay(lake)
    quarantine.replay(lake)
    assert_rows_equal(
        lake.snapshot().select("msg_offset", "anomaly_score"),
        [(0, 0.5), (0, 0.5), (1, 0.5), (2, 0.0)],
    )
    assert_rows_equal(
        quarantine.read().select("value"),
        [(payload.encode(),) for payload in UNREPAIRABLE_PAYLOADS],
    )
