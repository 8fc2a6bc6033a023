"""Small input tables with a high proportion of edge cases.

All data, including the corrupted payloads, is synthetic. Values are sampled from short lists so
that ties, boundary values and duplicates are common. Keys are skewed: one hot key of each type
accounts for about a third of the rows.
"""

import json
import math
import random
from datetime import datetime, timedelta

BILLERS = [f"SUB{i:03d}" for i in range(60)]
EDGE_CASE_BILLERS = [
    None,
    "",
    "sub001",
    " SUB002",
    "SUB999",
    "SUBé",
    "SUB😀",
    "SUB￮",
    "SUB001\n",
    "S" * 400,
]
EDGE_CASE_JOBS = [
    None,
    "",
    " ",
    "N/A",
    "n/a",
    "N/É",
    "int0007",
    " INT0007 ",
    "INT007",
    "INT00007",
    "INT" + "7" * 400,
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -4.0,
    1e7,
    9999999.99,
    2.675,
    0.005,
    1e-9,
    -1.005,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "inconnu",
    "2025-02-30T10:00:00",
    "2025-01-05 10:00:00",
    "2025-01-05T10:00",
    "2025-01-05T24:00:00",
    "2025-01-05T10:00:00Z",
    "2025-01-05T10:00:00.1234567",
    "2025-01-05T10:00:00\n",
    "0000-01-05T10:00:00",
]
EDGE_CASE_DATES = [None, "", "2025-02-30", "2025-1-5", "0001-01-01", "9999-12-31"]
EXTREME_TIMESTAMPS = [
    "0001-01-01T00:00:00",
    "1582-10-10T12:00:00.5",
    "1969-12-31T23:30:00",
    "9999-12-31T23:59:59.999999",
]
HOUR_RANGES_BY_TYPE = {
    "installation": (2.0, 8.0),
    "repair": (1.0, 4.0),
    "maintenance": (1.0, 3.0),
    "audit": (2.0, 6.0),
}
COMPANY_NAMES = [
    "Câblage Est",
    "CABLAGE-EST",
    "Câblage  Est",
    "Cablage Es",
    "Cablage Ost",
    "Fibre 1",
    "Fibre 2",
]
COMPANY_NAMES += [
    "İris",
    "iris",
    "Øre",
    "re",
    "a",
    "b",
    "ab",
    "ba",
    "aab",
    "???",
    "",
    None,
]
COMPANY_NAMES += ["Réseaux " * 40, "Reseaux" * 40 + "x"]
UNDECODABLE_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"{}",
    b"null",
    b"17",
    b"retry later {",
    b"\x1f\x8b\x08\xff\xfe",
]


class EdgeCaseTables:
    """Builds all seven tables from one seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.jobs = [self.job(f"INT{i:04d}") for i in range(500)] + [
            self.job(""),
            self.job("Travée 9"),
        ]

    def tables(self) -> dict[str, list[dict]]:
        invoices = [self.invoice() for _ in range(1500)]
        incremental_jobs = [
            self.job(
                self.sometimes(
                    f"INT{self.random.randrange(400, 700):04d}", EDGE_CASE_JOBS
                )
            )
            for _ in range(300)
        ]
        self.jobs, initial_jobs = self.jobs + incremental_jobs, self.jobs
        incremental_invoices = [
            self.invoice() for _ in range(600)
        ] + self.random.sample(invoices, 60)
        return {
            "invoices": self.with_repeats(invoices) + [{}] * 3 + [invoices[7]] * 300,
            "interventions": self.with_repeats(initial_jobs),
            "invoice_messages": self.messages(self.with_repeats(incremental_invoices)),
            "intervention_messages": self.messages(
                self.with_repeats(incremental_jobs) + initial_jobs[:1] * 20
            ),
            "subcontractors": [
                {**self.contract(subcontractor_id), "name": self.name(subcontractor_id)}
                for subcontractor_id in [*BILLERS, ""]
            ],
            "contract_renewals": self.with_repeats(
                [
                    {**self.contract(self.biller()), "renewal_id": i - 20}
                    for i in range(200)
                ]
            ),
            "intervention_types": [
                {
                    "intervention_type": name,
                    "min_hours": min_hours,
                    "max_hours": max_hours,
                }
                for name, (min_hours, max_hours) in HOUR_RANGES_BY_TYPE.items()
            ],
        }

    def sometimes(
        self, default: object, alternatives: list, probability: float = 0.08
    ) -> object:
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def skewed(self, values: list) -> object:
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def biller(self) -> str | None:
        return self.sometimes(self.skewed(BILLERS), EDGE_CASE_BILLERS)

    def name(self, subcontractor_id: str) -> str | None:
        return self.sometimes(f"Travaux {subcontractor_id * 2}", COMPANY_NAMES, 0.7)

    def moment(self) -> datetime:
        """Return a random timestamp in Q1 2025, biased towards the day European daylight saving time starts."""
        day_offset = self.sometimes(7 * self.random.randrange(13), [88], 0.2)
        micros = self.sometimes(0, [1, 500_000], 0.2)
        return datetime(2025, 1, 1) + timedelta(
            days=day_offset, minutes=30 * self.random.randrange(48), microseconds=micros
        )

    def contract(self, subcontractor_id: str | None) -> dict:
        start_date = self.sometimes(
            self.moment().date().isoformat(), ["2020-01-01"], 0.3
        )
        return {
            "subcontractor_id": subcontractor_id,
            "contract_rate": self.sometimes(
                self.random.choice([35.05, 50.0, 50.0, 60.0]), EDGE_CASE_NUMBERS
            ),
            "zone": self.sometimes(self.random.choice(["IDF", "BRE"]), [None, "idf"]),
            "contract_start_date": self.sometimes(start_date, EDGE_CASE_DATES),
        }

    def job(self, intervention_id: str | None) -> dict:
        start_time = self.sometimes(
            self.moment(), [datetime(1969, 12, 31, 23), datetime(1, 1, 3)], 0.02
        )
        hours = self.random.choice([0.5, 1.0, 1.5, 2.675, 3.0, 3.0, 4.0, 8.0])
        end_time = start_time + timedelta(hours=self.sometimes(hours, [0, -2, 24, 70]))
        return {
            "intervention_id": intervention_id,
            "subcontractor_id": self.biller(),
            "technician_id": self.sometimes(
                self.skewed([f"TECH{i}" for i in range(15)]), [None, ""]
            ),
            "intervention_type": self.sometimes(
                self.skewed(list(HOUR_RANGES_BY_TYPE)), [None, "REPAIR", "other"]
            ),
            "start_time": self.sometimes(
                start_time.isoformat(), [*EDGE_CASE_TIMESTAMPS, EXTREME_TIMESTAMPS[-1]]
            ),
            "end_time": self.sometimes(end_time.isoformat(), EDGE_CASE_TIMESTAMPS),
            "real_duration": self.sometimes(hours, EDGE_CASE_NUMBERS),
            "location": self.sometimes(
                self.skewed(["Orléans", "Lyon"]), [None, "LYON", 'Lyon, "porte" 3\\']
            ),
            "status": self.sometimes(
                self.skewed(["re_iterated", "completed", "failed"]), [None, "FAILED"]
            ),
        }

    def invoice(self) -> dict:
        job = self.skewed(self.jobs)
        issued_at = self.moment()
        is_hot_key = job is self.jobs[0]
        subcontractor_id = self.sometimes(
            job["subcontractor_id"],
            BILLERS[:45] if is_hot_key else BILLERS,
            0.9 if is_hot_key else 0.1,
        )
        hours = self.random.choice([1.5, 3.0, 3.0, 4.0])
        contract_rate = self.random.choice([35.05, 50.0])
        is_high_risk = subcontractor_id in (None, *BILLERS[10:18]) or (
            subcontractor_id in BILLERS[:3] and issued_at.month > 2
        )
        hours_factor = self.sometimes(
            self.sometimes(1, [0.5, 1.1, 1.15, 9]),
            [1.5, 2],
            0.6 if is_high_risk else 0.05,
        )
        rate_factor = self.sometimes(
            self.sometimes(1, [1.05, 1.1]), [1.4], 0.4 if is_high_risk else 0.05
        )
        billed_hours = round(hours * hours_factor, 2)
        applied_rate = round(
            contract_rate
            * (1.08 if subcontractor_id in BILLERS[3:10] else rate_factor),
            2,
        )
        anomaly_type = (
            "overbilling"
            if billed_hours > hours * 1.2
            else "wrong_rate" if applied_rate > contract_rate * 1.2 else None
        )
        numeric_fields = {
            "billed_amount": round(
                billed_hours * applied_rate + self.sometimes(0, [0.01, 25]), 2
            ),
            "expected_amount": round(hours * contract_rate, 2),
            "billed_duration": billed_hours,
            "real_duration": hours,
            "rate_applied": applied_rate,
            "contract_rate": contract_rate,
        }
        return {
            "invoice_id": self.sometimes(
                f"INV{self.random.randrange(2500)}", [None, "", "inv1", "INV7", "INVé"]
            ),
            "intervention_id": self.sometimes(job["intervention_id"], EDGE_CASE_JOBS),
            "subcontractor_id": subcontractor_id,
            **{
                name: self.sometimes(value, EDGE_CASE_NUMBERS, 0.02)
                for name, value in numeric_fields.items()
            },
            "billing_date": self.sometimes(
                issued_at.isoformat(), EDGE_CASE_TIMESTAMPS + EXTREME_TIMESTAMPS
            ),
            "anomaly_type": self.sometimes(
                anomaly_type, [None, "duplicate", "overbilling", "", "Duplicate"]
            ),
        }

    def payload(self, row: dict) -> bytes | None:
        fields = list(row.items())
        name, value = self.random.choice(fields)
        wrong_type_values = (
            ["4.0", "", True, 4, [1], {"hours": 1}]
            if isinstance(value, float)
            else [12345]
        )
        mutations = [{name: wrong_value} for wrong_value in wrong_type_values] + [
            {name.upper(): value, "a/b~c é": {"tags": ["x"]}}
        ]
        self.random.shuffle(fields)
        record = {
            **dict(fields[self.sometimes(0, [1]) :]),
            **self.sometimes({}, mutations, 0.12),
        }
        json_bytes = json.dumps(
            record,
            ensure_ascii=self.random.random() < 0.5,
            indent=self.sometimes(None, [1]),
        ).encode()
        return self.sometimes(
            json_bytes,
            [
                *UNDECODABLE_PAYLOADS,
                json_bytes[: self.random.randrange(len(json_bytes))],
                b"[" + json_bytes + b"]",
            ],
        )

    def messages(self, rows: list[dict]) -> list[dict]:
        offsets = {0: 2**33 - 100, 1: 0, 7: 4090}
        messages = []
        day_offsets = [0, 7, 10, 12, 14, 21, 30]
        for i, row in enumerate(rows):
            partition = self.skewed(list(offsets))
            offsets[partition] += self.sometimes(1, [2, 3, 5000], 0.02)
            received_at = datetime(2025, 3, 30, 2) + timedelta(
                days=day_offsets[
                    max(i - self.sometimes(0, [30]), 0) * len(day_offsets) // len(rows)
                ],
                minutes=5 * self.random.randrange(60),
                microseconds=self.sometimes(0, [1]),
            )
            position = {"msg_partition": partition, "msg_offset": offsets[partition]}
            messages.append(
                {**position, "received_at": received_at, "value": self.payload(row)}
            )
        return messages
