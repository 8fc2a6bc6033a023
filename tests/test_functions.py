"""Tests for column expressions, using edge cases and pure Python reference implementations."""

import json
import math
import random
import re
import unicodedata
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr

from fieldtally.functions.columns import floor_div, deterministic_uniform
from fieldtally.functions.numbers import (
    are_positive,
    are_valid_numbers,
    cents,
    round_to_integer,
    price,
)
from fieldtally.functions.payloads import decode, decode_with_defects, encode
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.functions.text import encode_as_digits, normalize_name, normalize_id
from fieldtally.functions.times import (
    from_micros,
    format_iso_timestamp,
    parse_date,
    parse_timestamp_micros,
    parse_timestamp,
)
from fieldtally.schemas import (
    HOURS_AND_RATES,
    INVOICE,
    MESSAGE,
    DOUBLE,
    STRING,
    make_schema,
)
from tests.odd_tables import (
    EXTREME_TIMESTAMPS,
    COMPANY_NAMES,
    EDGE_CASE_NUMBERS,
    EDGE_CASE_TIMESTAMPS,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    all_positive,
    is_valid_number,
    parse_payload,
    parse_time,
    collect_sorted_rows,
    read_table_rows,
)

# (billed hours, real hours, applied rate, contract rate, is_overbilling, is_wrong_rate, anomaly_score)
SCORING_CASES = [
    (4.0, 4.0, 50.0, 50.0, False, False, 0.0),
    (6.0, 4.0, 50.0, 50.0, True, False, 0.5),
    (4.0, 4.0, 70.0, 50.0, False, True, 0.5),
    (6.0, 4.0, 70.0, 50.0, True, True, 1.0),
    (4.6, 4.0, 55.0, 50.0, False, False, 0.0),
    (4.61, 4.0, 55.01, 50.0, True, True, 1.0),
    (3.45, 3.0, 50.0, 50.0, True, False, 0.5),
    (1.0, 4.0, 20.0, 50.0, False, False, 0.0),
    (1.0, 0.0, 50.0, 50.0, True, False, 0.5),
    (-4.0, -4.0, 50.0, 50.0, True, False, 0.5),
    (None, 4.0, 70.0, 50.0, None, True, 0.5),
    (None, 4.0, 50.0, 50.0, None, False, 0.0),
    (None, None, None, None, None, None, 0.0),
    (math.nan, 4.0, 50.0, math.nan, True, False, 0.5),
]


def create_text_df(spark, values):
    return make_df(
        spark, make_schema(text=STRING), *[{"text": value} for value in values]
    )


def messages(spark, payloads):
    return make_df(
        spark,
        MESSAGE,
        *[
            {"msg_offset": offset, "value": value}
            for offset, value in enumerate(payloads)
        ],
    )


def round_to_two_decimals(number):
    return Decimal(str(number)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_scoring_rules(spark):
    invoices_df = make_df(
        spark, INVOICE, *[dict(zip(HOURS_AND_RATES, case)) for case in SCORING_CASES]
    )
    assert_rows_equal(
        DEFAULT_THRESHOLDS.score(invoices_df.select(*HOURS_AND_RATES)), SCORING_CASES
    )


def test_rule_thresholds_are_configurable(spark):
    invoices_df = make_df(
        spark, INVOICE, dict(zip(HOURS_AND_RATES, (5.0, 4.0, 52.0, 50.0)))
    )
    scored_df = Rules(hours_factor=1.3, rate_factor=1.0).score(invoices_df)
    assert_rows_equal(
        scored_df.select("is_overbilling", "is_wrong_rate"), [(False, True)]
    )


def test_numeric_predicates_never_return_null(spark):
    numbers_df = make_df(
        spark, make_schema(n=DOUBLE), *[{"n": n} for n in EDGE_CASE_NUMBERS]
    )
    expected = [(n, is_valid_number(n), all_positive(n)) for n in EDGE_CASE_NUMBERS]
    assert_rows_equal(
        numbers_df.select("n", are_valid_numbers("n"), are_positive("n")), expected
    )


def test_cents_and_prices_match_decimal_arithmetic(spark):
    rng = random.Random(3)
    ties = [
        (2 * rng.randrange(-(10**digits), 10**digits) + 1) / 200
        for digits in range(1, 10)
        for _ in range(300)
    ]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    values = [*ties, *near_ties, *[round(tie, 2) for tie in ties], *EDGE_CASE_NUMBERS]
    pairs = list(enumerate(zip(values, rng.sample(values, len(values)))))
    rows = [{"id": str(n), "a": a, "b": b} for n, (a, b) in pairs]
    numbers_df = make_df(spark, make_schema(id=STRING, a=DOUBLE, b=DOUBLE), *rows)
    expected = [
        (
            str(n),
            int(round_to_two_decimals(a) * 100) if is_valid_number(a) else None,
            (
                float(
                    round_to_two_decimals(
                        round_to_two_decimals(a) * round_to_two_decimals(b)
                    )
                )
                if is_valid_number(a) and is_valid_number(b)
                else None
            ),
        )
        for n, (a, b) in pairs
    ]
    assert_rows_equal(
        numbers_df.select("id", cents("a"), price("a", "b")), expected, tolerance=0
    )


def test_round_to_integer_rounds_half_away_from_zero(spark):
    cases = [
        (0.49999999999999994, 0),
        (0.5, 1),
        (2.5, 3),
        (-2.5, -3),
        (-2.4, -2),
        (-0.0, 0),
        (None, None),
    ]
    numbers_df = make_df(spark, make_schema(n=DOUBLE), *[{"n": n} for n, _ in cases])
    assert_rows_equal(numbers_df.select("n", round_to_integer("n")), cases)


def test_timestamps_parse_strictly_and_round_trip(spark):
    values = [
        *EDGE_CASE_TIMESTAMPS,
        *EXTREME_TIMESTAMPS,
        "2025-03-30T02:30:00",
        "2025-10-26T02:30:00.000100",
        "2024-02-29T00:00:00.0",
    ]
    values += [
        "2025-01-01T23:59:60",
        " 2025-01-01T00:00:00",
        "٢٠٢٥-01-01T00:00:00",
        "2025-01-01T00:00:00.",
    ]
    parsed_df = create_text_df(spark, values).select(
        "text", parse_timestamp("text"), parse_timestamp_micros("text").alias("micros")
    )
    expected = [
        (
            text,
            ts,
            ts and (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            ts and ts.isoformat(),
        )
        for text, ts in zip(values, map(parse_time, values))
    ]
    assert_rows_equal(
        parsed_df.withColumn("again", format_iso_timestamp(from_micros("micros"))),
        expected,
    )


def test_parse_date_returns_null_for_invalid_dates(spark):
    dates_df = create_text_df(
        spark,
        [
            "2024-02-29",
            "2025-02-29",
            "2025-1-05",
            "2025-01-05T00:00:00",
            "0000-01-01",
            "2025",
            None,
        ],
    )
    assert_rows_equal(
        dates_df.filter(parse_date("text").isNotNull()), [("2024-02-29",)]
    )


def test_floor_div_rounds_toward_negative_infinity(spark):
    assert_rows_equal(
        spark.range(-7, 8).select("id", floor_div("id", 3)),
        [(n, n // 3) for n in range(-7, 8)],
    )


def test_deterministic_samples_are_uniform_and_uncorrelated(spark):
    samples_df = spark.range(20_000).select(
        deterministic_uniform(1, "a", "id").alias("a"),
        deterministic_uniform(1, "b", "id").alias("b"),
    )
    minimum, maximum, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert (
        0 <= minimum < 0.001
        and 0.999 < maximum < 1
        and abs(mean - 0.5) < 0.01
        and abs(correlation) < 0.03
    )


def test_normalize_name_matches_nfd_reference_for_all_characters(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    names = [
        "".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    names += [name for name in COMPANY_NAMES if name]
    expected = [
        (name, re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", name).lower()))
        for name in names
    ]
    assert_rows_equal(
        create_text_df(spark, names).select("text", normalize_name("text")), expected
    )


def test_normalize_id_only_trims_spaces_and_uppercases_ascii(spark):
    assert_rows_equal(
        create_text_df(spark, ["  int 7é\t", "ß"]).select(normalize_id("text")),
        [("INT 7é\t",), ("ß",)],
    )


def test_encode_as_digits_uses_three_digits_per_utf8_byte(spark):
    assert_rows_equal(
        create_text_df(spark, ["", "1", "é\n"]).select(encode_as_digits("text")),
        [("",), ("049",), ("195169010",)],
    )


def test_decode_matches_python_json_parser(spark, odd_dir):
    record = {
        "invoice_id": 'é"\\',
        "origin": {"tags": [1]},
        "billed_amount": "x",
        "real_duration": 1.5,
    }
    full_payload = json.dumps(record).encode()
    payloads = [full_payload[:end] for end in range(len(full_payload) + 1)]
    payloads += [row["value"] for row in read_table_rows(odd_dir, "invoice_messages")]
    expected = [
        (offset, *parse_payload(value, INVOICE).values())
        for offset, value in enumerate(payloads)
    ]
    assert_rows_equal(
        decode(messages(spark, payloads), INVOICE).select("msg_offset", *INVOICE.names),
        expected,
    )

    projected_df = decode(messages(spark, payloads), INVOICE, only=["invoice_id"])
    assert_rows_equal(
        projected_df.select("msg_offset", "invoice_id"), [row[:2] for row in expected]
    )


def test_decode_with_defects_classifies_invalid_payloads(spark):
    # Synthetic payloads, most of them intentionally invalid.
    defects = {
        None: "empty",
        b"": "empty",
        b" \n": "malformed",
        b"null": "malformed",
        b"[{}]": "malformed",
        b'{"billed_amount": "4.0"': "malformed",
        b'{"billed_amount": "4.0"}': "wrong_type",
        b'{"billed_amount": NaN, "rate_applied": true}': "wrong_type",
        b'{"billed_amount": NaN, "rate_applied": null, "invoice_id": 7, "_rejected_text": "x"}': None,
        b"{}": None,
    }
    assert_rows_equal(
        decode_with_defects(messages(spark, defects), INVOICE).select(
            "value", "defect"
        ),
        defects.items(),
    )


def test_encode_decode_round_trip(spark, odd_dir):
    invoices_df = make_df(
        spark,
        INVOICE,
        *read_table_rows(odd_dir, "invoices"),
        {"invoice_id": ',"billed_amount":"NaN"'},
    )
    assert_rows_equal(
        decode(invoices_df.select(encode(INVOICE).alias("value")), INVOICE),
        collect_sorted_rows(invoices_df),
        tolerance=0,
    )
