"""DuckDB SQL fragments for the library's shared definitions, used to build the ``*_sql`` modules."""

from pyspark.sql.types import StructType

from fieldtally.schemas import INTERVENTION, INVOICE, DOUBLE, double_field_names

OVERBILLING = "(billed_duration > real_duration * 1.15::DOUBLE)"
WRONG_RATE = "(rate_applied > contract_rate * 1.10::DOUBLE)"
FLAGGED = f"coalesce({OVERBILLING} OR {WRONG_RATE}, false)"
SCORE = f"(0.5::DOUBLE * (({OVERBILLING} IS TRUE)::INT + ({WRONG_RATE} IS TRUE)::INT))"
FLAGS_AND_SCORE = f"{OVERBILLING} AS is_overbilling, {WRONG_RATE} AS is_wrong_rate, {SCORE} AS anomaly_score"

INVOICE_FIELDS = ", ".join(INVOICE.names)
INVOICE_ORDER = ", ".join(f"{name} NULLS FIRST" for name in INVOICE.names)
JOB_FIELDS = ", ".join(INTERVENTION.names)
JOBS = "(SELECT DISTINCT * FROM interventions)"


def valid_numbers_sql(*exprs: str) -> str:
    """Build a predicate checking that all values are non-null and within the valid range."""
    return (
        "("
        + " AND ".join(f"coalesce(abs({expr}) < 1e7, false)" for expr in exprs)
        + ")"
    )


def positive(*exprs: str) -> str:
    """Build a predicate checking that all values are valid numbers greater than zero."""
    return (
        "("
        + " AND ".join(
            f"coalesce({expr} > 0 AND {expr} < 1e7, false)" for expr in exprs
        )
        + ")"
    )


def _round_two_decimals(expr: str) -> str:
    return f"CASE WHEN {valid_numbers_sql(expr)} THEN round({expr}::VARCHAR::DECIMAL(38, 25), 2) END"


def cents(expr: str) -> str:
    """Build SQL that converts a valid number to integer cents, rounding from its decimal string."""
    return f"({_round_two_decimals(expr)} * 100)::BIGINT"


def price(hours: str, rate: str) -> str:
    """Build SQL that multiplies hours by rate, rounded to the nearest cent."""
    return f"round({_round_two_decimals(hours)} * {_round_two_decimals(rate)}, 2)::VARCHAR::DOUBLE"


def parse_timestamp(expr: str) -> str:
    """Build SQL that parses an ISO timestamp string, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    is_valid_format = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"(CASE WHEN {is_valid_format} THEN try_cast({expr} AS TIMESTAMP) END)"


def parse_date(expr: str) -> str:
    """Build SQL that parses an ISO date string, yielding null if it is invalid."""
    is_valid_format = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"(CASE WHEN {is_valid_format} THEN try_cast({expr} AS DATE) END)"


def format_iso_timestamp(timestamp: str) -> str:
    """Build SQL that formats a timestamp as an ISO string, omitting fractional seconds if zero."""
    return f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def json_objects(table: str) -> str:
    """Build a subquery that adds ``payload``: the message value as text if it is a JSON object, otherwise null."""
    return f"""(
        SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^[[:space:]]*[{{]') THEN text END AS payload
        FROM (SELECT *, decode(value, 'replace') AS text FROM {table}))"""


def _decode_messages_sql(table: str, schema: StructType) -> str:
    fields = [
        (
            f"CASE WHEN json_type(payload, '{field.name}') IN {JSON_NUMBERS} "
            f"THEN try_cast(payload ->> '{field.name}' AS DOUBLE) END AS {field.name}"
            if field.dataType == DOUBLE
            else f"(payload ->> '{field.name}') AS {field.name}"
        )
        for field in schema
    ]
    return f"(SELECT msg_partition, msg_offset, received_at, {', '.join(fields)} FROM {json_objects(table)})"


JSON_NUMBERS = "('DOUBLE', 'BIGINT', 'UBIGINT')"
BILLED_AT = parse_timestamp("billing_date")
INVOICE_MESSAGES = _decode_messages_sql("invoice_messages", INVOICE)
JOB_MESSAGES = _decode_messages_sql("intervention_messages", INTERVENTION)
ALL_INVOICES = f"(SELECT {INVOICE_FIELDS} FROM invoices UNION ALL SELECT {INVOICE_FIELDS} FROM {INVOICE_MESSAGES})"

_WRONG_TYPE = " OR ".join(
    f"json_type(payload, '{name}') IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY')"
    for name in double_field_names(INVOICE)
)
INVOICE_DEFECT = f"""
    CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty' WHEN payload IS NULL THEN 'malformed'
         WHEN {_WRONG_TYPE} THEN 'wrong_type' END"""
