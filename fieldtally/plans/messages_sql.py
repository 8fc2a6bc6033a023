"""DuckDB SQL equivalents of the ``messages`` plans, run against the input tables."""

from fieldtally.functions.terms_sql import (
    BILLED_AT,
    INVOICE_DEFECT,
    INVOICE_MESSAGES,
    JSON_NUMBERS,
    json_objects,
)
from fieldtally.schemas import INTERVENTION, INVOICE

_ALL_MESSAGES = f"""(
    SELECT 'invoices' AS topic, {INVOICE.names} AS declared_names, * FROM invoice_messages
    UNION ALL
    SELECT 'interventions', {INTERVENTION.names}, * FROM intervention_messages)"""

DECODED_MESSAGES_SQL = f"""
SELECT * FROM {INVOICE_MESSAGES}
JOIN (SELECT msg_partition, msg_offset, {INVOICE_DEFECT} AS defect FROM {json_objects("invoice_messages")})
USING (msg_partition, msg_offset)
"""

PAYLOAD_PROFILE_SQL = f"""
WITH keys AS (SELECT *, unnest(json_keys(payload)) AS field_name FROM {json_objects(_ALL_MESSAGES)}),
typed AS (
    SELECT *, json_type(payload, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind FROM keys)
SELECT topic, field_name,
       CASE WHEN kind IN {JSON_NUMBERS} THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       list_contains(declared_names, field_name) AS declared, count(*) AS messages,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM typed GROUP BY ALL
"""

OFFSET_GAPS_SQL = f"""
SELECT topic, msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER in_order - 1 AS missing_count,
       received_at AS resumed_at
FROM {_ALL_MESSAGES}
WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset) QUALIFY missing_count > 0
"""

DELIVERY_LAG_SQL = f"""
WITH lags AS (
    SELECT {BILLED_AT}::DATE AS billing_day, epoch_us(received_at) - epoch_us({BILLED_AT}) AS micros,
           micros // 1000000 - (micros % 1000000 < 0)::INT AS lag
    FROM {INVOICE_MESSAGES}),
sorted AS (
    SELECT billing_day, count(*) AS messages, count(*) FILTER (lag < 0) AS postdated,
           count(*) FILTER (micros > 86400000000) AS over_a_day, list(lag ORDER BY lag) AS lags
    FROM lags WHERE lag IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (lags), lags[(messages * 50 + 99) // 100] AS p50_seconds,
       lags[(messages * 90 + 99) // 100] AS p90_seconds, lags[(messages * 99 + 99) // 100] AS p99_seconds,
       lags[messages] AS max_seconds
FROM sorted
"""
