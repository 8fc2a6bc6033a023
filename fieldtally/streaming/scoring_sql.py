"""DuckDB SQL equivalents of the ``scoring`` results, computed from the input tables."""

from fieldtally.functions.terms_sql import (
    FLAGS_AND_SCORE,
    INVOICE_DEFECT,
    INVOICE_FIELDS,
    INVOICE_MESSAGES,
    json_objects,
)
from fieldtally.schemas import INVOICE_IDS

SCORED_MESSAGES_SQL = (
    f"SELECT {INVOICE_FIELDS}, {FLAGS_AND_SCORE} FROM {INVOICE_MESSAGES}"
)

DISTINCT_SCORED_MESSAGES_SQL = (
    f"SELECT DISTINCT * FROM ({SCORED_MESSAGES_SQL}) WHERE invoice_id IS NOT NULL"
)

_MISSING_ID = " OR ".join(f"(payload ->> '{name}') IS NULL" for name in INVOICE_IDS)

QUARANTINED_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, received_at,
       coalesce({INVOICE_DEFECT}, CASE WHEN {_MISSING_ID} THEN 'missing_id' END) AS reason,
       coalesce(octet_length(value), 0) AS payload_bytes
FROM {json_objects("invoice_messages")} WHERE reason IS NOT NULL
"""

HISTORY_AND_ACCEPTED_SQL = f"""
SELECT NULL::BIGINT AS msg_partition, NULL::BIGINT AS msg_offset, {INVOICE_FIELDS}, {FLAGS_AND_SCORE} FROM invoices
UNION ALL
SELECT msg_partition, msg_offset, {INVOICE_FIELDS}, {FLAGS_AND_SCORE}
FROM {INVOICE_MESSAGES} ANTI JOIN ({QUARANTINED_MESSAGES_SQL}) USING (msg_partition, msg_offset)
"""
