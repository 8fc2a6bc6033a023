"""DuckDB SQL equivalents of the ``ledgers`` plans, run against the input tables."""

from fieldtally.functions.terms_sql import (
    ALL_INVOICES,
    BILLED_AT,
    INVOICE_ORDER,
    JOB_FIELDS,
    JOB_MESSAGES,
)

INVOICE_LEDGER_SQL = f"""
SELECT * FROM {ALL_INVOICES} WHERE invoice_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY {BILLED_AT} DESC NULLS LAST, {INVOICE_ORDER}) = 1
"""

JOB_REGISTER_SQL = f"""
WITH latest AS (
    SELECT {JOB_FIELDS} FROM {JOB_MESSAGES} WHERE intervention_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY intervention_id ORDER BY received_at DESC, msg_partition DESC, msg_offset DESC) = 1)
SELECT *, if(intervention_id IN (SELECT intervention_id FROM interventions), 'updated', 'inserted') AS outcome
FROM latest
UNION ALL
SELECT DISTINCT {JOB_FIELDS}, 'kept' FROM interventions ANTI JOIN latest USING (intervention_id)
"""
