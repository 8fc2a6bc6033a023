"""DuckDB SQL equivalent of the ``settlement`` plan, run against the input tables."""

from fieldtally.functions.terms_sql import (
    BILLED_AT,
    FLAGGED,
    INVOICE_FIELDS,
    INVOICE_MESSAGES,
    INVOICE_ORDER,
    JOB_MESSAGES,
    cents,
    valid_numbers_sql,
)

_IDS = "invoice_id, intervention_id, subcontractor_id"
_FIRST_RUN = "if(received_at < TIMESTAMP '2025-04-16', 2, 3)"

PAYMENT_ENTRIES_SQL = f"""
WITH runs(run_no) AS (VALUES (1), (2), (3)),
bills AS (
    SELECT 1 AS since, {INVOICE_FIELDS} FROM invoices
    UNION ALL SELECT {_FIRST_RUN}, {INVOICE_FIELDS} FROM {INVOICE_MESSAGES}),
jobs AS (
    SELECT 1 AS since, intervention_id, subcontractor_id FROM interventions
    UNION ALL SELECT {_FIRST_RUN}, intervention_id, subcontractor_id FROM {JOB_MESSAGES}),
valid AS (
    SELECT *, {BILLED_AT} AS billed_at FROM bills b JOIN runs ON b.since <= run_no
    WHERE invoice_id IS NOT NULL AND {BILLED_AT} IS NOT NULL AND {valid_numbers_sql("billed_amount")}
      AND EXISTS (FROM jobs j WHERE j.since <= run_no AND j.intervention_id = b.intervention_id
                                AND j.subcontractor_id = b.subcontractor_id)),
standing AS (FROM valid QUALIFY billed_at = max(billed_at) OVER (PARTITION BY run_no, intervention_id, invoice_id)),
owed AS (
    SELECT run_no, {_IDS}, if({FLAGGED}, 0, {cents("billed_amount")}) AS cents FROM standing
    QUALIFY row_number() OVER (PARTITION BY run_no, intervention_id ORDER BY billed_at, {INVOICE_ORDER}) = 1),
accounts AS (SELECT unnest([1, 2, 3]) AS run_no, * FROM (SELECT DISTINCT {_IDS} FROM owed))
SELECT run_no, {_IDS}, coalesce(cents, 0) AS owed_cents,
       owed_cents - lag(owed_cents, 1, 0) OVER (PARTITION BY {_IDS} ORDER BY run_no) AS paid_cents
FROM accounts LEFT JOIN owed USING (run_no, {_IDS})
QUALIFY paid_cents <> 0
"""
