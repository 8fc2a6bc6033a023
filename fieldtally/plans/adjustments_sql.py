"""DuckDB SQL reference queries for ``adjustments``, run against the input tables."""

from fieldtally.functions.terms_sql import BILLED_AT, FLAGGED, cents, valid_numbers_sql

CORRECTIONS_SQL = f"""
WITH versions AS (
    SELECT invoice_id, intervention_id, subcontractor_id,
           struct_pack(billed_at := {BILLED_AT}, cents := {cents("billed_amount")}, flagged := {FLAGGED}) AS version
    FROM invoices WHERE (invoice_id || intervention_id || subcontractor_id) IS NOT NULL),
bills AS (
    SELECT invoice_id, intervention_id, subcontractor_id, min(version) AS issued, max(version) AS corrected
    FROM versions WHERE version.billed_at IS NOT NULL AND version.cents IS NOT NULL GROUP BY ALL)
SELECT invoice_id, intervention_id, subcontractor_id, issued.billed_at AS issued_at,
       corrected.billed_at AS corrected_at, issued.cents AS issued_cents, corrected.cents AS corrected_cents,
       CASE WHEN issued.flagged > corrected.flagged THEN 'cleared'
            WHEN issued.flagged < corrected.flagged THEN 'flagged' ELSE 'neutral' END AS effect
FROM bills WHERE corrected_at > issued_at
"""

CREDIT_NOTES_SQL = f"""
WITH entries AS (
    SELECT *, {cents("billed_amount")} AS cents FROM (SELECT DISTINCT * FROM invoices)
    WHERE (billed_amount < 0 OR (intervention_id || subcontractor_id) IS NOT NULL) AND {valid_numbers_sql("billed_amount")}
    QUALIFY invoice_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY intervention_id, subcontractor_id, invoice_id, billed_amount < 0
        ORDER BY {BILLED_AT} DESC NULLS LAST, billed_amount DESC)),
accounts AS (
    SELECT intervention_id, subcontractor_id, count(*) FILTER (billed_amount < 0) AS credit_notes,
           sum(greatest(-cents, 0))::BIGINT AS credited_cents, sum(greatest(cents, 0))::BIGINT AS charged_cents
    FROM entries GROUP BY ALL)
SELECT *, CASE WHEN charged_cents = 0 THEN 'nothing_charged' WHEN credited_cents < charged_cents THEN 'reduced'
               WHEN credited_cents = charged_cents THEN 'cancelled' ELSE 'over_credited' END AS finding
FROM accounts WHERE credit_notes > 0
"""
