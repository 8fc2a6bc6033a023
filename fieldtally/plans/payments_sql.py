"""DuckDB SQL equivalents of the ``payments`` queries, run against the input tables."""

from fieldtally.functions.terms_sql import (
    BILLED_AT,
    FLAGGED,
    INVOICE_FIELDS,
    INVOICE_ORDER,
    cents,
    valid_numbers_sql,
)

PAYMENT_DECISIONS_SQL = f"""
WITH checked AS (
    SELECT DISTINCT *, {BILLED_AT} AS billed_at,
           (invoice_id || intervention_id || subcontractor_id) IS NOT NULL AND {BILLED_AT} IS NOT NULL
               AND {valid_numbers_sql("billed_amount")} AS is_valid
    FROM invoices),
screened AS (
    SELECT *, CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN EXISTS (FROM checked later
                     WHERE later.is_valid AND later.invoice_id = c.invoice_id
                       AND later.intervention_id = c.intervention_id AND later.billed_at > c.billed_at)
            THEN 'superseded'
        WHEN NOT EXISTS (FROM interventions j
                         WHERE j.intervention_id = c.intervention_id AND j.subcontractor_id = c.subcontractor_id)
            THEN 'no_job' END AS refusal
    FROM checked c),
decided AS (
    SELECT {INVOICE_FIELDS}, CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN row_number() OVER (PARTITION BY intervention_id, refusal ORDER BY billed_at, {INVOICE_ORDER}) > 1
            THEN 'duplicate'
        WHEN {FLAGGED} THEN 'hold' ELSE 'pay' END AS decision
    FROM screened)
SELECT *, if(decision = 'pay', {cents("billed_amount")}, 0) AS payable_cents FROM decided
"""

_TOTALS = ", ".join(
    f"count(*) FILTER (outcome = '{outcome}') AS {outcome}_bills, "
    f"coalesce(sum(cents) FILTER (outcome = '{outcome}'), 0)::BIGINT AS {outcome}_cents"
    for outcome in ("paid", "held", "refused")
)

MONTHLY_STATEMENTS_SQL = f"""
SELECT subcontractor_id, strftime({BILLED_AT}, '%Y-%m') AS billing_month, {_TOTALS}
FROM (SELECT *, {cents("billed_amount")} AS cents,
             CASE decision WHEN 'pay' THEN 'paid' WHEN 'hold' THEN 'held' ELSE 'refused' END AS outcome
      FROM ({PAYMENT_DECISIONS_SQL}) WHERE decision <> 'superseded')
GROUP BY ALL
"""
