"""DuckDB SQL equivalents of the ``kpis`` plans, run against the input tables."""

from fieldtally.functions.terms_sql import (
    ALL_INVOICES,
    BILLED_AT,
    FLAGGED,
    JOBS,
    OVERBILLING,
    SCORE,
    WRONG_RATE,
    cents,
)


def kpis_sql(invoices: str) -> str:
    """Build the query for per-subcontractor KPIs over the ``invoices`` relation."""
    return f"""
    SELECT subcontractor_id, count(invoice_id) AS total_invoices, sum(billed_amount) AS total_billed,
           sum(expected_amount) AS total_expected, avg({SCORE}) AS avg_anomaly_score,
           count(*) FILTER ({FLAGGED}) AS anomaly_count,
           count(*) FILTER ({OVERBILLING}) AS overbilling_count,
           count(*) FILTER ({WRONG_RATE}) AS wrong_rate_count
    FROM {invoices} GROUP BY subcontractor_id"""


RISK_TRANSITIONS_SQL = f"""
WITH earlier AS (SELECT subcontractor_id, avg({SCORE}) AS score, count(*) AS n FROM invoices GROUP BY ALL),
later AS (SELECT subcontractor_id, avg({SCORE}) AS score, count(*) AS n FROM {ALL_INVOICES} GROUP BY ALL)
SELECT later.subcontractor_id, earlier.score AS score_before, later.score AS score_after,
       later.n - coalesce(earlier.n, 0) AS new_records,
       CASE WHEN later.score < 0.5 THEN 'left' WHEN earlier.score >= 0.5 THEN 'stayed'
            ELSE 'entered' END AS movement
FROM later LEFT JOIN earlier ON later.subcontractor_id IS NOT DISTINCT FROM earlier.subcontractor_id
WHERE earlier.score >= 0.5 OR later.score >= 0.5
"""

KPI_CUBE_SQL = f"""
WITH bills AS (
    SELECT intervention_id, subcontractor_id, strftime({BILLED_AT}, '%Y-%m') AS billing_month,
           {FLAGGED} AS flagged, {cents("billed_amount")} AS cents
    FROM invoices)
SELECT grouping(zone, intervention_type, billing_month)::INT AS total_level, zone, intervention_type,
       billing_month, count(*) AS records, count(DISTINCT bills.subcontractor_id) AS billers,
       count(*) FILTER (flagged) AS anomaly_count, coalesce(sum(cents), 0)::BIGINT AS billed_cents
FROM bills LEFT JOIN subcontractors USING (subcontractor_id) LEFT JOIN {JOBS} USING (intervention_id)
GROUP BY CUBE (zone, intervention_type, billing_month) HAVING count(*) > 0
"""
