"""DuckDB SQL equivalents of the ``overcharges`` queries, run against the input tables."""

from fieldtally.functions.terms_sql import (
    FLAGGED,
    JOBS,
    cents,
    positive,
    valid_numbers_sql,
)
from fieldtally.schemas import HOURS_AND_RATES

_OVERCHARGE = f"({cents('billed_amount')} - {cents('expected_amount')})"

INFLATED_TOTALS_SQL = f"""
SELECT subcontractor_id, count(*) AS checked_rows, count(*) FILTER (excess > 0.01) AS inflated_rows,
       count(*) FILTER (excess > 0.01 AND NOT {FLAGGED}) AS unflagged_rows,
       sum(excess) FILTER (excess > 0.01) AS excess_amount
FROM (SELECT *, billed_amount - billed_duration * rate_applied AS excess FROM invoices)
WHERE {valid_numbers_sql("billed_amount", "billed_duration", "rate_applied")}
GROUP BY subcontractor_id HAVING inflated_rows > 0
"""

OVERCHARGE_BREAKDOWN_SQL = f"""
WITH flagged AS (
    SELECT DISTINCT *, greatest(billed_duration - real_duration, 0) AS hours,
           greatest(rate_applied - contract_rate, 0) AS rate
    FROM invoices WHERE {FLAGGED} AND {positive(*HOURS_AND_RATES)})
SELECT subcontractor_id, count(*) AS flagged_bills, sum(hours * contract_rate) AS hours_excess,
       sum(rate * real_duration) AS rate_excess, sum(hours * rate) AS joint_excess,
       hours_excess + rate_excess + joint_excess AS total_excess
FROM flagged GROUP BY subcontractor_id
"""

LARGEST_OVERCHARGES_SQL = f"""
SELECT subcontractor_id,
       row_number() OVER (PARTITION BY subcontractor_id ORDER BY overcharge_cents DESC, invoice_id)::INT
           AS sort_position,
       invoice_id, overcharge_cents
FROM (SELECT subcontractor_id, invoice_id, max({_OVERCHARGE}) AS overcharge_cents FROM invoices GROUP BY ALL)
WHERE subcontractor_id IS NOT NULL AND invoice_id IS NOT NULL AND overcharge_cents > 0
QUALIFY sort_position <= 5
"""

OVERCHARGE_CONCENTRATION_SQL = f"""
WITH billers AS (
    SELECT subcontractor_id, sum({_OVERCHARGE})::BIGINT AS overcharge_cents
    FROM (SELECT DISTINCT * FROM invoices)
    WHERE subcontractor_id IS NOT NULL AND {_OVERCHARGE} > 0 GROUP BY ALL)
SELECT *, row_number() OVER ranked AS sort_position,
       sum(overcharge_cents) OVER ranked / sum(overcharge_cents) OVER () AS running_share
FROM billers WINDOW ranked AS (ORDER BY overcharge_cents DESC, subcontractor_id)
"""

PEER_OUTLIERS_SQL = f"""
WITH bills AS (
    SELECT invoice_id, intervention_id, invoices.subcontractor_id, intervention_type, zone,
           {cents("billed_amount")} AS billed_cents
    FROM invoices JOIN subcontractors USING (subcontractor_id) JOIN {JOBS} USING (intervention_id)
    WHERE {valid_numbers_sql("billed_amount")} AND intervention_type IS NOT NULL AND zone IS NOT NULL),
centred AS (
    SELECT *, quantile_disc(billed_cents, 0.5) OVER (PARTITION BY intervention_type, zone) AS median_cents
    FROM bills)
SELECT *, quantile_disc(abs(billed_cents - median_cents), 0.5) OVER (PARTITION BY intervention_type, zone)
              AS deviation_cents
FROM centred QUALIFY deviation_cents > 0 AND billed_cents - median_cents > 5 * deviation_cents
"""
