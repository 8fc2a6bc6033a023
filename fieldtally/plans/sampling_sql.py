"""DuckDB SQL equivalents of the ``sampling`` plans, run against the input tables."""

from fieldtally.functions.terms_sql import cents

MONETARY_UNIT_SAMPLE_SQL = f"""
WITH amounts AS (
    SELECT invoice_id, max({cents("billed_amount")}) AS billed_cents FROM invoices
    WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING billed_cents > 0),
laid_out AS (
    SELECT *, (sum(billed_cents) OVER (ORDER BY invoice_id) - billed_cents)::BIGINT AS cents_before FROM amounts),
points AS (SELECT (2 * range + 1) * (SELECT sum(billed_cents) FROM amounts) // 400 AS cent FROM range(200))
SELECT invoice_id, billed_cents, cents_before, count(*) AS hits
FROM laid_out JOIN points ON cent >= cents_before AND cent < cents_before + billed_cents GROUP BY ALL
"""
