"""DuckDB SQL equivalents of the ``duplicates`` queries, run against the input tables."""

import string

from fieldtally.functions.terms_sql import BILLED_AT, INVOICE_FIELDS, valid_numbers_sql


def duplicates_sql(invoices: str) -> str:
    """Build the query that finds jobs billed more than once in the ``invoices`` relation."""
    return f"""
    SELECT intervention_id, count(invoice_id) AS invoice_count,
           coalesce(string_agg(DISTINCT subcontractor_id, ',' ORDER BY subcontractor_id), '')
               AS subcontractor_ids,
           sum(billed_amount) AS total_billed
    FROM {invoices} GROUP BY intervention_id HAVING count(invoice_id) > 1"""


def _within_one_edit(a: str, b: str) -> str:
    """Build an edit distance <= 1 predicate for two character lists; DuckDB's built-in counts bytes."""
    return f"""list_bool_or([
        {a}[:i - 1] = {b}[:i - 1]
        AND ({a}[i + 1:] = {b}[i + 1:] OR {a}[i + 1:] = {b}[i:] OR {a}[i:] = {b}[i + 1:])
        FOR i IN range(1, len({a}) + 2)])"""


DUPLICATE_CAUSES_SQL = f"""
SELECT intervention_id, n AS invoice_count, n - versions AS redelivered, versions - bills AS revised,
       bills - billers AS rebilled, billers - 1 AS other_billers
FROM (
    SELECT intervention_id, count(*) AS n, count(DISTINCT row({INVOICE_FIELDS})) AS versions,
           count(DISTINCT row(invoice_id, subcontractor_id)) AS bills,
           count(DISTINCT row(subcontractor_id)) AS billers
    FROM invoices WHERE invoice_id IS NOT NULL AND intervention_id IS NOT NULL GROUP BY ALL)
WHERE n > 1
"""

FUZZY_DUPLICATES_SQL = f"""
WITH bills AS (
    SELECT *, {BILLED_AT} AS billed_at, regexp_extract_all(
        translate(trim(intervention_id, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}'),
        '(?s).') AS characters
    FROM invoices WHERE {valid_numbers_sql("billed_amount")})
SELECT DISTINCT subcontractor_id, a.invoice_id AS invoice_a, b.invoice_id AS invoice_b,
       a.intervention_id AS intervention_a, b.intervention_id AS intervention_b, billed_amount
FROM bills a JOIN bills b USING (subcontractor_id, billed_amount)
WHERE a.invoice_id < b.invoice_id AND a.intervention_id <> b.intervention_id
  AND abs(epoch_us(a.billed_at) - epoch_us(b.billed_at)) <= 14 * 86400000000
  AND {_within_one_edit("a.characters", "b.characters")}
"""

DUPLICATE_CASES_SQL = """
WITH RECURSIVE bills AS (
    SELECT DISTINCT invoice_id, intervention_id FROM invoices
    WHERE invoice_id <> '' AND intervention_id IN (SELECT intervention_id FROM interventions)),
links AS (
    SELECT DISTINCT a.invoice_id, b.invoice_id AS other FROM bills a JOIN bills b USING (intervention_id)),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.invoice_id, links.other FROM reached JOIN links ON reached.other = links.invoice_id)
SELECT invoice_id, intervention_id, case_id, count(*) OVER same_case AS case_bills,
       count(DISTINCT intervention_id) OVER same_case AS case_jobs
FROM bills JOIN (SELECT invoice_id, min(other) AS case_id FROM reached GROUP BY ALL) USING (invoice_id)
WINDOW same_case AS (PARTITION BY case_id) QUALIFY case_bills > 1
"""
