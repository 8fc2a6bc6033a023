"""DuckDB SQL equivalents of the ``invoicing`` queries, run against the input tables."""

from fieldtally.functions.terms_sql import price

JOBS_WITH_CONTRACT_SQL = """
SELECT i.*, s.* EXCLUDE (subcontractor_id), s.subcontractor_id IS NOT NULL AS has_contract
FROM interventions i LEFT JOIN subcontractors s ON i.subcontractor_id = s.subcontractor_id
"""

PRICED_INVOICES_SQL = f"""
SELECT invoice_id, intervention_id, subcontractor_id,
       {price("billed_duration", "rate_applied")} AS priced_billed,
       {price("real_duration", "contract_rate")} AS priced_expected
FROM invoices
"""


def draft_fields_sql(billing_date: str) -> str:
    """Build the SELECT list of the eleven draft invoice fields for a job joined to its subcontractor."""
    return f"""
    CASE WHEN regexp_full_match(intervention_id, 'INT[0-9]+') THEN 'INV1' || intervention_id[4:]
         ELSE concat('INV2', array_to_string([
             printf('%03d', ('0x' || code)::INT) FOR code IN regexp_extract_all(hex(intervention_id), '..')
         ], '')) END AS invoice_id,
    intervention_id, subcontractor_id, {price("real_duration", "contract_rate")} AS billed_amount,
    {price("real_duration", "contract_rate")} AS expected_amount, real_duration AS billed_duration,
    real_duration, contract_rate AS rate_applied, contract_rate, {billing_date} AS billing_date,
    NULL::VARCHAR AS anomaly_type"""


DRAFT_INVOICES_SQL = f"""
SELECT DISTINCT {draft_fields_sql("'2025-04-01T00:00:00'")}
FROM interventions LEFT JOIN subcontractors USING (subcontractor_id)
"""
