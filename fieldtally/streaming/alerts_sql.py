"""DuckDB SQL equivalents of the ``alerts`` results, computed from the input tables."""

from fieldtally.functions.terms_sql import INVOICE_MESSAGES, SCORE, valid_numbers_sql

CONTRACT_ALERTS_SQL = f"""
SELECT msg_partition, msg_offset, invoice_id, m.subcontractor_id, rate_applied, s.contract_rate AS rate_on_file,
       CASE WHEN s.subcontractor_id IS NULL THEN 'unknown_biller'
            WHEN NOT {valid_numbers_sql("s.contract_rate")} THEN 'no_rate'
            WHEN {valid_numbers_sql("rate_applied")} AND rate_applied > s.contract_rate * 1.10::DOUBLE
                THEN 'over_contract' END AS finding
FROM {INVOICE_MESSAGES} m LEFT JOIN subcontractors s ON m.subcontractor_id = s.subcontractor_id
WHERE m.subcontractor_id IS NOT NULL AND finding IS NOT NULL
"""

RISK_ALERTS_SQL = f"""
WITH windowed AS (
    SELECT subcontractor_id, {SCORE} AS score,
           time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {INVOICE_MESSAGES} WHERE subcontractor_id IS NOT NULL)
SELECT subcontractor_id, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS records,
       avg(score) AS avg_anomaly_score
FROM windowed GROUP BY ALL HAVING records >= 3 AND avg_anomaly_score >= 0.5
"""

DUPLICATE_ALERTS_SQL = f"""
WITH bills AS (
    SELECT DISTINCT intervention_id, invoice_id, NULL::TIMESTAMP AS first_seen FROM invoices
    UNION ALL
    SELECT intervention_id, invoice_id, min(received_at)
    FROM {INVOICE_MESSAGES} ANTI JOIN invoices USING (intervention_id, invoice_id) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY intervention_id ORDER BY first_seen NULLS FIRST, invoice_id) - 1
              AS earlier_bills
FROM bills WHERE intervention_id IS NOT NULL AND invoice_id IS NOT NULL
QUALIFY first_seen IS NOT NULL AND earlier_bills > 0
"""
