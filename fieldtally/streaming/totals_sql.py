"""DuckDB SQL equivalents of the ``totals`` queries, run against the input tables."""

from fieldtally.functions.terms_sql import BILLED_AT, FLAGGED, INVOICE_MESSAGES, cents
from fieldtally.plans.kpis_sql import kpis_sql

RUNNING_KPIS_SQL = kpis_sql(INVOICE_MESSAGES)

DAILY_TOTALS_SQL = f"""
SELECT {BILLED_AT}::DATE AS billing_day, zone, count(*) AS records, count(*) FILTER ({FLAGGED}) AS anomaly_count,
       count(*) FILTER (received_at > {BILLED_AT} + INTERVAL 24 HOUR) AS late_records,
       coalesce(sum({cents("billed_amount")}), 0)::BIGINT AS billed_cents
FROM {INVOICE_MESSAGES} LEFT JOIN (SELECT subcontractor_id, zone FROM subcontractors) USING (subcontractor_id)
WHERE billing_day IS NOT NULL GROUP BY ALL
"""
