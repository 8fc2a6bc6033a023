"""DuckDB SQL equivalents of the ``audits`` results, computed from the input tables."""

from fieldtally.functions.terms_sql import ALL_INVOICES, INVOICE_MESSAGES
from fieldtally.plans.duplicates_sql import duplicates_sql
from fieldtally.plans.kpis_sql import kpis_sql

HIGH_RISK_SENDERS_SQL = f"""
SELECT subcontractor_id, total_invoices, anomaly_count, avg_anomaly_score
FROM ({kpis_sql(INVOICE_MESSAGES)}) WHERE avg_anomaly_score >= 0.5
"""

ALL_TIME_DUPLICATES_SQL = f"""
SELECT *, TIMESTAMP '2025-05-01 02:00:00' AS batch_timestamp FROM ({duplicates_sql(ALL_INVOICES)})
"""
