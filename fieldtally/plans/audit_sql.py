"""DuckDB SQL equivalents of the ``audit`` queries, run against the input tables."""

from fieldtally.plans.duplicates_sql import duplicates_sql
from fieldtally.plans.kpis_sql import kpis_sql

_BATCH_TIMESTAMP_SQL = "TIMESTAMP '2025-04-01 02:00:00' AS batch_timestamp"

PUBLISHED_KPIS_SQL = f"SELECT *, {_BATCH_TIMESTAMP_SQL} FROM ({kpis_sql('invoices')})"

PUBLISHED_DUPLICATES_SQL = (
    f"SELECT *, {_BATCH_TIMESTAMP_SQL} FROM ({duplicates_sql('invoices')})"
)


def audit_totals_sql(invoices: str) -> str:
    """Build the query that computes audit totals for the ``invoices`` relation."""
    return f"""
    WITH kpis AS ({kpis_sql(invoices)}), duplicates AS ({duplicates_sql(invoices)})
    SELECT (SELECT count(*) FROM {invoices}) AS records_found,
           (SELECT count(*) FROM kpis) AS kpi_rows,
           (SELECT count(*) FROM duplicates) AS duplicates_found,
           (SELECT coalesce(sum(total_invoices), 0)::BIGINT FROM kpis) AS total_invoices,
           (SELECT coalesce(sum(invoice_count), 0)::BIGINT FROM duplicates) AS duplicated_invoices,
           (SELECT coalesce(sum(anomaly_count), 0)::BIGINT FROM kpis) AS anomaly_count,
           (SELECT sum(total_billed) FROM kpis) AS total_billed,
           (SELECT sum(total_billed) FROM duplicates) AS duplicated_billed"""


AUDIT_TOTALS_SQL = audit_totals_sql("invoices")
