"""DuckDB SQL equivalents of the ``reports`` queries, run against the input tables."""

from fieldtally.plans.duplicates_sql import duplicates_sql
from fieldtally.plans.kpis_sql import kpis_sql

_KPIS = f"({kpis_sql('invoices')})"
_DUPLICATES = f"({duplicates_sql('invoices')})"


def _sort_position_sql(measure: str, key: str = "subcontractor_id") -> str:
    return f"row_number() OVER (ORDER BY {measure} DESC NULLS FIRST, {key} NULLS FIRST) AS sort_position"


SCORE_RANKING_SQL = f"""
SELECT subcontractor_id, avg_anomaly_score, {_sort_position_sql("avg_anomaly_score")} FROM {_KPIS}
"""

BILLED_VS_EXPECTED_SQL = f"""
SELECT subcontractor_id, total_billed, total_expected, {_sort_position_sql("round(total_billed, 2)")} FROM {_KPIS}
"""

ANOMALY_BREAKDOWN_SQL = f"""
SELECT subcontractor_id, overbilling_count, wrong_rate_count, anomaly_count, {_sort_position_sql("anomaly_count")}
FROM {_KPIS}
"""

DUPLICATE_LISTING_SQL = f"SELECT *, {_sort_position_sql('invoice_count', 'intervention_id')} FROM {_DUPLICATES}"

INVOICE_TOTAL_SQL = f"SELECT sum(total_invoices)::BIGINT AS total FROM {_KPIS}"

HIGH_RISK_RANKING_SQL = f"""
SELECT subcontractor_id, total_invoices, anomaly_count, avg_anomaly_score, {_sort_position_sql("avg_anomaly_score")}
FROM {_KPIS} WHERE avg_anomaly_score >= 0.5
"""

PREVIEW_SQL = f"""
(SELECT 'subcontractor_kpis' AS table_name, subcontractor_id AS row_key, total_invoices AS invoice_count,
        total_billed
 FROM {_KPIS} ORDER BY row_key NULLS FIRST LIMIT 10)
UNION ALL
(SELECT 'duplicate_invoices', intervention_id, invoice_count, total_billed
 FROM {_DUPLICATES} ORDER BY intervention_id NULLS FIRST LIMIT 10)
"""
