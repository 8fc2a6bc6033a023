"""DuckDB SQL equivalents of the ``lake_upkeep`` plans, run against the input tables."""

from fieldtally.functions.terms_sql import (
    BILLED_AT,
    FLAGGED,
    FLAGS_AND_SCORE,
    INVOICE_FIELDS,
)

SCORED_INVOICES_SQL = f"SELECT {INVOICE_FIELDS}, {FLAGS_AND_SCORE} FROM invoices"

# Assumes that each daily partition fits in a single file.
COMPACTED_DAYS_SQL = f"""
SELECT {BILLED_AT}::DATE AS billing_day, count(*) AS record_count,
       count(*) FILTER ({FLAGGED}) AS anomaly_count, sum(billed_amount) AS total_billed,
       1::BIGINT AS file_count
FROM invoices GROUP BY billing_day
"""
