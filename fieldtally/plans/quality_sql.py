"""DuckDB SQL equivalent of the ``quality`` query, run against the input tables."""

from fieldtally.functions.terms_sql import BILLED_AT, valid_numbers_sql
from fieldtally.schemas import INVOICE, double_field_names

_NOT_POSITIVE = " OR ".join(
    f"({valid_numbers_sql(name)} AND {name} <= 0)"
    for name in double_field_names(INVOICE)
)

INVALID_INVOICES_SQL = f"""
SELECT *, concat_ws(',',
    CASE WHEN (regexp_full_match(invoice_id, 'INV[0-9]+') AND regexp_full_match(intervention_id, 'INT[0-9]+')
               AND regexp_full_match(subcontractor_id, 'SUB[0-9]+')) IS NOT TRUE THEN 'bad_id' END,
    CASE WHEN NOT {valid_numbers_sql(*double_field_names(INVOICE))} THEN 'bad_number' END,
    CASE WHEN {_NOT_POSITIVE} THEN 'not_positive' END,
    CASE WHEN {BILLED_AT} IS NULL THEN 'bad_date' END,
    CASE WHEN anomaly_type NOT IN ('overbilling', 'wrong_rate', 'duplicate') THEN 'bad_label' END) AS problems
FROM invoices WHERE problems <> ''
"""
