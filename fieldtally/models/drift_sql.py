"""DuckDB SQL equivalent of ``drift``, run against the input tables."""

from fieldtally.functions.terms_sql import INVOICE_FIELDS, INVOICE_MESSAGES


def _feature_bins_sql(feature: str, log_base: float, value: str) -> str:
    return f"""SELECT '{feature}' AS feature, is_new,
        CASE WHEN x = 0 THEN 'zero' WHEN isnan(x) THEN 'nan'
             ELSE sign(x) || ' ' || floor(ln(abs(x)) / ln({log_base}::DOUBLE) + 0.5) END AS bin
        FROM (SELECT is_new, {value} AS x FROM both_sides)"""


DRIFT_SQL = f"""
WITH both_sides AS (
    SELECT false AS is_new, {INVOICE_FIELDS} FROM invoices
    UNION ALL SELECT true, {INVOICE_FIELDS} FROM {INVOICE_MESSAGES}),
binned AS (
    {_feature_bins_sql("hours_ratio", 1.05, "billed_duration / nullif(real_duration, 0)")}
    UNION ALL {_feature_bins_sql("rate_ratio", 1.05, "rate_applied / nullif(contract_rate, 0)")}
    UNION ALL {_feature_bins_sql("billed_amount", 1.25, "billed_amount")}
    UNION ALL {_feature_bins_sql("real_duration", 1.25, "real_duration")}
    UNION ALL {_feature_bins_sql("contract_rate", 1.1, "contract_rate")}),
counts AS (
    SELECT feature, bin, count(*) FILTER (NOT is_new) AS earlier, count(*) FILTER (is_new) AS later
    FROM binned GROUP BY ALL),
shares AS (
    SELECT *, (earlier + 0.5) / sum(earlier + 0.5) OVER alike AS p, (later + 0.5) / sum(later + 0.5) OVER alike AS q
    FROM counts WINDOW alike AS (PARTITION BY feature))
SELECT feature, sum(earlier)::BIGINT AS history_records, sum(later)::BIGINT AS new_records,
       CASE WHEN history_records > 0 AND new_records > 0 THEN sum((q - p) * ln(q / p)) END AS stability_index,
       stability_index >= 0.1 AS drifted
FROM shares GROUP BY feature
"""
