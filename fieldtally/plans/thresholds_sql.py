"""DuckDB SQL equivalents of the ``thresholds`` plans, run against the input tables."""

from fieldtally.functions.terms_sql import OVERBILLING, WRONG_RATE, cents, positive
from fieldtally.schemas import HOURS_AND_RATES

THRESHOLD_SWEEP_SQL = f"""
WITH pairs AS (
    SELECT hours_percent, unnest([100, 105, 110, 115, 120]) AS rate_percent
    FROM (SELECT unnest([100, 105, 110, 115, 120, 130, 150]) AS hours_percent)),
tried AS (
    SELECT *, {cents("billed_amount")} AS cents, unnest((SELECT list(pairs) FROM pairs), recursive := true)
    FROM invoices),
scored AS (
    SELECT *, ((billed_duration > real_duration * (hours_percent / 100)) IS TRUE)::INT / 2
              + ((rate_applied > contract_rate * (rate_percent / 100)) IS TRUE)::INT / 2 AS score
    FROM tried),
billers AS (
    SELECT hours_percent, rate_percent, subcontractor_id, count(*) FILTER (score > 0) AS anomalies,
           sum(cents) FILTER (score > 0) AS cents, avg(score) AS mean_score
    FROM scored GROUP BY ALL)
SELECT hours_percent, rate_percent, coalesce(sum(anomalies), 0)::BIGINT AS anomaly_count,
       coalesce(sum(cents), 0)::BIGINT AS flagged_cents, count(*) FILTER (mean_score >= 0.5) AS high_risk_count
FROM pairs LEFT JOIN billers USING (hours_percent, rate_percent) GROUP BY ALL
"""

NEAR_THRESHOLD_BILLERS_SQL = f"""
WITH taken AS (
    SELECT subcontractor_id,
           (billed_duration > real_duration * 1.10::DOUBLE AND NOT {OVERBILLING})
           OR (rate_applied > contract_rate * 1.05::DOUBLE AND NOT {WRONG_RATE}) AS near
    FROM invoices WHERE subcontractor_id IS NOT NULL AND {positive(*HOURS_AND_RATES)}),
billers AS (
    SELECT subcontractor_id, count(*) AS records, count(*) FILTER (near) AS near_records,
           (SELECT avg(near::INT) FROM taken) AS p
    FROM taken GROUP BY subcontractor_id)
SELECT * EXCLUDE (p), (near_records - records * p) / sqrt(records * p * (1 - p)) AS z_score
FROM billers WHERE p > 0 AND p < 1 AND records >= 20 AND z_score >= 3
"""

LABEL_AGREEMENT_SQL = f"""
WITH verdicts AS (
    UNPIVOT (
        SELECT coalesce(anomaly_type, '') AS label, {OVERBILLING} IS TRUE AS overbilling,
               {WRONG_RATE} IS TRUE AS wrong_rate,
               count(invoice_id) OVER (PARTITION BY intervention_id) > 1 AS duplicate
        FROM invoices)
    ON overbilling, wrong_rate, duplicate INTO NAME detector VALUE fired)
SELECT detector, count(*) FILTER (fired AND label = detector) AS true_positives,
       count(*) FILTER (fired AND label <> detector) AS false_positives,
       count(*) FILTER (NOT fired AND label = detector) AS false_negatives,
       count(*) FILTER (NOT fired AND label <> detector) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS rule_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS rule_recall
FROM (SELECT unnest(['overbilling', 'wrong_rate', 'duplicate']) AS detector)
LEFT JOIN verdicts USING (detector) GROUP BY detector
"""

BEST_THRESHOLDS_SQL = f"""
WITH ratios AS (
    SELECT 'overbilling' AS rule_name, billed_duration / real_duration AS threshold, anomaly_type
    FROM invoices WHERE {positive("billed_duration", "real_duration")}
    UNION ALL
    SELECT 'wrong_rate', rate_applied / contract_rate, anomaly_type
    FROM invoices WHERE {positive("rate_applied", "contract_rate")}),
counted AS (
    SELECT DISTINCT rule_name, threshold, count(*) OVER at_least AS selected_rows,
           count(*) FILTER (anomaly_type = rule_name) OVER (PARTITION BY rule_name) AS positive_rows,
           count(*) FILTER (anomaly_type = rule_name) OVER at_least AS true_positives
    FROM ratios WINDOW at_least AS (PARTITION BY rule_name ORDER BY threshold DESC))
SELECT *, 2 * true_positives / (selected_rows + positive_rows) AS f1 FROM counted WHERE positive_rows > 0
QUALIFY row_number() OVER (PARTITION BY rule_name ORDER BY f1 DESC, threshold DESC) = 1
"""
