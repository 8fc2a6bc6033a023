"""DuckDB SQL equivalents of the ``risk`` plans, run against the input tables."""

from fieldtally.functions.terms_sql import BILLED_AT, FLAGGED, JOBS, SCORE

_DAYS = f"""(
    SELECT subcontractor_id, {BILLED_AT}::DATE AS billing_day, count(*) AS n,
           count(*) FILTER ({FLAGGED}) AS flagged, sum({SCORE}) AS score
    FROM invoices WHERE subcontractor_id IS NOT NULL AND billing_day IS NOT NULL GROUP BY ALL)"""

ROLLING_RISK_SQL = f"""
SELECT subcontractor_id, today.billing_day, today.n AS day_records, sum(recent.n)::BIGINT AS window_records,
       sum(recent.score) / sum(recent.n) AS window_score, sum(recent.score) / sum(recent.n) >= 0.5 AS high_risk
FROM {_DAYS} today JOIN {_DAYS} recent USING (subcontractor_id)
WHERE today.billing_day - recent.billing_day BETWEEN 0 AND 29 GROUP BY ALL
"""

CHANGE_POINTS_SQL = f"""
WITH splits AS (
    SELECT subcontractor_id, split.billing_day AS change_day,
           sum(d.n) FILTER (d.billing_day < split.billing_day)::BIGINT AS records_before,
           sum(d.flagged) FILTER (d.billing_day < split.billing_day)::BIGINT AS flagged_before,
           sum(d.n) FILTER (d.billing_day >= split.billing_day)::BIGINT AS records_after,
           sum(d.flagged) FILTER (d.billing_day >= split.billing_day)::BIGINT AS flagged_after
    FROM {_DAYS} split JOIN {_DAYS} d USING (subcontractor_id) GROUP BY ALL),
strongest AS (
    SELECT *, flagged_after * records_before - flagged_before * records_after AS strength
    FROM splits WHERE records_before >= 10 AND records_after >= 10
    QUALIFY row_number() OVER (PARTITION BY subcontractor_id ORDER BY strength DESC, change_day) = 1)
SELECT * EXCLUDE (strength) FROM strongest WHERE 10 * strength >= 3 * records_before * records_after
"""

SMOOTHED_SHARES_SQL = f"""
WITH billers AS (
    SELECT subcontractor_id, count(*) AS records, count(*) FILTER ({FLAGGED}) AS anomaly_count,
           anomaly_count / records AS share
    FROM invoices WHERE subcontractor_id IS NOT NULL GROUP BY subcontractor_id),
fitted AS (
    SELECT *, avg(share) OVER () AS m, var_pop(share) OVER () AS v, count(DISTINCT share) OVER () AS kinds
    FROM billers)
SELECT subcontractor_id, records, anomaly_count,
       if(kinds > 1, greatest(m * (1 - m) / v - 1, 0.1), 0.1) AS prior_weight,
       (anomaly_count + prior_weight * m) / (records + prior_weight) AS smoothed_share
FROM fitted
"""

RISK_PATTERNS_SQL = f"""
WITH bills AS (
    SELECT i.subcontractor_id, technician_id, location, intervention_type, status, flagged
    FROM (SELECT *, {FLAGGED} AS flagged FROM invoices) i JOIN {JOBS} USING (intervention_id)),
patterns AS (
    SELECT subcontractor_id, technician_id, location, intervention_type, status, count(*) AS records,
           count(*) FILTER (flagged) AS anomaly_count,
           5 - bit_count(grouping(subcontractor_id, technician_id, location, intervention_type, status)) AS size
    FROM bills GROUP BY CUBE (subcontractor_id, technician_id, location, intervention_type, status))
SELECT * EXCLUDE (size),
       anomaly_count * (SELECT count(*) FROM bills) / (records * (SELECT count(*) FROM bills WHERE flagged))
           AS lift
FROM patterns
WHERE size BETWEEN 1 AND 3 AND anomaly_count >= 10 AND lift >= 2
  AND size = list_count([subcontractor_id, technician_id, location, intervention_type, status])
"""
