"""DuckDB SQL equivalents of the ``rates`` queries, run against the input tables."""

from fieldtally.functions.terms_sql import (
    FLAGGED,
    JOBS,
    SCORE,
    WRONG_RATE,
    parse_date,
    parse_timestamp,
    valid_numbers_sql,
)

_VERSIONS = f"""(
    SELECT subcontractor_id, {parse_date("contract_start_date")} AS valid_from, contract_rate AS rate
    FROM (FROM subcontractors UNION ALL BY NAME FROM contract_renewals)
    WHERE subcontractor_id IS NOT NULL AND valid_from IS NOT NULL AND {valid_numbers_sql("contract_rate")}
    QUALIFY row_number() OVER (
        PARTITION BY subcontractor_id, valid_from ORDER BY renewal_id DESC NULLS LAST) = 1)"""

RATE_PERIODS_SQL = f"""
WITH changes AS (
    SELECT * FROM {_VERSIONS}
    QUALIFY rate IS DISTINCT FROM lag(rate) OVER (PARTITION BY subcontractor_id ORDER BY valid_from))
SELECT subcontractor_id, valid_from,
       lead(valid_from) OVER (PARTITION BY subcontractor_id ORDER BY valid_from) AS valid_to,
       rate AS contract_rate
FROM changes
"""

_RATED_INVOICES = f"""(
    SELECT *, (SELECT arg_max(rate, valid_from) FROM {_VERSIONS} v
               WHERE v.subcontractor_id = dated.subcontractor_id AND valid_from <= work_date) AS rate_in_force
    FROM (SELECT i.*, {parse_timestamp("j.start_time")}::DATE AS work_date,
                 CASE WHEN {valid_numbers_sql("j.real_duration")} THEN j.real_duration END AS job_hours
          FROM invoices i LEFT JOIN {JOBS} j USING (intervention_id)) dated)"""

RATE_AUDIT_SQL = f"""
SELECT invoice_id, intervention_id, subcontractor_id, work_date, rate_applied, rate_in_force,
       {WRONG_RATE} IS TRUE AS caught_by_rule
FROM {_RATED_INVOICES} WHERE {valid_numbers_sql("rate_applied")} AND rate_applied > rate_in_force * 1.10::DOUBLE
"""

VERIFIED_SCORES_SQL = f"""
WITH corrected AS (
    SELECT * REPLACE (coalesce(job_hours, real_duration) AS real_duration,
                      coalesce(rate_in_force, contract_rate) AS contract_rate)
    FROM (SELECT *, {SCORE} AS stated FROM {_RATED_INVOICES}))
SELECT subcontractor_id, count(*) AS records, count(job_hours + rate_in_force) AS verified_records,
       avg(stated) AS stated_score, avg({SCORE}) AS verified_score,
       count(*) FILTER (stated = 0 AND {FLAGGED}) AS hidden_anomalies,
       count(*) FILTER (stated > 0 AND NOT {FLAGGED}) AS false_alarms
FROM corrected GROUP BY ALL
"""
