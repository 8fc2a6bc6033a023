"""DuckDB SQL equivalents of the ``reconciliation`` queries, run against the input tables."""

from fieldtally.functions.terms_sql import (
    BILLED_AT,
    JOBS,
    cents,
    positive,
    parse_timestamp,
    valid_numbers_sql,
)

JOB_VERDICTS_SQL = f"""
SELECT invoice_id, i.intervention_id, i.subcontractor_id,
       CASE WHEN j.intervention_id IS NULL THEN 'no_job'
            WHEN s.subcontractor_id IS NULL THEN 'no_contract'
            WHEN j.subcontractor_id <> i.subcontractor_id THEN 'other_biller'
            WHEN {BILLED_AT} < {parse_timestamp("end_time")} THEN 'billed_early'
            ELSE 'matched' END AS verdict,
       j.real_duration AS job_hours, billed_duration > j.real_duration * 1.15::DOUBLE AS over_job_hours
FROM invoices i
LEFT JOIN {JOBS} j ON i.intervention_id = j.intervention_id
LEFT JOIN subcontractors s ON i.subcontractor_id = s.subcontractor_id
"""

UNBILLED_WORK_SQL = f"""
WITH unbilled AS (
    SELECT subcontractor_id, DATE '2025-04-01' - {parse_timestamp("end_time")}::DATE AS age,
           if({positive("real_duration")}, real_duration, 0) AS hours
    FROM {JOBS} ANTI JOIN invoices USING (intervention_id))
SELECT subcontractor_id,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 7 THEN 'recent' WHEN age <= 30 THEN 'due'
            ELSE 'overdue' END AS age_band,
       count(*) AS jobs, sum(hours) AS unbilled_hours,
       sum(hours) * max(contract_rate) FILTER ({valid_numbers_sql("contract_rate")}) AS accrued_amount
FROM unbilled LEFT JOIN subcontractors USING (subcontractor_id) GROUP BY ALL
"""

BILLED_BY_STATUS_SQL = f"""
WITH bills AS (
    SELECT i.subcontractor_id, coalesce(status, '') AS status, {cents("billed_amount")} AS cents
    FROM (SELECT DISTINCT * FROM invoices) i JOIN {JOBS} USING (intervention_id)
    WHERE {valid_numbers_sql("billed_amount")})
SELECT subcontractor_id, count(*) AS bills, count(*) FILTER (status = 'failed') AS failed_bills,
       sum(if(status = 'completed', cents, 0))::BIGINT AS completed_cents,
       sum(if(status = 'failed', cents, 0))::BIGINT AS failed_cents,
       sum(if(status = 're_iterated', cents, 0))::BIGINT AS re_iterated_cents,
       sum(if(status IN ('completed', 'failed', 're_iterated'), 0, cents))::BIGINT AS other_cents
FROM bills GROUP BY ALL
"""

BILLING_DELAYS_SQL = f"""
WITH delays AS (
    SELECT j.subcontractor_id, min(epoch_us({BILLED_AT}) - epoch_us({parse_timestamp("end_time")})) / 3600e6 AS delay
    FROM {JOBS} j JOIN invoices USING (intervention_id) GROUP BY intervention_id, j.subcontractor_id),
sorted AS (
    SELECT subcontractor_id, count(*) AS jobs, count(*) FILTER (delay < 0) AS billed_early,
           list(delay ORDER BY delay) AS delays
    FROM delays WHERE delay IS NOT NULL GROUP BY ALL)
SELECT subcontractor_id, jobs, billed_early, delays[(jobs * 50 + 99) // 100] AS p50_hours,
       delays[(jobs * 90 + 99) // 100] AS p90_hours, delays[(jobs * 99 + 99) // 100] AS p99_hours
FROM sorted
"""
