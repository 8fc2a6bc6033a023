"""DuckDB SQL equivalents of the ``matching`` results, computed from the input tables."""

from fieldtally.functions.terms_sql import INVOICE_MESSAGES, JOB_MESSAGES

JOB_MATCHES_SQL = f"""
SELECT i.msg_partition AS invoice_partition, i.msg_offset AS invoice_offset, j.msg_partition AS job_partition,
       j.msg_offset AS job_offset, coalesce(i.intervention_id, j.intervention_id) AS intervention_id,
       CASE WHEN j.msg_offset IS NULL THEN 'no_job' WHEN i.msg_offset IS NULL THEN 'no_invoice'
            ELSE 'matched' END AS outcome,
       i.billed_duration > j.real_duration * 1.15::DOUBLE AS over_job_hours
FROM {INVOICE_MESSAGES} i FULL JOIN {JOB_MESSAGES} j
  ON i.intervention_id = j.intervention_id
 AND i.received_at BETWEEN j.received_at - INTERVAL 7 DAY AND j.received_at + INTERVAL 7 DAY
WHERE coalesce(i.intervention_id, j.intervention_id) IS NOT NULL
"""
