"""DuckDB SQL equivalents of the ``jobs`` results, computed from the input tables."""

from fieldtally.functions.terms_sql import JOB_MESSAGES, format_iso_timestamp
from fieldtally.plans.invoicing_sql import draft_fields_sql

LANDED_JOBS_SQL = f"SELECT * EXCLUDE (received_at) FROM {JOB_MESSAGES}"

STREAMED_DRAFTS_SQL = f"""
SELECT msg_partition, msg_offset, {draft_fields_sql(format_iso_timestamp("received_at"))}
FROM {JOB_MESSAGES} LEFT JOIN subcontractors USING (subcontractor_id) WHERE intervention_id IS NOT NULL
"""
