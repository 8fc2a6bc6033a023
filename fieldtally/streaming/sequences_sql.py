"""DuckDB SQL equivalents of the ``sequences`` queries, run against the input tables."""

from fieldtally.functions.terms_sql import FLAGGED, INVOICE_MESSAGES

_SUBMISSIONS = f"(SELECT *, {FLAGGED} AS flagged FROM {INVOICE_MESSAGES} WHERE subcontractor_id IS NOT NULL)"
_ARRIVAL_ORDER_WINDOW = (
    "(PARTITION BY subcontractor_id ORDER BY received_at, msg_partition, msg_offset)"
)

BURSTS_SQL = f"""
WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER {_ARRIVAL_ORDER_WINDOW} + INTERVAL 10 MINUTE AS after_pause
    FROM {_SUBMISSIONS}),
numbered AS (SELECT *, count(*) FILTER (after_pause) OVER {_ARRIVAL_ORDER_WINDOW} AS burst FROM marked)
SELECT subcontractor_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS records,
       count(*) FILTER (flagged) AS anomaly_count
FROM numbered GROUP BY subcontractor_id, burst HAVING records >= 3
"""

STREAKS_SQL = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT flagged) OVER {_ARRIVAL_ORDER_WINDOW} AS streak, row_number() OVER {_ARRIVAL_ORDER_WINDOW} AS place
    FROM {_SUBMISSIONS})
SELECT arg_min(msg_partition, place) AS first_partition, arg_min(msg_offset, place) AS first_offset,
       subcontractor_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS streak_length
FROM numbered WHERE flagged GROUP BY subcontractor_id, streak HAVING streak_length >= 3
"""
