"""DuckDB SQL equivalents of the ``fieldwork`` queries, run against the input tables."""

from fieldtally.functions.terms_sql import (
    JOBS,
    format_iso_timestamp,
    positive,
    parse_timestamp,
    valid_numbers_sql,
)

_BOOKINGS = f"""(
    SELECT intervention_id, technician_id, {parse_timestamp("start_time")} AS starts, {parse_timestamp("end_time")} AS ends
    FROM {JOBS} WHERE technician_id IS NOT NULL AND ends > starts)"""

END_TIMES_SQL = f"""
WITH computed AS (
    SELECT *, CASE WHEN {valid_numbers_sql("real_duration")} THEN
        {parse_timestamp("start_time")} + to_microseconds(round(real_duration * 3600)::BIGINT * 1000000) END AS moment
    FROM {JOBS}),
bounded AS (SELECT *, CASE WHEN year(moment) BETWEEN 1 AND 9999 THEN moment END AS ends FROM computed)
SELECT intervention_id, {format_iso_timestamp("ends")} AS computed_end,
       (epoch_us({parse_timestamp("end_time")}) - epoch_us(ends)) / 1e6 AS drift_seconds
FROM bounded
"""

ABNORMAL_DURATIONS_SQL = f"""
SELECT intervention_id, subcontractor_id, intervention_type, real_duration,
       if(real_duration < min_hours, 'too_short', 'too_long') AS finding,
       if(real_duration < min_hours, min_hours - real_duration, real_duration - max_hours) AS hours_outside
FROM {JOBS} JOIN intervention_types USING (intervention_type)
WHERE {valid_numbers_sql("real_duration")} AND real_duration NOT BETWEEN min_hours AND max_hours
"""

DOUBLE_BOOKINGS_SQL = f"""
SELECT a.intervention_id, technician_id, count(*) AS overlapping_jobs, min(b.intervention_id) AS first_other_id
FROM {_BOOKINGS} a JOIN {_BOOKINGS} b USING (technician_id)
WHERE a.intervention_id <> b.intervention_id AND a.starts < b.ends AND b.starts < a.ends GROUP BY ALL
"""

DAILY_HOURS_SQL = f"""
WITH days AS (
    SELECT *, unnest(range(starts::DATE::TIMESTAMP, ends, INTERVAL 1 DAY)) AS midnight FROM {_BOOKINGS}),
parts AS (
    SELECT technician_id, midnight::DATE AS work_date, epoch_us(greatest(starts, midnight)) AS starts,
           epoch_us(least(ends, midnight + INTERVAL 1 DAY)) AS ends
    FROM days),
swept AS (
    SELECT *, max(ends) OVER (PARTITION BY technician_id, work_date ORDER BY starts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM parts)
SELECT technician_id, work_date, count(*) AS jobs, sum(ends - starts) / 3600e6 AS booked_hours,
       sum(greatest(ends - greatest(starts, covered_until), 0)) / 3600e6 AS covered_hours
FROM swept GROUP BY ALL
"""

REWORK_CHAINS_SQL = f"""
WITH visits AS (
    SELECT *, {parse_timestamp("start_time")} AS starts FROM {JOBS}
    WHERE status IN ('failed', 're_iterated') AND starts IS NOT NULL
      AND (subcontractor_id || location || intervention_type) IS NOT NULL),
marked AS (
    SELECT *, (status = 're_iterated' AND starts <= lag(starts) OVER in_order + INTERVAL 14 DAY) IS NOT TRUE
                  AS begins
    FROM visits
    WINDOW in_order AS (
        PARTITION BY subcontractor_id, location, intervention_type ORDER BY starts, intervention_id)),
chained AS (
    SELECT *, count(*) FILTER (begins) OVER (
        PARTITION BY subcontractor_id, location, intervention_type ORDER BY starts, intervention_id) AS chain
    FROM marked)
SELECT first(intervention_id ORDER BY starts, intervention_id) AS first_job,
       last(intervention_id ORDER BY starts, intervention_id) AS last_job,
       subcontractor_id, location, intervention_type, count(*) AS visits,
       sum(if(NOT begins AND {positive("real_duration")}, real_duration, 0)) AS rework_hours
FROM chained GROUP BY subcontractor_id, location, intervention_type, chain HAVING count(*) > 1
"""
