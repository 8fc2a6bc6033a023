"""DuckDB SQL equivalents of the ``networks`` plans, run against the input tables."""

_BILLED = """
billed AS (
    SELECT DISTINCT i.subcontractor_id AS biller, intervention_id, j.subcontractor_id AS done_by
    FROM invoices i JOIN interventions j USING (intervention_id) WHERE i.subcontractor_id IS NOT NULL)"""

CO_BILLERS_SQL = f"""
WITH {_BILLED},
sized AS (SELECT *, count(*) OVER (PARTITION BY biller) AS jobs FROM billed)
SELECT a.biller AS subcontractor_a, b.biller AS subcontractor_b, count(*) AS shared_jobs,
       count(*) FILTER (a.done_by = a.biller) AS done_by_a, count(*) FILTER (a.done_by = b.biller) AS done_by_b,
       count(*) / (a.jobs + b.jobs - count(*)) AS overlap_share
FROM sized a JOIN sized b USING (intervention_id) WHERE a.biller < b.biller
GROUP BY a.biller, b.biller, a.jobs, b.jobs
"""

RINGS_SQL = f"""
WITH RECURSIVE {_BILLED},
links AS (
    SELECT DISTINCT a.biller, b.biller AS other FROM billed a JOIN billed b USING (intervention_id)
    WHERE a.biller <> b.biller),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.biller, links.other FROM reached JOIN links ON reached.other = links.biller)
SELECT biller AS subcontractor_id, min(other) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM links WHERE links.biller = reached.biller) AS partners
FROM reached GROUP BY biller
"""
