"""Test the graph and name-matching queries that have no reference SQL against pure Python implementations."""

import re
import unicodedata
from itertools import combinations

from fieldtally.functions.terms_sql import SCORE
from fieldtally.plans.duplicates import lookalike_subcontractors
from fieldtally.plans.networks import collusion_cores, risk_propagation
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    parametrize_query,
    fetch_sql_rows,
    read_table_rows,
)

BILLED_JOBS_SQL = """
SELECT subcontractor_id, intervention_id FROM invoices SEMI JOIN interventions USING (intervention_id)
WHERE subcontractor_id IS NOT NULL
"""


def plain(name):
    return re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", name).lower())


@parametrize_query(collusion_cores)
def test_core_numbers_match_brute_force(answer, data_dir):
    adjacency = brute_force.build_adjacency(fetch_sql_rows(data_dir, BILLED_JOBS_SQL))
    cores = brute_force.core_numbers(adjacency)
    assert_rows_equal(
        answer,
        [(biller, len(adjacency[biller]), core) for biller, core in cores.items()],
    )


@parametrize_query(risk_propagation)
def test_propagated_risk_matches_brute_force(answer, data_dir):
    adjacency = brute_force.build_adjacency(fetch_sql_rows(data_dir, BILLED_JOBS_SQL))
    scores = dict(
        fetch_sql_rows(
            data_dir,
            f"SELECT subcontractor_id, avg({SCORE}) FROM invoices GROUP BY ALL",
        )
    )
    risks = brute_force.diffuse(adjacency, scores, steps=20)
    assert_rows_equal(
        answer, [(biller, scores[biller], risk) for biller, risk in risks.items()]
    )


@parametrize_query(lookalike_subcontractors)
def test_similar_name_pairs_match_brute_force(answer, data_dir):
    subcontractors = sorted(
        (row["subcontractor_id"], plain(row["name"] or ""), row["zone"])
        for row in read_table_rows(data_dir, "subcontractors")
    )
    expected = [
        (a, b, int(name != other_name), zone is not None and zone == other_zone)
        for (a, name, zone), (b, other_name, other_zone) in combinations(
            subcontractors, 2
        )
        if name and other_name and brute_force.within_one_edit(name, other_name)
    ]
    assert_rows_equal(answer, expected)
