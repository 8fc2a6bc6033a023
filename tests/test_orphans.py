"""Test that matching orphan invoices by bracket nesting depth agrees with ranking all candidate pairs."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from fieldtally.plans.orphans import match_orphan_invoices, match_orphans
from fieldtally.schemas import INTERVENTION, INVOICE
from tests.support import (
    assert_rows_equal,
    make_df,
    is_valid_number,
    parse_time,
    parametrize_query,
    read_table_rows,
)


def match_orphans_brute_force(invoices, jobs):
    known_job_ids, billed_job_ids = (
        {row.get("intervention_id") for row in rows} for rows in (jobs, invoices)
    )
    versions = defaultdict(list)
    unbilled_jobs = defaultdict(set)
    for row in invoices:
        orphan_key, billed_at = (
            row["subcontractor_id"],
            row["invoice_id"],
        ), parse_time(row["billing_date"])
        if (
            None not in orphan_key
            and billed_at
            and is_valid_number(row["real_duration"])
            and row["intervention_id"] not in known_job_ids
        ):
            versions[orphan_key].append((billed_at, row["real_duration"]))
    for job in jobs:
        if job["intervention_id"] not in billed_job_ids and (
            start := parse_time(job["start_time"])
        ):
            unbilled_jobs[job["subcontractor_id"], job["real_duration"]].add(
                (start, job["intervention_id"])
            )
    candidate_pairs = sorted(
        (billed_at - start, orphan_key, job)
        for orphan_key, (billed_at, hours) in zip(versions, map(min, versions.values()))
        for start, job in unbilled_jobs[orphan_key[0], hours]
        if timedelta(0) <= billed_at - start <= timedelta(hours=720)
    )
    matches = {}
    for _, orphan_key, job in candidate_pairs:
        if orphan_key not in matches and job not in matches.values():
            matches[orphan_key] = job
    candidate_counts = Counter(orphan_key for _, orphan_key, _ in candidate_pairs)
    return [
        (*orphan_key, candidate_counts[orphan_key], matches.get(orphan_key))
        for orphan_key in versions
    ]


@parametrize_query(match_orphan_invoices)
def test_orphan_matching_agrees_with_brute_force(answer, data_dir):
    assert_rows_equal(
        answer,
        match_orphans_brute_force(
            read_table_rows(data_dir, "invoices"),
            read_table_rows(data_dir, "interventions"),
        ),
    )


def test_dense_timeline_with_ties_and_gaps_at_window_boundary(cluster_like):
    rng = random.Random(4)

    def make_random_fields(time_field):
        timestamp = datetime(2025, 1, 1) + timedelta(
            hours=240 * rng.randrange(40), microseconds=rng.choice([0, 0, 1])
        )
        hours = rng.choice([2.0, 2.0, 2.0, 0.0, -0.0])
        return {
            "subcontractor_id": rng.choice("AAAB"),
            "real_duration": hours,
            time_field: timestamp.isoformat(),
        }

    jobs = [
        {"intervention_id": f"J{i}", **make_random_fields("start_time")}
        for i in range(400)
    ] * 2
    invoices = [
        {
            "invoice_id": f"I{rng.randrange(900)}",
            "intervention_id": job_id,
            **make_random_fields("billing_date"),
        }
        for job_id in [None, "N/A"] * 220 + ["J1", "J2"]
    ]
    expected = match_orphans_brute_force(invoices, jobs)
    assert any(job for *_, job in expected) and any(
        count and not job for *_, count, job in expected
    )
    actual = match_orphans(
        make_df(cluster_like, INVOICE, *invoices),
        make_df(cluster_like, INTERVENTION, *jobs),
    )
    assert_rows_equal(actual, expected)
