"""Tests that approximate aggregations stay within their error bounds and sampling is unbiased."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

from pyspark.sql.functions import concat, lit

from fieldtally.functions.terms_sql import (
    BILLED_AT,
    FLAGGED,
    INVOICE_MESSAGES,
    valid_numbers_sql,
)
from fieldtally.plans.estimates import (
    approx_already_billed,
    approx_amount_quantiles,
    approx_distinct_jobs,
    daily_sketches,
    estimate_distinct_counts,
)
from fieldtally.plans.invoicing import publish_rows
from fieldtally.plans.sampling import (
    draw_monetary_unit_sample,
    draw_stratified_sample,
    stratified_audit_sample,
)
from fieldtally.schemas import INVOICE
from fieldtally.sources.tables import read_table
from fieldtally.sources.topics import FolderTopic
from fieldtally.streaming.runs import scratch_run
from fieldtally.streaming.totals import HeavyBillers, approx_heavy_billers
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
    parametrize_query,
    fetch_sql_rows,
)

EXACT_DISTINCT_COUNTS_SQL = f"""
SELECT period, count(*), count(DISTINCT intervention_id), count(DISTINCT subcontractor_id)
FROM (SELECT *, unnest([billing_date[:10], billing_date[:7], 'all']) AS period FROM invoices)
WHERE {BILLED_AT} IS NOT NULL GROUP BY period
"""
SORTED_AMOUNTS_SQL = f"""
SELECT subcontractor_id, list(billed_amount ORDER BY billed_amount) FROM invoices
WHERE {valid_numbers_sql("billed_amount")} GROUP BY ALL
"""
FLAGGED_MESSAGES_SQL = f"""
SELECT subcontractor_id, count(*) FROM {INVOICE_MESSAGES}
WHERE {FLAGGED} AND subcontractor_id IS NOT NULL GROUP BY ALL
"""
STRATA_SQL = f"""
SELECT subcontractor_id, flagged, list(invoice_id ORDER BY invoice_id)
FROM (SELECT subcontractor_id, invoice_id, bool_or({FLAGGED}) AS flagged FROM invoices GROUP BY ALL)
WHERE subcontractor_id IS NOT NULL AND invoice_id IS NOT NULL GROUP BY ALL
"""


@parametrize_query(approx_distinct_jobs)
def test_distinct_counts_are_within_error_bounds(answer, data_dir):
    for estimated, exact in zip(
        collect_sorted_rows(answer),
        fetch_sql_rows(data_dir, EXACT_DISTINCT_COUNTS_SQL),
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(estimated[2:], exact[2:])
        )


def test_daily_sketches_are_compact_and_mergeable(spark):
    invoices_df = spark.range(300_000).select(
        concat(lit("INT"), "id").alias("intervention_id"),
        lit("").alias("subcontractor_id"),
        lit("2025-01-05T10:00:00").alias("billing_date"),
    )
    sketches_df = daily_sketches(invoices_df)
    assert len(sketches_df.first().jobs) < 17_000
    for _, num_records, num_jobs, num_billers in collect_sorted_rows(
        estimate_distinct_counts(sketches_df.union(sketches_df))
    ):
        assert (num_records, num_billers) == (600_000, 1) and abs(
            num_jobs - 300_000
        ) < 0.03 * 300_000


@parametrize_query(approx_amount_quantiles)
def test_amount_quantiles_are_within_rank_error(answer, data_dir):
    amounts_by_biller = dict(fetch_sql_rows(data_dir, SORTED_AMOUNTS_SQL))
    assert answer.num_rows == len(amounts_by_biller)
    for biller, num_records, *quantiles in collect_sorted_rows(answer):
        amounts = amounts_by_biller[biller]
        assert num_records == len(amounts) and quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) / num_records
            max_rank = bisect_right(amounts, amount) / num_records
            assert (
                min_rank < max_rank
                and min_rank <= probability + 0.005
                and max_rank >= probability - 0.005
            )


@parametrize_query(approx_already_billed)
def test_already_billed_has_no_false_negatives_and_few_false_positives(
    answer, data_dir
):
    messages_with_job_sql = f"""
    SELECT msg_partition, msg_offset, intervention_id FROM {INVOICE_MESSAGES} WHERE intervention_id IS NOT NULL"""
    assert_rows_equal(
        answer.drop_columns("maybe_billed"),
        fetch_sql_rows(data_dir, messages_with_job_sql),
    )
    billed_jobs = {
        job
        for (job,) in fetch_sql_rows(
            data_dir, "SELECT DISTINCT intervention_id FROM invoices"
        )
    }
    predictions = {
        (job, maybe_billed) for _, _, job, maybe_billed in collect_sorted_rows(answer)
    }
    assert all(maybe_billed for job, maybe_billed in predictions if job in billed_jobs)
    unbilled_predictions = [
        maybe_billed for job, maybe_billed in predictions if job not in billed_jobs
    ]
    assert sum(unbilled_predictions) <= 0.01 * len(unbilled_predictions) + 5


def assert_heavy_billers(heavy_hitters, exact_counts, share, error):
    total = sum(exact_counts.values())
    assert {
        biller for biller, count in exact_counts.items() if count >= share * total
    } <= {row[0] for row in heavy_hitters}
    for biller, estimate, total_anomalies in heavy_hitters:
        assert (
            total_anomalies == total and exact_counts[biller] >= (share - error) * total
        )
        assert 0 <= exact_counts[biller] - estimate <= error * total


@parametrize_query(approx_heavy_billers)
def test_heavy_hitters_are_within_error_bounds(answer, data_dir):
    assert_heavy_billers(
        collect_sorted_rows(answer),
        dict(fetch_sql_rows(data_dir, FLAGGED_MESSAGES_SQL)),
        share=0.01,
        error=0.005,
    )


def test_heavy_hitter_bounds_hold_with_low_capacity_across_restarts(spark, tmp_path):
    rng, exact_counts = random.Random(9), Counter()
    topic = FolderTopic(str(tmp_path / "topic"), "earliest")
    run = scratch_run(spark)
    for hot_key in ("A", "B", "A", "C"):
        billers = (
            [hot_key] * 150
            + ["steady"] * 55
            + [f"SUB{rng.randrange(60)}" for _ in range(300)]
        )
        exact_counts.update(billers)
        flagged_rows = [
            {"subcontractor_id": biller, "billed_duration": 2.0, "real_duration": 1.0}
            for biller in billers
        ]
        publish_rows(make_df(spark, INVOICE, *flagged_rows), topic)
        tracker = HeavyBillers(spark, str(tmp_path / "summary"), capacity=20)
        tracker.start(topic, run).awaitTermination()
        assert tracker.read(min_share=0).count() <= 20
    assert_heavy_billers(
        collect_sorted_rows(tracker.read(min_share=0.1)),
        exact_counts,
        share=0.1,
        error=1 / 20,
    )


@parametrize_query(stratified_audit_sample)
def test_stratified_sample_is_unbiased_with_correct_sizes_and_weights(answer, data_dir):
    strata = {
        (biller, flagged): invoice_ids
        for biller, flagged, invoice_ids in fetch_sql_rows(data_dir, STRATA_SQL)
    }
    sampled_ids, ranks = defaultdict(set), []
    for biller, invoice_id, flagged, stratum_size, weight in collect_sorted_rows(
        answer
    ):
        invoice_ids = strata[biller, flagged]
        assert (stratum_size, weight) == (
            len(invoice_ids),
            len(invoice_ids) / min(3, len(invoice_ids)),
        )
        sampled_ids[biller, flagged].add(invoice_id)
        ranks.append((invoice_ids.index(invoice_id) + 0.5) / stratum_size)
    expected_sizes = {
        stratum: min(3, len(invoice_ids)) for stratum, invoice_ids in strata.items()
    }
    assert {stratum: len(ids) for stratum, ids in sampled_ids.items()} == expected_sizes
    assert not ranks or abs(fmean(ranks) - 0.5) <= 1 / math.sqrt(len(ranks))


@parametrize_query(stratified_audit_sample, "sample")
def test_stratified_sample_depends_on_seed_not_partitioning(spark, answer, data_dir):
    repartitioned_df = read_table(spark, data_dir, "invoices").repartition(7)
    assert (
        collect_sorted_rows(draw_stratified_sample(repartitioned_df, seed=42))
        == collect_sorted_rows(answer)
        != collect_sorted_rows(draw_stratified_sample(repartitioned_df, seed=43))
    )


def test_monetary_unit_sample_handles_fewer_cents_than_sample_points(spark):
    amounts = {"A": 0.01, "B": 0.004, "C": 0.02, "D": -5.0}
    rows = [
        {"invoice_id": invoice_id, "billed_amount": amount}
        for invoice_id, amount in amounts.items()
    ]
    invoices_df = make_df(spark, INVOICE, *rows)
    assert_rows_equal(
        draw_monetary_unit_sample(invoices_df), [("A", 1, 0, 67), ("C", 2, 1, 133)]
    )
