"""Test that each query with reference SQL returns the same columns and rows as DuckDB."""

import pytest

from fieldtally.models import drift, drift_sql
from fieldtally.plans import (
    adjustments,
    adjustments_sql,
    audit,
    audit_sql,
    duplicates,
    duplicates_sql,
    fieldwork,
    fieldwork_sql,
    invoicing,
    invoicing_sql,
    kpis,
    kpis_sql,
    lake_upkeep,
    lake_upkeep_sql,
    ledgers,
    ledgers_sql,
    messages,
    messages_sql,
    networks,
    networks_sql,
    overcharges,
    overcharges_sql,
    payments,
    payments_sql,
    quality,
    quality_sql,
    rates,
    rates_sql,
    reconciliation,
    reconciliation_sql,
    reports,
    reports_sql,
    risk,
    risk_sql,
    sampling,
    sampling_sql,
    settlement,
    settlement_sql,
    thresholds,
    thresholds_sql,
)
from fieldtally.streaming import (
    alerts,
    alerts_sql,
    audits,
    audits_sql,
    jobs,
    jobs_sql,
    matching,
    matching_sql,
    scoring,
    scoring_sql,
    sequences,
    sequences_sql,
    totals,
    totals_sql,
)
from tests.support import ALL_DATASETS, assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    adjustments.credit_note_matching: adjustments_sql.CREDIT_NOTES_SQL,
    adjustments.invoice_corrections: adjustments_sql.CORRECTIONS_SQL,
    alerts.stream_contract_check: alerts_sql.CONTRACT_ALERTS_SQL,
    alerts.stream_duplicate_alerts: alerts_sql.DUPLICATE_ALERTS_SQL,
    alerts.stream_sliding_risk_alerts: alerts_sql.RISK_ALERTS_SQL,
    audit.batch_audit: audit_sql.AUDIT_TOTALS_SQL,
    audit.publish_duplicate_invoices: audit_sql.PUBLISHED_DUPLICATES_SQL,
    audit.publish_subcontractor_kpis: audit_sql.PUBLISHED_KPIS_SQL,
    audits.audit_rerun_after_arrivals: audits_sql.ALL_TIME_DUPLICATES_SQL,
    audits.end_to_end_audit: audits_sql.HIGH_RISK_SENDERS_SQL,
    drift.billing_drift: drift_sql.DRIFT_SQL,
    duplicates.disguised_duplicates: duplicates_sql.FUZZY_DUPLICATES_SQL,
    duplicates.duplicate_cases: duplicates_sql.DUPLICATE_CASES_SQL,
    duplicates.duplicate_causes: duplicates_sql.DUPLICATE_CAUSES_SQL,
    fieldwork.duration_out_of_range: fieldwork_sql.ABNORMAL_DURATIONS_SQL,
    fieldwork.intervention_end_time: fieldwork_sql.END_TIMES_SQL,
    fieldwork.rework_chains: fieldwork_sql.REWORK_CHAINS_SQL,
    fieldwork.technician_daily_hours: fieldwork_sql.DAILY_HOURS_SQL,
    fieldwork.technician_overlaps: fieldwork_sql.DOUBLE_BOOKINGS_SQL,
    invoicing.attach_contract: invoicing_sql.JOBS_WITH_CONTRACT_SQL,
    invoicing.draft_invoices: invoicing_sql.DRAFT_INVOICES_SQL,
    invoicing.price_invoices: invoicing_sql.PRICED_INVOICES_SQL,
    jobs.stream_draft_invoices: jobs_sql.STREAMED_DRAFTS_SQL,
    jobs.stream_land_interventions: jobs_sql.LANDED_JOBS_SQL,
    kpis.kpis_by_zone_type_month: kpis_sql.KPI_CUBE_SQL,
    kpis.risk_changes_between_runs: kpis_sql.RISK_TRANSITIONS_SQL,
    lake_upkeep.lake_compaction: lake_upkeep_sql.COMPACTED_DAYS_SQL,
    lake_upkeep.score_backfill: lake_upkeep_sql.SCORED_INVOICES_SQL,
    ledgers.upsert_interventions: ledgers_sql.JOB_REGISTER_SQL,
    ledgers.upsert_invoice_ledger: ledgers_sql.INVOICE_LEDGER_SQL,
    matching.stream_match_jobs: matching_sql.JOB_MATCHES_SQL,
    messages.decode_invoices: messages_sql.DECODED_MESSAGES_SQL,
    messages.delivery_lag: messages_sql.DELIVERY_LAG_SQL,
    messages.payload_schema_drift: messages_sql.PAYLOAD_PROFILE_SQL,
    messages.topic_offset_gaps: messages_sql.OFFSET_GAPS_SQL,
    networks.co_billing_pairs: networks_sql.CO_BILLERS_SQL,
    networks.collusion_rings: networks_sql.RINGS_SQL,
    overcharges.amount_arithmetic_audit: overcharges_sql.INFLATED_TOTALS_SQL,
    overcharges.overcharge_breakdown: overcharges_sql.OVERCHARGE_BREAKDOWN_SQL,
    overcharges.overcharge_concentration: overcharges_sql.OVERCHARGE_CONCENTRATION_SQL,
    overcharges.peer_amount_outliers: overcharges_sql.PEER_OUTLIERS_SQL,
    overcharges.top_overcharges: overcharges_sql.LARGEST_OVERCHARGES_SQL,
    payments.payment_run: payments_sql.PAYMENT_DECISIONS_SQL,
    payments.subcontractor_statements: payments_sql.MONTHLY_STATEMENTS_SQL,
    quality.validate_invoices: quality_sql.INVALID_INVOICES_SQL,
    rates.contract_rate_audit: rates_sql.RATE_AUDIT_SQL,
    rates.contract_rate_history: rates_sql.RATE_PERIODS_SQL,
    rates.verified_subcontractor_risk: rates_sql.VERIFIED_SCORES_SQL,
    reconciliation.billing_delay_percentiles: reconciliation_sql.BILLING_DELAYS_SQL,
    reconciliation.failed_work_billed: reconciliation_sql.BILLED_BY_STATUS_SQL,
    reconciliation.invoice_job_match: reconciliation_sql.JOB_VERDICTS_SQL,
    reconciliation.unbilled_work_accruals: reconciliation_sql.UNBILLED_WORK_SQL,
    reports.preview_result_tables: reports_sql.PREVIEW_SQL,
    reports.report_anomaly_breakdown: reports_sql.ANOMALY_BREAKDOWN_SQL,
    reports.report_billed_vs_expected: reports_sql.BILLED_VS_EXPECTED_SQL,
    reports.report_duplicates: reports_sql.DUPLICATE_LISTING_SQL,
    reports.report_high_risk: reports_sql.HIGH_RISK_RANKING_SQL,
    reports.report_invoice_total: reports_sql.INVOICE_TOTAL_SQL,
    reports.report_score_ranking: reports_sql.SCORE_RANKING_SQL,
    risk.mine_risk_patterns: risk_sql.RISK_PATTERNS_SQL,
    risk.risk_change_points: risk_sql.CHANGE_POINTS_SQL,
    risk.rolling_subcontractor_risk: risk_sql.ROLLING_RISK_SQL,
    risk.smoothed_subcontractor_risk: risk_sql.SMOOTHED_SHARES_SQL,
    sampling.monetary_unit_sample: sampling_sql.MONETARY_UNIT_SAMPLE_SQL,
    scoring.lake_for_outside_readers: scoring_sql.HISTORY_AND_ACCEPTED_SQL,
    scoring.stream_drop_redeliveries: scoring_sql.DISTINCT_SCORED_MESSAGES_SQL,
    scoring.stream_quarantine_invoices: scoring_sql.QUARANTINED_MESSAGES_SQL,
    scoring.stream_score_to_lake: scoring_sql.SCORED_MESSAGES_SQL,
    sequences.stream_anomaly_streaks: sequences_sql.STREAKS_SQL,
    sequences.stream_submission_bursts: sequences_sql.BURSTS_SQL,
    settlement.payment_ledger: settlement_sql.PAYMENT_ENTRIES_SQL,
    thresholds.learn_rule_thresholds: thresholds_sql.BEST_THRESHOLDS_SQL,
    thresholds.rule_label_agreement: thresholds_sql.LABEL_AGREEMENT_SQL,
    thresholds.threshold_hugging: thresholds_sql.NEAR_THRESHOLD_BILLERS_SQL,
    thresholds.threshold_sweep: thresholds_sql.THRESHOLD_SWEEP_SQL,
    totals.stream_daily_totals: totals_sql.DAILY_TOTALS_SQL,
    totals.stream_running_kpis: totals_sql.RUNNING_KPIS_SQL,
}


@pytest.mark.parametrize("tables", ALL_DATASETS)
@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(query, tables, answer, data_dir):
    assert_matches_sql(answer, data_dir, REFERENCE_SQL_BY_QUERY[query])
    assert (
        answer.num_rows > 0 or tables == "empty"
    ), "agreeing on no rows would prove nothing"
