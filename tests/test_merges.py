"""Tests that merges are idempotent and independent of batch boundaries and order."""

from datetime import date

from pyspark.sql.functions import xxhash64

from fieldtally.functions.payloads import decode
from fieldtally.functions.rules import DEFAULT_THRESHOLDS
from fieldtally.plans.kpis import KpiStore
from fieldtally.plans.kpis_sql import kpis_sql
from fieldtally.plans.ledgers import InvoiceLedger, JobRegister
from fieldtally.plans.ledgers_sql import INVOICE_LEDGER_SQL, JOB_REGISTER_SQL
from fieldtally.plans.rates import RateHistory
from fieldtally.plans.rates_sql import RATE_PERIODS_SQL
from fieldtally.schemas import CONTRACT_RENEWAL, INVOICE
from fieldtally.sources.tables import read_table, read_tables
from tests.support import assert_matches_sql, assert_rows_equal, make_df


def split_in_two(df):
    in_first_batch = xxhash64(*df.columns) < 0
    return df.filter(in_first_batch), df.filter(~in_first_batch)


def test_invoice_ledger_merge_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    invoices_df, messages_df = read_tables(
        spark, odd_dir, "invoices", "invoice_messages"
    )
    first_df, second_df = split_in_two(decode(messages_df, INVOICE))
    for batch_df in (second_df, invoices_df, first_df, second_df):
        InvoiceLedger(spark, str(tmp_path)).merge(batch_df)
    assert_matches_sql(
        InvoiceLedger(spark, str(tmp_path)).read().toArrow(),
        odd_dir,
        INVOICE_LEDGER_SQL,
    )


def test_job_register_merge_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    register = JobRegister(spark, str(tmp_path))
    first_df, second_df = split_in_two(
        read_table(spark, odd_dir, "intervention_messages")
    )
    register.merge(second_df)
    register.load(read_table(spark, odd_dir, "interventions"))
    register.merge(first_df)
    register.merge(second_df)
    assert_matches_sql(register.read().toArrow(), odd_dir, JOB_REGISTER_SQL)


def test_rate_history_merge_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    history = RateHistory(spark, str(tmp_path))
    first_df, second_df = split_in_two(read_table(spark, odd_dir, "contract_renewals"))
    for batch_df in (
        second_df,
        read_table(spark, odd_dir, "subcontractors"),
        first_df,
        second_df,
    ):
        history.merge(batch_df)
    assert_matches_sql(history.read().toArrow(), odd_dir, RATE_PERIODS_SQL)


def test_backdated_renewal_turns_no_op_renewal_into_rate_change(spark, tmp_path):
    def make_renewals_df(*rows):
        return make_df(
            spark,
            CONTRACT_RENEWAL,
            *[dict(zip(CONTRACT_RENEWAL.names, row)) for row in rows]
        )

    history = RateHistory(spark, str(tmp_path))
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    history.merge(
        make_renewals_df((1, "A", 50.0, "2025-01-01"), (2, "A", 50.0, "2025-03-01"))
    )
    assert_rows_equal(history.read(), [("A", january, None, 50.0)])
    history.merge(make_renewals_df((3, "A", 60.0, "2025-02-01")))
    expected_periods = [
        ("A", january, february, 50.0),
        ("A", february, march, 60.0),
        ("A", march, None, 50.0),
    ]
    assert_rows_equal(history.read(), expected_periods)


def test_kpi_store_counts_each_batch_exactly_once(spark, odd_dir, tmp_path):
    first_df, second_df = split_in_two(
        DEFAULT_THRESHOLDS.score(read_table(spark, odd_dir, "invoices"))
    )
    for batch_id, batch_df in (
        ("second", second_df),
        ("first", first_df),
        ("second", second_df),
    ):
        KpiStore(spark, str(tmp_path)).add(batch_df, batch_id)
    assert_matches_sql(
        KpiStore(spark, str(tmp_path)).read().toArrow(), odd_dir, kpis_sql("invoices")
    )
