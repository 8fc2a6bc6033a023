"""Tests for the audit against Parquet and JDBC serving targets. JDBC tests use embedded Derby."""

import uuid
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql.functions import col, spark_partition_id

from fieldtally.plans.audit import run_audit
from fieldtally.plans.lake_upkeep import backfill
from fieldtally.plans.reports import PANELS
from fieldtally.schemas import INVOICE
from fieldtally.sources.lake import Lake
from fieldtally.sources.serving import (
    DUPLICATES_TABLE,
    KPI_TABLE,
    SERVING_TABLES,
    JdbcServing,
    ParquetServing,
    range_partition_predicates,
)
from fieldtally.sources.tables import empty_table
from tests.support import (
    assert_rows_equal,
    make_df,
    job_group,
    collect_sorted_rows,
    count_input_rows,
)

FIRST_RUN = datetime(2025, 3, 30, 2, 30)
SECOND_RUN = datetime(2025, 4, 2)
LONG_ID = "J" * 400

# (intervention_id, invoice_id, subcontractor_id, billed_amount)
INVOICE_ROWS = [
    ("once", "I1", "A", 10.0),
    (LONG_ID, "I2", "A", 10.0),
    (LONG_ID, "I3", "A", 20.0),
    ("two billers", "I4", "B", 10.0),
    ("two billers", "I5", "A", 20.0),
    ("two billers", "I6", "B", 5.0),
    ("redelivered", "I7", "A", 10.0),
    ("redelivered", "I7", "A", 10.0),
    ("one id", "I8", "A", 10.0),
    ("one id", None, "A", 10.0),
    ("only nulls", "I9", None, None),
    ("only nulls", "I10", None, None),
    (None, "I11", "A", 1.0),
    (None, "I12", "B", 2.0),
]
EXPECTED_DUPLICATES = [
    (LONG_ID, 2, "A", 30.0),
    ("two billers", 3, "A,B", 35.0),
    ("redelivered", 2, "A", 20.0),
    ("only nulls", 2, "", None),
    (None, 2, "A,B", 3.0),
]


def new_database_url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def table_names(spark, url):
    tables_df = spark.read.jdbc(
        url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names"
    )
    return sorted(name.lower() for (name,) in collect_sorted_rows(tables_df))


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Build a lake where subcontractor B overbills hours on every invoice, for a mean score of exactly 0.5."""
    fields = ("intervention_id", "invoice_id", "subcontractor_id", "billed_amount")
    rows = [
        dict(
            zip(fields, row),
            billed_duration=2.0 if row[2] == "B" else 1.0,
            real_duration=1.0,
        )
        for row in INVOICE_ROWS
    ]
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    backfill(make_df(spark, INVOICE, *rows), lake)
    return lake


@pytest.fixture(params=["parquet", "jdbc"])
def serving(request, spark, tmp_path):
    return (
        ParquetServing(spark, str(tmp_path))
        if request.param == "parquet"
        else JdbcServing(spark, new_database_url())
    )


def test_second_audit_overwrites_first_and_populates_all_panels(lake, serving):
    run_audit(lake, serving, FIRST_RUN)
    assert_rows_equal(
        run_audit(lake, serving, SECOND_RUN), [(14, 3, 5, 13, 11, 3, 118.0, 88.0)]
    )
    assert_rows_equal(
        serving.read(DUPLICATES_TABLE),
        [(*row, SECOND_RUN) for row in EXPECTED_DUPLICATES],
    )
    assert_rows_equal(
        serving.read(KPI_TABLE),
        [
            ("A", 8, 101.0, None, 0.0, 0, 0, 0, SECOND_RUN),
            ("B", 3, 17.0, None, 0.5, 3, 3, 0, SECOND_RUN),
            (None, 2, None, None, 0.0, 0, 0, 0, SECOND_RUN),
        ],
    )

    panels = {
        name: collect_sorted_rows(panel(serving)) for name, panel in PANELS.items()
    }
    assert panels["high-risk"] == [("B", 3, 3, 0.5, 1)]
    assert panels["invoice-total"] == [(13,)]
    assert len(panels["preview"]) == 8
    for name, expected_order in {
        "score-ranking": ["B", None, "A"],
        "billed-vs-expected": [None, "A", "B"],
        "anomaly-breakdown": ["B", None, "A"],
        "duplicates": ["two billers", None, LONG_ID, "only nulls", "redelivered"],
    }.items():
        assert [
            row[0] for row in sorted(panels[name], key=lambda row: row[-1])
        ] == expected_order


def test_failed_jdbc_write_leaves_both_tables_unchanged(spark, lake):
    url = new_database_url()
    serving = JdbcServing(spark, url)
    run_audit(lake, serving, FIRST_RUN)
    missing_column_df = empty_table(spark, SERVING_TABLES[DUPLICATES_TABLE]).drop(
        "total_billed"
    )
    missing_column_df.write.jdbc(url, DUPLICATES_TABLE, mode="overwrite")

    with pytest.raises(Exception, match="total_billed"):
        run_audit(lake, serving, SECOND_RUN)
    assert_rows_equal(
        serving.read(KPI_TABLE).select("batch_timestamp"), [(FIRST_RUN,)] * 3
    )
    assert table_names(spark, url) == sorted(SERVING_TABLES)


def test_jdbc_write_preserves_existing_table_schema(spark, lake):
    url = new_database_url()
    extra_column_df = empty_table(spark, SERVING_TABLES[KPI_TABLE]).withColumn(
        "note", col("subcontractor_id")
    )
    extra_column_df.write.jdbc(url, KPI_TABLE)
    run_audit(lake, JdbcServing(spark, url), FIRST_RUN)
    assert_rows_equal(spark.read.jdbc(url, KPI_TABLE).select("note"), [(None,)] * 3)


def test_duplicate_rows_from_task_retry_are_not_published(spark, lake):
    class DuplicateInsertServing(JdbcServing):
        lost = False

        def _load(self, df, table):
            super()._load(df, table)
            if not self.lost and not df.isEmpty():
                self.lost = True
                super()._load(df, table)

    serving = DuplicateInsertServing(spark, new_database_url())
    run_audit(lake, serving, FIRST_RUN)
    assert serving.lost and serving.read(KPI_TABLE).count() == 3


@pytest.mark.parametrize("in_database", [False, True])
def test_period_audit_does_not_modify_all_time_tables(
    spark, lake, tmp_path, in_database
):
    serving = (
        JdbcServing(spark, new_database_url())
        if in_database
        else ParquetServing(spark, str(tmp_path))
    )
    period = date(2025, 2, 1), date(2025, 2, 28)
    run_audit(lake, serving, FIRST_RUN)
    run_audit(lake, serving, SECOND_RUN, period)
    assert_rows_equal(
        serving.read(DUPLICATES_TABLE).drop("batch_timestamp"), EXPECTED_DUPLICATES
    )
    assert collect_sorted_rows(serving.for_period(period).read(DUPLICATES_TABLE)) == []


@pytest.mark.parametrize("boundaries", [[], ["B"], ["", "B", "B", "O'Neil", "é"]])
def test_range_partition_predicates_match_each_key_once(boundaries):
    keys = [None, "", "A", "B", "BB", "O'Neil", "z", "é", "ü"]
    match_count_sql = " + ".join(
        f"coalesce({predicate}, false)::INT"
        for predicate in range_partition_predicates("id", boundaries)
    )
    assert duckdb.execute(
        f"SELECT {match_count_sql} FROM unnest(?) keys(id)", [keys]
    ).fetchall() == [(1,)] * len(keys)


def test_large_jdbc_table_is_read_in_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(JdbcServing, "LEAST_ROWS_PER_READER", 25)
    url = new_database_url()
    schema = SERVING_TABLES[DUPLICATES_TABLE]
    source_df = make_df(
        spark, schema, *[{"intervention_id": f"INT{i}"} for i in range(100)]
    )
    source_df.write.option(
        "createTableColumnTypes", "intervention_id VARCHAR(50)"
    ).jdbc(url, DUPLICATES_TABLE)
    result_df = JdbcServing(spark, url).read(DUPLICATES_TABLE)
    assert_rows_equal(result_df, collect_sorted_rows(source_df))
    assert_rows_equal(
        result_df.groupBy(spark_partition_id()).count(),
        [(partition, 25) for partition in range(4)],
    )


def test_audit_with_hot_key_scans_lake_at_most_four_times(cluster_like, tmp_path):
    lake = Lake(cluster_like, str(tmp_path / "lake"))
    invoices = [
        {"invoice_id": "I", "intervention_id": f"J{i}" if i % 3 else "N/A"}
        for i in range(9_000)
    ]
    backfill(make_df(cluster_like, INVOICE, *invoices), lake)
    with job_group(cluster_like) as group:
        assert (
            run_audit(lake, ParquetServing(cluster_like, str(tmp_path / "serving")))
            .first()
            .records_found
            == 9_000
        )
    assert (
        2 * len(invoices) <= count_input_rows(cluster_like, group) < 4.1 * len(invoices)
    )
