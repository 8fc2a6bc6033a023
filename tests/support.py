"""Helpers for building test inputs and comparing results."""

import io
import json
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtally.schemas import DOUBLE
from fieldtally.sources.tables import INPUT_TABLES, table_path

ALL_DATASETS = ("sample", "odd", "empty")


def parametrize_query(query: Callable, *datasets: str) -> pytest.MarkDecorator:
    """Parametrize a test by dataset, with the result of ``query`` in ``answer`` and its inputs in ``data_dir``."""
    cases = [pytest.param(query, name, id=name) for name in datasets or ALL_DATASETS]
    return pytest.mark.parametrize("query, tables", cases)


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def add_parquet_file(
    directory: Path, schema: StructType, rows: Iterable[Mapping]
) -> Path:
    """Atomically add a Parquet file to a directory, so readers never see a partial write."""
    directory.mkdir(exist_ok=True)
    temp_path = directory / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(arrow_table(rows, schema), temp_path)
    return temp_path.rename(directory / temp_path.name[1:])


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def is_valid_number(number: float | None) -> bool:
    return number is not None and abs(number) < 1e7


def all_positive(*numbers: float | None) -> bool:
    return all(is_valid_number(number) and number > 0 for number in numbers)


def parse_time(text: str | None) -> datetime | None:
    if re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?", text or "", re.ASCII
    ):
        with suppress(ValueError):
            return datetime.fromisoformat(text)
    return None


def parse_payload(payload: bytes | str | None, schema: StructType) -> dict:
    """Decode a payload with Python's JSON parser, as a reference implementation."""
    try:
        parsed = json.loads(payload or "")
    except ValueError:
        parsed = None
    fields = {}
    for field in schema:
        value = parsed.get(field.name) if isinstance(parsed, dict) else None
        if field.dataType == DOUBLE:
            fields[field.name] = float(value) if type(value) in (int, float) else None
        else:
            fields[field.name] = None if value is None else str(value)
    return fields


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as formatted ``explain`` output."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def job_group(spark: SparkSession) -> Iterator[str]:
    """Assign the Spark jobs this thread runs inside the block to a new job group and yield its ID."""
    spark.sparkContext.setLocalProperty(
        "spark.jobGroup.id", group_id := uuid.uuid4().hex
    )
    try:
        yield group_id
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def count_input_rows(spark: SparkSession, group_id: str) -> int:
    """Return the number of input rows read by a job group, according to Spark's task metrics."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage).inputRecords()
        for stage in stages
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            # Copy into DuckDB: Parquet statistics exclude NaN, so predicate pushdown would give wrong results.
            connection.from_arrow(pq.read_table(table_path(data_dir, name))).create(
                name
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return collect_sorted_rows(run_sql(data_dir, sql))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        [v is None for v in row],
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted deterministically by value."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-10
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared within ``tolerance``."""
    actual = collect_sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert (
            matches
        ), f"got {row}, wanted {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"unmatched rows: {(actual[len(expected):] + expected[len(actual):])[:3]}"


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    expected = run_sql(data_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows_equal(actual, collect_sorted_rows(expected))
