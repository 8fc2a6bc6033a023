"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*values: ColumnOrName) -> Column:
    """Check whether all values are non-null."""
    return all_of(as_column(value).isNotNull() for value in values)


def is_true(condition: ColumnOrName) -> Column:
    """Return ``condition`` with nulls coalesced to false."""
    return coalesce(condition, lit(False))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 when it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def widen_to_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to decimal so that multiplying it by another cannot overflow."""
    return as_column(value).cast("decimal(19,0)")


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide an integer by ``divisor``, rounding down even for negative values."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def deterministic_uniform(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Hash the arguments to a uniform value in [0, 1) that is stable across reruns and task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(salt), *keys), 11) / float(2**53)


def row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition: the low 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive ``struct`` expression into columns, evaluating it once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter on it. Filters
    on a generator's output cannot be pushed below it, so they reuse the computed columns instead.
    """
    return rows.select("*", inline(array(struct)))


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new, expensive columns so that downstream filters do not re-evaluate them."""
    return with_struct_fields(
        rows, F.struct(*[column.alias(name) for name, column in columns.items()])
    )
