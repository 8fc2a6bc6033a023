"""Numeric range checks and exact arithmetic in cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, signum, when

from fieldtally.functions.columns import ColumnOrName, all_of, as_column

# Exclusive upper bound on the magnitude of any realistic amount, duration or rate.
MAX_MAGNITUDE = 1e7


def _all_between(low: float, high: float, values: tuple[ColumnOrName, ...]) -> Column:
    # Simple comparisons are pushed down to the Parquet scan. NaN fails the upper bound because Spark sorts it last.
    return all_of(
        col.isNotNull() & (col > low) & (col < high) for col in map(as_column, values)
    )


def are_valid_numbers(*values: ColumnOrName) -> Column:
    """Check that all values are non-null, not NaN and below ``MAX_MAGNITUDE`` in magnitude. Never returns null."""
    return _all_between(-MAX_MAGNITUDE, MAX_MAGNITUDE, values)


def are_positive(*values: ColumnOrName) -> Column:
    """Check that all values are valid numbers greater than zero. Never returns null."""
    return _all_between(0.0, MAX_MAGNITUDE, values)


def round_to_integer(value: ColumnOrName) -> Column:
    """Round a finite number to the nearest integer, half away from zero, without a decimal conversion."""
    abs_value = F.abs(value)
    return signum(value).cast("long") * (
        floor(abs_value) + (abs_value - floor(abs_value) >= 0.5).cast("long")
    )


def cents(value: ColumnOrName) -> Column:
    """Convert a number to integer cents, rounding its decimal form half away from zero; null if invalid.

    2.675 gives 268 even though the nearest double is slightly below it. Comparing against the double
    nearest to the midpoint gives the exact result without casting to string or decimal.
    """
    value = as_column(value)
    abs_value = F.abs(value)
    floor_cents = floor(abs_value * 100)
    rounded_cents = floor_cents + (abs_value >= (floor_cents * 2 + 1) / 200).cast(
        "long"
    )
    return when(are_valid_numbers(value), signum(value).cast("long") * rounded_cents)


def price(hours: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply hours by rate, rounding both inputs and the result to two decimals; null if either is invalid."""
    product = (cents(hours) * cents(rate)).cast("decimal(19,0)") * expr("0.0001BD")
    return F.round(product, 2).cast("double")
