"""Daily spend forecasts per zone, using a linear trend and weekly seasonality."""

from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from fieldtally.functions.columns import with_computed_columns
from fieldtally.functions.numbers import are_valid_numbers
from fieldtally.functions.times import parse_timestamp_day
from fieldtally.sources.tables import read_tables

_DAYS_PER_WEEK = 7


def forecast_spend(
    invoices: DataFrame,
    subcontractors: DataFrame,
    first_day: date,
    last_day: date,
    days_ahead: int,
) -> DataFrame:
    """Forecast each zone's daily spend after ``last_day`` from its daily totals since ``first_day``.

    Fits a least squares regression with one intercept per weekday and a shared slope; days without
    invoices count as zero. All zones cover the same dates, so there is a closed-form solution that
    needs only two sums per zone and weekday.
    """
    num_days = (last_day - first_day).days + 1
    if num_days <= _DAYS_PER_WEEK or days_ahead < 1:
        raise ValueError(
            "A forecast needs more than a week of history and at least one day ahead."
        )
    days_by_weekday = [
        range(weekday, num_days, _DAYS_PER_WEEK) for weekday in range(_DAYS_PER_WEEK)
    ]
    sum_of_squares = sum(
        (day - fmean(days)) ** 2 for days in days_by_weekday for day in days
    )

    weekday = col("day") % _DAYS_PER_WEEK
    centred_day = col("day") - lit([fmean(days) for days in days_by_weekday])[weekday]
    subcontractor_totals = (
        with_computed_columns(
            invoices, day=datediff(parse_timestamp_day("billing_date"), lit(first_day))
        )
        .filter(
            are_valid_numbers("billed_amount") & col("day").between(0, num_days - 1)
        )
        .groupBy("subcontractor_id", weekday.alias("weekday"))
        .agg(
            F.sum("billed_amount").alias("amount"),
            F.sum(centred_day * col("billed_amount")).alias("moment"),
        )
    )
    weekday_means = [
        F.sum(when(col("weekday") == weekday_index, col("amount")).otherwise(0))
        / len(days)
        for weekday_index, days in enumerate(days_by_weekday)
    ]
    return (
        subcontractor_totals.join(
            subcontractors.select("subcontractor_id", "zone"),
            "subcontractor_id",
            "left",
        )
        .groupBy("zone")
        .agg(
            array(*weekday_means).alias("weekday_means"),
            (F.sum("moment") / sum_of_squares).alias("slope"),
        )
        .withColumn(
            "day", explode(sequence(lit(num_days), lit(num_days + days_ahead - 1)))
        )
        .select(
            "zone",
            date_add(lit(first_day), "day").alias("forecast_day"),
            (col("weekday_means")[weekday] + col("slope") * centred_day).alias(
                "forecast_amount"
            ),
        )
    )


def forecast_zone_spend(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 3, 31),
    days_ahead: int = 30,
) -> DataFrame:
    """Forecast daily spend per zone from the stored invoices; by default, one month from a quarter of history."""
    return forecast_spend(
        *read_tables(spark, data_dir, "invoices", "subcontractors"),
        first_day,
        last_day,
        days_ahead
    )
