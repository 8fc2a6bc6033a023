"""Data quality checks on the job register: timestamps, durations, double bookings and repeat visits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from fieldtally.functions.columns import (
    all_not_null,
    floor_div,
    is_true,
    sum_or_zero,
    with_computed_columns,
)
from fieldtally.functions.numbers import (
    are_positive,
    are_valid_numbers,
    round_to_integer,
)
from fieldtally.functions.times import (
    DAY,
    HOUR,
    SECOND,
    from_micros,
    is_in_timestamp_range,
    format_iso_timestamp,
    parse_timestamp_micros,
)
from fieldtally.operators.groups import Groups
from fieldtally.operators.intervals import summarise_overlaps, with_uncovered_start
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import OrderedGroups, max_before
from fieldtally.operators.skew import Key
from fieldtally.plans.register import distinct_jobs
from fieldtally.sources.tables import read_table, read_tables


def compute_end_times(interventions: DataFrame) -> DataFrame:
    """Compute each job's end time (start plus duration in whole seconds) and the reported end's drift past it."""
    jobs = distinct_jobs(interventions, "start_time", "end_time", "real_duration")
    duration_seconds = when(
        are_valid_numbers("real_duration"),
        round_to_integer(col("real_duration") * 3600),
    )
    end_micros = when(is_in_timestamp_range("end"), col("end"))
    return with_computed_columns(
        jobs, end=parse_timestamp_micros("start_time") + duration_seconds * SECOND
    ).select(
        "intervention_id",
        format_iso_timestamp(from_micros(end_micros)).alias("computed_end"),
        ((parse_timestamp_micros("end_time") - end_micros) / SECOND).alias(
            "drift_seconds"
        ),
    )


def intervention_end_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the computed end time of every registered job and the drift of its reported end time."""
    return compute_end_times(read_table(spark, data_dir, "interventions"))


def find_abnormal_durations(
    interventions: DataFrame, intervention_types: DataFrame
) -> DataFrame:
    """Find jobs whose duration is outside the normal range for their type, with the deviation in hours."""
    output_cols = [
        "intervention_id",
        "subcontractor_id",
        "intervention_type",
        "real_duration",
    ]
    hours_under = col("min_hours") - col("real_duration")
    hours_over = col("real_duration") - col("max_hours")
    jobs = interventions.filter(are_valid_numbers("real_duration")).select(output_cols)
    # Deduplicate last so that only the few out-of-range rows are shuffled.
    return (
        lookup_join(jobs, intervention_types, ["intervention_type"], "inner")
        .filter((hours_under > 0) | (hours_over > 0))
        .select(
            *output_cols,
            when(hours_under > 0, "too_short").otherwise("too_long").alias("finding"),
            when(hours_under > 0, hours_under)
            .otherwise(hours_over)
            .alias("hours_outside"),
        )
        .distinct()
    )


def duration_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered jobs with an implausibly short or long duration."""
    return find_abnormal_durations(
        *read_tables(spark, data_dir, "interventions", "intervention_types")
    )


def _booking_intervals(interventions: DataFrame) -> tuple[DataFrame, Key]:
    """Return technicians' non-empty job intervals in microseconds, and the ``owner`` grouping key."""
    jobs = interventions.filter(all_not_null("technician_id")).withColumnsRenamed(
        {"technician_id": "owner", "intervention_id": "id"}
    )
    intervals = with_computed_columns(
        jobs,
        start=parse_timestamp_micros("start_time"),
        end=parse_timestamp_micros("end_time"),
    )
    return intervals.filter(col("end") > col("start")).select(
        "owner", "id", "start", "end"
    ), Key(jobs, "owner")


def find_double_bookings(interventions: DataFrame) -> DataFrame:
    """Find jobs that overlap the same technician's other jobs, with the count and minimum id of those jobs."""
    return summarise_overlaps(*_booking_intervals(interventions)).select(
        col("id").alias("intervention_id"),
        col("owner").alias("technician_id"),
        col("overlaps").alias("overlapping_jobs"),
        col("least_id").alias("first_other_id"),
    )


def technician_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered jobs during which the technician was also booked on another job."""
    return find_double_bookings(read_table(spark, data_dir, "interventions"))


def compute_daily_hours(interventions: DataFrame) -> DataFrame:
    """Compute booked hours and covered wall-clock hours (overlaps counted once) per technician and day."""
    day_start = col("day") * DAY
    work_date = date_from_unix_date(col("day").cast("int"))

    def sum_hours_from(start_col: str) -> Column:
        micros_in_day = least("end", day_start + DAY) - greatest(start_col, day_start)
        return F.sum(greatest(micros_in_day, lit(0)).cast("double")) / HOUR

    return (
        with_uncovered_start(*_booking_intervals(interventions))
        .withColumn(
            "day",
            explode(sequence(floor_div("start", DAY), floor_div(col("end") - 1, DAY))),
        )
        .groupBy(col("owner").alias("technician_id"), work_date.alias("work_date"))
        .agg(
            count("*").alias("jobs"),
            sum_hours_from("start").alias("booked_hours"),
            sum_hours_from("uncovered_start").alias("covered_hours"),
        )
    )


def technician_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technician's daily booked and covered hours for the registered jobs."""
    return compute_daily_hours(read_table(spark, data_dir, "interventions"))


def find_rework_chains(interventions: DataFrame, within_days: int = 14) -> DataFrame:
    """Sessionize visits for the same problem into rework chains and sum the hours after the first visit.

    A repeat visit continues the chain of the previous failed or repeated job with the same subcontractor,
    location and type if that job started at most ``within_days`` earlier.
    """
    key_cols = ["subcontractor_id", "location", "intervention_type"]
    candidates = interventions.filter(
        col("status").isin("failed", "re_iterated") & all_not_null(*key_cols)
    )
    visits = (
        with_computed_columns(candidates, start=parse_timestamp_micros("start_time"))
        .filter(all_not_null("start"))
        .select("intervention_id", *key_cols, "status", "start", "real_duration")
    )
    sort_key = struct("start", "intervention_id")
    continues_chain = is_true(
        (col("status") == "re_iterated")
        & (col("start") - col("previous") <= within_days * DAY)
    )
    visit_groups = Groups.of(visits, Key(candidates, *key_cols)).reduce(
        DataFrame.distinct
    )
    ordered_groups = (
        OrderedGroups.within(visit_groups, ["start", "intervention_id"])
        .scan(previous=max_before("start"))
        .scan(last_beginning=max_before(when(~continues_chain, sort_key)))
    )
    first_job = when(continues_chain, col("last_beginning")).otherwise(sort_key)[
        "intervention_id"
    ]
    rework_hours = when(
        continues_chain & are_positive("real_duration"), col("real_duration")
    )
    chains = ordered_groups.reduce(
        lambda df: df.groupBy(first_job.alias("first_job"), *key_cols).agg(
            F.max(sort_key)["intervention_id"].alias("last_job"),
            count("*").alias("visits"),
            sum_or_zero(rework_hours).alias("rework_hours"),
        )
    )
    return chains.filter("visits > 1").select(
        "first_job", "last_job", *key_cols, "visits", "rework_hours"
    )


def rework_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count and rework hours of each rework chain in the job register."""
    return find_rework_chains(read_table(spark, data_dir, "interventions"))
