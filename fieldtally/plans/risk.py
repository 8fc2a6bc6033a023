"""Subcontractor risk metrics: rolling scores, change points, Bayesian smoothing and pattern mining.

Windows are partitioned by subcontractor and applied only after aggregating to one row per calendar day.
"""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    unix_date,
    var_pop,
)

from fieldtally.functions.columns import (
    all_not_null,
    widen_to_decimal,
    with_computed_columns,
)
from fieldtally.functions.rules import HIGH_RISK_SCORE, DEFAULT_THRESHOLDS, Rules
from fieldtally.functions.times import parse_timestamp_day
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import top_n_per_group
from fieldtally.operators.skew import Key
from fieldtally.plans.register import job_key, partition_jobs_by_id
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import read_table, read_tables

PATTERN_ATTRIBUTES = (
    "subcontractor_id",
    "technician_id",
    "location",
    "intervention_type",
    "status",
)

# Lower bound on the weight of the global prior in a smoothed share, as a pseudo-count of invoices.
MIN_PRIOR_WEIGHT = 0.1


def _daily_counts(invoices: DataFrame, rules: Rules) -> DataFrame:
    return (
        with_computed_columns(invoices, billing_day=parse_timestamp_day("billing_date"))
        .filter(all_not_null("subcontractor_id", "billing_day"))
        .groupBy("subcontractor_id", "billing_day")
        .agg(
            count("*").alias("records"),
            count_if(rules.flagged()).alias("flagged"),
            F.sum(rules.anomaly_score()).alias("score"),
        )
    )


def compute_rolling_risk(
    invoices: DataFrame, rules: Rules = DEFAULT_THRESHOLDS, days: int = 30
) -> DataFrame:
    """Compute the mean anomaly score over the trailing ``days`` days for each subcontractor and billing day."""
    rolling_window = (
        Window.partitionBy("subcontractor_id")
        .orderBy(unix_date("billing_day"))
        .rangeBetween(1 - days, 0)
    )
    return (
        _daily_counts(invoices, rules)
        .select(
            "subcontractor_id",
            "billing_day",
            col("records").alias("day_records"),
            F.sum("records").over(rolling_window).alias("window_records"),
            F.sum("score").over(rolling_window).alias("window_score"),
        )
        .withColumn("window_score", col("window_score") / col("window_records"))
        .withColumn("high_risk", col("window_score") >= HIGH_RISK_SCORE)
    )


def rolling_subcontractor_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subcontractor's 30-day rolling mean score, so older history does not mask recent anomalies."""
    return compute_rolling_risk(read_table(spark, data_dir, "invoices"))


def find_change_points(
    invoices: DataFrame,
    rules: Rules = DEFAULT_THRESHOLDS,
    min_records: int = 10,
    min_increase: Fraction = Fraction(3, 10),
) -> DataFrame:
    """Find subcontractors whose flagged share rose by at least ``min_increase``, and the day of the change.

    The change point maximises the CUSUM statistic among days with at least ``min_records`` records on each side.
    """
    day_window = Window.partitionBy("subcontractor_id").orderBy("billing_day")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = (
        _daily_counts(invoices, rules)
        .select(
            "subcontractor_id",
            col("billing_day").alias("change_day"),
            F.sum("records").over(preceding_window).alias("records_before"),
            F.sum("flagged").over(preceding_window).alias("flagged_before"),
            (
                F.sum("records").over(full_window)
                - F.sum("records").over(preceding_window)
            ).alias("records_after"),
            (
                F.sum("flagged").over(full_window)
                - F.sum("flagged").over(preceding_window)
            ).alias("flagged_after"),
        )
        .filter(
            (col("records_before") >= min_records)
            & (col("records_after") >= min_records)
        )
    )
    cusum = widen_to_decimal("flagged_after") * widen_to_decimal(
        "records_before"
    ) - widen_to_decimal("flagged_before") * widen_to_decimal("records_after")
    count_product = widen_to_decimal("records_before") * widen_to_decimal(
        "records_after"
    )
    return (
        top_n_per_group(
            splits, ["subcontractor_id"], [cusum.desc(), "change_day"], 1, "place"
        )
        .filter(
            cusum * min_increase.denominator >= count_product * min_increase.numerator
        )
        .drop("place")
    )


def risk_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subcontractors in the invoices table whose anomaly share increased sharply."""
    return find_change_points(read_table(spark, data_dir, "invoices"))


def smooth_flagged_shares(
    invoices: DataFrame, rules: Rules = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Shrink each subcontractor's flagged share towards the global mean, more strongly for small samples.

    Uses an empirical Bayes beta prior fitted to all subcontractors' shares by the method of moments.
    """
    subcontractor_counts = materialize(
        invoices.filter(all_not_null("subcontractor_id"))
        .groupBy("subcontractor_id")
        .agg(
            count("*").alias("records"),
            count_if(rules.flagged()).alias("anomaly_count"),
        )
    )
    share = col("anomaly_count") / col("records")
    mean, variance, shares_differ = subcontractor_counts.agg(
        avg(share), var_pop(share), F.min(share) < F.max(share)
    ).first()
    prior_weight = (
        max(mean * (1 - mean) / variance - 1, MIN_PRIOR_WEIGHT)
        if shares_differ
        else MIN_PRIOR_WEIGHT
    )
    smoothed_share = (col("anomaly_count") + prior_weight * (mean or 0.0)) / (
        col("records") + prior_weight
    )
    return subcontractor_counts.withColumns(
        {"prior_weight": lit(prior_weight), "smoothed_share": smoothed_share}
    )


def smoothed_subcontractor_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subcontractor's underlying anomaly share, so small samples do not dominate rankings."""
    return smooth_flagged_shares(read_table(spark, data_dir, "invoices"))


def find_risk_patterns(
    invoices: DataFrame,
    interventions: DataFrame,
    rules: Rules = DEFAULT_THRESHOLDS,
    min_anomalies: int = 10,
    min_lift: int = 2,
    max_attributes: int = 3,
) -> DataFrame:
    """Find combinations of attribute values whose flagged share is at least ``min_lift`` times the overall share.

    Attributes that are not part of a pattern are null. A pattern cannot have more anomalies than any of
    its individual values, so infrequent values are pruned before combinations are generated (Apriori pruning).
    """
    count_cols = {"records": lit(1), "anomaly_count": rules.flagged().cast("int")}
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    invoice_flags = invoices.withColumns(count_cols).select(
        "intervention_id", "subcontractor_id", *count_cols
    )
    jobs = partition_jobs_by_id(interventions, *PATTERN_ATTRIBUTES[1:])
    enriched = materialize(
        lookup_join(invoice_flags, jobs, job_key(invoices), "inner").drop(
            "intervention_id"
        )
    )
    total_records, total_anomalies = (
        lit(total).cast("long") for total in enriched.agg(*sum_exprs).first()
    )

    grouping_sets = [
        subset
        for size in range(1, max_attributes + 1)
        for subset in combinations(PATTERN_ATTRIBUTES, size)
    ]
    null_count = sum(col(name).isNull().cast("int") for name in PATTERN_ATTRIBUTES)
    observed = widen_to_decimal("anomaly_count") * widen_to_decimal(total_records)
    expected = widen_to_decimal("records") * widen_to_decimal(total_anomalies)
    return (
        _nullify_rare_values(enriched, min_anomalies)
        .groupBy(*PATTERN_ATTRIBUTES)
        .agg(*sum_exprs)
        .groupingSets(grouping_sets, *PATTERN_ATTRIBUTES)
        .agg(bit_count(grouping_id()).alias("left_open"), *sum_exprs)
        .filter(null_count == col("left_open"))
        .filter(
            (col("anomaly_count") >= min_anomalies) & (observed >= expected * min_lift)
        )
        .select(
            *PATTERN_ATTRIBUTES,
            *count_cols,
            (observed.cast("double") / expected.cast("double")).alias("lift")
        )
    )


def _nullify_rare_values(invoices: DataFrame, min_anomalies: int) -> DataFrame:
    """Set attribute values to null if they occur on fewer than ``min_anomalies`` flagged invoices."""
    frequent_values = materialize(
        invoices.filter("anomaly_count > 0")
        .unpivot([], PATTERN_ATTRIBUTES, "attribute", "value")
        .groupBy("attribute", "value")
        .count()
        .filter(col("count") >= min_anomalies)
    )
    pruned = invoices
    for name in PATTERN_ATTRIBUTES:
        lookup = frequent_values.filter(col("attribute") == name).select(
            col("value").alias(name), "value"
        )
        pruned = (
            lookup_join(pruned, lookup, Key(invoices, name))
            .drop(name)
            .withColumnRenamed("value", name)
        )
    return pruned


def mine_risk_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the subcontractors, technicians, locations, job types and statuses associated with flagged invoices."""
    return find_risk_patterns(
        *read_tables(spark, data_dir, "invoices", "interventions")
    )
