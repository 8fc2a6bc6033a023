"""Evaluate and tune the overbilling and wrong-rate thresholds, and detect near-threshold billing."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    get,
    getbit,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from fieldtally.functions.columns import (
    all_not_null,
    is_true,
    sum_or_zero,
    with_computed_columns,
)
from fieldtally.functions.numbers import are_positive, cents
from fieldtally.functions.rules import (
    HIGH_RISK_SCORE,
    RULE_WEIGHT,
    DEFAULT_THRESHOLDS,
    Rules,
)
from fieldtally.operators.ordering import (
    OrderedGroups,
    top_n_per_group,
    sum_before,
    sum_of_group,
)
from fieldtally.schemas import ANOMALY_TYPES, HOURS_AND_RATES
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import read_table

# Default thresholds to sweep, as percentages of the actual hours and the contract rate.
HOURS_PERCENTS = (100, 105, 110, 115, 120, 130, 150)
RATE_PERCENTS = (100, 105, 110, 115, 120)

# An invoice counts as near a threshold if only these stricter rules would flag it.
NEAR_LIMIT_RULES = Rules(hours_factor=1.10, rate_factor=1.05)


def sweep_thresholds(
    invoices: DataFrame,
    hours_percents: Sequence[int] = HOURS_PERCENTS,
    rate_percents: Sequence[int] = RATE_PERCENTS,
) -> DataFrame:
    """Compute the flagged invoice count, flagged amount and high-risk subcontractor count per threshold pair.

    A single scan encodes the thresholds each invoice exceeds as a bitmask and aggregates by mask and by
    subcontractor. The pairs are then evaluated on those aggregates rather than on individual invoices.
    """
    conditions = [
        Rules(hours_factor=percent / 100).overbilling() for percent in hours_percents
    ]
    conditions += [
        Rules(rate_factor=percent / 100).wrong_rate() for percent in rate_percents
    ]
    if len(conditions) > 63:
        raise ValueError("A sweep takes at most 63 tolerances.")
    mask = sum(
        is_true(condition).cast("long") * 2**bit
        for bit, condition in enumerate(conditions)
    )
    hit_counts = array(
        *[F.sum(getbit("mask", lit(bit))) for bit in range(len(conditions))]
    )
    aggregates = (
        with_computed_columns(invoices, mask=mask, cents=cents("billed_amount"))
        .groupingSets([["mask"], ["subcontractor_id"]], "mask", "subcontractor_id")
        .agg(
            F.count("*").alias("records"),
            F.sum("cents").alias("cents"),
            hit_counts.alias("hits"),
        )
    )

    threshold_pairs = product(
        enumerate(hours_percents), enumerate(rate_percents, len(hours_percents))
    )
    threshold_grid = array(
        *[struct(*map(lit, hours + rate)) for hours, rate in threshold_pairs]
    )
    is_flagged = getbit("mask", "hours_bit") + getbit("mask", "rate_bit") > 0
    mean_score = (
        RULE_WEIGHT
        * (get("hits", "hours_bit") + get("hits", "rate_bit"))
        / col("records")
    )
    # Add a placeholder row that affects no totals, so every pair is returned even when there are no invoices.
    return (
        aggregates.unionByName(
            invoices.sparkSession.range(0, 1, 1, 1), allowMissingColumns=True
        )
        .select(
            "*",
            inline(threshold_grid).alias(
                "hours_bit", "hours_percent", "rate_bit", "rate_percent"
            ),
        )
        .groupBy("hours_percent", "rate_percent")
        .agg(
            sum_or_zero(when(is_flagged, col("records"))).alias("anomaly_count"),
            sum_or_zero(when(is_flagged, col("cents"))).alias("flagged_cents"),
            count_if(col("mask").isNull() & (mean_score >= HIGH_RISK_SCORE)).alias(
                "high_risk_count"
            ),
        )
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default threshold sweep on the invoices table."""
    return sweep_thresholds(read_table(spark, data_dir, "invoices"))


def find_near_threshold_billers(
    invoices: DataFrame,
    rules: Rules = DEFAULT_THRESHOLDS,
    strict_rules: Rules = NEAR_LIMIT_RULES,
    min_records: int = 20,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Find subcontractors that bill just below a threshold significantly more often than the overall rate predicts."""
    is_near_threshold = (strict_rules.overbilling() & ~rules.overbilling()) | (
        strict_rules.wrong_rate() & ~rules.wrong_rate()
    )
    subcontractor_counts = materialize(
        invoices.filter(
            all_not_null("subcontractor_id") & are_positive(*HOURS_AND_RATES)
        )
        .groupBy("subcontractor_id")
        .agg(
            F.count("*").alias("records"),
            count_if(is_near_threshold).alias("near_records"),
        )
    )
    overall_share = (
        subcontractor_counts.agg(F.sum("near_records") / F.sum("records")).first()[0]
        or 0.0
    )
    expected = col("records") * overall_share
    z_score = try_divide(
        col("near_records") - expected, sqrt(expected * (1 - overall_share))
    )
    return subcontractor_counts.withColumn("z_score", z_score).filter(
        (col("records") >= min_records) & (z_score >= min_z_score)
    )


def threshold_hugging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subcontractors in the invoices table that repeatedly bill just below the rule thresholds."""
    return find_near_threshold_billers(read_table(spark, data_dir, "invoices"))


def evaluate_detectors(
    invoices: DataFrame, rules: Rules = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each detector's confusion matrix, precision and recall against the ``anomaly_type`` labels.

    The duplicate detector flags every row of a job that has more than one invoice.
    """
    label_conditions = {name: col("anomaly_type") == name for name in ANOMALY_TYPES}

    def when_duplicated(count: Column) -> Column:
        return when(F.count("invoice_id") > 1, count)

    counts_per_job = invoices.groupBy("intervention_id").agg(
        F.count("*").alias("records"),
        *[
            count_if(is_labelled).alias(f"{name}_labels")
            for name, is_labelled in label_conditions.items()
        ],
        count_if(rules.overbilling()).alias("overbilling_fired"),
        count_if(rules.overbilling() & label_conditions["overbilling"]).alias(
            "overbilling_hits"
        ),
        count_if(rules.wrong_rate()).alias("wrong_rate_fired"),
        count_if(rules.wrong_rate() & label_conditions["wrong_rate"]).alias(
            "wrong_rate_hits"
        ),
        when_duplicated(F.count("*")).alias("duplicate_fired"),
        when_duplicated(count_if(label_conditions["duplicate"])).alias(
            "duplicate_hits"
        ),
    )

    def build_metrics(detector: str) -> Column:
        actual_positives, predicted_positives, true_positives = (
            sum_or_zero(f"{detector}_{suffix}")
            for suffix in ("labels", "fired", "hits")
        )
        return struct(
            lit(detector).alias("detector"),
            true_positives.alias("true_positives"),
            (predicted_positives - true_positives).alias("false_positives"),
            (actual_positives - true_positives).alias("false_negatives"),
            (
                sum_or_zero("records")
                - predicted_positives
                - actual_positives
                + true_positives
            ).alias("true_negatives"),
            try_divide(true_positives, predicted_positives).alias("rule_precision"),
            try_divide(true_positives, actual_positives).alias("rule_recall"),
        )

    return counts_per_job.agg(
        array(*map(build_metrics, ANOMALY_TYPES)).alias("detectors")
    ).select(inline("detectors"))


def rule_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three detectors against the labels in the invoices table."""
    return evaluate_detectors(read_table(spark, data_dir, "invoices"))


def find_best_thresholds(invoices: DataFrame) -> DataFrame:
    """Find the inclusive ratio threshold that maximises each rule's F1 score against the labels.

    Every observed ratio is evaluated as a candidate, using running totals in descending order of ratio.
    """

    def build_candidate(rule_name: str, billed_col: str, expected_col: str) -> Column:
        return struct(
            lit(rule_name).alias("rule_name"),
            when(
                are_positive(billed_col, expected_col),
                col(billed_col) / col(expected_col),
            ).alias("threshold"),
            (col("anomaly_type") == rule_name).alias("labelled"),
        )

    candidate_structs = array(
        build_candidate("overbilling", "billed_duration", "real_duration"),
        build_candidate("wrong_rate", "rate_applied", "contract_rate"),
    )
    candidates = materialize(
        invoices.select(inline(candidate_structs))
        .filter(all_not_null("threshold"))
        .groupBy("rule_name", "threshold")
        .agg(F.count("*").alias("rows"), count_if("labelled").alias("positives"))
    )
    running_totals = OrderedGroups.of(
        candidates, ["rule_name"], [desc("threshold")]
    ).scan(
        rows_above=sum_before("rows"),
        positives_above=sum_before("positives"),
        positive_rows=sum_of_group("positives"),
    )
    scored = (
        running_totals.rows.filter("positive_rows > 0")
        .select(
            "rule_name",
            "threshold",
            (col("rows_above") + col("rows")).alias("selected_rows"),
            "positive_rows",
            (col("positives_above") + col("positives")).alias("true_positives"),
        )
        .withColumn(
            "f1",
            2 * col("true_positives") / (col("selected_rows") + col("positive_rows")),
        )
    )
    return top_n_per_group(
        scored, ["rule_name"], [desc("f1"), desc("threshold")], 1, "place"
    ).drop("place")


def learn_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the F1-optimal rule thresholds from the labels in the invoices table."""
    return find_best_thresholds(read_table(spark, data_dir, "invoices"))
