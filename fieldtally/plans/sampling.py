"""Deterministic invoice sampling for manual audits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    floor,
    least,
    lit,
    when,
)

from fieldtally.functions.columns import (
    all_not_null,
    widen_to_decimal,
    deterministic_uniform,
)
from fieldtally.functions.numbers import are_positive, cents
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.operators.ordering import (
    OrderedGroups,
    top_n_per_group,
    sum_before,
    sum_of_group,
)
from fieldtally.sources.tables import read_table


def draw_stratified_sample(
    invoices: DataFrame,
    seed: int,
    per_stratum: int = 3,
    rules: Rules = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Sample invoices uniformly within strata defined by subcontractor and flagged status.

    ``sample_weight`` is the number of invoices that each sampled invoice represents.
    """
    stratum_cols = ["subcontractor_id", "flagged"]
    population = (
        invoices.filter(all_not_null("subcontractor_id", "invoice_id"))
        .groupBy("subcontractor_id", "invoice_id")
        .agg(bool_or(rules.flagged()).alias("flagged"))
    )
    stratum_sizes = population.groupBy(stratum_cols).agg(
        count("*").alias("stratum_size")
    )
    random_order = [
        deterministic_uniform(seed, "stratum", "subcontractor_id", "invoice_id"),
        "invoice_id",
    ]
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return (
        top_n_per_group(population, stratum_cols, random_order, per_stratum, "place")
        .join(stratum_sizes, stratum_cols)
        .select(
            "subcontractor_id",
            "invoice_id",
            "flagged",
            "stratum_size",
            weight.alias("sample_weight"),
        )
    )


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Sample up to three flagged and three unflagged invoices per subcontractor from the invoices table."""
    return draw_stratified_sample(read_table(spark, data_dir, "invoices"), seed)


def draw_monetary_unit_sample(invoices: DataFrame, num_points: int = 200) -> DataFrame:
    """Sample invoices with probability proportional to their billed amount.

    The cumulative amount, ordered by invoice id, is split into ``num_points`` equal intervals.
    An invoice gets one hit for each interval midpoint that falls within its cumulative range.
    """
    amounts = (
        invoices.filter(all_not_null("invoice_id") & are_positive("billed_amount"))
        .groupBy("invoice_id")
        .agg(cents(F.max("billed_amount")).alias("billed_cents"))
        .filter("billed_cents > 0")
    )
    running_totals = OrderedGroups.of_all(amounts, ["invoice_id"]).scan(
        cents_before=sum_before("billed_cents"), total=sum_of_group("billed_cents")
    )

    def count_points_below(offset: Column) -> Column:
        total = widen_to_decimal("total")
        return call_function(
            "div", widen_to_decimal(offset) * (2 * num_points) + total - 1, total * 2
        )

    def estimate_points_below(offset: Column, margin: float) -> Column:
        return floor(offset / col("total") * num_points + 0.5 + margin)

    start = col("cents_before")
    end = col("cents_before") + col("billed_cents")
    # Exact decimal arithmetic is slow, so use it only for invoices near a sampling point.
    hits = when(
        estimate_points_below(end, 1e-6) > estimate_points_below(start, -1e-6),
        count_points_below(end) - count_points_below(start),
    )
    return running_totals.rows.select(
        "invoice_id", "billed_cents", "cents_before", hits.alias("hits")
    ).filter("hits > 0")


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary-unit sample from the invoices table for a financial audit."""
    return draw_monetary_unit_sample(read_table(spark, data_dir, "invoices"))
