"""Unsupervised outlier scoring for invoices, without fixed tolerances.

The model is the empirical distribution of four ratios that equal 1 on a correct invoice. The score is
the sum of their negative log tail probabilities (ECOD; Li et al., IEEE TKDE 2022).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, greatest, least, lit, log

from fieldtally.functions.numbers import are_positive
from fieldtally.schemas import INVOICE, double_field_names
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import read_table

# Log ratios are bucketed into 1% bins, so each histogram has at most 2,001 rows and can be broadcast.
_BINS_PER_UNIT = 100
_MAX_ABS_BIN = 1_000


def _ratio_bins() -> dict[str, Column]:
    log_ratios = {
        "hours_bin": log("billed_duration") - log("real_duration"),
        "rate_bin": log("rate_applied") - log("contract_rate"),
        "billed_bin": log("billed_amount")
        - log("billed_duration")
        - log("rate_applied"),
        "expected_bin": log("expected_amount")
        - log("real_duration")
        - log("contract_rate"),
    }
    return {
        name: greatest(
            least(floor(value * _BINS_PER_UNIT + 0.5), lit(_MAX_ABS_BIN)),
            lit(-_MAX_ABS_BIN),
        )
        for name, value in log_ratios.items()
    }


def with_outlier_score(invoices: DataFrame) -> DataFrame:
    """Keep invoices whose numeric fields are all positive and add ``outlier_score``; higher is more anomalous."""
    bins = _ratio_bins()
    binned = invoices.filter(are_positive(*double_field_names(INVOICE))).withColumns(
        bins
    )

    ratio_window = Window.partitionBy("ratio")
    total_count = F.sum("count").over(ratio_window)
    cumulative_count = F.sum("count").over(ratio_window.orderBy("bin"))
    tail_count = least(cumulative_count, total_count - cumulative_count + col("count"))
    bin_scores = materialize(
        binned.unpivot([], list(bins), "ratio", "bin")
        .groupBy("ratio", "bin")
        .count()
        .select("ratio", "bin", log(total_count / tail_count).alias("surprise"))
    )

    scored = binned.withColumn("outlier_score", lit(0.0))
    for name in bins:
        ratio_scores = bin_scores.filter(col("ratio") == name).select(
            col("bin").alias(name), "surprise"
        )
        scored = scored.join(broadcast(ratio_scores), name, "left")
        scored = scored.withColumn(
            "outlier_score", col("outlier_score") + col("surprise")
        ).drop("surprise")
    return scored.select(*invoices.columns, "outlier_score")


def unlabelled_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier scores for the stored invoices, to catch anomalies that the fixed rules miss."""
    return with_outlier_score(read_table(spark, data_dir, "invoices"))
