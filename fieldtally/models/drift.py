"""Feature drift detection between new invoices and the history used to fit the models and tolerances."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    floor,
    isnan,
    lit,
    log,
    try_divide,
    when,
)

from fieldtally.functions.payloads import decode
from fieldtally.schemas import HOURS_AND_RATES, INVOICE
from fieldtally.sources.tables import read_tables

# The conventional population stability index (PSI) threshold for investigating drift.
DRIFT_THRESHOLD = 0.1


def _log_bin_label(value: Column, log_base: float) -> Column:
    """Return a value's log-scale bin label. Bin widths grow by a factor of ``log_base``, with no upper limit.

    Negative values, zero, NaN, the infinities and null all get separate bins.
    """
    bin_index = when(
        F.abs(value) < math.inf, floor(log(F.abs(value)) / math.log(log_base) + 0.5)
    )
    label = concat_ws(" ", when(value < 0, "negative").otherwise("positive"), bin_index)
    return (
        when(value.isNull(), "missing")
        .when(isnan(value), "nan")
        .when(value == 0, "zero")
        .otherwise(label)
    )


def _feature_bins() -> dict[str, Column]:
    return {
        "hours_ratio": _log_bin_label(
            try_divide("billed_duration", "real_duration"), 1.05
        ),
        "rate_ratio": _log_bin_label(try_divide("rate_applied", "contract_rate"), 1.05),
        "billed_amount": _log_bin_label(col("billed_amount"), 1.25),
        "real_duration": _log_bin_label(col("real_duration"), 1.25),
        "contract_rate": _log_bin_label(col("contract_rate"), 1.1),
    }


def measure_drift(
    history: DataFrame, new_invoices: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature between two sets of invoices.

    Bin counts are smoothed by adding 0.5, so that a bin present in only one input does not
    make the PSI infinite. The PSI is null if either input is empty.
    """

    def bin_features(invoices: DataFrame, is_new: bool) -> DataFrame:
        return invoices.select(
            lit(is_new).alias("is_new"),
            *[expr.alias(name) for name, expr in _feature_bins().items()]
        )

    def bin_share(count_col: str) -> Column:
        return (col(count_col) + 0.5) / F.sum(col(count_col) + 0.5).over(
            Window.partitionBy("feature")
        )

    counts = (
        bin_features(history, False)
        .unionByName(bin_features(new_invoices, True))
        .unpivot("is_new", None, "feature", "bin")
        .groupBy("feature", "bin")
        .agg(count_if(~col("is_new")).alias("before"), count_if("is_new").alias("now"))
    )
    return (
        counts.withColumn(
            "shift",
            (bin_share("now") - bin_share("before"))
            * log(bin_share("now") / bin_share("before")),
        )
        .groupBy("feature")
        .agg(
            F.sum("before").alias("history_records"),
            F.sum("now").alias("new_records"),
            when((F.sum("before") > 0) & (F.sum("now") > 0), F.sum("shift")).alias(
                "stability_index"
            ),
        )
        .withColumn("drifted", col("stability_index") >= threshold)
    )


def billing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the stored invoices and the invoice messages, to decide when to retrain."""
    invoices, messages = read_tables(spark, data_dir, "invoices", "invoice_messages")
    return measure_drift(
        invoices, decode(messages, INVOICE, only=["billed_amount", *HOURS_AND_RATES])
    )
