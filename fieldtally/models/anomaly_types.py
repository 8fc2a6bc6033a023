"""Anomaly type classification, trained on labelled historical invoices."""

import logging

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    struct,
    try_divide,
    when,
)

from fieldtally.functions.columns import all_not_null, is_true
from fieldtally.functions.numbers import are_positive
from fieldtally.functions.payloads import decode
from fieldtally.functions.text import is_well_formed
from fieldtally.functions.times import parse_timestamp
from fieldtally.operators.groups import Groups
from fieldtally.operators.joins import lookup_join
from fieldtally.plans.register import job_key
from fieldtally.schemas import ANOMALY_TYPES, INVOICE, MESSAGE_POSITION
from fieldtally.sources.scratch import materialize, scratch_folder, scratch_scope
from fieldtally.sources.tables import read_tables
from fieldtally.sources.versions import Versions

log = logging.getLogger(__name__)

CLASSES = ("none", *ANOMALY_TYPES)

_FEATURE_COLUMNS = [
    "hours_step",
    "rate_step",
    "billed_before",
    "bills_step",
    "regular_job_id",
    "numbered_job_id",
]

# Excess hours and rates are bucketed into 2.5% bins, capped at 125%.
_BINS_PER_UNIT = 40
_MAX_BIN = 50

# Invoice counts per job use log2 bins. Above this cap, the job id is a placeholder rather than a single job.
_MAX_LOG2_BIN = 5


def true_class() -> Column:
    """Return an invoice's ground-truth class; null or unknown labels map to ``none``."""
    return when(
        col("anomaly_type").isin(*ANOMALY_TYPES), col("anomaly_type")
    ).otherwise(CLASSES[0])


def _find_rebilled_jobs(invoices: DataFrame) -> DataFrame:
    """Return ``bills`` and ``first_bill`` for each job billed more than once; unparseable dates sort last."""
    keyed_invoices = invoices.filter(all_not_null("invoice_id", "intervention_id"))
    billed_at = parse_timestamp("billing_date")
    first_bill = F.min(struct(billed_at.isNull(), billed_at, "invoice_id"))[
        "invoice_id"
    ].alias("first_bill")
    return (
        Groups.of(
            keyed_invoices.select("intervention_id", "invoice_id", "billing_date"),
            job_key(keyed_invoices),
        )
        .without_loners()
        .reduce(
            lambda df: df.groupBy("intervention_id").agg(
                first_bill, count("*").alias("bills")
            )
        )
        .rows.filter("bills > 1")
    )


def _with_features(invoices: DataFrame, all_invoices: DataFrame) -> DataFrame:
    """Add ``_FEATURE_COLUMNS``, none of which uses the label. ``all_invoices`` must include ``invoices``."""

    def bin_excess(billed_col: str, expected_col: str) -> Column:
        scaled_excess = least(
            (col(billed_col) / col(expected_col) - 1) * _BINS_PER_UNIT, lit(_MAX_BIN)
        )
        return when(
            are_positive(billed_col, expected_col),
            ceil(greatest(scaled_excess, lit(0))),
        ).otherwise(-1)

    return lookup_join(
        invoices, materialize(_find_rebilled_jobs(all_invoices)), job_key(invoices)
    ).withColumns(
        {
            "hours_step": bin_excess("billed_duration", "real_duration"),
            "rate_step": bin_excess("rate_applied", "contract_rate"),
            "billed_before": is_true(col("invoice_id") != col("first_bill")),
            "bills_step": least(
                ceil(log2(coalesce("bills", lit(1)))), lit(_MAX_LOG2_BIN)
            ),
            "regular_job_id": is_well_formed("intervention_id"),
            "numbered_job_id": is_true(col("intervention_id").rlike("[0-9]")),
        }
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features").transform(
        df
    )


class AnomalyClassifier:
    """A decision tree classifier on excess hours, excess rate and rebilling features, saved at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = Versions(spark, f"{path}/models")
        self._reports = Versions(spark, f"{path}/reports")

    def train(self, history: DataFrame, seed: int) -> None:
        """Fit and save a decision tree. Nothing is saved if ``history`` is empty.

        The features are discrete, so the training data aggregates to a bounded table of counts. These
        are used as sample weights, which also makes the model independent of row order.
        """
        label = array_position(lit(list(CLASSES)), true_class()) - 1
        with scratch_scope():
            train_df = materialize(
                _with_features(history, history)
                .groupBy(*_FEATURE_COLUMNS, label.alias("label"))
                .count()
            )
            if train_df.isEmpty():
                return
            # maxBins is high enough that Spark never samples, even for the largest possible training set.
            estimator = DecisionTreeClassifier(
                weightCol="count",
                maxDepth=7,
                maxBins=1024,
                minWeightFractionPerNode=0.001,
                seed=seed,
            )
            model = estimator.fit(_assemble_features(train_df))
        with self._store.new() as version:
            model.save(f"{version.path}/tree")

    def predict(self, invoices: DataFrame, history: DataFrame) -> DataFrame:
        """Add ``predicted_type`` using the saved model, defaulting to ``none`` if there is no model."""
        model_path = self._store.find("tree")
        if model_path is None:
            return invoices.withColumn("predicted_type", lit(CLASSES[0]))
        model = DecisionTreeClassificationModel.load(model_path)
        all_invoices = history.select(INVOICE.names).unionByName(
            invoices.select(INVOICE.names)
        )
        predictions = model.transform(
            _assemble_features(_with_features(invoices, all_invoices))
        )
        class_name = lit(list(CLASSES))[col("prediction").cast("int")]
        return predictions.select(*invoices.columns, class_name.alias("predicted_type"))

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Save, log and return the precision, recall and F1 of each class on labelled predictions."""
        is_actual = col("actual") == col("class")
        is_predicted = col("predicted_type") == col("class")

        def count_where(condition: Column) -> Column:
            return F.sum(when(condition, col("count")).otherwise(0))

        true_positives = count_where(is_actual & is_predicted)
        class_metrics = (
            predictions.groupBy(true_class().alias("actual"), "predicted_type")
            .count()
            .withColumn("class", explode(lit(list(CLASSES))))
            .groupBy("class")
            .agg(
                count_where(is_actual).alias("support"),
                try_divide(true_positives, count_where(is_predicted)).alias(
                    "precision"
                ),
                try_divide(true_positives, count_where(is_actual)).alias("recall"),
                try_divide(
                    2 * true_positives,
                    count_where(is_actual) + count_where(is_predicted),
                ).alias("f1"),
            )
        )
        self._reports.write({"classes": class_metrics})
        report = self._reports.read("classes", class_metrics.schema)
        for row in report.take(len(CLASSES)):
            log.info("Anomaly classifier: %s", row.asDict())
        return report


def classify_anomaly_type(
    spark: SparkSession, data_dir: str, seed: int = 42, model_dir: str | None = None
) -> DataFrame:
    """Train on the stored invoices and predict the anomaly type of each invoice message."""
    history, messages = read_tables(spark, data_dir, "invoices", "invoice_messages")
    classifier = AnomalyClassifier(spark, model_dir or scratch_folder(spark))
    classifier.train(history, seed)
    new_invoices = materialize(
        decode(messages, INVOICE).filter(all_not_null("invoice_id"))
    )
    predictions = materialize(
        classifier.predict(new_invoices, history).select(
            *MESSAGE_POSITION.names, "invoice_id", "predicted_type", "anomaly_type"
        )
    )
    classifier.evaluate(predictions)
    return predictions.drop("anomaly_type")
