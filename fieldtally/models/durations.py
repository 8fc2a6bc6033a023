"""Job duration prediction, used as a benchmark for the hours that subcontractors report."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt

from fieldtally.functions.columns import all_not_null, with_computed_columns
from fieldtally.functions.times import parse_timestamp_day
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.skew import Key
from fieldtally.plans.register import biller_key, distinct_jobs
from fieldtally.schemas import DOUBLE, STRING, make_schema
from fieldtally.sources.scratch import materialize, scratch_folder, scratch_scope
from fieldtally.sources.tables import read_tables
from fieldtally.sources.versions import Versions

log = logging.getLogger(__name__)

MAX_HOURS = 24

# Features in fitting order, each with its prior weight: the job count at which a category's observed
# factor carries the same weight as the prior of no effect.
PRIOR_JOBS = {"intervention_type": 1, "status": 20, "zone": 100, "subcontractor_id": 5}

_OVERALL_MEAN_SCHEMA = make_schema(mean_hours=DOUBLE)
_TYPE_MEANS_SCHEMA = make_schema(intervention_type=STRING, type_hours=DOUBLE)


def build_job_features(
    interventions: DataFrame, subcontractors: DataFrame
) -> DataFrame:
    """Return ``start_day`` and the features of each job with a plausible duration and a parseable start time."""
    valid_interventions = with_computed_columns(
        interventions, start_day=parse_timestamp_day("start_time")
    ).filter(
        all_not_null("start_day")
        & (col("real_duration") > 0)
        & (col("real_duration") <= MAX_HOURS)
    )
    jobs = distinct_jobs(
        valid_interventions,
        "subcontractor_id",
        "intervention_type",
        "status",
        "start_day",
        "real_duration",
    )
    return lookup_join(
        jobs,
        subcontractors.select("subcontractor_id", "zone"),
        biller_key(interventions),
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result does not depend on row order."""
    return F.sum(value.cast("decimal(28,9)")).cast("double")


class DurationModel:
    """A multiplicative model (mean hours times one factor per feature), saved at ``path``.

    Each feature is fitted to the residuals of the previous ones, and factors for rare categories are
    shrunk towards 1. Factors are stored as tables, so the model scales to any number of subcontractors.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = Versions(spark, path)

    def train(self, jobs: DataFrame) -> None:
        """Fit and save the model, together with the mean hours per type as a baseline."""
        with scratch_scope():
            group_totals = materialize(
                jobs.groupBy(*PRIOR_JOBS).agg(
                    count("*").alias("jobs"),
                    _deterministic_sum(col("real_duration")).alias("hours"),
                )
            )
            total_hours = _deterministic_sum(col("hours"))
            job_count = F.sum("jobs")
            mean_hours = group_totals.agg(total_hours / job_count).first()[0] or 1.0
            tables = {
                "overall": jobs.sparkSession.range(0, 1, 1, 1).select(
                    lit(mean_hours).alias("mean_hours")
                ),
                "type_means": group_totals.groupBy("intervention_type").agg(
                    (total_hours / job_count).alias("type_hours")
                ),
            }
            fitted = group_totals.withColumn("predicted_hours", lit(mean_hours))
            for feature, prior_weight in PRIOR_JOBS.items():
                observed_factor = total_hours / _deterministic_sum(
                    col("predicted_hours") * col("jobs")
                )
                factor = (observed_factor * job_count + prior_weight) / (
                    job_count + prior_weight
                )
                tables[feature] = materialize(
                    fitted.groupBy(feature).agg(factor.alias("factor"))
                )
                fitted = _apply_factor(
                    fitted, tables[feature], Key(group_totals, feature)
                )
            self._store.write(tables)

    def predict(self, jobs: DataFrame) -> DataFrame:
        """Add ``predicted_hours`` and ``baseline_hours``. Null or unseen categories get a factor of 1."""
        mean_hours = lit(
            self._store.read("overall", _OVERALL_MEAN_SCHEMA).first().mean_hours
        )
        predictions = jobs.withColumn("predicted_hours", mean_hours)
        for feature in PRIOR_JOBS:
            factors = self._store.read(
                feature, make_schema(**{feature: STRING}, factor=DOUBLE)
            )
            predictions = _apply_factor(predictions, factors, Key(jobs, feature))
        with_means = lookup_join(
            predictions,
            self._store.read("type_means", _TYPE_MEANS_SCHEMA),
            Key(jobs, "intervention_type"),
        )
        baseline = coalesce("type_hours", mean_hours)
        return with_means.select(
            *jobs.columns, "predicted_hours", baseline.alias("baseline_hours")
        )

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Save, log and return the root mean squared errors of the model and of the baseline."""

        def rmse(prediction_col: str) -> Column:
            return sqrt(avg((col(prediction_col) - col("real_duration")) ** 2))

        metrics = predictions.agg(
            count("*").alias("jobs"),
            rmse("predicted_hours").alias("model_rmse"),
            rmse("baseline_hours").alias("baseline_rmse"),
        )
        self._store.write({"errors": metrics})
        report = self._store.read("errors", metrics.schema)
        log.info("Duration model: %s", report.first().asDict())
        return report


def _apply_factor(df: DataFrame, factors: DataFrame, join_key: Key) -> DataFrame:
    scaled_hours = col("predicted_hours") * coalesce("factor", lit(1.0))
    return (
        lookup_join(df, factors, join_key)
        .withColumn("predicted_hours", scaled_hours)
        .drop("factor")
    )


def predict_job_duration(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2025, 3, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Train on jobs that started before ``train_before`` and predict hours for the remaining jobs."""
    jobs = materialize(
        build_job_features(
            *read_tables(spark, data_dir, "interventions", "subcontractors")
        )
    )
    model = DurationModel(spark, model_dir or scratch_folder(spark))
    model.train(jobs.filter(col("start_day") < train_before))
    predictions = materialize(
        model.predict(jobs.filter(col("start_day") >= train_before))
    )
    model.evaluate(predictions)
    return predictions.select("intervention_id", "real_duration", "predicted_hours")
