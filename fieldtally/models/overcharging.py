"""Overcharge probability model, a learned alternative to the three-level score."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions.columns import is_true
from fieldtally.functions.numbers import are_positive
from fieldtally.functions.payloads import decode
from fieldtally.schemas import (
    HOURS_AND_RATES,
    INVOICE,
    DOUBLE,
    MESSAGE_POSITION,
    STRING,
    make_schema,
)
from fieldtally.sources.scratch import materialize, scratch_folder, scratch_scope
from fieldtally.sources.tables import read_table
from fieldtally.sources.topics import Topic, archived_topic
from fieldtally.sources.versions import Versions
from fieldtally.streaming.runs import StreamRun, scratch_run

# L2 regularisation strength: multiplies the sum of squared weights added to the mean log loss.
REG_PARAM = 0.0005


def _build_features() -> dict[str, Column]:
    """Return the relative excess of the billed hours and rate over their expected values, clipped to [0, 1]."""

    def relative_excess(billed_col: str, expected_col: str) -> Column:
        return least(
            greatest(col(billed_col) / col(expected_col) - 1, lit(0.0)), lit(1.0)
        )

    return {
        "hours_excess": relative_excess("billed_duration", "real_duration"),
        "rate_excess": relative_excess("rate_applied", "contract_rate"),
    }


class OverchargeModel:
    """A logistic regression on excess hours and excess rate, saved at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = Versions(spark, path)

    def train(self, invoices: DataFrame) -> None:
        """Fit and replace the saved model. Write an empty version if the training data lacks either class."""
        label = is_true(col("anomaly_type").isin("overbilling", "wrong_rate")).cast(
            "double"
        )
        features = _build_features()
        with scratch_scope():
            # Most invoices have identical features, so aggregating them gives the optimiser far fewer rows to scan.
            train_df = materialize(
                invoices.filter(are_positive(*HOURS_AND_RATES))
                .withColumns({**features, "label": label})
                .groupBy(*features, "label")
                .count()
            )
            if not train_df.agg(F.min("label") < F.max("label")).first()[0]:
                self._store.write({})
                return
            estimator = LogisticRegression(
                weightCol="count",
                regParam=2 * REG_PARAM,
                standardization=False,
                tol=1e-9,
                maxIter=500,
            )
            model = estimator.fit(
                VectorAssembler(
                    inputCols=list(features), outputCol="features"
                ).transform(train_df)
            )
        with self._store.new() as version:
            model.save(f"{version.path}/model")

    def probability(self) -> Column:
        """Return the predicted probability; null unless a model is saved and all hours and rates are positive."""
        model_path = self._store.find("model")
        if model_path != f"{self._store.newest()}/model":
            return lit(None).cast("double")
        model = LogisticRegressionModel.load(model_path)
        terms = [
            float(weight) * feature
            for weight, feature in zip(model.coefficients, _build_features().values())
        ]
        return when(
            are_positive(*HOURS_AND_RATES),
            1 / (1 + exp(-sum(terms, lit(model.intercept)))),
        )


class OverchargeProbabilities:
    """A Parquet sink holding the overcharge probability of each invoice message."""

    _STORED = make_schema(MESSAGE_POSITION, invoice_id=STRING, probability=DOUBLE)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def start(
        self, topic: Topic, model: OverchargeModel, run: StreamRun
    ) -> StreamingQuery:
        """Score the stream with the latest saved model; restart the query to pick up a retrained one."""
        messages = topic.read_stream(self._spark, run.checkpoint)
        invoices = decode(messages, INVOICE, only=["invoice_id", *HOURS_AND_RATES])
        scored = invoices.withColumn("probability", model.probability())
        return run.append_to(self._path, scored.select(self._STORED.names))

    def read(self) -> DataFrame:
        """Read the messages scored so far."""
        return self._spark.read.schema(self._STORED).parquet(self._path)


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored invoices and predict the overcharge probability of each streamed invoice message."""
    model = OverchargeModel(spark, scratch_folder(spark))
    model.train(read_table(spark, data_dir, "invoices"))
    sink = OverchargeProbabilities(spark, scratch_folder(spark))
    sink.start(
        archived_topic(data_dir, "invoice_messages"), model, scratch_run(spark)
    ).awaitTermination()
    return sink.read()
