"""Subcontractor segmentation by rule violation rates."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, var_pop

from fieldtally.functions.columns import all_not_null
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import read_table

_FEATURE_COLUMNS = ["hours_share", "rate_share"]
_POINTS_PER_PARTITION = 250_000

# k-means can converge to a poor local optimum. Retry while the fraction of unexplained variance
# exceeds this threshold, up to the maximum number of attempts.
_ACCEPTABLE_SPREAD = 0.35
_MAX_FIT_ATTEMPTS = 6


def segment_billers(
    invoices: DataFrame,
    seed: int,
    num_segments: int = 4,
    min_records: int = 10,
    rules: Rules = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Cluster subcontractors with at least ``min_records`` invoices by overbilling and wrong-rate frequency.

    Segments are numbered from the least to the most often flagged.
    """
    flag_rates = materialize(
        invoices.filter(all_not_null("subcontractor_id"))
        .groupBy("subcontractor_id")
        .agg(
            (count_if(rules.overbilling()) / count("*")).alias("hours_share"),
            (count_if(rules.wrong_rate()) / count("*")).alias("rate_share"),
            count("*").alias("records"),
        )
        .filter(col("records") >= min_records)
        .drop("records")
    )
    row_count, variance = flag_rates.agg(
        count("*"), var_pop("hours_share") + var_pop("rate_share")
    ).first()
    if not variance:
        return flag_rates.withColumn("segment", lit(0))

    assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
    # Seeded initialisation depends on partitioning and row order, so derive both from the data alone.
    points = assembler.transform(
        flag_rates.groupBy(_FEATURE_COLUMNS)
        .count()
        .repartition(
            row_count // _POINTS_PER_PARTITION + num_segments, *_FEATURE_COLUMNS
        )
        .sortWithinPartitions(_FEATURE_COLUMNS)
    )
    model = _fit_kmeans(
        points,
        num_segments,
        seed,
        acceptable_cost=_ACCEPTABLE_SPREAD * variance * row_count,
    )

    sort_keys = [(sum(centroid), *centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(sort_keys).index(sort_key) for sort_key in sort_keys])
    clustered = model.transform(assembler.transform(flag_rates))
    return clustered.select(
        *flag_rates.columns, segment_ids[col("prediction")].alias("segment")
    )


def _fit_kmeans(
    points: DataFrame, num_clusters: int, seed: int, acceptable_cost: float
) -> KMeansModel:
    """Return the first acceptable model, or else the one with the fewest empty clusters, then the lowest cost."""
    candidates = {}
    for attempt in range(_MAX_FIT_ATTEMPTS):
        estimator = KMeans(
            k=num_clusters,
            weightCol="count",
            seed=seed + attempt,
            initSteps=4,
            maxIter=200,
            tol=1e-5,
        )
        model = estimator.fit(points)
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        candidates[num_empty_clusters, model.summary.trainingCost] = model
        if not num_empty_clusters and model.summary.trainingCost <= acceptable_cost:
            break
    return candidates[min(candidates)]


def subcontractor_segments(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Cluster the subcontractors in the stored invoices into four segments, so audits can be tailored to each."""
    return segment_billers(read_table(spark, data_dir, "invoices"), seed)
