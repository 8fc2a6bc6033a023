"""Graph-based collusion detection: two subcontractors are linked when both bill the same registered job.

Placeholder and mistyped job ids are not in the job register, so they create no edges.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from fieldtally.functions.columns import all_not_null
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.operators.cliques import CliqueGraph
from fieldtally.operators.groups import Groups
from fieldtally.operators.joins import lookup_join, tiled_join
from fieldtally.plans.register import (
    job_key,
    partition_jobs_by_id,
    join_registered_jobs,
)
from fieldtally.sources.scratch import materialize
from fieldtally.sources.tables import read_tables

_CLAIM_COLUMNS = ["subcontractor_id", "intervention_id"]


def _group_claims_by_job(invoices: DataFrame) -> Groups:
    """Group the invoices' non-null (subcontractor id, job id) pairs by job."""
    valid_invoices = invoices.filter(all_not_null(*_CLAIM_COLUMNS))
    return Groups.of(valid_invoices.select(_CLAIM_COLUMNS), job_key(valid_invoices))


def _build_claims_graph(claims: Groups, interventions: DataFrame) -> CliqueGraph:
    co_billed_claims = claims.without_loners(differing_in="subcontractor_id").reduce(
        DataFrame.distinct
    )
    jobs = interventions.withColumnRenamed("subcontractor_id", "done_by")
    shared_jobs = materialize(
        join_registered_jobs(materialize(co_billed_claims.rows), jobs, "done_by")
    )
    return CliqueGraph(
        shared_jobs.withColumnsRenamed(
            {"subcontractor_id": "node", "intervention_id": "group"}
        )
    )


def build_billing_graph(invoices: DataFrame, interventions: DataFrame) -> CliqueGraph:
    """Build the graph of subcontractors linked by billing the same job."""
    return _build_claims_graph(_group_claims_by_job(invoices), interventions)


def find_co_billers(invoices: DataFrame, interventions: DataFrame) -> DataFrame:
    """Return each linked pair's shared job count, how many each side performed, and their Jaccard similarity."""
    claims = _group_claims_by_job(invoices)
    job_counts = (
        claims.reduce(DataFrame.distinct)
        .join(partition_jobs_by_id(interventions), "left_semi")
        .rows.groupBy(col("subcontractor_id").alias("node"))
        .agg(count("*").alias("jobs"))
    )
    shared_jobs = materialize(
        lookup_join(
            _build_claims_graph(claims, interventions).shared,
            job_counts,
            ["node"],
            "inner",
        )
    )
    left = shared_jobs.select(
        "group",
        "done_by",
        col("node").alias("subcontractor_a"),
        col("jobs").alias("jobs_a"),
    )
    right = shared_jobs.select(
        "group", col("node").alias("subcontractor_b"), col("jobs").alias("jobs_b")
    )
    return (
        tiled_join(left, right, ["group"])
        .filter("subcontractor_a < subcontractor_b")
        .groupBy("subcontractor_a", "subcontractor_b")
        .agg(
            count("*").alias("shared_jobs"),
            count_if(col("done_by") == col("subcontractor_a")).alias("done_by_a"),
            count_if(col("done_by") == col("subcontractor_b")).alias("done_by_b"),
            (count("*") / (F.max(col("jobs_a") + col("jobs_b")) - count("*"))).alias(
                "overlap_share"
            ),
        )
    )


def co_billing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of subcontractors that bill the same jobs."""
    return find_co_billers(*read_tables(spark, data_dir, "invoices", "interventions"))


def find_rings(graph: CliqueGraph) -> DataFrame:
    """Return each linked subcontractor's degree and ring (connected component, labeled by its smallest member id)."""
    return (
        Groups.of(graph.components(), ["component"])
        .with_totals(ring_id=F.min("node"), ring_size=count("*"))
        .rows.join(graph.degrees(), "node")
        .select(
            col("node").alias("subcontractor_id"),
            "ring_id",
            "ring_size",
            col("degree").alias("partners"),
        )
    )


def collusion_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of subcontractors connected directly or transitively by shared jobs."""
    return find_rings(
        build_billing_graph(*read_tables(spark, data_dir, "invoices", "interventions"))
    )


def compute_core_numbers(graph: CliqueGraph) -> DataFrame:
    """Compute each linked subcontractor's degree and core number: 1 in a chain, k in a clique of k + 1 nodes."""
    return graph.core_numbers().withColumnsRenamed(
        {"node": "subcontractor_id", "degree": "partners", "core": "core_number"}
    )


def collusion_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-core decomposition to separate densely connected subcontractors from incidentally linked ones."""
    return compute_core_numbers(
        build_billing_graph(*read_tables(spark, data_dir, "invoices", "interventions"))
    )


def propagate_risk(
    graph: CliqueGraph,
    invoices: DataFrame,
    rules: Rules = DEFAULT_THRESHOLDS,
    iterations: int = 20,
    self_weight: float = 0.5,
) -> DataFrame:
    """Iteratively blend each linked subcontractor's mean anomaly score with the risk of its neighbors."""
    scores = invoices.groupBy(col("subcontractor_id").alias("node")).agg(
        avg(rules.anomaly_score()).alias("score")
    )
    return graph.diffuse(scores, iterations, self_weight).withColumnsRenamed(
        {"node": "subcontractor_id", "score": "own_score", "value": "network_risk"}
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk over the billing graph to identify low-scoring subcontractors with high-risk neighbors."""
    invoices, interventions = read_tables(spark, data_dir, "invoices", "interventions")
    return propagate_risk(build_billing_graph(invoices, interventions), invoices)
