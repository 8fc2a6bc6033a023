"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from fieldtally.operators.joins import lookup_join
from fieldtally.operators.partitioning import settle
from fieldtally.operators.skew import Key


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, identified by a member's id.

    ``edges`` has the non-null columns ``node`` and ``other``. Each iteration contracts every node into
    its lowest-hash neighbour, which removes a constant fraction of the nodes regardless of graph
    topology. A path of length n therefore takes about log n iterations, each on less data.
    """
    edges = _simplify_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = settle(_choose_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        source_mapped = lookup_join(edges, mapping, ["node"]).select(
            col("component").alias("node"), "other"
        )
        both_mapped = lookup_join(
            source_mapped,
            mapping.withColumnRenamed("node", "other"),
            Key(edges, "other"),
        )
        edges = _simplify_edges(
            both_mapped.select("node", col("component").alias("other"))
        )

    labels = (
        mappings.pop() if mappings else edges.withColumnRenamed("other", "component")
    )
    for mapping in reversed(mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = lookup_join(mapping, final_labels, ["component"]).select(
            "node", coalesce("final", "component").alias("component")
        )
    return settle(labels)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate undirected edges and materialise the result."""
    endpoints = (
        least("node", "other").alias("node"),
        greatest("node", "other").alias("other"),
    )
    return settle(
        edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours.

    Seed 0 uses the lowest id instead, so a group linked to its lowest-id member contracts in one iteration.
    """
    ranked_endpoints = [
        struct(
            (xxhash64(lit(seed), endpoint) if seed else lit(0)).alias("rank"),
            col(endpoint).alias("id"),
        )
        for endpoint in edges.columns
    ]
    return (
        edges.select(
            least(*ranked_endpoints).alias("best"),
            explode(array("node", "other")).alias("node"),
        )
        .groupBy("node")
        .agg(F.min("best")["id"].alias("component"))
    )
