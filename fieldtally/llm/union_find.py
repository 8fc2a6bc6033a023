"""Union-find on DataFrames: roots are attached to smaller roots, and paths are compressed by pointer jumping."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from fieldtally.operators.joins import lookup_join
from fieldtally.operators.partitioning import settle
from fieldtally.operators.skew import Key


@dataclass(frozen=True)
class Forest:
    """Disjoint sets of integer nodes, each identified by its smallest member, the root.

    ``parents`` maps every non-root ``node`` to its ``root``. It is ``None`` while every node is a root.
    """

    parents: DataFrame | None = None

    def find(self, df: DataFrame) -> DataFrame:
        """Add the ``root`` of each row's ``node``. ``df`` must not be heavily skewed on ``node``."""
        df = df.drop("root")
        if self.parents is None:
            return df.withColumn("root", col("node"))
        return df.join(self.parents, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )

    def union(self, edges: DataFrame) -> "Forest":
        """Merge the sets connected by ``edges``, a checkpointed DataFrame with columns ``node`` and ``other``.

        Every two iterations at least halve the number of sets that still have an edge to another set.
        """
        parents = self.parents
        if parents is not None and not edges.isEmpty():
            edges = _resolve_root_edges(edges, parents)
        while not edges.isEmpty():
            merges = edges.groupBy(greatest("node", "other").alias("node"))
            merges = _compress_paths(
                merges.agg(F.min(least("node", "other")).alias("root"))
            )
            parents = (
                merges
                if parents is None
                else settle(
                    _replace_with_parents(parents, merges, "root").unionByName(merges)
                )
            )
            edges = _resolve_root_edges(edges, merges)
        return Forest(parents)


def _replace_with_parents(
    df: DataFrame, parents: DataFrame, *columns: str
) -> DataFrame:
    """Replace each node in ``columns`` with its parent, if it has one."""
    result = df
    for column in columns:
        lookup = parents.select(col("node").alias(column), col("root").alias("parent"))
        result = (
            lookup_join(result, lookup, Key(df, column))
            .withColumn(column, coalesce("parent", column))
            .drop("parent")
        )
    return result


def _resolve_root_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    return settle(
        _replace_with_parents(edges, parents, "node", "other")
        .filter("node != other")
        .distinct()
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node directly at its root. Each iteration halves the length of all paths."""
    parents = settle(parents)
    while True:
        updated = settle(
            _replace_with_parents(
                parents.withColumn("before", col("root")), parents, "root"
            )
        )
        parents = updated.select("node", "root")
        if updated.filter("root != before").isEmpty():
            return parents
