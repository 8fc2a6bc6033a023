"""Graphs in which two nodes are adjacent when they belong to the same group.

Inputs are distinct, non-null ``(node, group)`` memberships. A group of m members implies O(m^2)
edges, so edges are materialised for small groups only. Large groups ("crowds") are processed
through aggregates, with the same results: a node's largest group is counted as a whole, and only
its neighbours outside that group are enumerated.
"""

from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from fieldtally.functions.columns import widen_to_decimal, is_true
from fieldtally.operators.components import connected_components
from fieldtally.operators.groups import Groups
from fieldtally.operators.joins import lookup_join, tiled_join
from fieldtally.operators.partitioning import settle, get_shuffle_partitions
from fieldtally.operators.skew import Key
from fieldtally.sources.scratch import IterationCheckpointer, materialize, scratch_scope

LARGE_GROUP_SIZE = 32

# Number of k-core iterations between checks for chains of cascading bound decrements.
_PASSES_PER_SHORTCUT = 16

# Number of diffusion steps in one query plan before the result is materialised.
_STEPS_PER_PLAN = 5


class CliqueGraph:
    """The graph of all nodes that share at least one group with another node."""

    def __init__(
        self, memberships: DataFrame, large_group_size: int = LARGE_GROUP_SIZE
    ) -> None:
        with_sizes = (
            Groups.of(memberships, ["group"])
            .with_totals(size=F.count("*"), hub=F.min("node"))
            .rows
        )
        self._crowd_size = large_group_size
        self.shared = settle(with_sizes.filter("size > 1"))
        self._small = self.shared.filter(col("size") < large_group_size).select(
            "node", "group"
        )
        self._crowded = self.shared.filter(col("size") >= large_group_size).select(
            "node", "group"
        )
        self._by_member, self._by_crowd = Key(self._crowded, "node"), Key(
            self._crowded, "group"
        )

    def components(self) -> DataFrame:
        """Return each ``node`` with its ``component``. One edge per member is enough to connect a group."""
        return connected_components(
            self.shared.select("node", col("hub").alias("other"))
        )

    def degrees(self) -> DataFrame:
        """Return each ``node`` with its ``degree``, the number of distinct neighbours."""
        counts = self._direct_links.select("node", lit(1).alias("neighbours"))
        if self._has_crowds:
            constant_values = self._circles.select("node", lit(0).alias("value"))
            counts = counts.unionByName(
                self._crowd_values(constant_values).drop("value")
            )
        return counts.groupBy("node").agg(F.sum("neighbours").alias("degree"))

    def core_numbers(self) -> DataFrame:
        """Return each ``node`` with its ``degree`` and ``core`` number.

        Starting from its degree, each node's value is repeatedly set to the largest k such that k of its
        neighbours have a value of at least k (Montresor, De Pellegrini and Miorandi, 2013). Values never increase
        and converge to the core numbers. Each iteration recomputes only the neighbours of nodes that just changed.
        """
        degrees = settle(self.degrees())
        checkpointer = IterationCheckpointer(self.shared.sparkSession)
        bounds = degrees.select(
            "node", col("degree").alias("value"), lit(True).alias("fell")
        )
        for iteration in count(1):
            if bounds.filter("fell").isEmpty():
                return degrees.join(
                    bounds.select("node", col("value").alias("core")), "node"
                )
            with scratch_scope():
                if iteration % _PASSES_PER_SHORTCUT == 0:
                    bounds = settle(self._lower_failing_chains(bounds), checkpointer)
                active_nodes = (
                    None
                    if iteration == 1
                    else self._neighbours_of(bounds.filter("fell").select("node"))
                )
                with_h_index = bounds.join(
                    self._h_indices(bounds, active_nodes), "node", "left"
                )
                updates = {
                    "value": least("value", "supported"),
                    "fell": is_true(col("supported") < col("value")),
                }
                bounds = settle(
                    with_h_index.withColumns(updates).drop("supported"), checkpointer
                )

    def diffuse(self, scores: DataFrame, steps: int, own_share: float) -> DataFrame:
        """Return each ``node`` with its ``score`` and its ``value`` after ``steps`` diffusion steps.

        Each step takes a weighted average of the node's score (with weight ``own_share``) and the mean
        of its neighbours' previous values, counting each neighbour once per shared group.
        """
        weights = self.shared.groupBy("node").agg(
            F.sum(col("size") - 1).alias("total_weight")
        )
        nodes = settle(weights.join(scores, "node"))
        edges = settle(lookup_join(self._links, nodes, ["node"], "inner"))
        values = nodes.withColumn("value", col("score"))
        neighbour_mean = F.sum("received") / col("total_weight")
        sender_key = Key(edges, "other")
        for step in range(1, steps + 1):
            messages = lookup_join(
                edges, _rename_node_to_other(values), sender_key, "inner"
            ).select(*nodes.columns, (col("weight") * col("value")).alias("received"))
            if self._has_crowds:
                messages = messages.unionByName(
                    self._received_from_crowds(values).select(messages.columns)
                )
            values = messages.groupBy(nodes.columns).agg(
                (own_share * col("score") + (1 - own_share) * neighbour_mean).alias(
                    "value"
                )
            )
            if self._has_crowds or step % _STEPS_PER_PLAN == 0:
                values = settle(values)
        return values.drop("total_weight")

    @cached_property
    def _has_crowds(self) -> bool:
        return not self._crowded.isEmpty()

    @cached_property
    def _links(self) -> DataFrame:
        """Edges from small groups, in both directions; ``weight`` is the number of small groups shared."""
        pairs = self._small.join(
            self._small.withColumnRenamed("node", "other"), "group"
        )
        return settle(
            pairs.filter("node != other")
            .groupBy("node", "other")
            .agg(F.count("*").alias("weight"))
        )

    @cached_property
    def _circles(self) -> DataFrame:
        """Each large-group member's ``circle``: the equivalence class of nodes in exactly the same large groups."""
        checksums = [
            F.sum(widen_to_decimal(xxhash64(lit(seed), "group"))).cast("string")
            for seed in (1, 2)
        ]
        return settle(
            self._crowded.groupBy("node").agg(
                concat_ws("/", *checksums).alias("circle")
            )
        )

    @cached_property
    def _circle_crowds(self) -> DataFrame:
        """One row per ``circle`` and large ``group`` it belongs to, with the circle's largest group as ``main``."""
        memberships = self.shared.filter(col("size") >= self._crowd_size).select(
            "node", "group", "size"
        )
        circle_groups = (
            lookup_join(memberships, self._circles, self._by_member, "inner")
            .drop("node")
            .distinct()
        )
        with_largest = Groups.of(materialize(circle_groups), ["circle"]).with_totals(
            largest=F.max(struct("size", "group"))
        )
        return materialize(
            with_largest.rows.select(
                "circle", "group", col("largest.group").alias("main")
            )
        )

    @cached_property
    def _mains(self) -> DataFrame:
        return self._circle_crowds.filter("group = main").drop("group")

    def _outside_main(self, df: DataFrame) -> DataFrame:
        """Keep the rows of ``df`` whose ``other_circle`` is not in the large group ``main``."""
        memberships = self._circle_crowds.select(
            col("circle").alias("other_circle"), col("group").alias("main")
        )
        return lookup_join(
            materialize(df), memberships, memberships.columns, "left_anti"
        )

    @cached_property
    def _circle_links(self) -> DataFrame:
        """Edges from each ``circle`` to circles outside its main group that share another large group with it."""
        circle_groups = self._circle_crowds
        num_partitions = get_shuffle_partitions(self.shared)
        non_main = circle_groups.filter("group != main")
        members = circle_groups.select(
            "group", col("circle").alias("other_circle")
        ).repartition(num_partitions)
        outside_main = materialize(
            self._outside_main(
                tiled_join(non_main.drop("circle").distinct(), members, ["group"])
            )
        )
        pairs = tiled_join(
            non_main.repartition(num_partitions), outside_main, ["group", "main"]
        )
        return materialize(pairs.select("circle", "other_circle").distinct())

    @cached_property
    def _direct_links(self) -> DataFrame:
        """Edges not already covered by a large group."""
        edges = self._links.select("node", "other")
        if not self._has_crowds:
            return edges
        other_circles = self._circles.withColumnsRenamed(
            {"node": "other", "circle": "other_circle"}
        )
        with_circles = settle(
            lookup_join(
                lookup_join(edges, self._circles, ["node"]),
                other_circles,
                Key(edges, "other"),
            )
        )
        unmatched = lookup_join(
            with_circles, self._circle_links, ["circle", "other_circle"], "left_anti"
        )
        return settle(
            self._outside_main(
                lookup_join(unmatched, self._mains, Key(with_circles, "circle"))
            ).select("node", "other")
        )

    @cached_property
    def _by_neighbour(self) -> Key:
        return Key(self._direct_links, "other")

    @cached_property
    def _by_circle(self) -> Key:
        return Key(self._circles, "circle")

    @cached_property
    def _by_other_circle(self) -> Key:
        return Key(self._circle_links, "other_circle")

    def _neighbours_of(self, nodes: DataFrame) -> DataFrame:
        """Return the neighbours of ``nodes``, plus any of ``nodes`` that belong to a large group."""
        target_nodes = nodes.withColumnRenamed("node", "other")
        neighbours = lookup_join(
            self._direct_links, target_nodes, self._by_neighbour, "left_semi"
        ).select("node")
        if self._has_crowds:
            large_groups = (
                lookup_join(self._crowded, nodes, self._by_member, "left_semi")
                .select("group")
                .distinct()
            )
            neighbours = neighbours.union(
                lookup_join(
                    self._crowded, large_groups, self._by_crowd, "left_semi"
                ).select("node")
            )
        return neighbours.distinct()

    def _neighbour_values(
        self, values: DataFrame, active_nodes: DataFrame | None = None
    ) -> DataFrame:
        """Count ``neighbours`` per ``node`` and neighbour ``value``, optionally only for ``active_nodes``."""
        counts = lookup_join(
            _filter_to_nodes(self._direct_links, active_nodes),
            _rename_node_to_other(values),
            self._by_neighbour,
            "inner",
        ).select("node", "value", lit(1).alias("neighbours"))
        if self._has_crowds:
            counts = counts.unionByName(self._crowd_values(values, active_nodes))
        return counts.groupBy("node", "value").agg(
            F.sum("neighbours").alias("neighbours")
        )

    def _crowd_values(
        self, values: DataFrame, active_nodes: DataFrame | None = None
    ) -> DataFrame:
        """Compute the large-group part of ``_neighbour_values``, aggregating once per circle and per group."""
        members = self._circles.join(values, "node")
        total_count = F.sum("count").alias("count")
        circle_counts = members.groupBy("circle", "value").count()
        with_groups = self._circle_crowds.join(circle_counts, "circle")
        group_counts = with_groups.groupBy(col("group").alias("main"), "value").agg(
            total_count
        )
        other_counts = circle_counts.withColumnRenamed("circle", "other_circle")
        outside_main = lookup_join(
            self._circle_links, other_counts, self._by_other_circle, "inner"
        ).drop("other_circle")
        inside_main = self._mains.join(group_counts, "main").drop("main")
        neighbourhood_counts = (
            inside_main.unionByName(outside_main)
            .groupBy("circle", "value")
            .agg(total_count)
        )
        self_count = (col("value") == col("own_value")).cast("long")
        active_members = _filter_to_nodes(members, active_nodes).withColumnRenamed(
            "value", "own_value"
        )
        node_counts = lookup_join(
            active_members, neighbourhood_counts, self._by_circle, "inner"
        )
        return node_counts.select(
            "node", "value", (col("count") - self_count).alias("neighbours")
        )

    def _received_from_crowds(self, values: DataFrame) -> DataFrame:
        """Return each large-group membership with the sum of the other members' values as ``received``."""
        members = lookup_join(self._crowded, values, self._by_member, "inner")
        totals = members.groupBy("group").agg(F.sum("value").alias("total"))
        return lookup_join(members, totals, self._by_crowd, "inner").withColumn(
            "received", col("total") - col("value")
        )

    def _h_indices(
        self, bounds: DataFrame, active_nodes: DataFrame | None
    ) -> DataFrame:
        # Each window partition has one row per distinct value, so at most 2 * sqrt(edge count) rows.
        cumulative_count = F.sum("neighbours").over(
            Window.partitionBy("node").orderBy(desc("value"))
        )
        return (
            self._neighbour_values(bounds, active_nodes)
            .withColumn("supported", least("value", cumulative_count))
            .groupBy("node")
            .agg(F.max("supported").alias("supported"))
        )

    def _lower_failing_chains(self, bounds: DataFrame) -> DataFrame:
        """Decrement the bounds of a whole chain at once, instead of cascading one node per iteration.

        A node with bound k and at most k neighbours with bound >= k is decremented as soon as one of them is,
        so a connected set of such nodes is decremented together if any member already has fewer than k.
        """
        node_bounds = bounds.withColumnRenamed("value", "bound")
        support = F.sum(
            when(col("value") >= col("bound"), col("neighbours")).otherwise(0)
        )
        critical_nodes = settle(
            self._neighbour_values(bounds)
            .join(node_bounds.filter("bound > 1"), "node")
            .groupBy("node", "bound")
            .agg(support.alias("support"))
            .filter("support <= bound")
        )
        out_edges = settle(
            lookup_join(
                self._direct_links, critical_nodes.drop("support"), ["node"], "inner"
            )
        )
        chain_edges = lookup_join(
            out_edges,
            critical_nodes.withColumnRenamed("node", "other"),
            ["other", "bound"],
            "left_semi",
        )
        chains = connected_components(chain_edges.select("node", "other"))
        unsupported_chains = (
            chains.join(critical_nodes.filter("support < bound"), "node")
            .select("component")
            .distinct()
        )
        nodes_to_decrement = lookup_join(
            chains, unsupported_chains, ["component"], "left_semi"
        )
        should_decrement = col("component").isNotNull()
        return bounds.join(nodes_to_decrement, "node", "left").select(
            "node",
            (col("value") - should_decrement.cast("long")).alias("value"),
            (col("fell") | should_decrement).alias("fell"),
        )


def _filter_to_nodes(df: DataFrame, nodes: DataFrame | None) -> DataFrame:
    return df if nodes is None else df.join(nodes, "node", "left_semi")


def _rename_node_to_other(values: DataFrame) -> DataFrame:
    return values.select(col("node").alias("other"), "value")
