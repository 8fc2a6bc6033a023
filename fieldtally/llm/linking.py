"""Connected components of a Jaccard similarity graph, computed from hash buckets.

The result matches an all-pairs comparison within each bucket. Because bucket sizes can be arbitrarily
skewed, it is computed in three cheaper steps:

1. Compare each item with one bucket leader. This resolves nearly all buckets of true near-duplicates.
2. Merge large buckets that still span components into clusters (``crowd``), and represent each member by its
   edits: the shingles it adds to or omits from the cluster's consensus set. Members with few edits are similar
   regardless of which edits they have, and are linked through the cluster centre. Any other similar pair must
   share edits, including one of their rarest (prefix and positional filtering; Xiao, Wang, Lin and Yu, WWW 2008).
   Shingles common to a whole cluster therefore generate no candidate pairs. Compare each member with the centre
   or its best candidate.
3. Compare the remaining cross-component pairs that neither step has ruled out.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fieldtally.llm.steps import store
from fieldtally.llm.union_find import Forest
from fieldtally.operators.groups import Groups, Step
from fieldtally.operators.joins import lookup_join, tiled_join
from fieldtally.operators.skew import Key

# Up to this bucket size, pairwise comparison is cheaper than sorting shingles for prefix filtering.
_SMALL_BUCKET_SIZE = 8

# Fraction of items sampled to detect hot keys. Affects partitioning only, not results.
_PROBE_FRACTION = 0.1

# Members sampled for a cluster's consensus set. Any sample gives the same links; a representative one is faster.
_VOTERS = 5


def _group_item_keys(items: DataFrame, explode_keys: Step, key_col: str) -> Groups:
    """Expand each materialized item into rows with ``explode_keys`` and group them by ``key_col``."""
    return Groups.of(
        explode_keys(items),
        Key(explode_keys(items.sample(_PROBE_FRACTION, seed=0)), key_col),
    )


def find_shared_buckets(signatures: DataFrame, explode_keys: Step) -> DataFrame:
    """Return the members of all non-singleton buckets, each with the bucket's minimum node as ``leader``.

    ``explode_keys`` turns the materialized ``signatures`` into distinct ``node`` and ``bucket`` rows; extra columns
    are preserved. Buckets are rekeyed by a hash of their members, which deduplicates identical buckets.
    """
    aggs = {"members": bit_xor(xxhash64("node")), "leader": F.min("node")}
    members = (
        _group_item_keys(signatures, explode_keys, "bucket")
        .without_loners()
        .with_totals(**aggs)
        .rows
    )
    return members.drop("bucket").withColumnRenamed("members", "bucket").distinct()


class ShingleSets:
    """Interprets an item's content as a shingle set. By default, the content is an array of 64-bit shingle hashes."""

    def shingles(self, content: Column) -> Column:
        """Return the content's shingle hashes, which may contain duplicates."""
        return content

    def size(self, content: Column) -> Column:
        """Return the number of distinct shingles."""
        return F.size(array_distinct(self.shingles(content))).cast("long")

    def overlap(self, first: Column, second: Column, first_size: Column) -> Column:
        """Return the intersection size of two shingle sets, given the ``size`` of the first."""
        # array_except builds one hash table, whereas array_intersect builds two.
        return first_size - F.size(
            array_except(self.shingles(first), self.shingles(second))
        )


@dataclass(frozen=True)
class JaccardLinker:
    """Links items whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``items`` must be materialized, with columns ``node``, ``content`` and ``size`` (as computed by ``sets``).
    """

    items: DataFrame
    percent: int
    sets: ShingleSets = ShingleSets()

    def components(self, members: DataFrame) -> Forest:
        """Compute connected components of within-bucket links from materialized ``find_shared_buckets`` output."""
        compared_pairs = store(_pair_with_top_leaders(members))
        forest = Forest().union(self._confirm(compared_pairs))
        unresolved = store(_find_cross_component_buckets(members, forest))
        if unresolved.isEmpty():
            return forest

        remaining_pairs = []
        large_buckets = unresolved.filter(col("members") > _SMALL_BUCKET_SIZE)
        if not large_buckets.isEmpty():
            member_edits = self._edited(
                store(_merge_overlapping_buckets(large_buckets))
            )
            prefixes = self._prefixes(member_edits)
            centre_pairs = _normalize_pairs(
                member_edits.filter("centre IS NOT NULL").selectExpr(
                    "node", "centre AS other"
                )
            )
            candidate_pairs = store(
                centre_pairs.union(_pair_with_central_items(prefixes)).distinct()
            )
            forest = forest.union(self._confirm(candidate_pairs))
            compared_pairs = compared_pairs.unionByName(candidate_pairs)
            if not prefixes.isEmpty():
                remaining_pairs.append(_pairs_by_prefix(store(forest.find(prefixes))))

        pairs = _pairs_by_bucket(
            forest.find(unresolved.filter(col("members") <= _SMALL_BUCKET_SIZE))
        )
        for prefix_pairs in remaining_pairs:
            pairs = pairs.unionByName(prefix_pairs)
        return forest.union(
            self._confirm(
                store(
                    pairs.distinct().join(
                        compared_pairs, ["node", "other"], "left_anti"
                    )
                )
            )
        )

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        """Filter the materialized ``pairs`` to those whose exact Jaccard similarity meets the threshold."""
        if pairs.isEmpty():
            return pairs
        other_items = self.items.selectExpr(
            "node AS other", "size AS other_size", "content AS other_content"
        )
        joined = lookup_join(
            lookup_join(pairs, self.items, ["node"], "inner"),
            other_items,
            Key(pairs, "other"),
            "inner",
        )
        intersection_size = self.sets.overlap(
            col("content"), col("other_content"), col("size")
        )

        def meets_threshold(overlap: Column) -> Column:
            return (
                overlap.cast("long") * (100 + self.percent)
                >= (col("size") + col("other_size")) * self.percent
            )

        is_similar = when(
            meets_threshold(least("size", "other_size")),
            meets_threshold(intersection_size),
        )
        return store(joined.filter(is_similar).select("node", "other"))

    def _models(self, clusters: DataFrame) -> DataFrame:
        """Return each cluster's consensus set as ``model``: the shingles found in a majority of its sampled members."""
        sample_rank = row_number().over(
            Window.partitionBy("crowd").orderBy(xxhash64("node"))
        )
        sample = (
            clusters.withColumn("turn", sample_rank)
            .filter(col("turn") <= _VOTERS)
            .join(self.items, "node")
        )
        shingle_sets = sample.select(
            "crowd", array_distinct(self.sets.shingles(col("content"))).alias("ballot")
        )
        pooled = shingle_sets.groupBy("crowd").agg(
            sort_array(flatten(collect_list("ballot"))).alias("votes")
        )
        majority = F.filter(
            "votes", lambda shingle, i: shingle == get("votes", i + _VOTERS // 2)
        )
        return store(pooled.select("crowd", array_distinct(majority).alias("model")))

    def _edited(self, clusters: DataFrame) -> DataFrame:
        """Compute each member's ``edits`` against the consensus set, and their ``excess`` over its edit budget.

        Two sets differ only in the edits they do not share, so they are similar if and only if their excesses sum to
        at most ``2 * (100 + percent)`` per shared edit. The cluster centre is the member with the lowest excess.
        Members of other components that are similar to it even with no shared edits get it as ``centre`` and are
        assigned its ``root`` up front.
        """
        edits = concat(
            array_except("shingles", "model"), array_except("model", "shingles")
        )
        excess = F.size("edits").cast("long") * (100 + self.percent) - col("size") * (
            100 - self.percent
        )
        member_edits = store(
            lookup_join(
                clusters.join(self.items, "node"),
                self._models(clusters),
                Key(clusters, "crowd"),
                "inner",
            )
            .withColumn("shingles", self.sets.shingles(col("content")))
            .select("crowd", "node", "root", "size", edits.alias("edits"))
            .withColumn("excess", excess)
        )
        centres = store(
            member_edits.groupBy("crowd").agg(
                F.min(struct("excess", "node", "root")).alias("centre")
            )
        )
        links_to_centre = expr("excess + centre.excess <= 0 AND root != centre.root")
        root = when(links_to_centre, col("centre.root")).otherwise(col("root"))
        with_centres = lookup_join(
            member_edits, centres, Key(clusters, "crowd"), "inner"
        )
        return with_centres.withColumns(
            {"root": root, "centre": when(links_to_centre, col("centre.node"))}
        )

    def _prefixes(self, member_edits: DataFrame) -> DataFrame:
        """Return each item's prefix: the edits (``token``) that could be the rarest it shares with a similar item.

        Edits confined to one component cannot add links and are dropped. Edits that occur in the same set of items
        are merged into one token. If the rarest shared edit is an item's ``reach``-th most frequent, the pair shares
        at most ``reach`` edits, and the other item's excess can be at most ``room``.
        """
        item_cols = ["crowd", "node", "root", "excess"]
        min_rank = expr(f"size(edits) - size * {100 - self.percent} DIV {self.percent}")

        def explode_tokens(rows: DataFrame) -> DataFrame:
            exploded = rows.withColumn("least_reach", min_rank).select(
                *item_cols, "least_reach", explode("edits")
            )
            return exploded.select(
                *item_cols, "least_reach", xxhash64("crowd", "col").alias("token")
            )

        aggs = {"holders": count("*"), "who": bit_xor(xxhash64("crowd", "node"))}
        frequency_rank = count("*").over(
            Window.partitionBy("node", "crowd").orderBy(desc("holders"), "token")
        )
        token_counts = (
            _group_item_keys(member_edits, explode_tokens, "token")
            .with_totals(**aggs, low=F.min("root"), high=F.max("root"))
            .rows.filter("low != high")
            .select(*item_cols, "least_reach", "holders", col("who").alias("token"))
        )
        prefixes = (
            token_counts.withColumn("reach", frequency_rank)
            .filter("reach >= least_reach")
            .distinct()
        )
        max_other_excess = (
            col("reach") * (2 * (100 + self.percent)) - col("excess")
        ).alias("room")
        return store(
            prefixes.select("token", "node", "root", "excess", max_other_excess)
        )


def _normalize_pairs(rows: DataFrame) -> DataFrame:
    return rows.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )


def _pair_with_top_leaders(members: DataFrame) -> DataFrame:
    """Pair each node with the most frequent leader across its buckets."""
    leader_counts = members.filter("node != leader").groupBy("node", "leader").count()
    return leader_counts.groupBy("node").agg(
        min_by("leader", struct(-col("count"), "leader")).alias("other")
    )


def _find_cross_component_buckets(members: DataFrame, forest: Forest) -> DataFrame:
    """Return the members of buckets that span multiple components, with the bucket size as ``members``."""
    buckets = Groups.of(forest.find(members), Key(members, "bucket"))
    bucket_stats = buckets.with_totals(
        members=count("*"), low=F.min("root"), high=F.max("root")
    )
    return bucket_stats.rows.filter("low != high").drop("low", "high")


def _merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge overlapping buckets so that each item is in few clusters and each bucket is contained in one."""
    with_min_leader = members.withColumn(
        "leader", F.min("leader").over(Window.partitionBy("node"))
    )
    clustered = Groups.of(with_min_leader, Key(members, "bucket")).with_totals(
        crowd=F.min("leader")
    )
    return clustered.rows.select("crowd", "node", "root").distinct()


def _pair_with_central_items(prefixes: DataFrame) -> DataFrame:
    """Pair each node with the most central item of another component that shares one of its prefix tokens."""
    sort_key = struct(
        (col("room") - col("excess")).alias("slack"), "node", "root", "excess", "room"
    )
    best_per_token = (
        prefixes.filter("excess <= room")
        .groupBy("token")
        .agg(F.max(sort_key).alias("best"))
    )
    candidates = lookup_join(prefixes, best_per_token, ["token"], "inner").filter(
        "root != best.root AND excess <= best.room AND best.excess <= room"
    )
    return _normalize_pairs(
        candidates.groupBy("node").agg(F.max("best")["node"].alias("other"))
    )


def _pairs_by_prefix(prefixes: DataFrame) -> DataFrame:
    """Return cross-component pairs that share a prefix token and pass the positional filter in both directions.

    The item with the lower excess in a pair (the ``host_*`` columns) always satisfies ``excess <= room``, so only
    such items are indexed. Items are first joined to per-component bounds of that index, which avoids generating
    pairs within a component.
    """
    prefix_index = prefixes.filter("excess <= room").selectExpr(
        "token",
        "root AS host_root",
        "node AS other",
        "excess AS host_excess",
        "room AS host_room",
    )
    bounds = prefix_index.groupBy("token", "host_root").agg(
        F.min("host_excess").alias("host_excess"), F.max("host_room").alias("host_room")
    )
    within_bounds = expr("host_excess <= least(excess, room) AND excess <= host_room")
    probes = lookup_join(prefixes, bounds, ["token"], "inner").filter(
        within_bounds & expr("root != host_root")
    )
    probes = store(probes.drop("host_excess", "host_room"))
    return _normalize_pairs(
        tiled_join(probes, prefix_index, ["token", "host_root"]).filter(within_bounds)
    )


def _pairs_by_bucket(members: DataFrame) -> DataFrame:
    """Return the cross-component pairs in small buckets, fewer than ``_SMALL_BUCKET_SIZE`` per member."""
    other_members = members.selectExpr("bucket", "node AS other", "root AS other_root")
    return (
        members.join(other_members, "bucket")
        .filter("node > other AND root != other_root")
        .select("node", "other")
    )
