"""Overlap detection for half-open intervals, without generating a row per pair.

Inputs have the columns ``owner``, ``id``, ``start`` and ``end``, and duplicate rows count once. Only
intervals with the same owner can overlap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    size,
    struct,
    when,
)

from fieldtally.functions.columns import is_true
from fieldtally.operators.groups import Groups
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import (
    OrderedGroups,
    max_before,
    sum_before,
    with_global_row_number,
)
from fieldtally.operators.skew import KeyOrColumns
from fieldtally.sources.scratch import materialize

# Clusters of up to this many overlapping intervals are collected into an array and compared pairwise.
SMALL_CLUSTER_SIZE = 32


def with_uncovered_start(
    intervals_df: DataFrame, owner_key: KeyOrColumns = ("owner",)
) -> DataFrame:
    """Add ``uncovered_start``, the point from which no earlier interval covers the current one.

    The ranges from ``uncovered_start`` to ``end`` are disjoint and form the union of an owner's intervals.
    """
    groups = Groups.of(intervals_df, owner_key).reduce(DataFrame.distinct)
    ordered_groups = OrderedGroups.within(groups, ["start", "id"]).scan(
        covered=max_before("end")
    )
    return ordered_groups.rows.withColumn(
        "uncovered_start", greatest("start", "covered")
    ).drop("covered")


def summarise_overlaps(
    intervals_df: DataFrame, owner_key: KeyOrColumns = ("owner",)
) -> DataFrame:
    """For each interval that overlaps others, return their count (``overlaps``) and minimum ID (``least_id``).

    One sort per owner drops isolated intervals and resolves the small clusters. Large clusters and
    hot owners use an algorithm that is O(n log n) regardless of how many pairs overlap.
    """
    groups = Groups.of(intervals_df, owner_key).reduce(DataFrame.distinct)
    clustered_df = materialize(_assign_clusters(groups.ordinary).filter("members > 1"))
    summary_df = _overlaps_by_comparison(
        clustered_df.filter(col("members") <= SMALL_CLUSTER_SIZE)
    )
    large_clusters_df = clustered_df.filter(col("members") > SMALL_CLUSTER_SIZE).select(
        intervals_df.columns
    )
    if groups.hot is not None:
        large_clusters_df = large_clusters_df.unionByName(groups.hot)
    elif large_clusters_df.isEmpty():
        return summary_df
    return summary_df.unionByName(_overlaps_by_blocks(large_clusters_df))


def _assign_clusters(intervals_df: DataFrame) -> DataFrame:
    """Cluster overlapping intervals (gaps and islands), adding the start (``cluster``) and size (``members``)."""
    window = Window.partitionBy("owner").orderBy("start")
    overlaps_earlier = is_true(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
        > col("start")
    )
    return (
        intervals_df.withColumn("cluster", when(~overlaps_earlier, col("start")))
        .withColumn("cluster", F.max("cluster").over(window))
        .withColumn("members", count("*").over(Window.partitionBy("owner", "cluster")))
    )


def _overlaps_by_comparison(clustered_df: DataFrame) -> DataFrame:
    def overlaps(other: Column) -> Column:
        return (
            (other["start"] < col("end"))
            & (col("start") < other["end"])
            & (other["id"] != col("id"))
        )

    other_ids = F.filter("members", overlaps)["id"]
    return (
        clustered_df.groupBy("owner", "cluster")
        .agg(collect_list(struct("id", "start", "end")).alias("members"))
        .select("owner", "members", inline("members"))
        .select(
            "owner",
            "id",
            size(other_ids).cast("long").alias("overlaps"),
            array_min(other_ids).alias("least_id"),
        )
    )


def _overlaps_by_blocks(intervals_df: DataFrame) -> DataFrame:
    """Summarise overlaps using a segment tree decomposition.

    When sorted by start, the later intervals that an interval overlaps form a contiguous range of positions.
    That range is split into aligned power-of-two blocks, and each block is aggregated once for all ranges
    that share it. IDs are temporarily replaced by their ranks, which are cheaper to aggregate.
    """
    ranked_df = with_global_row_number(intervals_df, ["id"], "rank")
    ranges_df = materialize(_position_ranges(ranked_df))
    max_length = (
        ranges_df.agg(F.max(col("beyond") - col("position") - 1)).first()[0] or 1
    )
    levels_df = ranges_df.withColumn(
        "level", explode(sequence(lit(0), lit(max_length.bit_length() - 1)))
    )

    def block_index(position_col: str) -> Column:
        return call_function("shiftright", col(position_col), col("level"))

    def block_id(index: Column) -> Column:
        """Encode a block's index and level as one integer that is unique across levels."""
        return index * 64 + col("level")

    # Each level contributes the blocks at either end of a range that no larger block covers.
    lower = block_index("position") + 1
    upper = block_index("beyond")
    edge_blocks = array(
        when(lower % 2 == 1, block_id(lower)), when(upper % 2 == 1, block_id(upper - 1))
    )
    covering_df = (
        levels_df.filter(lower < upper)
        .select("rank", explode(edge_blocks).alias("block"))
        .filter("block IS NOT NULL")
    )
    membership_df = levels_df.select(
        "rank", block_id(block_index("position")).alias("block")
    )

    def join_block_stats(left: DataFrame, right: DataFrame) -> DataFrame:
        block_stats_df = right.groupBy("block").agg(
            count("*").alias("overlaps"), F.min("rank").alias("least")
        )
        return lookup_join(left, block_stats_df, ["block"], "inner")

    overlaps_df = materialize(
        join_block_stats(covering_df, membership_df)
        .unionByName(join_block_stats(membership_df, covering_df))
        .groupBy("rank")
        .agg(F.sum("overlaps").alias("overlaps"), F.min("least").alias("least"))
    )
    ids_df = ranked_df.select(col("rank").alias("least"), col("id").alias("least_id"))
    return (
        lookup_join(overlaps_df, ids_df, ["least"], "inner")
        .join(ranked_df, "rank")
        .select("owner", "id", "overlaps", "least_id")
    )


def _position_ranges(ranked_df: DataFrame) -> DataFrame:
    """Return each interval's ``position`` by owner and start, and the first position ``beyond`` its end."""
    endpoints_df = ranked_df.unpivot(
        ["owner", "rank"], ["start", "end"], "edge", "at"
    ).select("owner", "rank", "at", (col("edge") == "start").cast("int").alias("opens"))
    # Ends sort before starts on ties, so adjacent intervals do not count as overlapping.
    sweep = OrderedGroups.of_all(endpoints_df, ["owner", "at", "opens", "rank"]).scan(
        opened=sum_before("opens")
    )
    return sweep.rows.groupBy("rank").agg(
        F.min("opened").alias("position"), F.max("opened").alias("beyond")
    )
