"""Test the generic operators on skewed inputs against built-in Spark or pure Python equivalents."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    when,
)

from fieldtally.operators.cliques import CliqueGraph
from fieldtally.operators.components import connected_components
from fieldtally.operators.groups import Groups
from fieldtally.operators.intervals import summarise_overlaps, with_uncovered_start
from fieldtally.operators.joins import (
    join_on,
    prefilter_by_keys,
    lookup_join,
    tiled_join,
)
from fieldtally.operators.ordering import (
    OrderedGroups,
    max_before,
    min_of_group,
    weighted_percentiles,
    sum_before,
    sum_of_group,
    with_global_row_number,
)
from fieldtally.operators.similarity import MAX_CUTS, find_pairs_within_one_edit
from fieldtally.operators.sketches import (
    KEYS_PER_BLOCK,
    build_bloom_filter,
    trim_counters,
    with_bloom_membership,
)
from fieldtally.operators.skew import Key
from fieldtally.schemas import LONG, DOUBLE, STRING, make_schema
from tests import brute_force
from tests.support import assert_rows_equal, make_df, collect_sorted_rows


def table(spark, rows, **fields):
    return make_df(
        spark, make_schema(**fields), *[dict(zip(fields, row)) for row in rows]
    )


def skewed(spark, rows=6_000):
    """Build a skewed DataFrame in which half of the rows have key 0 and a sixth have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 3 > 0, col("id") % 97)
    return spark.range(0, rows, 1, 40).select("id", key.alias("key"))


def largest_partition_fraction(rows):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in collect_sorted_rows(rows.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_detects_hot_keys_except_in_small_tables(spark, cluster_like):
    df = skewed(cluster_like)
    assert_rows_equal(
        df.filter(Key(df, "key").is_hot).select("key").distinct(), [(None,), (0,)]
    )
    assert not Key(df, "id").is_skewed
    assert not Key(skewed(spark), "key").is_skewed


def test_group_totals_match_window_without_partition_skew(cluster_like):
    df = skewed(cluster_like)
    totals_df = (
        Groups.of(df, ["key"]).with_totals(size=count("*"), least=F.min("id")).rows
    )
    window = Window.partitionBy("key")
    assert_rows_equal(
        totals_df,
        collect_sorted_rows(
            df.select("*", count("*").over(window).alias("n"), F.min("id").over(window))
        ),
    )
    assert largest_partition_fraction(totals_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_group_reduce_and_join_match_dataframe_operations(cluster_like, how):
    df = skewed(cluster_like).withColumn("id", col("id") % 7)
    lookup_df = table(
        cluster_like, [(n, f"k{n}") for n in range(0, 120, 2)], key=LONG, name=STRING
    )
    joined = (
        Groups.of(df, ["key"]).reduce(lambda part: part.distinct()).join(lookup_df, how)
    )
    assert_rows_equal(
        joined.rows, collect_sorted_rows(df.distinct().join(lookup_df, "key", how))
    )


def test_drops_singleton_groups(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "a"), (3, "b"), (None, "a"), (None, "b")]
    groups = Groups.of(table(spark, rows, key=LONG, name=STRING), ["key"])
    assert_rows_equal(groups.without_loners().rows, rows[1:])
    assert_rows_equal(groups.without_loners(differing_in="name").rows, rows[3:])


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(cluster_like, how, nulls_match):
    fact_df = skewed(cluster_like)
    lookup_df = table(
        cluster_like,
        [(None, "none"), *[(n, f"k{n}") for n in range(0, 120, 2)]],
        key=LONG,
        name=STRING,
    )
    lookup_df = lookup_df.withColumn("key", col("key").cast("int"))
    expected = join_on(fact_df, lookup_df, ["key"], how, nulls_match)
    assert_rows_equal(
        lookup_join(fact_df, lookup_df, ["key"], how, nulls_match=nulls_match),
        collect_sorted_rows(expected),
    )


def test_lookup_join_distributes_exact_duplicates_across_partitions(cluster_like):
    duplicates_df = skewed(cluster_like).drop("id")
    lookup_df = cluster_like.range(97).toDF("key")
    assert largest_partition_fraction(duplicates_df.join(lookup_df, "key")) > 0.5
    assert (
        largest_partition_fraction(
            lookup_join(duplicates_df, lookup_df, ["key"], "inner")
        )
        < 0.33
    )


def test_tiled_join_matches_plain_join_and_distributes_hot_key(cluster_like):
    left = skewed(cluster_like, 600).unionByName(
        table(cluster_like, [(n, -1) for n in range(99)], id=LONG, key=LONG)
    )
    right = skewed(cluster_like, 400).withColumnRenamed("id", "other")
    joined = tiled_join(left, right, ["key"], tile_rows=20)
    assert_rows_equal(joined, collect_sorted_rows(left.join(right, "key")))
    assert largest_partition_fraction(joined) < 0.33


def test_scans_match_window_functions(cluster_like):
    df = skewed(cluster_like).withColumn(
        "value", when(col("id") % 1500 > 900, F.hash("id") % 50)
    )
    group_window = Window.partitionBy("key")
    preceding_window = group_window.orderBy(desc("id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = df.select(
        "*",
        coalesce(F.sum("value").over(preceding_window), lit(0)).alias("sum"),
        F.max("value").over(preceding_window).alias("max"),
        coalesce(F.sum("value").over(group_window), lit(0)).alias("all"),
        F.min("value").over(group_window).alias("least"),
    ).withColumn("again", F.max("sum").over(preceding_window))

    ordered = OrderedGroups.of(df, ["key"], [desc("id")])
    scanned = ordered.scan(
        sum=sum_before("value"),
        max=max_before("value"),
        all=sum_of_group("value"),
        least=min_of_group("value"),
    )
    assert_rows_equal(
        scanned.scan(again=max_before("sum")).rows, collect_sorted_rows(expected)
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(ordered.sliced.groupBy("_slice").count())
        )
        < 0.3 * df.count()
    )


def test_slices_are_scanned_in_separate_tasks(cluster_like):
    scanned = (
        OrderedGroups.of_all(cluster_like.range(5_000), ["id"])
        .scan(before=sum_before("id"))
        .rows
    )
    assert largest_partition_fraction(scanned.filter("before >= 0")) < 0.25


def test_global_row_numbers_are_consecutive_across_slices(cluster_like):
    assert_rows_equal(
        with_global_row_number(cluster_like.range(500), [desc("id")]),
        [(n, 500 - n) for n in range(500)],
    )


def test_percentiles_use_nearest_rank(cluster_like):
    rng = random.Random(5)
    groups = {
        key: sorted(rng.choices(range(-40, 40), k=size))
        for key, size in {None: 1, 1: 2, 2: 10, 3: 700}.items()
    }
    df = table(
        cluster_like,
        [(key, value) for key in groups for value in groups[key]],
        key=LONG,
        value=LONG,
    )
    actual = weighted_percentiles(
        df.groupBy("key", "value").count(), ["key"], "value", {"median": 50, "high": 90}
    )
    expected = [
        (key, *[values[-(-len(values) * p // 100) - 1] for p in (50, 90)])
        for key, values in groups.items()
    ]
    assert_rows_equal(actual, expected)


@pytest.fixture(scope="module")
def intervals():
    rng = random.Random(7)
    starts = [rng.randrange(-50, 400) for _ in range(500)]
    lengths = rng.choices([1, 2, 3, 10, 300], [30, 30, 30, 9, 1], k=len(starts))
    ids = rng.sample(range(10_000), len(starts))
    return [
        (rng.choice("aaabc"), id_, start, start + length)
        for id_, start, length in zip(ids, starts, lengths)
    ]


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_overlaps_match_pairwise_comparison(request, session, intervals):
    small_group_intervals = [
        (f"owner {id_ % 25}", -1 - id_, start // 9, end // 9 + 1)
        for _, id_, start, end in intervals
    ]
    intervals, expected = intervals + small_group_intervals, []
    for owner, id_, start, end in intervals:
        overlapping_ids = [
            i
            for o, i, s, e in intervals
            if o == owner and i != id_ and s < end and start < e
        ]
        expected += (
            [(owner, id_, len(overlapping_ids), min(overlapping_ids))]
            if overlapping_ids
            else []
        )
    with_duplicates = intervals + intervals[::7]
    df = table(
        request.getfixturevalue(session),
        with_duplicates,
        owner=STRING,
        id=LONG,
        start=LONG,
        end=LONG,
    )
    assert_rows_equal(summarise_overlaps(df), expected)


def test_counts_a_billion_overlaps_without_materialising_pairs(cluster_like):
    identical_intervals = cluster_like.range(50_000).withColumns(
        {"owner": lit("a"), "start": lit(0), "end": lit(1)}
    )
    assert_rows_equal(
        summarise_overlaps(identical_intervals).groupBy("overlaps", "least_id").count(),
        [(49_999, 0, 49_999), (49_999, 1, 1)],
    )


def test_uncovered_ranges_cover_interval_union_exactly_once(cluster_like, intervals):
    actual = collect_sorted_rows(
        with_uncovered_start(
            table(cluster_like, intervals, owner=STRING, id=LONG, start=LONG, end=LONG)
        )
    )
    coverage = Counter(
        (owner, point)
        for owner, _, _, end, uncovered_start in actual
        for point in range(uncovered_start, end)
    )
    assert coverage == Counter(
        {
            (owner, point)
            for owner, _, start, end in intervals
            for point in range(start, end)
        }
    )


@pytest.mark.parametrize("max_cuts", [MAX_CUTS, 2])
def test_one_edit_pairs_match_brute_force_on_short_strings(cluster_like, max_cuts):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé😀", repeat=length)
    ]
    records = [
        (id_ % 5 // 4, id_, text) for id_, text in enumerate(words + words[:30] * 2)
    ]
    expected = [
        (block, a, b, int(text != other_text))
        for (block, a, text), (other_block, b, other_text) in combinations(records, 2)
        if block == other_block and brute_force.within_one_edit(text, other_text)
    ]
    df = table(cluster_like, records, block=LONG, id=LONG, text=STRING)
    assert_rows_equal(find_pairs_within_one_edit(df, ["block"], max_cuts), expected)


def test_one_edit_pairs_compare_long_strings_in_full(spark):
    prefix = "".join(random.Random(1).choices("abc", k=3_000))
    df = table(
        spark,
        enumerate([prefix + "xx", prefix + "xy", prefix + "zz"]),
        id=LONG,
        text=STRING,
    )
    assert_rows_equal(find_pairs_within_one_edit(df), [(0, 1, 1)])


def test_one_edit_pairs_are_found_regardless_of_split_points(spark):
    words = ["abcdefghijklm"[:length] for length in range(5, 14)]
    texts = sorted(
        {
            word[:i] + replacement + word[i + 1 :]
            for word in words
            for i in range(len(word))
            for replacement in ("", "é")
        }
    )
    records = list(enumerate(texts))
    expected = [
        (a, b, 1)
        for (a, x), (b, y) in combinations(records, 2)
        if brute_force.within_one_edit(x, y)
    ]
    assert_rows_equal(
        find_pairs_within_one_edit(
            table(spark, records, id=LONG, text=STRING), max_cuts=3
        ),
        expected,
    )


def test_connected_components_of_long_path_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(2_000)]
        + [(5_000, n) for n in range(5_000, 6_000)]
        + [(-1, -1)]
    )
    edges += [
        (rng.randrange(7_000, 7_600), rng.randrange(7_000, 7_600)) for _ in range(300)
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(table(spark, edges, node=LONG, other=LONG))
    ):
        nodes_by_component[component].add(node)
    adjacency = brute_force.build_adjacency(
        (node, edge) for edge in edges for node in edge
    )
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        adjacency
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def assert_core_numbers(graph, adjacency):
    cores = brute_force.core_numbers(adjacency)
    assert_rows_equal(
        graph.core_numbers(),
        [
            (node, len(neighbours), cores[node])
            for node, neighbours in adjacency.items()
        ],
    )


@pytest.mark.parametrize("crowd_size", [2, 4, 100])
def test_clique_graph_results_are_independent_of_large_clique_threshold(
    spark, crowd_size
):
    rng = random.Random(4)
    sizes = [1] * 5 + [2] * 25 + [3] * 6 + [4, 4, 5, 9, 9]
    memberships = [
        (node, group)
        for group, size in enumerate(sizes)
        for node in rng.sample(range(50), size)
    ]
    adjacency = brute_force.build_adjacency(memberships)
    scores = {node: rng.random() for node in range(50)}
    graph = CliqueGraph(table(spark, memberships, node=LONG, group=LONG), crowd_size)

    assert_core_numbers(graph, adjacency)
    diffused = graph.diffuse(
        table(spark, scores.items(), node=LONG, score=DOUBLE), steps=3, own_share=0.5
    )
    expected = brute_force.diffuse(adjacency, scores, 3)
    assert_rows_equal(
        diffused, [(node, scores[node], value) for node, value in expected.items()]
    )


def test_two_large_cliques_are_not_expanded_into_edges(spark):
    first = spark.range(0, 60_000)
    second = spark.range(40_000, 90_000)
    memberships = (
        first.withColumn("group", lit(1))
        .union(second.withColumn("group", lit(2)))
        .toDF("node", "group")
    )
    node_counts = (
        CliqueGraph(memberships).core_numbers().groupBy("degree", "core").count()
    )
    assert_rows_equal(
        node_counts,
        [(59_999, 59_999, 40_000), (89_999, 59_999, 20_000), (49_999, 49_999, 30_000)],
    )


def test_large_clique_with_differing_memberships_is_not_expanded_into_edges(spark):
    groups_expr = "explode(IF(id < 20000, array(-1L, id % 200, 1000 + id DIV 200), array(id % 200))) AS group"
    graph = CliqueGraph(spark.range(20_200).selectExpr("id AS node", groups_expr))
    assert_rows_equal(
        graph.core_numbers().groupBy("degree", "core").count(),
        [(20_000, 19_999, 20_000), (100, 100, 200)],
    )
    assert graph._circle_links.count() == 20_000


def test_core_numbers_of_cycle_with_long_tail(spark):
    edges = [(n, n + 1) for n in range(600)] + [(0, 50)]
    memberships = [(node, group) for group, edge in enumerate(edges) for node in edge]
    assert_core_numbers(
        CliqueGraph(table(spark, memberships, node=LONG, group=LONG)),
        brute_force.build_adjacency(memberships),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(cluster_like):
    keys = cluster_like.range(100_000).selectExpr(
        "concat('INT', id) AS key", "id < 50000 AS added"
    )
    num_blocks = 50_000 // KEYS_PER_BLOCK
    membership_df = with_bloom_membership(
        keys,
        "key",
        build_bloom_filter(keys.filter("added"), "key", num_blocks),
        num_blocks,
        "found",
    )
    hit_rates = dict(
        collect_sorted_rows(
            membership_df.groupBy("added").agg(avg(col("found").cast("int")))
        )
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.003


def test_counters_are_decremented_only_when_over_capacity(spark):
    counters = table(
        spark, [("a", 9), ("b", 4), ("c", 2), ("d", 2)], key=STRING, count=LONG
    )
    assert_rows_equal(trim_counters(counters, 4), collect_sorted_rows(counters))
    assert_rows_equal(trim_counters(counters, 3), [("a", 7), ("b", 2)])


def test_prefilter_keeps_all_matches_and_few_false_positives(cluster_like):
    df = cluster_like.range(50_000).selectExpr(
        "id", "nullif(id % 25000, 0) AS number", "string(id % 5) AS name"
    )
    keys_df = df.filter("id < 25000 AND id % 10 = 0").drop("id")
    id_counts = Counter(
        row.id for row in prefilter_by_keys(df, keys_df, ["number", "name"]).collect()
    )
    assert all(id_counts[id_] == 1 for id_ in range(0, 50_000, 10))
    assert id_counts.total() < 5_050
