import random

import pytest

from fieldtally.llm import linking
from fieldtally.llm.linking import JaccardLinker, find_shared_buckets
from fieldtally.llm.steps import store
from fieldtally.llm.union_find import Forest
from tests.llm.support import connected_component_ids, similar_pairs, table


def find_roots(session, forest, nodes):
    return dict(
        forest.find(table(session, "node long", [(node,) for node in nodes])).collect()
    )


def test_union_find_merges_chains_stars_and_incremental_edges(wide_session):
    chain = random.Random(0).sample(range(40), 40)
    initial_edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 160)),
        (300, 301),
        (300, 301),
        (7, 7),
    ]
    new_edges = [(301, 150), (3, 4)]
    forest = Forest()
    for edges in (initial_edges, [], new_edges):
        forest = forest.union(table(wide_session, "node long, other long", edges))
    assert find_roots(wide_session, forest, range(310)) == connected_component_ids(
        range(310), initial_edges + new_edges
    )


@pytest.mark.parametrize("seed, percent", [(1, 75), (2, 80)])
def test_single_bucket_components_match_brute_force(session, seed, percent):
    rng, shingle_sets = random.Random(seed), {}
    base_sets = [set(rng.sample(range(70), rng.randint(4, 40))) for _ in range(12)]
    for node in range(400):
        base_set = rng.choice(base_sets)
        shingle_sets[node] = (
            base_set
            ^ set(rng.sample(range(70), rng.randint(1, 2 + len(base_set) // 3)))
        ) or {0}
    rows = [
        (node, len(shingles), sorted(shingles))
        for node, shingles in shingle_sets.items()
    ]
    items_df = store(table(session, "node long, size long, content array<long>", rows))
    members_df = store(
        find_shared_buckets(items_df, lambda df: df.selectExpr("node", "0L AS bucket"))
    )

    expected = connected_component_ids(
        shingle_sets, similar_pairs(shingle_sets, percent)
    )
    assert 20 < len(set(expected.values())) < 380
    assert (
        find_roots(
            session,
            JaccardLinker(items_df, percent).components(members_df),
            shingle_sets,
        )
        == expected
    )


def test_shared_boilerplate_requires_few_comparisons_per_item(
    wide_session, monkeypatch
):
    # Half of the sets are near-duplicates. The rest share only the boilerplate, two thirds of their shingles.
    unique_counts = {node: 2 if node % 2 else 30 for node in range(2_000)}
    rows = [
        (node, 60 + size, [*range(-60, 0), *range(100 * node, 100 * node + size)])
        for node, size in unique_counts.items()
    ]
    items_df = store(
        table(wide_session, "node long, size long, content array<long>", rows)
    )
    members_df = store(
        find_shared_buckets(items_df, lambda df: df.selectExpr("node", "0L AS bucket"))
    )
    pair_counts = []
    original_confirm = JaccardLinker._confirm
    monkeypatch.setattr(
        JaccardLinker,
        "_confirm",
        lambda self, pairs_df: pair_counts.append(pairs_df.count())
        or original_confirm(self, pairs_df),
    )

    forest = JaccardLinker(items_df, 75).components(members_df)
    assert find_roots(wide_session, forest, unique_counts) == {
        node: 1 if node % 2 else node for node in unique_counts
    }
    assert sum(pair_counts) < 2 * len(unique_counts)


def test_near_duplicates_around_threshold_avoid_all_pairs_join(session, monkeypatch):
    # Each copy replaces some of its 50 segments with unique shingles, so many fall just outside the large component.
    rng, shingle_sets = random.Random(3), {}
    for node in range(1, 801):
        replaced_segments = {segment for segment in range(50) if rng.random() < 0.08}
        unique_shingles = range(
            1_000 * node,
            1_000 * node + sum(rng.randint(1, 5) for _ in replaced_segments),
        )
        shingle_sets[node] = {
            *unique_shingles,
            *(
                shingle
                for shingle in range(150)
                if shingle // 3 not in replaced_segments
            ),
        }
    rows = [
        (node, len(shingles), sorted(shingles))
        for node, shingles in shingle_sets.items()
    ]
    items_df = store(table(session, "node long, size long, content array<long>", rows))
    members_df = store(
        find_shared_buckets(items_df, lambda df: df.selectExpr("node", "0L AS bucket"))
    )
    join_calls, original_join = [], linking.tiled_join
    monkeypatch.setattr(
        linking,
        "tiled_join",
        lambda *args: join_calls.append(args) or original_join(*args),
    )

    forest = JaccardLinker(items_df, 80).components(members_df)
    assert find_roots(session, forest, shingle_sets) == connected_component_ids(
        shingle_sets, similar_pairs(shingle_sets, 80)
    )
    assert sum(original_join(*args).count() for args in join_calls) < 10 * len(
        shingle_sets
    )
