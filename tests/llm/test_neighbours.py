import math
import random

from pyspark.sql.functions import col

from fieldtally.llm import neighbours
from fieldtally.llm.neighbours import (
    VoronoiLayout,
    nearest_embeddings,
    quantise,
    top_inner_products,
)
from tests.llm.support import table, with_clashes
from tests.support import assert_rows_equal, read_table_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SMALL_LAYOUT = VoronoiLayout(pivots=24, sample_rows=300, group_queries=8, tile_rows=100)


def brute_force(queries, rows, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(scored[:k], start=1)
        )


def test_sample_matches_brute_force(session, sample_dir):
    embeddings = read_table_rows(sample_dir, "embeddings")
    rows = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    queries = [row for row in rows if row[0] % 20 == 0]
    assert_rows_equal(
        nearest_embeddings(session, sample_dir), brute_force(queries, rows, 20)
    )


def test_cluster_pruning_preserves_exact_results(session, monkeypatch):
    rng = random.Random(8)
    centroids = [
        [200 * (axis == cluster) for axis in range(10)] for cluster in range(10)
    ]
    rows = [
        (vec_id, [value + rng.randint(-6, 6) for value in rng.choice(centroids)])
        for vec_id in range(1_600)
    ]
    route_counts = []
    original_routes = neighbours._routes
    monkeypatch.setattr(
        neighbours,
        "_routes",
        lambda *args: route_counts.append(original_routes(*args).count())
        or original_routes(*args),
    )

    result_df = top_inner_products(
        table(session, VECTOR_SCHEMA, rows[::20]),
        table(session, VECTOR_SCHEMA, rows),
        5,
        SMALL_LAYOUT,
    )
    assert_rows_equal(result_df, brute_force(rows[::20], rows, 5))
    assert (
        route_counts[0]
        < 0.35 * SMALL_LAYOUT.pivots * len(rows[::20]) / SMALL_LAYOUT.group_queries
    )


def test_ties_varying_norms_and_skew_match_brute_force(wide_session):
    rng = random.Random(9)
    vectors = [
        [rng.randint(-3, 3) * scale for _ in range(3)]
        for scale in (1, 1, 10, 200)
        for _ in range(120)
    ]
    vectors += [[2, 2, 1]] * 300 + [[], [0, 0, 0], [5], [1, 1, 1, 9]]
    vectors += [[2**30 + 1, 3, 0], [2**30 + 1, 4, 0], [2**30, 1, 1]]
    rows = list(zip(rng.sample(range(-100, 5_000), len(vectors)), vectors))
    queries = rows[:-7:9] + rows[-7:] + [(rows[0][0], [7, -7, 7])]
    rows += rows[:40]
    invalid_rows = [
        (None, [1, 1, 1]),
        (6_001, None),
        (6_002, [1, None, 1]),
        (6_003, [2**40, 0, 0]),
    ]
    input_dfs = (
        with_clashes(table(wide_session, VECTOR_SCHEMA, valid_rows + invalid_rows))
        for valid_rows in (queries + queries[:3], rows)
    )
    assert_rows_equal(
        top_inner_products(*input_dfs, 7, SMALL_LAYOUT), brute_force(queries, rows, 7)
    )


def test_fewer_than_k_rows_and_empty_inputs(session):
    rows = [(1, [1, 2]), (2, [-3, 1]), (3, [0, 0])]
    vectors_df = table(session, VECTOR_SCHEMA, rows)
    empty_df = table(session, VECTOR_SCHEMA, [])
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, 20), brute_force(rows, rows, 20)
    )
    assert top_inner_products(
        vectors_df.filter("vec_id = 1"), vectors_df.filter("vec_id = 1"), 20
    ).isEmpty()
    for result_df in (
        top_inner_products(empty_df, vectors_df, 20),
        top_inner_products(vectors_df, empty_df, 20),
    ):
        assert result_df.isEmpty()
        assert result_df.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "bigint"),
        ]


def test_quantise_floors_scaled_values_and_returns_null_for_invalid_values(session):
    embeddings_df = table(
        session,
        "embedding array<float>",
        [([0.5, -0.001, math.nan, math.inf, -math.inf, None, 3e38],)],
    )
    assert embeddings_df.select(quantise(col("embedding"))).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
        None,
    ]
