"""Tests for exact and approximate vector search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import PythonException

from duebook.llm import approximate_search, queries, queries_sql
from duebook.llm.approximate_search import nearest_neighbours
from duebook.llm.exact_search import top_inner_products
from duebook.llm.tiles import VectorBlock
from tests.helpers import assert_same_table, frame, get_physical_plan, rows
from tests.llm.corpus import with_conflicting_columns

INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf]),
    (None, [1.0]),
]


def vectors(spark, records):
    df = frame(spark, "vec_id long, embedding array<double>", records)
    return with_conflicting_columns(df.coalesce(3))


def brute_force_top_k(records, query_records, k, score_fn, sort_sign):
    ranked = []
    for query_id, query in query_records:
        scores = [
            (score_fn(np.array(query), np.array(v)), i)
            for i, v in records
            if i != query_id
        ]
        top_k = sorted(scores, key=lambda match: (sort_sign * match[0], match[1]))[:k]
        ranked += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(top_k, start=1)
        ]
    return sorted(ranked)


def distance(one, other):
    return math.sqrt(np.square(one - other).sum())


def recall(actual, expected):
    actual, expected = (
        {(query, vec) for query, _, vec, _ in result} for result in (actual, expected)
    )
    return len(actual & expected) / len(expected)


@pytest.mark.parametrize(
    ("scale", "dimensions", "block_rows"),
    [(1, 3, 80), (256, 70, 80), (1e8, 5, 80), (2, 4, 9)],
)
def test_bit_sliced_search_returns_exact_top_k_across_tiles(
    spark, scale, dimensions, block_rows
):
    values = np.random.default_rng(0).normal(size=(300, dimensions))
    values[::3], values[1] = values[0], 0
    records = list(enumerate(values.tolist(), start=-20))

    def quantized_inner_product(one, other):
        return sum(
            math.floor(scale * x) * math.floor(scale * y) for x, y in zip(one, other)
        )

    vectors_df = vectors(spark, records[::-1])
    queries_df = vectors(spark, records[:90])
    result_df = top_inner_products(vectors_df, queries_df, 5, scale, block_rows)
    assert rows(result_df) == brute_force_top_k(
        records, records[:90], 5, quantized_inner_product, -1
    )
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Broadcast", "Cartesian", "SinglePartition")
    )


def test_exact_search_handles_edge_case_vectors(spark):
    vectors_df = vectors(
        spark, [(1, [2.0, -1.0]), (2, [3.0]), (2, [3.0]), (3, []), *INVALID_VECTOR_ROWS]
    )
    assert rows(top_inner_products(vectors_df, vectors_df, k=5, scale=1)) == [
        *[(1, 1, 2, 6), (1, 2, 2, 6), (1, 3, 3, 0)],
        *[(2, 1, 1, 6), (2, 1, 1, 6), (2, 2, 3, 0), (2, 2, 3, 0)],
        *[(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 2, 0)],
    ]


def test_int64_score_overflow_raises_instead_of_wrapping(spark):
    vectors_df = vectors(spark, [(1, [1e12]), (2, [1e12])])
    with pytest.raises(PythonException, match="OverflowError"):
        top_inner_products(vectors_df, vectors_df, k=1, scale=1).collect()


def test_approximate_search_handles_edge_case_vectors(spark):
    valid_records = [(1, [3.0, 4.0]), (2, [3.0]), (3, [3.0, 8.0]), (3, [3.0, 8.0])]
    vectors_df = vectors(
        spark, [*valid_records, (4, [0.0, 0.0]), (5, []), *INVALID_VECTOR_ROWS]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT IN (2, 3)"), k=10
    )
    assert rows(result_df) == [(1, 1, 2, 4.0), (1, 2, 3, 4.0), (1, 3, 3, 4.0)]


@pytest.mark.parametrize(
    "search", [nearest_neighbours, lambda *args: top_inner_products(*args, 1)]
)
def test_search_returns_no_rows_without_queries_or_candidates(spark, search):
    empty = vectors(spark, [])
    single = vectors(spark, [(1, [1.0])])
    for vectors_df, queries_df in [
        (empty, empty),
        (empty, single),
        (single, empty),
        (single, single),
    ]:
        assert search(vectors_df, queries_df, 3).collect() == []


def test_distance_estimates_are_unbiased_with_calibrated_errors():
    values = np.random.default_rng(0).normal(3, 2, size=(2020, 48))
    block = approximate_search.encode_block(
        VectorBlock(np.arange(2000), np.arange(2000), values[20:])
    )
    z_scores = []
    for query in values[:20]:
        estimates, errors = approximate_search.estimate_squared_distances(block, query)
        z_scores.append(
            (estimates - np.square(values[20:] - query).sum(axis=1)) / errors
        )
    assert np.mean(z_scores) == pytest.approx(0, abs=0.05)
    assert 0.8 < np.std(z_scores) < 1.05


@pytest.mark.parametrize("block_rows", [900, 60])
def test_recall_is_high_with_scattered_clustered_and_duplicate_vectors(
    spark, block_rows
):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(1800, 32))
    values[::3] = values[0]
    values[1::3] = values[1:30:3].repeat(60, axis=0) + rng.normal(0, 0.01, (600, 32))
    records = list(enumerate(values.tolist()))
    query_records = records[::37]
    input_dfs = vectors(spark, records), vectors(spark, query_records)
    actual = rows(nearest_neighbours(*input_dfs, 10, block_rows=block_rows))
    assert (
        recall(actual, brute_force_top_k(records, query_records, 10, distance, 1))
        >= 0.97
    )
    assert len(actual) == 10 * len(query_records)
    assert all(
        score == distance(values[query], values[vec]) for query, _, vec, score in actual
    )


def test_exact_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.register(
            "embeddings", queries.read_table(spark, data_dir, "embeddings").toArrow()
        )
        expected = conn.sql(queries_sql.TOP_INNER_PRODUCTS).to_arrow_table()
    assert_same_table(queries.top_inner_products(spark, data_dir).toArrow(), expected)


def test_approximate_query_has_high_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    records = rows(
        queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    expected = brute_force_top_k(
        records, [row for row in records if row[0] % 100 == 0], 10, distance, 1
    )
    assert recall(rows(queries.nearest_neighbours(spark, data_dir)), expected) >= 0.95
