import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright import scratch
from martwright.llm import approximation_files, queries, small_world
from tests.comparison import assert_rows, connect, collect_rows
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def cosine(one, other) -> float:
    return float(np.dot(one, other) / np.linalg.norm(one) / np.linalg.norm(other))


def brute_force_top_k(rows, query_rows, k, score_fn) -> list[tuple]:
    neighbours = []
    for query_id, query in query_rows:
        candidates = [
            (-score_fn(query, vec), vec_id)
            for vec_id, vec in rows
            if vec_id != query_id and len(vec) == len(query)
        ]
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_graph_index_has_high_recall_on_large_input_with_dense_cluster(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6000, 32))
    points[3::3] = points[0] + rng.normal(size=(1999, 32)) * rng.uniform(
        0.005, 0.05, size=(1999, 1)
    )
    points[1::12] = points[1]
    rows = list(enumerate(points))
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    index_df = scratch.save(small_world.build_index(vectors_df, shard_rows=3000))
    actual = collect_rows(
        small_world.find_nearest_neighbours(
            index_df, vectors_df.where("vec_id % 199 = 0"), 5, block_rows=20
        )
    )
    assert recall(actual, brute_force_top_k(rows, rows[::199], 5, cosine)) >= 0.95
    assert all(
        score == pytest.approx(cosine(points[query_id], points[vec_id]), abs=1e-14)
        for query_id, _, vec_id, score in actual
    )
    shards = index_df.toArrow().to_pylist()
    assert sorted(vec_id for shard in shards for vec_id in shard["vec_ids"]) == list(
        range(6000)
    )
    assert all(len(shard["layer_sizes"]) == 3 for shard in shards)


def test_approximate_neighbours_has_high_recall_on_generated_embeddings(
    spark, data_dir
):
    rows = connect(data_dir).sql("SELECT vec_id, embedding FROM embeddings").fetchall()
    expected = brute_force_top_k(
        rows, [row for row in rows if row[0] % 50 == 0], 5, cosine
    )
    assert (
        recall(collect_rows(queries.approximate_neighbours(spark, data_dir)), expected)
        >= 0.95
    )


def test_graph_search_handles_edge_case_vectors_and_ties(spark):
    rows = list(
        enumerate([[3.0, 4.0]] * 8 + [[-1.0, 0.0], [1.0, 2.0, 3.0], [1.0, 0.0, 0.0]])
    )
    edge_case_rows = [
        *INVALID_VECTORS,
        (94, [0.0, 0.0]),
        (95, []),
        (96, [7.0]),
        rows[0],
    ]
    vectors_df = table(
        spark, rows + edge_case_rows, VECTOR_SCHEMA, clashing="shard dimensions score"
    )
    result_df = small_world.find_nearest_neighbours(
        small_world.build_index(vectors_df, shard_rows=5), vectors_df, 3
    )
    assert_rows(result_df, brute_force_top_k(rows, rows, 3, cosine))


@pytest.mark.parametrize("bits", [1, 5])
def test_approximation_file_search_matches_brute_force_exactly(spark, bits):
    points = np.random.default_rng(2).normal(size=(300, 6))
    points[::3] = points[0]
    rows = [
        *enumerate(points.tolist(), 100),
        *enumerate([[0.0] * 6, [2e8, -3e8, 0, 0, 0, 0.5], [], [], [1.0]], 1),
    ]
    vectors_df = table(
        spark,
        [*rows, *INVALID_VECTORS, (6, [1e30] * 6), (7, [1e12] * 6), rows[1]],
        VECTOR_SCHEMA,
        clashing="rank block",
    )
    vectors_df = vectors_df.withColumn(
        "embedding", approximation_files.fixed_point(F.col("embedding"), 4)
    )
    index_df = approximation_files.build_index(vectors_df, shard_rows=120, bits=bits)
    result_df = approximation_files.top_k(
        index_df, vectors_df.where("vec_id < 130"), 7, block_rows=20
    )
    fixed_point_rows = [
        (vec_id, [math.floor(4 * component) for component in vec])
        for vec_id, vec in rows
    ]
    assert_rows(
        result_df,
        brute_force_top_k(
            fixed_point_rows,
            [row for row in fixed_point_rows if row[0] < 130],
            7,
            math.sumprod,
        ),
    )


def test_search_reads_only_a_small_fraction_of_exact_vectors(monkeypatch):
    vectors = np.floor(np.random.default_rng(3).normal(size=(5000, 32)) * 1000).astype(
        np.int64
    )
    arrays = approximation_files._quantize_vectors(np.arange(5000), vectors, 32)
    shard = {name: array.ravel() for name, array in arrays.items()}
    original_read = approximation_files._read_until_certain
    counts = defaultdict(int)

    def read_and_count_rows(*args):
        rows, scores = original_read(*args)
        counts["rows"] += len(rows)
        return rows, scores

    monkeypatch.setattr(approximation_files, "_read_until_certain", read_and_count_rows)
    approximation_files._load_shard_searcher({**shard, "dimensions": 32})(
        vectors[:20], 10
    )
    assert 10 <= counts["rows"] / 20 < 250
