"""Test one-bit quantized nearest-neighbour search against exact brute-force search."""

import math

import numpy as np
import pytest

from cashtide.llm import neighbours, queries
from cashtide.llm.neighbours import BitIndex, DistanceEstimator, quantize
from cashtide.session import create_local_df
from tests.llm.corpora import read_sample_rows

SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(vectors: dict, query_ids, k: int = 10) -> dict:
    """Return distances keyed by (query ID, vector ID) for each query's ``k`` nearest neighbours."""
    distances = {}
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        distances |= {(query_id, vec_id): distance for distance, vec_id in ranked[:k]}
    return distances


def recall(rows, vectors: dict, query_ids) -> float:
    expected = find_exact_neighbours(vectors, query_ids)
    assert len(rows) == len(expected) and sorted(rows) == sorted(
        rows, key=lambda r: (r.query_id, r.score, r.vec_id)
    )
    assert all(
        math.isclose(row.score, math.dist(vectors[row.query_id], vectors[row.vec_id]))
        for row in rows
    )
    return sum((row.query_id, row.vec_id) in expected for row in rows) / len(expected)


def test_distance_estimates_are_unbiased_with_calibrated_errors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2_000, 64)) * rng.uniform(0.5, 2, (2_000, 1))
    query_vectors = rng.normal(size=(50, 64))
    squared_distances, std_errors = DistanceEstimator(
        *quantize(vectors, seed=3), dimension=64, seed=3
    )(query_vectors)
    z_scores = (
        squared_distances - ((query_vectors[:, None] - vectors) ** 2).sum(axis=2)
    ) / std_errors
    assert abs(z_scores.mean()) < 0.02 and z_scores.std() == pytest.approx(1, abs=0.05)


def test_recall_across_blocks_of_clustered_vectors_with_many_duplicates(spark):
    rng = np.random.default_rng(1)
    points = (
        50
        + 3 * rng.normal(size=(12, 40))[rng.integers(12, size=1_500)]
        + rng.normal(size=(1_500, 40))
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = create_local_df(spark, vectors.items(), SCHEMA)
    rows = (
        BitIndex.build(df)
        .search(df.filter("vec_id % 5 = 0"), block_components=8_000)
        .collect()
    )
    assert recall(rows, vectors, range(0, 1_500, 5)) > 0.98


def test_estimation_uses_only_quantized_codes_and_few_vectors_are_reranked(
    spark, monkeypatch
):
    vectors = dict(
        enumerate(np.random.default_rng(2).normal(size=(6_000, 64)).tolist())
    )
    df = create_local_df(spark, vectors.items(), SCHEMA)
    sent_columns = set()
    original_map_cogroups = neighbours.map_cogroups
    monkeypatch.setattr(
        neighbours,
        "map_cogroups",
        lambda *args: sent_columns.update(args[1].columns)
        or original_map_cogroups(*args),
    )
    reranked_rows = BitIndex.build(df).reranked(df.filter("vec_id % 100 = 0")).collect()
    assert sent_columns == {"cell", "vec_id", "code", "radius", "alignment"}
    assert len(reranked_rows) < 0.05 * 60 * len(vectors)
    nearest = find_exact_neighbours(vectors, range(0, len(vectors), 100))
    assert len({row[:2] for row in reranked_rows} & set(nearest)) > 0.98 * len(nearest)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *((100 + n, vector) for n, vector in enumerate(invalid_vectors)),
        (None, [1.0, 0.0]),
        *[
            (-1, [1.0, 0.0]),
            (2, [1.0, 0.0]),
            (2, [1.0, 0.0]),
            (3, [4.0, 4.0]),
            (3, [9.0, 9.0]),
        ],
        *[(7, [2.0]), (8, [-3.0]), (9, [1.0, 2.0, 3.0])],
    ]
    df = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS score", "0 AS dimension", "0 AS cell", "0 AS rank"
    )
    index = BitIndex.build(df)
    assert sorted(index.search(df).collect()) == [
        *[
            (-1, 1, 2, 0),
            (-1, 2, 3, 5),
            (2, 1, -1, 0),
            (2, 2, 3, 5),
            (3, 1, -1, 5),
            (3, 2, 2, 5),
        ],
        *[(7, 1, 8, 5), (8, 1, 7, 5)],
    ]
    assert index.search(df.filter("vec_id = 9"), skip_own=False).collect() == [
        (9, 1, 9, 0)
    ]


def test_empty_input(spark):
    df = create_local_df(spark, [], SCHEMA)
    assert BitIndex.build(df).search(df).collect() == []


def test_recall_on_sample_embeddings(spark, small_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(small_dir, "embeddings")
    }
    rows = queries.nearest_neighbours(spark, small_dir).collect()
    assert (
        recall(rows, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
        >= 0.96
    )
