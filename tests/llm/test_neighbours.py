"""Tests for k-means tree nearest-neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from forgelake.llm.neighbours import (
    build_index,
    calibrate,
    nearest_neighbours,
    search,
    select_valid_vectors,
)
from forgelake.session import create_local_df
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    return create_local_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).coalesce(3)


def group_by_query(result_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        assert row.rank == len(neighbours_by_query[row.query_id]) + 1
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
    return neighbours_by_query


def test_calibrated_search_meets_target_recall_without_full_scan(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=4000)] + 0.4 * rng.normal(
        size=(4000, 16)
    )
    points *= rng.uniform(0.5, 2, size=(4000, 1))
    vectors = select_valid_vectors(embeddings(spark, list(enumerate(points.tolist()))))
    index = build_index(vectors, sample_size=2000)
    queries = vectors.filter("vec_id % 8 = 0")
    num_probes, recall = calibrate(index, queries, 10, 0.95, sample_size=150)
    assert (
        index.leaf_sizes.sum() == 4000
        and recall >= 0.95
        and num_probes < index.tree.leaves / 10
    )

    hits = []
    for query_id, neighbours in group_by_query(
        search(index, queries, 10, num_probes, tile_size=100)
    ).items():
        dot_products = np.where(
            np.arange(4000) == query_id, -np.inf, points @ points[query_id]
        )
        ids, scores = map(list, zip(*neighbours))
        assert scores == pytest.approx(dot_products[ids]) and scores == sorted(
            scores, reverse=True
        )
        hits += np.isin(ids, np.argsort(-dot_products)[:10]).tolist()
    assert len(hits) == 5000 and np.mean(hits) >= 0.92


def test_splits_duplicate_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (n, [0.1, 0.7, 0.3] if n % 3 == 0 else [-1.0, 0.001 * n, -9.0])
        for n in range(900)
    ]
    vectors = select_valid_vectors(embeddings(spark, rows))
    results = group_by_query(
        search(
            build_index(vectors),
            vectors.filter("vec_id % 3 = 0"),
            3,
            visits=2,
            tile_size=64,
        )
    )
    assert len(results) == 300
    for query_id, neighbours in results.items():
        assert [vec_id for vec_id, _ in neighbours] == [
            n for n in (0, 3, 6, 9) if n != query_id
        ][:3]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [5.0, 5.0]),
        (2, [-3.0, 1.0]),
        (3, [4.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [0.0, -0.0]),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [math.inf]),
        (9, []),
    ]
    vectors = with_conflicting_columns(
        embeddings(spark, [*valid_rows, *invalid_rows, (None, [1.0])])
    )
    expected = {
        1: [(3, 4.0), (2, -1.0)],
        2: [(1, -1.0), (3, -12.0)],
        3: [(1, 4.0), (2, -12.0)],
    }
    assert group_by_query(nearest_neighbours(vectors, vectors, k=5)) == expected
