"""Test pruned top-k inner product search against a brute-force reference."""

import math

import numpy as np

from tests.llm import plain
from tests.llm.samples import with_conflicting_columns
from tests.support import make_df, collect_sorted
from tillbook.llm import top_products as search


def table(spark, rows, element_type: str = "long"):
    return with_conflicting_columns(
        make_df(spark, list(rows), f"vec_id long, vector array<{element_type}>")
    )


def test_multi_pass_search_with_varied_norms_clusters_and_ties(spark, monkeypatch):
    for name, value in {
        "SEGMENT_VECTORS": 70,
        "BLOCK_QUERIES": 25,
        "SCATTER_COST": 1,
    }.items():
        monkeypatch.setattr(search, name, value)
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(500, 6)) * rng.lognormal(3, 1, size=(500, 1))
    clustered = (
        rng.normal(size=(5, 6)).repeat(40, axis=0) * 300 + rng.normal(size=(200, 6)) * 3
    )
    matrix = np.concatenate(
        [scattered, clustered, np.full((90, 6), 200), np.zeros((10, 6))]
    )
    vectors = dict(
        zip((rng.permutation(800) - 100).tolist(), matrix.astype(int).tolist())
    )
    queries = dict(list(vectors.items())[::11])
    result_df = search.top_products(
        table(spark, queries.items()), table(spark, vectors.items()), k=5
    )
    assert collect_sorted(result_df) == plain.top_inner_products(queries, vectors, 5)


def test_invalid_vectors_and_products_exceeding_double_precision(spark):
    valid_vectors = {
        1: [2**31, 1],
        2: [2**31, 2],
        3: [2**31, 3],
        4: [-5],
        5: [],
        6: [0, 0, 7],
    }
    invalid_rows = [
        (7, None),
        (8, [1, None]),
        (None, [1]),
        (9, [2**62, 2**62]),
        (1, valid_vectors[1]),
    ]
    vectors_df = table(spark, [*valid_vectors.items(), *invalid_rows])
    assert collect_sorted(
        search.top_products(vectors_df, vectors_df)
    ) == plain.top_inner_products(valid_vectors, valid_vectors, 20)


def test_double_vectors_with_self_matches_included(spark):
    valid_vectors = {1: [0.5, -0.25], 2: [-4.0, 1.0], 3: [0.125, 0.0]}
    vectors_df = table(
        spark, [*valid_vectors.items(), (4, [math.nan]), (5, [1, -math.inf])], "double"
    )
    result_df = search.top_products(vectors_df, vectors_df, k=2, exclude_own=False)
    assert collect_sorted(result_df) == plain.top_inner_products(
        valid_vectors, valid_vectors, 2, exclude_own=False
    )


def test_high_cosine_threshold_prunes_without_false_negatives():
    matrix = np.random.default_rng(2).normal(size=(1000, 16))
    bucket = search._Vectors(np.arange(1000), np.linalg.norm(matrix, axis=1), matrix)
    cosines = bucket.directions()[:50] @ bucket.directions().T
    for min_cosine, max_fraction in ((0.6, 1), (0.99, 0.01)):
        index = search._CoordinateIndex(
            bucket.take(slice(50)), np.full(50, min_cosine), bucket
        )
        candidates = set(zip(*index.candidates(np.arange(50))))
        assert set(zip(*np.nonzero(cosines >= min_cosine))) <= candidates
        assert len(candidates) <= max_fraction * cosines.size
