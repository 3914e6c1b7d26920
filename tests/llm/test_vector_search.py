"""Tests for top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from meterhouse.llm.vector_search import (
    ApproximationFile,
    quantize_embeddings,
    top_inner_products,
)
from tests.llm.samples import add_conflicting_columns
from tests.support import collect_rows, make_df


def vectors(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "vec_id long, vector array<long>", rows)
    )


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        products = (
            (math.sumprod(query[: len(v)], v[: len(query)]), vec_id)
            for vec_id, v in candidates
        )
        clamped = (
            (min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in products
        )
        ranked = sorted(
            (-score, vec_id) for score, vec_id in clamped if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(("cell_bits", "block_components"), [(6, 1_000_000), (1, 200)])
def test_matches_brute_force_with_ties_and_heavily_duplicated_vector(
    spark, cell_bits, block_components
):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (400, 8)).tolist()))
    rows += [(vec_id, [3] * 8) for vec_id in range(400, 600)] + [(7, rows[7][1])] * 9
    rows += [(600, [0] * 8), (610, []), (620, [5, 5])]
    rows += [(630, [2**62] * 8), (640, [-(2**40) - 1] * 8)]
    queries = [row for row in rows if row[0] % 10 == 0]
    queries_df = vectors(spark, queries * 2)
    candidates_df = vectors(spark, [*rows, (None, [9]), (9, None)])
    result_df = top_inner_products(
        queries_df, candidates_df, 5, cell_bits, block_components
    )
    assert collect_rows(result_df) == brute_force_top_k(queries, rows, 5)


def test_bounds_prune_nearly_all_exact_reads():
    candidates = np.random.default_rng(2).normal(0, 30, (5000, 64)).astype(np.int64)
    index = ApproximationFile(np.arange(5000), candidates, 6)
    for query, top_k in zip(
        candidates[:20], index.search(np.full(20, -1), candidates[:20], 5)
    ):
        assert top_k[:, 2].tolist() == sorted(candidates @ query, reverse=True)[:5]
    assert index.reads < 0.02 * 20 * 5000


def test_quantization_floors_components_and_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001, 0.0039]),
        (2, None),
        (3, [None]),
        (4, [math.nan]),
        (5, [-math.inf]),
    ]
    embeddings_df = add_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )
    assert collect_rows(quantize_embeddings(embeddings_df)) == [(1, [128, -1, 0])]


def test_handles_fewer_than_k_candidates(spark):
    vectors_df = vectors(spark, [(1, [2]), (2, [-3])])
    empty_df = vectors(spark, [])
    assert collect_rows(top_inner_products(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        top_inner_products(vectors_df, empty_df, 5).isEmpty()
        and top_inner_products(empty_df, vectors_df, 5).isEmpty()
    )
