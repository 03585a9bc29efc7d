import math

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows, make_df, rows_of
from tests.llm.corpus import run_corpus_sql, with_clashing_columns
from thermospell.llm import queries, top_k

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_top_k(query_rows, candidate_rows, k):
    def quantize_valid_vectors(rows):
        return [
            (vec_id, tuple(math.floor(256 * x) for x in vector))
            for vec_id, vector in rows
            if vec_id is not None
            and vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    candidates = quantize_valid_vectors(candidate_rows)
    for query_id, query in set(quantize_valid_vectors(query_rows)):
        products = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        neighbors = [
            (product, vec_id) for product, vec_id in products if vec_id != query_id
        ]
        scores = sorted(
            (-max(min(product, 2**63 - 1), -(2**63)), vec_id)
            for product, vec_id in neighbors
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


@pytest.mark.parametrize("width, spread", [(3, 0.02), (16, 1.0)])
def test_many_buckets_and_blocks_with_duplicate_vectors(
    spark, monkeypatch, width, spread
):
    monkeypatch.setattr(top_k, "BLOCK_COMPONENTS", 64 * 100)
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(1500, width))
    vectors *= (rng.lognormal(0, spread, 1500) / np.linalg.norm(vectors, axis=1))[
        :, None
    ]
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    neighbors_df = top_k.top_inner_products(
        make_df(spark, rows[::10], VECTOR_SCHEMA),
        make_df(spark, rows, VECTOR_SCHEMA),
        5,
    )
    assert_rows(neighbors_df, reference_top_k(rows[::10], rows, 5))


@pytest.mark.parametrize("k", [2, 50])
def test_edge_case_rows(spark, k):
    rows = [
        (1, [1.0, 0.5]),
        (1, [1.0, 0.5]),
        (2, [1.0, 0.5]),
        (3, [0.0, 0.0]),
        (4, [-1.0, -0.001]),
        (4, [0.3]),
    ]
    rows += [
        (5, []),
        (6, [0.1] * 3000),
        (7, [1e6 + 1 / 256, -1e6]),
        (8, [1e6 + 3 / 256, 1e6]),
        (9, [1e12, 0.0]),
    ]
    rows += [
        (10, None),
        (11, [None, 1.0]),
        (12, [math.nan, 1.0]),
        (13, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_clashing_columns(make_df(spark, rows, VECTOR_SCHEMA))
    assert_rows(
        top_k.top_inner_products(vectors_df, vectors_df, k),
        reference_top_k(rows, rows, k),
    )


def test_high_threshold_prunes_by_coordinate_and_low_threshold_by_norm():
    angles = np.linspace(0, 2 * np.pi, 1000)
    norms = np.linspace(1050, 1000, 1000)
    vectors = np.floor(
        norms[:, None] * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(int)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    candidates = pa.table(
        {"vector": vectors.tolist(), "norm": np.linalg.norm(vectors, axis=1)}
    )
    query_table = pa.table(
        {"vector": [[0, 1]] * 4, "norm": [1.0] * 4, "floor": [1000, 1045, -5, 1100]}
    )
    unpruned = {
        query: rows
        for query, rows, _ in top_k._BlockPair(query_table[:2], candidates).scored()
    }
    assert len(unpruned[0]) < 125 and unpruned[1].stop < 125
    assert [
        (query, rows)
        for query, rows, _ in top_k._BlockPair(query_table[2:], candidates).scored()
    ] == [(0, slice(1000))]


def test_empty_queries_or_candidates(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    single_row_df = make_df(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert (
        rows_of(top_k.top_inner_products(empty_df, single_row_df, 3))
        == rows_of(top_k.top_inner_products(single_row_df, empty_df, 3))
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows(
        queries.nearest_embeddings(spark, sample_dir),
        run_corpus_sql(queries.NEAREST_EMBEDDINGS_SQL, sample_dir),
    )
