"""Tests for binary-quantized nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq

from gapwright.llm.neighbours import Quantizer, VectorIndex, estimate_cosines
from gapwright.llm.queries import nearest_neighbours
from gapwright.storage.workspace import create_literal_df
from tests.comparing import assert_rows
from tests.llm.made_up import with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id bigint, embedding array<float>")
    )


def brute_force(vectors, query_ids, k):
    for query_id in query_ids:
        neighbours = sorted(
            (math.dist(vectors[query_id], v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(neighbours[:k], 1)
        )


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force(
            vectors, [n for n in vectors if n % 5 == 0], 10
        )
    }
    results = nearest_neighbours(spark, sample_dir, every=5).collect()
    actual = {(row.query_id, row.vec_id) for row in results}
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.99 * len(expected)


def test_sharded_search_handles_invalid_rows_ties_and_skew(spark):
    values = np.random.default_rng(3).normal(5, 1, (150, 7)).astype(np.float32)
    values[::3] = values[0]
    vectors = dict(enumerate(values.tolist()))
    invalid_vectors = [None, [], [0.0] * 7, [1.0] * 3]
    invalid_vectors += [[1.0] * 6 + [last] for last in (None, math.nan, -math.inf)]
    rows = [
        *vectors.items(),
        (1, vectors[1]),
        (None, vectors[2]),
        *enumerate(invalid_vectors, 200),
    ]
    vectors_df = make_vectors_df(spark, rows)
    result_df = VectorIndex.build(vectors_df).search(
        vectors_df, k=4, confidence=5, task_bytes=56 * 40
    )
    assert_rows(result_df, brute_force(vectors, vectors, 4))


def test_returns_k_neighbours_when_error_bounds_are_too_narrow(spark):
    values = np.random.default_rng(5).normal(size=(30, 64)).astype(np.float32)
    vectors = dict(enumerate(values.tolist()))
    vectors_df = make_vectors_df(spark, vectors.items())
    result_df = VectorIndex.build(vectors_df).search(vectors_df, k=10, confidence=0)
    assert_rows(result_df, brute_force(vectors, vectors, 10))


def test_search_handles_fewer_than_k_candidates_and_empty_index(spark):
    two_vectors_df = make_vectors_df(spark, [(1, [1.0, 0.0]), (2, [4.0, 4.0])])
    empty_df = make_vectors_df(spark, [])
    assert_rows(
        VectorIndex.build(two_vectors_df).search(two_vectors_df),
        [(1, 1, 2, 5.0), (2, 1, 1, 5.0)],
    )
    assert (
        VectorIndex.build(empty_df).search(two_vectors_df.union(empty_df)).count() == 0
    )


def test_cosine_estimates_are_unbiased_and_within_error_bounds():
    vectors = np.random.default_rng(4).normal(size=(5000, 64))
    quantizer = Quantizer.fit(vectors, min_bits=256, seed=1)
    codes, _, alignments = quantizer.encode(vectors)
    directions, _ = quantizer.rotate(vectors)
    errors = (
        estimate_cosines(codes.T, alignments, directions[0])
        - directions @ directions[0]
    )
    assert abs(errors.mean()) < 0.005
    assert np.mean(np.abs(errors) <= 3 * np.sqrt((alignments**-2 - 1) / 255)) > 0.995
