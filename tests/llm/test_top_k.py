"""Tests for tiled top-k search against a brute-force sort of all scores."""

import math
import random

import pytest
from pyspark.sql import functions as F

from staymart.llm import jobs
from staymart.llm.top_k import quantise, top_k
from tests.helpers import assert_same_rows, read_records, rows
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        costs = [
            (-math.sumprod(*zip(*zip(query, vector), (0, 0))), vec_id)
            for vec_id, vector in candidates
        ]
        nearest = sorted(pair for pair in costs if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(nearest, 1)
        )


def test_job_matches_brute_force(spark, sample_dir):
    vectors = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in read_records(sample_dir, "embeddings")
    ]
    expected = brute_force_top_k(
        [row for row in vectors if row[0] % 100 == 0], vectors, 10
    )
    assert_same_rows(rows(jobs.nearest_embeddings(spark, sample_dir)), expected)


@pytest.mark.parametrize("block_values, fan_in", [(10_000, 32), (60, 3)])
def test_handles_ties_and_edge_cases_with_single_tile_or_multilevel_merge(
    spark, block_values, fan_in
):
    rng = random.Random(2)
    valid_rows = [(n, [rng.randint(-2, 2) for _ in range(3)]) for n in range(150)]
    valid_rows += [(n, [2, 2, 2]) for n in range(150, 230)] + [
        (300, []),
        (301, [9]),
        (302, [1] * 4),
    ]
    duplicate_id_rows = [(7, [2, 2, 2]), (301, [9])]
    invalid_rows = [(None, [9, 9, 9]), (400, None), (401, [9, None, 9])]
    df = table(spark, valid_rows + duplicate_id_rows + invalid_rows, VECTOR_SCHEMA)
    result_df = top_k(
        df.filter("vec_id % 7 = 0 OR vec_id >= 300"), df, 5, True, block_values, fan_in
    )
    queries = [row for row in valid_rows if row[0] % 7 == 0 or row[0] >= 300]
    assert_same_rows(
        rows(result_df), brute_force_top_k(queries, valid_rows + duplicate_id_rows, 5)
    )


@pytest.mark.parametrize("large", [2**30, 2**31])
def test_scores_are_exact_beyond_double_precision_with_fewer_than_k_candidates(
    spark, large
):
    vectors = [(n, [large, n, -1]) for n in range(4)]
    df = table(spark, vectors, VECTOR_SCHEMA)
    assert_same_rows(rows(top_k(df, df, 10)), brute_force_top_k(vectors, vectors, 10))


def test_only_finite_vectors_are_quantised(spark):
    vectors = [[0.5, -0.0001], [1.0, None], [math.nan], [-math.inf], None, []]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    actual = [row[0] for row in df.select(quantise(F.col("v"), 1024)).collect()]
    assert actual == [[512, -1], None, None, None, None, []]


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    for queries_df, candidates_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert not top_k(queries_df, candidates_df, 3).collect()
