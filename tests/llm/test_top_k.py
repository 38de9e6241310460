"""Test bit-sliced top-k search against brute-force dot products."""

import math
import operator
import re

import numpy as np
import pytest

from barograph.llm import jobs
from barograph.llm.top_k import build_index, quantise, search
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_expected_top_k(rows, query_stride, k, scale=256):
    quantised_rows = [
        (vec_id, tuple(math.floor(scale * x) for x in vector))
        for vec_id, vector in rows
    ]
    for query_id, query in {
        row for row in quantised_rows if row[0] % query_stride == 0
    }:
        scores = sorted(
            (-sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in quantised_rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        )


def run_search(vectors_df, query_stride, k, **options):
    quantised_df = quantise(vectors_df, 256)
    index = build_index(quantised_df, options.get("block_rows", 4096))
    return search(
        index,
        quantised_df.where(f"id % {query_stride} = 0"),
        k,
        options.get("query_rows", 4096),
    )


def test_job_matches_brute_force_on_sample_data(
    spark, sample_dir, sample_rows, plan_of
):
    nearest_df = jobs.nearest_vectors(spark, sample_dir)
    assert nearest_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert not re.search("Cartesian|NestedLoop", plan_of(nearest_df))
    assert_same_rows(
        nearest_df,
        compute_expected_top_k(sample_rows("embeddings", "vec_id", "embedding"), 50, 5),
    )


@pytest.mark.parametrize("spread", [0.004, 1.0, 1e6])
def test_search_handles_ties_and_large_values_across_blocks(documents, spread):
    vectors = np.random.default_rng(6).normal(scale=spread, size=(400, 5)).tolist()
    rows = list(enumerate(vectors + vectors[:1] * 150, start=-100))
    actual_df = run_search(
        documents(rows[::-1], VECTORS_SCHEMA), 10, 7, block_rows=70, query_rows=20
    )
    assert_same_rows(actual_df, compute_expected_top_k(rows, 10, 7))


def test_search_handles_edge_case_vectors_and_fewer_than_k_rows(documents):
    valid_rows = [
        (0, [1.0, -2.0]),
        (0, [3.0]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (2, []),
        (3, [-1.0, 1.0, 9.0]),
        (4, [0.0]),
    ]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [-math.inf],
        [1e300],
    ]
    vectors_df = documents(
        [*valid_rows, (None, [1.0]), *((6, vector) for vector in invalid_vectors)],
        VECTORS_SCHEMA,
    )
    assert_same_rows(
        run_search(vectors_df, 2, 20), compute_expected_top_k(valid_rows, 2, 20)
    )
    assert (
        run_search(vectors_df.limit(0), 2, 5).isEmpty()
        and run_search(vectors_df.where("vec_id = 4"), 2, 5).isEmpty()
    )
