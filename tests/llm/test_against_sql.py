"""Test that corpus jobs expressible in SQL return the same rows as their reference queries."""

import pytest

from barograph.llm import jobs, plain_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.url_verdicts, plain_sql.URL_VERDICTS_SQL),
        (jobs.benchmark_leaks, plain_sql.BENCHMARK_LEAKS_SQL),
        (jobs.archived_pages, plain_sql.ARCHIVED_PAGES_SQL),
        (jobs.nearest_vectors, plain_sql.NEAREST_VECTORS_SQL),
    ],
    ids=["urls", "leaks", "archives", "vectors"],
)
def test_corpus_job_matches_plain_sql(spark, sample_dir, job, statement):
    assert_matches_sql(job(spark, sample_dir), sample_dir, statement)
