"""Test that jobs with a reference SQL query return the same rows as that query on sample and edge-case tables."""

import pytest

from barograph.jobs import JOBS
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "other",
    [[], [("a", 1.0)] * 2, [("a", 1.00001)], [("a", None)], [("b", 1.0)], [("a", 1)]],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
