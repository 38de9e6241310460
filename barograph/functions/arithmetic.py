"""Row-wise arithmetic expressions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from barograph.functions.columns import ColumnOrName, column


def total(terms: Iterable[ColumnOrName]) -> Column:
    """Return the sum of the terms, or null if any term is null."""
    return reduce(operator.add, map(column, terms))


def spread(long_rate: ColumnOrName, short_rate: ColumnOrName) -> Column:
    """Return the long rate minus the short rate."""
    return column(long_rate) - column(short_rate)


def apply_sign(value: ColumnOrName, sign: int) -> Column:
    """Orient a value so that higher means more stress: a ``sign`` of 1 leaves it unchanged and -1 negates it."""
    if sign not in (1, -1):
        raise ValueError(f"A sign is 1 or -1, not {sign!r}.")
    return column(value) if sign == 1 else 0.0 - column(value)


def row_mean(values: Sequence[ColumnOrName], skip_missing: bool = False) -> Column:
    """Return the unweighted mean of the columns. Nulls propagate unless ``skip_missing`` is set."""
    if not skip_missing:
        return total(values) / len(values)
    non_null_count = total(column(value).isNotNull().cast("int") for value in values)
    return try_divide(
        total(coalesce(column(value), lit(0.0)) for value in values), non_null_count
    )


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns. Nulls propagate, and weights are not normalised."""
    return total(column(name) * weight for name, weight in weights.items())


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change, or null if the previous value is null or zero."""
    return (try_divide(column(current), column(previous)) - 1.0) * 100.0


def round_score(value: ColumnOrName) -> Column:
    """Round a score to nine decimals so that floating-point summation order does not affect comparisons."""
    return F.round(column(value), 9)
