"""Statistical aggregates that handle constant input without errors or floating-point noise."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_pop, signum, stddev_pop, try_divide, when

from barograph.functions.columns import ColumnOrName, column


def is_constant(value: ColumnOrName) -> Column:
    """Return whether a group's values are all equal, or null if it has no non-null values.

    Checking the variance is unreliable: merging partial aggregates can leave it slightly above zero.
    """
    value = column(value)
    return F.min(value) == F.max(value)


def population_stddev(value: ColumnOrName) -> Column:
    """Return a group's population standard deviation, which is exactly zero for a constant group."""
    return when(is_constant(value), 0.0).otherwise(stddev_pop(column(value)))


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation over a group's non-null pairs, or null if either side is constant across them."""
    x, y = column(x), column(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = when(F.abs(correlation) > 1.0, signum(correlation)).otherwise(correlation)
    return when(~(is_constant(x) | is_constant(y)), clamped)


def standardise(
    value: ColumnOrName, window: WindowSpec, among: Column | None = None
) -> Column:
    """Return a value's z-score within a window frame, or null if the frame's values are all equal.

    If ``among`` is given, only rows matching it contribute to the mean and standard deviation. Window
    aggregates accumulate rows sequentially, so the standard deviation of equal values is exactly zero.
    """
    value = column(value)
    baseline = value if among is None else when(among, value)
    return try_divide(
        value - avg(baseline).over(window), stddev_pop(baseline).over(window)
    )
