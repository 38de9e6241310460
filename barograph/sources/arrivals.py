"""Split archived tables into sequential loads, so that a long backfill commits its progress incrementally."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile, unix_date

from barograph.functions.arithmetic import total
from barograph.operators.reshape import union_all


def assign_load_number(
    tables: Iterable[DataFrame], arrival_column: str, n_loads: int
) -> Column:
    """Return an expression that buckets rows by arrival date into similarly sized loads, numbered from 0."""
    day = unix_date(col(arrival_column).cast("date"))
    quantiles = [i / n_loads for i in range(1, n_loads + 1)]
    rows_per_day = (
        union_all(table.select(day.alias("day")) for table in tables)
        .groupBy("day")
        .count()
    )
    cutoff_days = (
        rows_per_day.agg(percentile("day", quantiles, col("count"))).first()[0] or []
    )
    return total(
        [lit(0), *((day > cutoff_day).cast("int") for cutoff_day in cutoff_days[:-1])]
    )
