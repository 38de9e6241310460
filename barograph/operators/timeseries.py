"""Time series window operations: shifts, growth rates, z-scores and consecutive runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    count,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from barograph.functions.arithmetic import percent_change
from barograph.functions.columns import ColumnOrName, column
from barograph.functions.months import month_number
from barograph.functions.statistics import population_stddev, is_constant, standardise
from barograph.operators.reshape import unpivot_long
from barograph.operators.selection import drop_missing


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by entity and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("date")


def _is_row_based(by: str) -> bool:
    if by not in ("rows", "calendar"):
        raise ValueError(
            f"Steps are counted by 'rows' or by 'calendar', not by {by!r}."
        )
    return by == "rows"


def shift(
    value: ColumnOrName, periods: int, keys: Sequence[str], by: str = "rows"
) -> Column:
    """Lag ``value`` by ``periods``, or lead it if negative; null where no such row exists.

    With ``by="rows"`` a period is one observation, so gaps lengthen the lag. With ``by="calendar"`` it is one month.
    """
    if _is_row_based(by):
        return lag(column(value), periods).over(date_ordered_window(keys))
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(month_number("date"))
        .rangeBetween(-periods, -periods)
    )
    return F.max(column(value)).over(offset_window)


def pct_change(
    df: DataFrame, value: str, periods: int, keys: Sequence[str], by: str = "rows"
) -> DataFrame:
    """Replace ``value`` with its percent change over ``periods``, dropping rows where it is undefined."""
    growth = percent_change(value, shift(value, periods, keys, by))
    return drop_missing(df.select(*keys, "date", growth.alias(value)), [value])


def zscore(
    df: DataFrame, value_cols: Sequence[str], keys: Sequence[str], prefix: str = "z_"
) -> DataFrame:
    """Add each column's z-score over the entity's full history; null for a constant column."""
    entity_window = Window.partitionBy(*keys)
    return df.withColumns(
        {prefix + name: standardise(name, entity_window) for name in value_cols}
    )


def expanding_zscore(
    df: DataFrame,
    value_cols: Sequence[str],
    keys: Sequence[str],
    min_count: int,
    prefix: str = "z_",
) -> DataFrame:
    """Add z-scores over an expanding window; null until the window has ``min_count`` non-null values."""
    window = date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {
            prefix
            + name: when(
                count(column(name)).over(window) >= min_count, standardise(name, window)
            )
            for name in value_cols
        }
    )


def column_moments(
    df: DataFrame,
    value_cols: Sequence[str],
    keys: Sequence[str],
    var_name: str = "series",
) -> DataFrame:
    """Compute count, mean and population standard deviation per entity and column, ignoring each column's nulls."""
    return (
        unpivot_long(df, keys, value_cols, var_name)
        .groupBy(*keys, var_name)
        .agg(
            count("value").alias("n_months"),
            avg("value").alias("mean_value"),
            population_stddev("value").alias("deviation"),
            coalesce(is_constant("value"), lit(False)).alias("is_constant"),
        )
    )


def find_consecutive_runs(
    df: DataFrame,
    condition: Column,
    keys: Sequence[str],
    *measures: Column,
    by: str = "rows",
) -> DataFrame:
    """Return one row per maximal run of consecutive rows that satisfy ``condition`` (gaps and islands).

    With ``by="calendar"``, a missing month also ends a run. Each run has ``start_date``, ``end_date``,
    the aggregates in ``measures``, and ``is_open``, which is true if it includes the entity's last row.
    """
    window = date_ordered_window(keys)
    position = row_number().over(window) if _is_row_based(by) else month_number("date")
    n_matches = count_if(condition).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumns(
            {
                "_run": position - n_matches,
                "_is_last": lead("date").over(window).isNull(),
            }
        )
        .where(condition)
        .groupBy(*keys, "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            *measures,
            bool_or("_is_last").alias("is_open"),
        )
        .drop("_run")
    )
