"""Deduplicate and resample raw observations to one row per entity and date.

All aggregations combine map-side and group by entity *and* date, so skew in the raw row counts
does not carry over to downstream stages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from barograph.functions.columns import column
from barograph.functions.months import month_number, month_start
from barograph.operators.selection import drop_missing


def group_by_month(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by entity and calendar month; the month keeps the column name ``date``."""
    return df.groupBy(*keys, month_start("date").alias("date"))


def dedupe_max(
    df: DataFrame, value: str, keys: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Deduplicate by entity and date, keeping the maximum value and optionally a row count in ``count_col``."""
    count_exprs = [count("*").alias(count_col)] if count_col else []
    return df.groupBy(*keys, "date").agg(
        F.max(column(value)).alias(value), *count_exprs
    )


def month_end_aligned(
    df: DataFrame, value_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return each month's last row with no null ``value_cols``, breaking ties by highest values in column order."""
    last_row = F.max(struct("date", *map(column, value_cols))).alias("closing")
    monthly = group_by_month(drop_missing(df, value_cols), keys).agg(last_row)
    return monthly.select(
        *keys, "date", *(col("closing")[name].alias(name) for name in value_cols)
    )


def month_end_last(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Return each month's last value, taking the maximum on date ties. Empty months are omitted."""
    return month_end_aligned(df, [value], keys)


def fill_calendar(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each missing month between an entity's first and last month."""
    value_cols = [name for name in df.columns if name not in (*keys, "date")]
    next_date = lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    n_missing = coalesce(month_number("_following") - month_number("date") - 1, lit(0))
    is_original_row = col("_step") == 0
    return (
        df.withColumn("_following", next_date)
        .withColumn("_step", explode(sequence(lit(0), n_missing)))
        .select(
            *keys,
            add_months("date", "_step").alias("date"),
            *(when(is_original_row, column(name)).alias(name) for name in value_cols),
        )
    )


def resample_mean(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Resample to monthly means, with nulls for missing months. Duplicate rows count towards the mean.

    Each mean is clamped to its month's min and max, so a constant series stays exactly constant.
    """
    value_expr = column(value)
    mean = least(greatest(avg(value_expr), F.min(value_expr)), F.max(value_expr))
    return fill_calendar(
        group_by_month(drop_missing(df, [value]), keys).agg(mean.alias(value)), keys
    )


def resample_last(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Resample to month-end values. Missing months are null, not forward-filled."""
    return fill_calendar(month_end_last(df, value, keys), keys)
