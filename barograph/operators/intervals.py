"""Match monthly rows to date intervals, such as recessions, without a range join.

Both interval bounds are inclusive. A null ``end_date`` means the interval is open-ended.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from barograph.functions.months import month_number, month_start
from barograph.operators.reshape import union_all


def _date_literal(value: date) -> Column:
    return lit(value.isoformat()).cast("date")


def interval_end() -> Column:
    """Return ``end_date``, or ``date.max`` for an open-ended interval."""
    return coalesce("end_date", _date_literal(date.max))


def filter_valid_intervals(intervals: DataFrame) -> DataFrame:
    """Keep intervals that end on or after their start date."""
    return intervals.where(interval_end() >= col("start_date"))


def tag_intervals(
    df: DataFrame, intervals: Sequence[tuple[date, date]], output_col: str
) -> DataFrame:
    """Emit each row once per interval containing its date, tagged with the start date; unmatched rows get null."""
    starts = (
        when(
            col("date").between(_date_literal(start), _date_literal(end)),
            _date_literal(start),
        )
        for start, end in intervals
    )
    return df.withColumn(
        output_col, explode_outer(array_compact(array(*starts).cast("array<date>")))
    )


def mark_covered(
    df: DataFrame, intervals: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Flag whether each row's date falls in any of its entity's intervals; null if the entity has none.

    Intervals are deduplicated by start date and unioned with the entity's rows, then a running maximum
    tracks the latest end date. Overlapping and duplicate intervals therefore add no rows.
    """
    starts = intervals.groupBy(*keys, col("start_date").alias("date")).agg(
        F.max(interval_end()).alias("_end")
    )
    is_data_row = col("_end").isNull()
    entity_window = Window.partitionBy(*keys)
    max_end = F.max("_end").over(
        entity_window.orderBy("date", is_data_row).rowsBetween(
            Window.unboundedPreceding, 0
        )
    )
    is_covered = when(
        count("_end").over(entity_window) > 0,
        coalesce(max_end >= col("date"), lit(False)),
    )
    return (
        union_all([df, starts])
        .withColumn(output_col, is_covered)
        .where(is_data_row)
        .drop("_end")
    )


def join_intervals(
    intervals: DataFrame,
    monthly: DataFrame,
    keys: Sequence[str],
    lookback_months: int = 0,
) -> DataFrame:
    """Join each interval to its entity's monthly rows, from ``lookback_months`` before its start to its end.

    Intervals are clipped to the entity's date range, exploded to one row per month, and joined on
    entity and month. ``monthly`` is read twice.
    """
    date_ranges = monthly.groupBy(*keys).agg(
        F.min("date").alias("_first"), F.max("date").alias("_last")
    )
    first_month = greatest(
        add_months(month_start("start_date"), -lookback_months), col("_first")
    )
    n_steps = month_number(least(interval_end(), col("_last"))) - month_number(
        first_month
    )
    interval_months = (
        intervals.join(date_ranges, list(keys))
        .withColumn("_step", explode(when(n_steps >= 0, sequence(lit(0), n_steps))))
        .select(*intervals.columns, add_months(first_month, col("_step")).alias("date"))
    )
    return interval_months.join(monthly, [*keys, "date"])
