"""Calendar month expressions. A month is represented by its first day."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, make_date, month, trunc, year

from barograph.functions.columns import ColumnOrName, column


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(column(date_col).cast("date"), "month")


def month_number(date_col: ColumnOrName) -> Column:
    """Convert a date to a month ordinal, where consecutive calendar months differ by one."""
    date_col = column(date_col)
    return year(date_col) * 12 + month(date_col)


def month_date(ordinal: ColumnOrName) -> Column:
    """Convert a ``month_number`` ordinal back to the first day of that month."""
    elapsed_months = column(ordinal) - 1
    return make_date(
        floor(elapsed_months / 12).cast("int"), elapsed_months % 12 + 1, lit(1)
    )
