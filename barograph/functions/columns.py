"""Helpers for referencing columns and combining predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def column(source: ColumnOrName) -> Column:
    """Return ``source`` as a Column, escaping names because series IDs can contain dots or backticks."""
    if isinstance(source, str):
        return col("`" + source.replace("`", "``") + "`")
    return source


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning a true literal if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])
