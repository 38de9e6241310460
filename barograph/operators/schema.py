"""Resolve and validate columns in tables whose schema varies between publishers."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from barograph.functions.columns import ColumnOrName, column


def present_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that exist in ``df``, in the order given. Case-insensitive, like Spark."""
    present = {name.lower() for name in df.columns}
    return [name for name in names if name.lower() in present]


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``df`` if it has all ``names``; otherwise raise before any job runs, listing the available columns."""
    present = present_columns(df, names)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(
            f"Missing required columns {missing}; the columns present are {df.columns}."
        )
    return df


def resolve_column(df: DataFrame, aliases: Sequence[str], output_col: str) -> DataFrame:
    """Copy the first alias that exists to ``output_col``, even if it contains only nulls."""
    found = present_columns(df, aliases)
    if not found:
        raise ValueError(
            f"Missing a column named one of {list(aliases)}; the columns present are {df.columns}."
        )
    return df.withColumn(output_col, column(found[0]))


def detect_column_by_content(
    df: DataFrame, candidates: Sequence[str], phrase: str
) -> str:
    """Return the first candidate column in which any row contains ``phrase`` (case-sensitive).

    Each check scans one column, is pushed down to Parquet and stops at the first match.
    """
    for name in present_columns(df, candidates):
        if not df.where(column(name).contains(phrase)).isEmpty():
            return name
    raise ValueError(
        f"None of {list(candidates)} holds {phrase!r}; the columns present are {df.columns}."
    )


def require_nonempty(df: DataFrame, message: str) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` with ``message`` if it is empty."""
    if df.isEmpty():
        raise ValueError(message)
    return df


def find_dropped_keys(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys present in ``before`` but missing from ``after``."""
    return (
        before.select(*keys)
        .distinct()
        .join(after.select(*keys).distinct(), list(keys), "left_anti")
    )


def project_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``."""
    return df.select(*(column(old).alias(new) for old, new in column_mapping.items()))


def select_parsed(df: DataFrame, *kept: ColumnOrName, **parsed: Column) -> DataFrame:
    """Select the ``kept`` columns and evaluate each expensive ``parsed`` expression once per row.

    After a plain ``select``, Spark inlines an expression into every downstream filter on its result, which
    would parse each string two or three times. Filters on ``kept`` are still pushed down to the scan.
    """
    fields = struct(*(expression.alias(name) for name, expression in parsed.items()))
    return df.select(*kept, inline(array(fields)))
