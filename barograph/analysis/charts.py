"""Datasets for stress index dashboards and charts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from barograph.definitions import (
    CHART_RECESSIONS,
    MACRO_INDEX_NAME,
    STRESS_INDEX,
    IndexDefinition,
)
from barograph.indicators.scoring import select_headline_indices, index_rows
from barograph.operators.intervals import tag_intervals
from barograph.operators.reshape import stack_components, unpivot_long
from barograph.operators.selection import drop_missing


def long_export(
    scored: DataFrame, definition: IndexDefinition = STRESS_INDEX
) -> DataFrame:
    """Unpivot the index and sub-indices to ``series`` and ``value``, for months where all are present."""
    return unpivot_long(
        select_headline_indices(scored, definition),
        ["geo", "date"],
        definition.index_columns,
    )


def shaded_indices(
    scored: DataFrame,
    definition: IndexDefinition = STRESS_INDEX,
    recessions: Sequence[tuple[date, date]] = CHART_RECESSIONS,
) -> DataFrame:
    """Return each index's non-missing values in long format, flagging months that fall in a recession."""
    index_values = drop_missing(
        unpivot_long(scored, ["geo", "date"], definition.index_columns), ["value"]
    )
    tagged = tag_intervals(index_values, recessions, "recession_start")
    return tagged.select(
        *index_values.columns,
        isnotnull("recession_start").alias("in_recession"),
        "recession_start"
    )


def contributions(
    scored: DataFrame,
    definition: IndexDefinition = STRESS_INDEX,
    group: str = MACRO_INDEX_NAME,
) -> DataFrame:
    """Compute stacked z-score contributions to a group's sub-index, for months with an overall index value."""
    component_cols = {
        member.title: member.z_column for member in definition.members(group)
    }
    return stack_components(
        index_rows(scored, definition=definition), ["geo", "date"], component_cols
    )
