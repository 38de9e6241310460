"""Compute z-scores, sub-indices and the stress index from a panel of indicators."""

from pyspark.sql import Column, DataFrame

from barograph.definitions import (
    MIN_MONTHS,
    STRESS_INDEX,
    STRESS_THRESHOLD,
    IndexDefinition,
)
from barograph.functions.arithmetic import (
    round_score,
    apply_sign,
    row_mean,
    weighted_sum,
)
from barograph.functions.columns import ColumnOrName
from barograph.indicators.observations import GEO
from barograph.operators.selection import drop_missing
from barograph.operators.timeseries import expanding_zscore, zscore


def add_signed_components(
    panel_df: DataFrame, definition: IndexDefinition = STRESS_INDEX
) -> DataFrame:
    """Add a column named after each component, signed so that higher values mean more stress."""
    return panel_df.withColumns(
        {
            component.name: apply_sign(component.column, component.sign)
            for component in definition.components
        }
    )


def combine_z_scores(
    z_scores_df: DataFrame, definition: IndexDefinition = STRESS_INDEX
) -> DataFrame:
    """Add the sub-indices and the overall index; each is null if any of its z-scores is null."""
    sub_index_exprs = {
        group: row_mean([member.z_column for member in definition.members(group)])
        for group in definition.group_weights
    }
    return z_scores_df.withColumns(sub_index_exprs).withColumn(
        definition.name, weighted_sum(definition.group_weights)
    )


def score_panel(
    panel_df: DataFrame, definition: IndexDefinition = STRESS_INDEX
) -> DataFrame:
    """Add z-scores and indices to every panel row, standardised over each geo's full history.

    The mean and standard deviation include later months, so scores are retrospective and adding a month
    changes all of them. A component that is constant within a geo has a null z-score for that geo.
    """
    component_cols = [component.name for component in definition.components]
    return combine_z_scores(
        zscore(add_signed_components(panel_df, definition), component_cols, GEO),
        definition,
    )


def score_point_in_time(
    panel_df: DataFrame,
    definition: IndexDefinition = STRESS_INDEX,
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Score like ``score_panel``, but standardise over an expanding window to avoid look-ahead bias."""
    component_cols = [component.name for component in definition.components]
    return combine_z_scores(
        expanding_zscore(
            add_signed_components(panel_df, definition), component_cols, GEO, min_months
        ),
        definition,
    )


def select_sub_index(
    scored: DataFrame, group: str, definition: IndexDefinition = STRESS_INDEX
) -> DataFrame:
    """Select a group's z-scores and sub-index for months where the sub-index is available."""
    return drop_missing(scored, [group]).select(
        "geo", "date", *definition.group_columns(group)
    )


def index_rows(
    scored: DataFrame, *kept: str, definition: IndexDefinition = STRESS_INDEX
) -> DataFrame:
    """Select all z-scores and indices, then the ``kept`` columns, for months where the overall index is available."""
    return drop_missing(scored, [definition.name]).select(
        "geo", "date", *definition.columns, *kept
    )


def select_headline_indices(
    scored: DataFrame, definition: IndexDefinition = STRESS_INDEX
) -> DataFrame:
    """Select only the sub-indices and the overall index for months where the overall index is available."""
    return drop_missing(scored, [definition.name]).select(
        "geo", "date", *definition.index_columns
    )


def is_stressed(score: ColumnOrName, threshold: float = STRESS_THRESHOLD) -> Column:
    """Return whether the rounded score exceeds the stress threshold."""
    return round_score(score) > threshold
