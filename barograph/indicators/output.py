"""The real, seasonally adjusted output of each geo."""

from pyspark.sql import DataFrame

from barograph.definitions import ALL_INDUSTRIES, REAL_OUTPUT_PHRASES
from barograph.functions.text import contains_phrase
from barograph.indicators.observations import SeriesSelection
from barograph.operators.schema import require_columns
from barograph.operators.selection import filter_optional


def filter_real_output(cube: DataFrame, economy_wide: bool) -> DataFrame:
    """Filter to seasonally adjusted output at chained prices, either in total or by industry.

    The ``estimates`` column is optional.
    """
    require_columns(
        cube, ["geo", "ref_date", "obs_value", "naics", "seasonal_adjustment", "prices"]
    )
    is_total = contains_phrase("naics", ALL_INDUSTRIES)
    return filter_optional(
        cube.where(is_total if economy_wide else ~is_total),
        contains=REAL_OUTPUT_PHRASES,
    )


def select_total_output(cube: DataFrame) -> SeriesSelection:
    """Select the total output series across all industries."""
    return SeriesSelection(filter_real_output(cube, economy_wide=True))
