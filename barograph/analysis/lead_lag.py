"""Lead-lag analysis of stress and the labour market. A positive lag always means that stress leads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barograph.definitions import MAX_LAG, MIN_MONTHS, OVERALL_INDEX_NAME, STRESS_INDEX
from barograph.indicators.catalog import UNEMPLOYMENT
from barograph.indicators.observations import GEO, SERIES_KEY, series_months
from barograph.indicators.scoring import combine_z_scores
from barograph.operators.correlation import (
    calendar_cross_correlation,
    cross_correlation,
    strongest_lag,
)
from barograph.operators.joins import Lookup
from barograph.operators.selection import drop_missing
from barograph.runtime import materialize

# Unemployment is itself a component, which inflates its correlation with the full index.
INDEX_WITHOUT_UNEMPLOYMENT = STRESS_INDEX.without("unemp_stress")


def _as_series(df: DataFrame, value_col: str) -> DataFrame:
    return df.select("geo", "date", col(value_col).alias("value"))


def index_against_target(
    scored: DataFrame,
    index: str = OVERALL_INDEX_NAME,
    target: str = UNEMPLOYMENT.column,
    max_lag: int = MAX_LAG,
) -> DataFrame:
    """Cross-correlate the index with a panel column over months with an index value, using row-based lags."""
    return cross_correlation(
        drop_missing(scored, [index]), [index], target, GEO, max_lag
    ).drop("series")


def correlate_other_components_with_unemployment(
    index: DataFrame, unemployment: DataFrame, max_lag: int = MAX_LAG
) -> DataFrame:
    """Cross-correlate the index excluding unemployment with the full unemployment series, using calendar lags."""
    index_series = _as_series(
        combine_z_scores(index, INDEX_WITHOUT_UNEMPLOYMENT), OVERALL_INDEX_NAME
    )
    return calendar_cross_correlation(
        index_series, _as_series(unemployment, UNEMPLOYMENT.column), GEO, max_lag
    )


def find_peak_leads(scored: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Find the lag of peak correlation with unemployment for each index and remaining component, per geo."""
    valid_scores = drop_missing(scored, [OVERALL_INDEX_NAME])
    correlogram = cross_correlation(
        valid_scores,
        INDEX_WITHOUT_UNEMPLOYMENT.columns,
        UNEMPLOYMENT.column,
        GEO,
        max_lag,
    )
    return strongest_lag(correlogram, ["geo", "series"], MIN_MONTHS, signed=True)


def correlate_index_with_series(
    index: DataFrame, cube: DataFrame, max_lag: int = MAX_LAG
) -> DataFrame:
    """Find the calendar lag at which each cube series has the highest absolute correlation with its geo's index."""
    index_series = materialize(_as_series(index, OVERALL_INDEX_NAME))
    cube_series = Lookup(index_series.select("geo").distinct(), GEO).restrict(
        cube, series_months
    )
    correlogram = calendar_cross_correlation(
        index_series, cube_series, GEO, max_lag, ["vector_id"]
    )
    return strongest_lag(correlogram, SERIES_KEY, MIN_MONTHS, signed=False)
