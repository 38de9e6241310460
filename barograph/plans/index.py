"""Jobs that compute the stress indices, their variants and their chart data."""

from pyspark.sql import DataFrame, SparkSession

from barograph.analysis import charts, components
from barograph.definitions import FINANCIAL_INDEX_NAME, MACRO_INDEX_NAME
from barograph.indicators.observations import GEO
from barograph.indicators.scoring import (
    select_headline_indices,
    score_point_in_time,
    select_sub_index,
)
from barograph.operators.reshape import sort_by_time
from barograph.plans.inputs import load_index, load_panel, load_scored
from barograph.plans.publishing import EXPORT
from barograph.sources.tables import read_table
from barograph.storage.outputs import RunFolder


def overall_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main output: seven z-scores, both sub-indices and the overall stress index per geo and month."""
    return load_index(spark, data_dir)


def macro_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean z-score of inflation, unemployment, falling output and falling confidence."""
    return select_sub_index(load_scored(spark, data_dir), MACRO_INDEX_NAME)


def financial_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean z-score of the policy rate, the inverted yield slope and volatility."""
    return select_sub_index(load_scored(spark, data_dir), FINANCIAL_INDEX_NAME)


def index_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three indices as a long-format dashboard CSV (geo, date, series, value) and read it back."""
    export_df = charts.long_export(sort_by_time(load_scored(spark, data_dir), GEO))
    return RunFolder(spark, output_dir).save(EXPORT, lambda: export_df, order=None)


def recession_shaded_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly chart data for each index, flagging months in the 2001, 2008 and 2020 recessions."""
    return charts.shaded_indices(load_scored(spark, data_dir))


def component_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart data for the monthly contributions of the four macro z-scores to the macro index."""
    return charts.contributions(load_scored(spark, data_dir))


def component_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute component means and standard deviations per geo, flagging constant components that make an index null."""
    return components.compute_component_moments(load_panel(spark, data_dir))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise indicator correlations per geo to identify redundant index inputs."""
    return components.compute_pairwise_correlations(load_panel(spark, data_dir))


def expanding_window_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the indices without look-ahead bias, standardising over an expanding window of at least 24 months."""
    return select_headline_indices(score_point_in_time(load_panel(spark, data_dir)))


def index_variants_from_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all geos under each definition in ``index_specs`` for sensitivity analysis."""
    return components.score_variants(
        load_panel(spark, data_dir), read_table(spark, data_dir, "index_specs")
    )


def approx_percentile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index that is comparable across geos, using pooled percentiles instead of per-geo z-scores."""
    return components.build_percentile_index(load_panel(spark, data_dir))
