"""Jobs that compare stress across geos: rankings, episodes, blocs, similarity and area hierarchy rollups."""

from pyspark.sql import DataFrame, SparkSession

from barograph.analysis import areas, comovement, similarity, stress
from barograph.indicators.catalog import UNEMPLOYMENT, build_indicators, read_sources
from barograph.indicators.scoring import select_headline_indices, score_panel
from barograph.plans.inputs import load_index, load_indicator
from barograph.sources.tables import read_table


def most_stressed_geos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most stressed geos per month, each with its top contributing component."""
    return stress.rank_most_stressed_geos(load_index(spark, data_dir))


def stress_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each geo's periods of consecutive months with an index above 1, with their duration and peak."""
    return stress.find_stress_episodes(load_index(spark, data_dir))


def bloc_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population-weighted index per trade bloc and globally."""
    return stress.compute_bloc_averages(
        load_index(spark, data_dir), read_table(spark, data_dir, "areas")
    )


def stress_comovement_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each geo's top three peers within its bloc by stress correlation."""
    return comovement.find_closest_peers(
        load_index(spark, data_dir), read_table(spark, data_dir, "areas")
    )


def stress_comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of bloc members linked by a correlation of at least 0.8."""
    return comovement.find_correlated_groups(
        load_index(spark, data_dir), read_table(spark, data_dir, "areas")
    )


def approx_similar_stress_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each geo's five approximate nearest neighbours by stress history, across all geos."""
    return similarity.find_similar_paths(load_index(spark, data_dir))


def regional_index_with_parent_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indices for each registered area, inheriting missing confidence and market data from its ancestors."""
    indicators = build_indicators(read_sources(spark, data_dir))
    return select_headline_indices(
        score_panel(
            areas.build_regional_panel(indicators, read_table(spark, data_dir, "areas"))
        )
    )


def area_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up population-weighted local unemployment through the hierarchy, alongside each ancestor's own rate."""
    unemployment_df = load_indicator(spark, data_dir, UNEMPLOYMENT)
    return areas.roll_up_unemployment(
        unemployment_df, read_table(spark, data_dir, "areas")
    )
