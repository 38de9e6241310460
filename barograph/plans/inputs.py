"""Loaders for intermediate DataFrames used by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from barograph.indicators.catalog import (
    UNEMPLOYMENT,
    Indicator,
    build_panel,
    build_panel_indicators,
    read_sources,
)
from barograph.indicators.observations import GEO
from barograph.indicators.scoring import index_rows, score_panel
from barograph.operators.joins import align_inner
from barograph.sources.tables import read_table


def load_indicator(
    spark: SparkSession, data_dir: str, indicator: Indicator
) -> DataFrame:
    return indicator.build(read_table(spark, data_dir, indicator.table))


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_panel(read_sources(spark, data_dir))


def load_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_panel(load_panel(spark, data_dir))


def load_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_rows(load_scored(spark, data_dir))


def load_index_and_unemployment(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the index and the full unemployment series for its geos from a single read of the labour cube."""
    indicator_dfs = build_panel_indicators(read_sources(spark, data_dir))
    return (
        index_rows(score_panel(align_inner(list(indicator_dfs.values()), GEO))),
        indicator_dfs[UNEMPLOYMENT.name],
    )
