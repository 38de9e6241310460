"""Readers for the raw Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barograph.runtime import run_concurrently
from barograph.sizing import read_series

# Source table for each cube.
CUBE_TABLES = {"cpi": "cpi_cube", "labour": "labour_cube", "gdp": "gdp_cube"}

# Series columns in each daily market feed.
FEED_SERIES = {
    "policy_daily": ("static_atable_v39079", "v39079"),
    "yields_daily": ("yld_2y", "yld_10y"),
    "volatility_daily": ("vix",),
}

_SERIES_TABLES = {*CUBE_TABLES.values(), *FEED_SERIES, "sdmx_obs", "cube_revisions"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    path = table_path(data_dir, name)
    return (
        read_series(spark, [path])
        if name in _SERIES_TABLES
        else spark.read.parquet(path)
    )


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Load several tables concurrently and return them keyed by name."""
    names = list(names)
    return dict(
        zip(
            names,
            run_concurrently(
                spark, (partial(read_table, spark, data_dir, name) for name in names)
            ),
        )
    )


def read_cubes(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three statistical cubes, keyed by cube name."""
    return dict(
        zip(CUBE_TABLES, read_tables(spark, data_dir, CUBE_TABLES.values()).values())
    )


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three daily market feeds, keyed by table name."""
    return read_tables(spark, data_dir, FEED_SERIES)
