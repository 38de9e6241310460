"""Jobs that process all series in the CPI, labour and GDP cubes, including non-headline series."""

from pyspark.sql import DataFrame, SparkSession

from barograph.analysis import industries, labour, prices
from barograph.indicators.catalog import UNEMPLOYMENT
from barograph.indicators.observations import (
    build_cube_observations,
    get_rejected_cube_rows,
)
from barograph.runtime import resolve_output_folder, run_concurrently
from barograph.sources.tables import read_cubes, read_table
from barograph.storage.outputs import write_parquet


def typed_cube_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the three cubes into one typed table with one value per series and month.

    Writes valid rows to ``typed_observations`` and all other rows, with a rejection reason, to
    ``quarantined_rows``. A rerun overwrites both.
    """
    cubes = read_cubes(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    valid_df = build_cube_observations(cubes)
    rejected_df = get_rejected_cube_rows(cubes)
    write_tasks = [
        lambda: write_parquet(valid_df, folder, "typed_observations"),
        lambda: write_parquet(rejected_df, folder, "quarantined_rows"),
    ]
    return run_concurrently(spark, write_tasks)[0]


def product_inflation_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MoM and YoY change for each active price series, using calendar lags so gaps cannot widen the period."""
    return prices.compute_calendar_inflation(read_table(spark, data_dir, "cpi_cube"))


def spliced_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each geo's all-items price index backwards by splicing in older and terminated bases."""
    return prices.splice_price_index(read_table(spark, data_dir, "cpi_cube"))


def industry_contraction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of industries whose real output fell and identify the worst performer."""
    return industries.compute_contraction_breadth(
        read_table(spark, data_dir, "gdp_cube")
    )


def labour_series_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for each labour series over its own history, making series in different units comparable."""
    return labour.compute_series_zscores(read_table(spark, data_dir, "labour_cube"))


def unemployment_gap_to_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank seasonally adjusted unemployment breakdowns by their gap to the geo's headline rate, highest first."""
    cube_df = read_table(spark, data_dir, "labour_cube")
    return labour.compute_gaps_to_headline(cube_df, UNEMPLOYMENT.build(cube_df))


def seasonally_adjust_labour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend, seasonal effect and adjusted value of each labour series published unadjusted."""
    return labour.seasonal_adjustment(read_table(spark, data_dir, "labour_cube"))
