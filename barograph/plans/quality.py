"""Source data quality reports for diagnosing incomplete or missing indicators."""

from pyspark.sql import DataFrame, SparkSession

from barograph.analysis import labour, prices, quality
from barograph.indicators.catalog import (
    MACRO_INDICATORS,
    build_indicators,
    read_sources,
)
from barograph.runtime import resolve_output_folder
from barograph.sources.tables import read_cubes, read_table, read_tables
from barograph.storage.outputs import write_csv

_MAX_ERROR_EXAMPLES = 20


def raw_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid dates, empty values and unparseable numbers per source column and geo, before they are dropped."""
    return quality.audit_values(read_sources(spark, data_dir))


def missing_series_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report each geo with an empty indicator and whether the source data or the series filter is the cause.

    The full report is written as CSV. If ``strict`` is set, a non-empty report then raises ``ValueError`` with its path.
    """
    sources = read_sources(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    name = "missing_series"
    report_df = write_csv(
        quality.find_missing_series(sources, build_indicators(sources)), folder, name
    )
    affected_geos_df = report_df.select("geo").distinct()
    if strict and (
        examples := [
            row.geo for row in affected_geos_df.orderBy("geo").take(_MAX_ERROR_EXAMPLES)
        ]
    ):
        raise ValueError(
            f"{affected_geos_df.count()} geos lack an indicator, such as {examples}. All are named in {folder}/{name}"
        )
    return report_df


def repeated_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate months in the selected monthly series, with their candidate values."""
    return quality.find_duplicate_months(
        read_tables(
            spark, data_dir, (indicator.table for indicator in MACRO_INDICATORS)
        )
    )


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ranges of missing months in each cube series. These gaps widen the period a growth rate covers."""
    return quality.find_series_gaps(read_cubes(spark, data_dir))


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each indicator the panel join retains per geo, and which indicator limits coverage."""
    return quality.compute_coverage(build_indicators(read_sources(spark, data_dir)))


def dimension_label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cube dimension's labels and spelling variants, for updating filters when source labels change."""
    return quality.build_label_catalog(read_cubes(spark, data_dir))


def sdmx_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each geo's SDMX series with their period formats and month range, to show what a code filter selects."""
    return quality.build_sdmx_series_catalog(read_table(spark, data_dir, "sdmx_obs"))


def labour_label_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five labels that define each geo's unemployment series and whether the fallback was used."""
    return labour.summarise_label_choices(read_table(spark, data_dir, "labour_cube"))


def freshest_price_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each geo's active all-items price bases by their latest month. Inflation uses rank 1."""
    return prices.rank_bases(read_table(spark, data_dir, "cpi_cube"))


def approx_cube_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate geo, series and observation counts per cube and year, as a cheap check for declining coverage."""
    return quality.estimate_cube_cardinality(read_cubes(spark, data_dir))
