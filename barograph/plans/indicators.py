"""Jobs that build the seven monthly indicators and their panel.

Each indicator job writes its series as CSV, sorted by date within each geo, plus a ``<name>_findings`` report of
geos with no rows and duplicate months. It returns ``geo``, ``date`` and one value column. Months are deduplicated
by keeping the maximum value. ``geos`` filters a job to specific geos, given by name or as a table. ``day_forms``
lists the date formats of a daily feed, as accepted by ``parse_date``.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from barograph.definitions import HISTORY_START
from barograph.functions.parsing import ISO_DATE_FORMATS
from barograph.indicators import catalog
from barograph.indicators.catalog import GeoFilter
from barograph.plans.inputs import load_panel
from barograph.plans.publishing import PANEL, saving_indicators
from barograph.sources.tables import read_table
from barograph.storage.outputs import RunFolder


def _save(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    indicator: catalog.Indicator,
    geos: GeoFilter,
    **options: Any
) -> DataFrame:
    sources = {indicator.table: read_table(spark, data_dir, indicator.table)}
    options["geos"] = catalog.build_geo_lookup(spark, geos)
    with saving_indicators(
        RunFolder(spark, output_dir), sources, [indicator], {indicator.name: options}
    ) as indicator_dfs:
        return indicator_dfs[0]


def inflation_yoy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    geos: GeoFilter = None,
) -> DataFrame:
    """Compute the 12-observation percent change in each geo's most up-to-date active all-items price index."""
    return _save(spark, data_dir, output_dir, catalog.INFLATION, geos)


def unemployment_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    geos: GeoFilter = None,
) -> DataFrame:
    """Each geo's headline seasonally adjusted unemployment rate, or its unadjusted one if it has no other."""
    return _save(spark, data_dir, output_dir, catalog.UNEMPLOYMENT, geos)


def gdp_growth_mom(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    geos: GeoFilter = None,
) -> DataFrame:
    """Compute the percent change in real, seasonally adjusted, all-industry GDP between consecutive observations."""
    return _save(spark, data_dir, output_dir, catalog.GDP_GROWTH, geos)


def consumer_confidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    geos: GeoFilter = None,
    start: date | None = HISTORY_START,
) -> DataFrame:
    """Return monthly consumer confidence, selected by SDMX codes, from 1990 by default."""
    return _save(spark, data_dir, output_dir, catalog.CONFIDENCE, geos, start=start)


def policy_rate_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    geos: GeoFilter = None,
    start: date | None = HISTORY_START,
    day_forms: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Return the last quoted policy rate of each month, from 1990 by default."""
    return _save(
        spark,
        data_dir,
        output_dir,
        catalog.POLICY_RATE,
        geos,
        start=start,
        day_forms=day_forms,
    )


def yield_curve_slope(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    geos: GeoFilter = None,
    start: date | None = HISTORY_START,
    day_forms: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Compute the ten-year minus two-year yield on each month's last date with both quotes, from 1990 by default."""
    return _save(
        spark,
        data_dir,
        output_dir,
        catalog.YIELD_SLOPE,
        geos,
        start=start,
        day_forms=day_forms,
    )


def volatility_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    geos: GeoFilter = None,
    day_forms: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Compute the mean volatility close of each month, with nulls for missing months within a geo's date range."""
    return _save(
        spark, data_dir, output_dir, catalog.VOLATILITY, geos, day_forms=day_forms
    )


def volatility_month_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    geos: GeoFilter = None,
    day_forms: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Return the last volatility close of each month, with nulls for missing months within a geo's date range."""
    indicator = replace(catalog.VOLATILITY, name="volatility_month_end")
    return _save(
        spark,
        data_dir,
        output_dir,
        indicator,
        geos,
        how="month_end",
        day_forms=day_forms,
    )


def indicator_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inner-join the seven indicators on geo and month and write the panel as CSV."""
    return RunFolder(spark, output_dir).save(PANEL, lambda: load_panel(spark, data_dir))
