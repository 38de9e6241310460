"""Catalog of the seven indicators, with their source tables and transformations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barograph.functions.arithmetic import percent_change
from barograph.indicators import confidence, labour, markets, output, prices
from barograph.indicators.observations import GEO, SeriesSelection
from barograph.operators.joins import Lookup, align_inner
from barograph.operators.schema import require_columns
from barograph.operators.selection import drop_missing
from barograph.operators.timeseries import shift
from barograph.runtime import (
    submit_in_background,
    materialize,
    run_concurrently,
    create_local_dataframe,
)
from barograph.sources.tables import read_tables

# Keyword arguments for the indicators' ``select`` or ``resample`` functions, keyed by indicator name.
IndicatorOptions = Mapping[str, Mapping[str, Any]]

# Geos to include: a sequence of names, a DataFrame with a ``geo`` column, or ``None`` for all.
GeoFilter = Sequence[str] | DataFrame | None


@dataclass(frozen=True)
class Indicator:
    """A monthly indicator, either selected from a monthly table or resampled from a daily feed.

    If ``growth_over`` is set, the indicator is the percent change in levels over that many observations.
    """

    name: str
    table: str
    column: str
    select: Callable[..., SeriesSelection] | None = None
    resample: Callable[..., DataFrame] | None = None
    growth_over: int | None = None

    def read(
        self, source: DataFrame, geos: Lookup | None = None, **options: Any
    ) -> tuple[DataFrame, DataFrame]:
        """Return the levels, optionally filtered to ``geos``, and a DataFrame of the geos expected to have levels.

        Levels have one ``value`` per geo and month. Indicators using ``select`` also have a source count, ``n_rows``.
        """
        if self.select:
            selection = self.select(source, **options)
            levels = selection.levels(geos)
            all_geos = selection.all_geos
        else:
            resample = partial(self.resample, **options)
            levels = (
                geos.restrict(require_columns(source, GEO), resample)
                if geos
                else resample(source)
            )
            all_geos = None
        return levels, (
            geos.table if geos else all_geos or confidence.normalise_geo_column(source)
        )

    def levels(self, source: DataFrame, **options: Any) -> DataFrame:
        return self.read(source, **options)[0]

    def derive(self, levels: DataFrame) -> DataFrame:
        """Add the indicator column, derived from the levels."""
        if self.growth_over:
            return levels.withColumn(
                self.column,
                percent_change("value", shift("value", self.growth_over, GEO)),
            )
        return levels.withColumn(self.column, col("value"))

    def finish(self, derived: DataFrame) -> DataFrame:
        """Select ``geo``, ``date`` and the indicator column, dropping months in which growth is undefined."""
        return drop_missing(derived, [self.column] if self.growth_over else []).select(
            "geo", "date", self.column
        )

    def build(self, source: DataFrame, **options: Any) -> DataFrame:
        """Build the indicator from its raw source table."""
        return self.finish(self.derive(self.levels(source, **options)))


INFLATION = Indicator(
    "inflation_yoy",
    "cpi_cube",
    "cpi_inflation_yoy_pct",
    select=prices.select_headline_prices,
    growth_over=12,
)
UNEMPLOYMENT = Indicator(
    "unemployment_rate",
    "labour_cube",
    "unemployment_rate_sa_pct",
    select=labour.select_unemployment,
)
GDP_GROWTH = Indicator(
    "gdp_growth_mom",
    "gdp_cube",
    "real_gdp_growth_mom_pct",
    select=output.select_total_output,
    growth_over=1,
)
CONFIDENCE = Indicator(
    "consumer_confidence",
    "sdmx_obs",
    "consumer_confidence_index",
    select=confidence.select_confidence,
)
POLICY_RATE = Indicator(
    "policy_rate_monthly",
    "policy_daily",
    "policy_rate_pct",
    resample=markets.monthly_policy_rate,
)
YIELD_SLOPE = Indicator(
    "yield_curve_slope",
    "yields_daily",
    "yield_curve_slope_10y_2y_pct",
    resample=markets.monthly_yield_slope,
)
VOLATILITY = Indicator(
    "volatility_monthly",
    "volatility_daily",
    "vix_monthly",
    resample=markets.monthly_volatility,
)

MACRO_INDICATORS = (INFLATION, UNEMPLOYMENT, GDP_GROWTH, CONFIDENCE)
MARKET_INDICATORS = (POLICY_RATE, YIELD_SLOPE, VOLATILITY)
INDICATORS = MACRO_INDICATORS + MARKET_INDICATORS
PANEL_COLUMNS = tuple(indicator.column for indicator in INDICATORS)


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the seven raw source tables, keyed by table name."""
    return read_tables(spark, data_dir, (indicator.table for indicator in INDICATORS))


def get_indicator_options(
    indicator: Indicator, options: IndicatorOptions | None
) -> Mapping[str, Any]:
    return (options or {}).get(indicator.name, {})


def with_default_options(
    options: IndicatorOptions | None, indicators: Sequence[Indicator], **defaults: Any
) -> IndicatorOptions:
    """Return the options with ``defaults`` merged in for the given indicators. Existing values take precedence."""
    return {
        **(options or {}),
        **{
            ind.name: {**defaults, **get_indicator_options(ind, options)}
            for ind in indicators
        },
    }


def with_start_date(
    options: IndicatorOptions | None, start: date | None
) -> IndicatorOptions:
    """Set the default ``start`` for confidence, policy rates and yields. Growth rates still use the full history."""
    return with_default_options(
        options, (CONFIDENCE, POLICY_RATE, YIELD_SLOPE), start=start
    )


def build_geo_lookup(spark: SparkSession, geos: GeoFilter) -> Lookup | None:
    """Build a deduplicated geo lookup for filtering tables, or return ``None`` if there is no filter."""
    if geos is None:
        return None
    geos_df = (
        geos
        if isinstance(geos, DataFrame)
        else create_local_dataframe(spark, list(zip(geos)), "geo string")
    )
    return Lookup(geos_df.select("geo").distinct(), GEO)


def build_indicators(
    sources: Mapping[str, DataFrame],
    options: IndicatorOptions | None = None,
    wanted: Sequence[Indicator] = INDICATORS,
) -> dict[str, DataFrame]:
    """Build the requested indicators, keyed by name, each for all its geos and its full history."""
    tasks = [
        partial(ind.build, sources[ind.table], **get_indicator_options(ind, options))
        for ind in wanted
    ]
    results = run_concurrently(sources[wanted[0].table].sparkSession, tasks)
    return {indicator.name: series for indicator, series in zip(wanted, results)}


def build_panel_indicators(
    sources: Mapping[str, DataFrame],
    options: IndicatorOptions | None = None,
    wanted: Sequence[Indicator] = INDICATORS,
) -> dict[str, DataFrame]:
    """Build the requested indicators concurrently, keyed by name, limiting macro data to geos with volatility rows.

    Macro sources cover many geos that have no market data and so can never appear in the panel. Each indicator
    is materialized to the shared directory so that downstream steps never rescan the raw tables.
    """
    volatility_df = require_columns(sources[VOLATILITY.table], GEO)
    geos_future = submit_in_background(
        volatility_df.sparkSession,
        lambda: Lookup(volatility_df.select("geo").distinct(), GEO),
    )

    def build_indicator(indicator: Indicator) -> DataFrame:
        source = sources[indicator.table]
        indicator_options = get_indicator_options(indicator, options)
        if not indicator.select:
            return materialize(indicator.build(source, **indicator_options))
        levels = indicator.select(source, **indicator_options).levels(
            geos_future.result()
        )
        return materialize(indicator.finish(indicator.derive(levels)))

    results = run_concurrently(
        volatility_df.sparkSession,
        (partial(build_indicator, indicator) for indicator in wanted),
    )
    return {indicator.name: series for indicator, series in zip(wanted, results)}


def build_panel(
    sources: Mapping[str, DataFrame], options: IndicatorOptions | None = None
) -> DataFrame:
    """Inner join the seven indicators into one row per geo and month, partitioned by geo."""
    return align_inner(list(build_panel_indicators(sources, options).values()), GEO)
