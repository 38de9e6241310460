"""Individual pipeline steps run on full tables, for tracing an unexpected index value back to its source.

Steps are listed in data flow order: column selection, row filtering, type parsing, monthly resampling, growth
rates, alignment and scoring.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from barograph import definitions
from barograph.analysis.prices import compute_base_date_ranges
from barograph.definitions import (
    FINANCIAL_INDEX_NAME,
    MACRO_INDEX_NAME,
    OVERALL_INDEX_NAME,
    STRESS_INDEX,
)
from barograph.functions.arithmetic import row_mean, spread, weighted_sum
from barograph.functions.months import month_start
from barograph.functions.parsing import parse_date, parse_month, safe_numeric
from barograph.functions.text import normalize_text
from barograph.indicators import catalog, labour, markets, output, prices
from barograph.indicators.observations import GEO, SERIES_KEY, series_months
from barograph.indicators.scoring import (
    score_panel,
    add_signed_components,
    select_sub_index,
)
from barograph.operators import (
    correlation,
    intervals,
    joins,
    resample,
    reshape,
    schema,
    selection,
    timeseries,
)
from barograph.plans.inputs import load_index, load_indicator, load_panel, load_scored
from barograph.runtime import materialize, resolve_output_folder
from barograph.sources.tables import read_feeds, read_table
from barograph.storage.outputs import write_csv

_PRICE_COLUMNS = ("geo", "ref_date", "product", "uom", "terminated_flag", "obs_value")


def checked_price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the price cube columns required to compute inflation, raising if any is missing."""
    return schema.require_columns(
        read_table(spark, data_dir, "cpi_cube"), _PRICE_COLUMNS
    ).select(*_PRICE_COLUMNS)


def resolved_policy_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the policy rate column from its aliases and return its raw string values."""
    feed = read_table(spark, data_dir, "policy_daily")
    return schema.resolve_column(feed, definitions.POLICY_RATE_ALIASES, "rate").select(
        "geo", "obs_date", "rate"
    )


def seasonal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the labour cube's seasonal adjustment column and count rows per geo and label."""
    cube = read_table(spark, data_dir, "labour_cube")
    seasonal_column = labour.find_seasonal_column(cube)
    grouped = cube.groupBy(
        "geo",
        lit(seasonal_column).alias("seasonal_column"),
        col(seasonal_column).alias("label"),
    )
    return grouped.agg(count("*").alias("n_rows"))


def yields_by_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw yield strings with descriptive column names."""
    column_mapping = {
        "geo": "geo",
        "obs_date": "day",
        "yld_2y": "two_year",
        "yld_10y": "ten_year",
    }
    return schema.project_rename(
        read_table(spark, data_dir, "yields_daily"), column_mapping
    )


def headline_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the price cube to the headline product, in any unit of measure."""
    return selection.filter_equals(
        read_table(spark, data_dir, "cpi_cube"),
        {"product": definitions.HEADLINE_PRODUCT},
    )


def active_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the price cube to series that have not been terminated."""
    return selection.filter_active(read_table(spark, data_dir, "cpi_cube"))


def all_persons_labour_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the labour cube to rows whose sex label matches "Both sexes" or "Total"."""
    return selection.filter_regex(
        read_table(spark, data_dir, "labour_cube"), "sex", r"\bBoth sexes\b|Total"
    )


def confidence_coded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter SDMX rows to those matching the consumer confidence codes."""
    return selection.filter_optional(
        read_table(spark, data_dir, "sdmx_obs"), equals=definitions.CONFIDENCE_CODES
    )


def monthly_sdmx_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter SDMX rows to monthly time periods, regardless of frequency code."""
    return selection.filter_monthly_periods(
        read_table(spark, data_dir, "sdmx_obs"), "time_period"
    )


def parsed_price_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw month string in the price cube with its parsed date."""
    return read_table(spark, data_dir, "cpi_cube").select(
        *SERIES_KEY, "ref_date", parse_month("ref_date").alias("date")
    )


def parsed_volatility_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string in the volatility feed with its parsed date."""
    feed = read_table(spark, data_dir, "volatility_daily")
    return feed.select("geo", "obs_date", parse_date("obs_date").alias("date"))


def parsed_output_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw value string in the GDP cube with its parsed number."""
    cube = read_table(spark, data_dir, "gdp_cube")
    return cube.select(
        *SERIES_KEY, "ref_date", "obs_value", safe_numeric("obs_value").alias("value")
    )


def normalized_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct industry labels per geo with their normalized form."""
    labels = read_table(spark, data_dir, "gdp_cube").select("geo", "naics").distinct()
    return labels.withColumn("label", normalize_text("naics"))


def complete_yield_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yield quotes with a valid date and both yields, over the full history."""
    return markets.parse_yield_quotes(
        read_table(spark, data_dir, "yields_daily"), start=None
    )


def counted_policy_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid policy rate quotes from 1990 onward."""
    return markets.parse_policy_quotes(read_table(spark, data_dir, "policy_daily"))


def quoted_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yield curve slope (ten-year minus two-year) for each complete quote."""
    return complete_yield_quotes(spark, data_dir).select(
        "geo", "date", spread("yld_10y", "yld_2y").alias("slope")
    )


def closes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid volatility close with its calendar month."""
    closes = markets.parse_volatility_quotes(
        read_table(spark, data_dir, "volatility_daily")
    )
    return closes.withColumn("month", month_start("date"))


def picked_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline labels for each geo with seasonally adjusted unemployment rows."""
    return labour.HeadlineRateCandidates(
        read_table(spark, data_dir, "labour_cube")
    ).labels


def unemployment_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly unemployment rate with its source tier (adjusted or fallback)."""
    rates = labour.select_unemployment(
        read_table(spark, data_dir, "labour_cube")
    ).cells()
    return resample.dedupe_max(rates, "value", ["geo", "tier"])


def required_output_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly real GDP per geo, raising if no row in the cube passes the label filters."""
    levels = materialize(
        output.select_total_output(read_table(spark, data_dir, "gdp_cube")).levels()
    )
    return schema.require_nonempty(
        levels, "No row of the output cube is real, adjusted, all-industry output."
    )


def output_series_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each GDP series by month, keeping the maximum value."""
    return series_months(read_table(spark, data_dir, "gdp_cube"))


def price_base_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last month for each active base of the headline price index."""
    return compute_base_date_ranges(read_table(spark, data_dir, "cpi_cube"))


def freshest_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly price levels for the index base used to compute each geo's inflation."""
    return prices.select_headline_prices(
        read_table(spark, data_dir, "cpi_cube")
    ).cells()


def closing_policy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-end policy rate without writing it to storage."""
    return load_indicator(spark, data_dir, catalog.POLICY_RATE)


def closing_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both yields from the last quote of each month."""
    quotes = markets.parse_yield_quotes(read_table(spark, data_dir, "yields_daily"))
    return resample.month_end_aligned(quotes, ["yld_2y", "yld_10y"], GEO)


def mean_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the yield slope to monthly means on a gap-free calendar, for comparison with the month-end slope."""
    return resample.resample_mean(quoted_slopes(spark, data_dir), "slope", GEO)


def policy_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the policy rate to month-end values on a gap-free calendar, exposing months with no quote."""
    return resample.resample_last(counted_policy_quotes(spark, data_dir), "value", GEO)


def ordered_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumer confidence with each geo's rows contiguous and sorted by month."""
    return reshape.sort_by_time(
        load_indicator(spark, data_dir, catalog.CONFIDENCE), GEO
    )


def neighbouring_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous, next and prior calendar month values to each GDP observation."""
    return output_series_months(spark, data_dir).withColumns(
        {
            "previous_value": timeseries.shift("value", 1, SERIES_KEY),
            "next_value": timeseries.shift("value", -1, SERIES_KEY),
            "month_ago_value": timeseries.shift("value", 1, SERIES_KEY, by="calendar"),
        }
    )


def yearly_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change of each price index over twelve observations."""
    levels = series_months(
        prices.filter_price_indices(read_table(spark, data_dir, "cpi_cube"))
    )
    return timeseries.pct_change(levels, "value", 12, SERIES_KEY)


def monthly_output_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change between consecutive observations of each GDP series."""
    return timeseries.pct_change(
        output_series_months(spark, data_dir), "value", 1, SERIES_KEY
    )


def market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the three market indicators on geo and month."""
    indicators = catalog.build_indicators(
        read_feeds(spark, data_dir), wanted=catalog.MARKET_INDICATORS
    )
    return joins.align_inner(list(indicators.values()), GEO)


def long_market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the market panel to one row per geo, month and indicator."""
    value_columns = [indicator.column for indicator in catalog.MARKET_INDICATORS]
    return reshape.unpivot_long(
        market_panel(spark, data_dir), ["geo", "date"], value_columns
    )


def market_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the long-format market panel as CSV partitioned by indicator, and read it back."""
    return write_csv(
        long_market_panel(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        "market_export",
        ["series"],
    )


def yield_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of the daily two-year and ten-year yields per geo."""
    return correlation.pearson_corr(
        complete_yield_quotes(spark, data_dir), "yld_2y", "yld_10y", GEO
    )


def slope_against_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate the yield slope with volatility at 49 row offsets (leads and lags) per geo."""
    slope_column = catalog.YIELD_SLOPE.column
    volatility_column = catalog.VOLATILITY.column
    return correlation.cross_correlation(
        market_panel(spark, data_dir),
        [slope_column],
        volatility_column,
        GEO,
        definitions.MAX_LAG,
    )


def yield_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of month-end yields per geo."""
    return timeseries.column_moments(
        closing_yields(spark, data_dir), ["yld_2y", "yld_10y"], GEO
    )


def yield_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of month-end yields against each geo's own history."""
    return timeseries.zscore(
        closing_yields(spark, data_dir), ["yld_2y", "yld_10y"], GEO
    )


def slope_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-end slope and its month-over-month change, where neither is missing."""
    slope = spread("yld_10y", "yld_2y")
    derived_columns = {
        "slope": slope,
        "change": slope - timeseries.shift(slope, 1, GEO, by="calendar"),
    }
    return joins.attach_columns(
        closing_yields(spark, data_dir), ["geo", "date"], derived_columns
    )


def stress_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with growth, confidence and slope negated, so that higher always means more stress."""
    component_names = [component.name for component in STRESS_INDEX.components]
    return add_signed_components(load_panel(spark, data_dir)).select(
        "geo", "date", *component_names
    )


def partial_financial_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the available financial z-scores per panel month, filling months where the index is missing."""
    z_columns = [
        component.z_column for component in STRESS_INDEX.members(FINANCIAL_INDEX_NAME)
    ]
    return load_scored(spark, data_dir).select(
        "geo", "date", row_mean(z_columns, skip_missing=True).alias("value")
    )


def component_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall index directly as a weighted sum of the seven z-scores, bypassing the sub-indices."""
    weights = {
        component.z_column: STRESS_INDEX.weight(component)
        for component in STRESS_INDEX.components
    }
    return load_index(spark, data_dir).select(
        "geo", "date", weighted_sum(weights).alias(OVERALL_INDEX_NAME)
    )


def macro_index_with_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the macro sub-index to the unemployment rate on geo and month."""
    indicators = catalog.build_panel_indicators(catalog.read_sources(spark, data_dir))
    macro_index = select_sub_index(
        score_panel(joins.align_inner(list(indicators.values()), GEO)), MACRO_INDEX_NAME
    ).select("geo", "date", MACRO_INDEX_NAME)
    unemployment = indicators[catalog.UNEMPLOYMENT.name]
    return joins.join_derived(
        macro_index, unemployment, [catalog.UNEMPLOYMENT.column], GEO
    )


def recession_tagged_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag monthly GDP growth with the start of the ``CHART_RECESSIONS`` interval it falls in, if any."""
    growth = load_indicator(spark, data_dir, catalog.GDP_GROWTH)
    return intervals.tag_intervals(
        growth, definitions.CHART_RECESSIONS, "recession_start"
    )
