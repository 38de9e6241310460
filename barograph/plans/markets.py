"""Jobs that process the daily policy rate, yield and volatility feeds."""

from pyspark.sql import DataFrame, SparkSession

from barograph.analysis import markets
from barograph.runtime import resolve_output_folder
from barograph.sources.arrivals import assign_load_number
from barograph.sources.tables import read_feeds, read_table, read_tables
from barograph.storage.quotes import QuoteStore


def daily_quotes_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly first, last, low, high and mean of all five quoted series, including empty months."""
    return markets.summarise_quotes_by_month(read_feeds(spark, data_dir))


def policy_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each geo's policy rate rises and cuts, and how long each new rate stayed in effect."""
    return markets.find_rate_changes(read_table(spark, data_dir, "policy_daily"))


def yield_inversion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each geo's yield curve inversion periods, with their duration and depth."""
    return markets.find_inversion_periods(read_table(spark, data_dir, "yields_daily"))


def yield_policy_spread_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily spread of the two-year yield over the policy rate via an as-of join with unbounded lookback."""
    return markets.compute_spread_over_policy(
        *read_tables(spark, data_dir, ["yields_daily", "policy_daily"]).values()
    )


def approx_volatility_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily volatility percentiles, per geo and globally, for setting alert thresholds."""
    return markets.compute_volatility_percentiles(
        read_table(spark, data_dir, "volatility_daily")
    )


def upsert_daily_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Upsert the feeds in arrival order, keeping the latest value per geo, series and date.

    Reuse the same ``output_dir`` for each new data folder. The job is idempotent: reloading data has no effect.
    """
    feeds = read_feeds(spark, data_dir)
    store = QuoteStore(spark, resolve_output_folder(spark, output_dir))
    load_number_col = assign_load_number(feeds.values(), "received_at", n_loads)
    for load_number in range(n_loads):
        store.upsert(
            {
                name: feed_df.where(load_number_col == load_number)
                for name, feed_df in feeds.items()
            }
        )
    return store.quotes.read()
