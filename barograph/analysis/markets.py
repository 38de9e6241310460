"""Analysis of market feeds at daily granularity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    dayofmonth,
    expr,
    row_number,
    struct,
)

from barograph.definitions import HISTORY_START
from barograph.functions.arithmetic import spread
from barograph.functions.statistics import standardise
from barograph.indicators.markets import (
    unpivot_quotes,
    parse_policy_quotes,
    parse_volatility_quotes,
    parse_yield_quotes,
)
from barograph.indicators.observations import GEO, parse_daily_observations
from barograph.operators.joins import asof_join
from barograph.operators.ranking import approx_quantiles
from barograph.operators.resample import group_by_month, dedupe_max, fill_calendar
from barograph.operators.selection import filter_since
from barograph.operators.timeseries import (
    date_ordered_window,
    find_consecutive_runs,
    shift,
)

# A close is a spike if its z-score against the previous BASELINE_DAYS quoted days exceeds SPIKE_THRESHOLD.
SPIKE_THRESHOLD = 3.0
BASELINE_DAYS = 20


def summarise_quotes_by_month(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the monthly first, last, min, max and mean of each quoted series, counting each day once.

    Daily maxima are computed as an array within the monthly aggregation, which avoids shuffling daily rows.
    """
    series_keys = ["geo", "series_name"]
    daily_max_sql = ", ".join(
        f"max(if(day = {day}, value, NULL))" for day in range(1, 32)
    )
    quotes = unpivot_quotes(feeds).withColumn("day", dayofmonth("date"))
    monthly = group_by_month(quotes, series_keys).agg(
        expr(f"array_compact(array({daily_max_sql}))").alias("days")
    )
    summary = monthly.selectExpr(
        *series_keys,
        "date",
        "bigint(size(days)) AS n_days",
        "element_at(days, 1) AS first_value",
        "element_at(days, -1) AS last_value",
        "array_min(days) AS min_value",
        "array_max(days) AS max_value",
        "aggregate(days, 0D, (total, value) -> total + value) / size(days) AS mean_value",
    )
    return fill_calendar(summary, series_keys).fillna({"n_days": 0})


def find_rate_changes(policy: DataFrame) -> DataFrame:
    """Find each geo's policy rate changes and the number of days each new rate was held."""
    daily_rates = dedupe_max(parse_policy_quotes(policy), "value", GEO)
    return (
        daily_rates.select(
            "geo",
            "date",
            shift("value", 1, GEO).alias("old_rate_pct"),
            col("value").alias("new_rate_pct"),
        )
        .where("new_rate_pct <> old_rate_pct")
        .withColumn("change_pct", spread("new_rate_pct", "old_rate_pct"))
        .withColumn("days_held", datediff(shift("date", -1, GEO), "date"))
    )


def find_inversion_periods(yields: DataFrame) -> DataFrame:
    """Find runs of consecutive quoted days where the ten-year yield is below the two-year yield."""
    daily_yields = (
        parse_yield_quotes(yields)
        .groupBy("geo", "date")
        .agg(F.max(struct("yld_2y", "yld_10y")).alias("quote"))
    )
    slopes = daily_yields.select(
        "geo", "date", spread(col("quote.yld_10y"), col("quote.yld_2y")).alias("slope")
    )
    return find_consecutive_runs(
        slopes,
        col("slope") < 0,
        GEO,
        count("*").alias("n_days"),
        F.min("slope").alias("min_slope_pct"),
    )


def compute_spread_over_policy(yields: DataFrame, policy: DataFrame) -> DataFrame:
    """Compute the daily spread of the two-year yield over the latest policy rate on or before that day."""
    two_year_yields = filter_since(
        parse_daily_observations(yields, yld_2y_pct="yld_2y"), HISTORY_START
    )
    rates = dedupe_max(parse_policy_quotes(policy), "value", GEO).withColumnRenamed(
        "value", "policy_rate_pct"
    )
    joined = asof_join(
        dedupe_max(two_year_yields, "yld_2y_pct", GEO), rates, GEO, "policy_date"
    )
    return joined.withColumn("spread_pct", spread("yld_2y_pct", "policy_rate_pct"))


def compute_volatility_percentiles(feed: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of closes per geo and worldwide, with a rank error of up to about 0.0005."""
    scopes_sql = "stack(2, 'geo', geo, 'world', 'all') AS (scope, geo)"
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = approx_quantiles(
        parse_volatility_quotes(feed).selectExpr(scopes_sql, "value"),
        ["scope", "geo"],
        probabilities.values(),
    )
    return quantiles.selectExpr(
        "scope",
        "geo",
        "n_values AS n_closes",
        "least AS min_vix",
        "greatest AS max_vix",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(probabilities)),
    )


def detect_volatility_spikes(closes: DataFrame) -> DataFrame:
    """Return days whose rolling z-score exceeds ``SPIKE_THRESHOLD``. Expects one ``vix`` value per geo and day."""
    baseline_window = date_ordered_window(GEO).rowsBetween(-BASELINE_DAYS, -1)
    scored = closes.withColumns(
        {
            "n_before": row_number().over(date_ordered_window(GEO)) - 1,
            "baseline_mean": avg("vix").over(baseline_window),
            "z": standardise("vix", baseline_window),
        }
    )
    spikes = scored.where(
        (col("n_before") >= BASELINE_DAYS) & (col("z") > SPIKE_THRESHOLD)
    )
    return spikes.select("geo", "date", "vix", "baseline_mean", "z")
