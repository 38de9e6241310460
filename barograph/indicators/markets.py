"""Compute each geo's policy rate, yield slope and volatility from daily quotes."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, struct

from barograph.definitions import HISTORY_START, POLICY_RATE_ALIASES
from barograph.functions.arithmetic import spread
from barograph.functions.months import month_start
from barograph.functions.parsing import ISO_DATE_FORMATS, parse_date, safe_numeric
from barograph.indicators.observations import GEO, parse_daily_observations
from barograph.operators.folding import MergeSpec
from barograph.operators.resample import (
    month_end_aligned,
    month_end_last,
    resample_last,
    resample_mean,
)
from barograph.operators.reshape import union_all, union_tagged, unpivot_long
from barograph.operators.schema import require_columns, resolve_column, select_parsed
from barograph.operators.selection import drop_missing, filter_since
from barograph.sources.tables import FEED_SERIES

_RESAMPLERS = {"mean": resample_mean, "month_end": resample_last}

# Merges ``build_monthly_facts`` rows from any batches of quotes into one aggregate per geo and month.
MONTHLY_QUOTE_AGGREGATION = MergeSpec(
    ["geo", "date"],
    summed=["n_closes", "vix_sum"],
    greatest=["policy", "yields", "vix_high"],
    least=["vix_low"],
)


def parse_policy_quotes(
    feed: DataFrame,
    start: date | None = HISTORY_START,
    day_forms: Sequence[str] = ISO_DATE_FORMATS,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Parse valid policy rates into ``value``, using the fallback series only if the preferred one is absent."""
    rates_df = resolve_column(feed, POLICY_RATE_ALIASES, "rate")
    return filter_since(
        parse_daily_observations(rates_df, *kept, day_forms=day_forms, value="rate"),
        start,
    )


def parse_yield_quotes(
    feed: DataFrame,
    start: date | None = HISTORY_START,
    day_forms: Sequence[str] = ISO_DATE_FORMATS,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Parse yield quotes, keeping rows where both ``yld_2y`` and ``yld_10y`` are valid."""
    return filter_since(
        parse_daily_observations(
            feed, *kept, day_forms=day_forms, yld_2y="yld_2y", yld_10y="yld_10y"
        ),
        start,
    )


def parse_volatility_quotes(
    feed: DataFrame,
    day_forms: Sequence[str] = ISO_DATE_FORMATS,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Parse valid volatility closes into ``value`` over the full history."""
    return parse_daily_observations(feed, *kept, day_forms=day_forms, value="vix")


def key_by_month(quotes_df: DataFrame, *kept: str, **measures: Column) -> DataFrame:
    """Select the given measures for each quote, truncating ``date`` to the start of the month."""
    measure_cols = (expr.alias(name) for name, expr in measures.items())
    return quotes_df.select(
        "geo", *kept, month_start("date").alias("date"), *measure_cols
    )


def date_ordered_struct(*value_cols: str) -> Column:
    """Build a struct that sorts by date, so its maximum within a month is the closing quote."""
    return struct(col("date").alias("day"), *value_cols)


def build_monthly_facts(
    policy_df: DataFrame,
    yields_df: DataFrame,
    volatility_df: DataFrame,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Build one fact row per valid quote in the three feeds, keyed by month for ``MONTHLY_QUOTE_AGGREGATION``."""
    vix_measures = dict.fromkeys(["vix_sum", "vix_low", "vix_high"], col("value"))
    return union_all(
        [
            key_by_month(
                parse_policy_quotes(policy_df, kept=kept),
                *kept,
                policy=date_ordered_struct("value"),
            ),
            key_by_month(
                parse_yield_quotes(yields_df, kept=kept),
                *kept,
                yields=date_ordered_struct("yld_2y", "yld_10y"),
            ),
            key_by_month(
                parse_volatility_quotes(volatility_df, kept=kept),
                *kept,
                n_closes=lit(1),
                **vix_measures,
            ),
        ]
    )


def monthly_market_columns() -> tuple[Column, Column, Column]:
    """Return policy rate, yield slope and mean volatility expressions over aggregated ``build_monthly_facts`` rows.

    The mean is clamped to the month's range, so a month of constant closes has no floating-point drift.
    """
    mean_volatility = least(
        greatest(col("vix_sum") / col("n_closes"), "vix_low"), "vix_high"
    )
    return (
        col("policy.value"),
        spread(col("yields.yld_10y"), col("yields.yld_2y")),
        mean_volatility,
    )


def unpivot_quotes(feeds: Mapping[str, DataFrame], *kept: str) -> DataFrame:
    """Unpivot the feeds' valid quotes to ``geo``, the ``kept`` columns, ``date``, ``series_name`` and ``value``."""

    def unpivot_feed(feed: DataFrame, series_cols: tuple[str, ...]) -> DataFrame:
        require_columns(feed, ["geo", "obs_date", *kept, *series_cols])
        numeric_exprs = {name: safe_numeric(name) for name in series_cols}
        parsed_df = select_parsed(
            feed, "geo", *kept, date=parse_date("obs_date"), **numeric_exprs
        )
        return unpivot_long(
            parsed_df, ["geo", *kept, "date"], series_cols, "series_name"
        )

    return drop_missing(
        union_all(
            unpivot_feed(feed, FEED_SERIES[name]) for name, feed in feeds.items()
        ),
        ["date", "value"],
    )


def find_invalid_date_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return raw feed rows with a missing or invalid date, tagged with their ``feed`` and rejection ``reason``."""
    combined_df = union_tagged(feeds, "feed")
    return combined_df.where(parse_date("obs_date").isNull()).withColumn(
        "reason", lit("bad_date")
    )


def monthly_policy_rate(
    feed: DataFrame,
    start: date | None = HISTORY_START,
    day_forms: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Return the policy rate on each month's last quoted day."""
    return month_end_last(parse_policy_quotes(feed, start, day_forms), "value", GEO)


def monthly_yield_slope(
    feed: DataFrame,
    start: date | None = HISTORY_START,
    day_forms: Sequence[str] = ISO_DATE_FORMATS,
) -> DataFrame:
    """Return the ten-year minus two-year yield spread from each month's last row with both yields."""
    month_end_df = month_end_aligned(
        parse_yield_quotes(feed, start, day_forms), ["yld_2y", "yld_10y"], GEO
    )
    return month_end_df.select(
        "geo", "date", spread("yld_10y", "yld_2y").alias("value")
    )


def monthly_volatility(
    feed: DataFrame, how: str = "mean", day_forms: Sequence[str] = ISO_DATE_FORMATS
) -> DataFrame:
    """Resample volatility to the monthly ``mean`` or ``month_end`` close, with nulls for gaps in the history."""
    if how not in _RESAMPLERS:
        raise ValueError(
            f"Volatility is resampled by one of {list(_RESAMPLERS)}, not by {how!r}."
        )
    return _RESAMPLERS[how](parse_volatility_quotes(feed, day_forms), "value", GEO)
