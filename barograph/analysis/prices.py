"""Price cube analysis: index bases, per-series inflation and index splicing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    desc,
    expr,
    isnotnull,
    row_number,
    struct,
    unix_date,
)

from barograph.definitions import HEADLINE_PRODUCT
from barograph.functions.arithmetic import percent_change
from barograph.indicators.observations import (
    SERIES_KEY,
    parse_monthly_observations,
    series_months,
)
from barograph.indicators.prices import filter_price_indices, select_headline_prices
from barograph.operators.selection import (
    filter_active,
    filter_equals,
    date_range_by_group,
)
from barograph.operators.timeseries import shift
from barograph.runtime import materialize, materialize_table


def compute_base_date_ranges(cube: DataFrame) -> DataFrame:
    """Return the first month, last month and month count for each active base of the headline index."""
    months = parse_monthly_observations(
        select_headline_prices(cube).candidates, "uom"
    ).select("geo", "uom", "date")
    return date_range_by_group(months.distinct(), ["geo", "uom"])


def rank_bases(cube: DataFrame) -> DataFrame:
    """Rank each geo's active headline index bases by most recent observation. Inflation uses rank 1."""
    freshness_window = Window.partitionBy("geo").orderBy(desc("last_date"), "uom")
    return compute_base_date_ranges(cube).withColumn(
        "freshness_rank", row_number().over(freshness_window)
    )


def compute_calendar_inflation(cube: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year changes for each active price series, using exact calendar lags."""

    def compute_change(months: int) -> Column:
        return percent_change(
            "value", shift("value", months, SERIES_KEY, by="calendar")
        )

    return series_months(filter_active(filter_price_indices(cube))).select(
        *SERIES_KEY,
        "date",
        col("value").alias("price_index"),
        compute_change(1).alias("mom_pct"),
        compute_change(12).alias("yoy_pct"),
    )


def _get_base_levels(cube: DataFrame, product: str) -> DataFrame:
    """Return each base's positive index levels, with its ``first_date`` and priority within the geo (``turn``)."""
    observations = parse_monthly_observations(
        filter_equals(filter_price_indices(cube), {"product": product}),
        "uom",
        "terminated_flag",
    )
    monthly_levels = (
        observations.where("value > 0")
        .groupBy("geo", "uom", "date")
        .agg(
            F.max("value").alias("value"),
            bool_and(isnotnull("terminated_flag")).alias("has_ended"),
        )
    )
    base_window = Window.partitionBy("geo", "uom")
    priority = struct(
        bool_and("has_ended").over(base_window).alias("has_ended"),
        (-unix_date(F.max("date").over(base_window))).alias("staleness"),
        "uom",
    )
    return monthly_levels.withColumns(
        {"turn": priority, "first_date": F.min("date").over(base_window)}
    ).drop("uom", "has_ended")


def _backfill_from_next_base(series: DataFrame, bases: DataFrame) -> DataFrame:
    """Return earlier months from the next base that overlaps a geo's series, rescaled at the first common month."""
    geo_window = Window.partitionBy("geo")
    existing_levels = series.select(
        "geo",
        "date",
        col("value").alias("level"),
        F.min("date").over(geo_window).alias("start"),
        F.max("turn").over(geo_window).alias("last_turn"),
    )
    link_factors = (
        bases.join(existing_levels, ["geo", "date"])
        .where("turn > last_turn AND first_date < start")
        .groupBy("geo")
        .agg(
            expr("min(struct(turn, date, level / value AS factor, start))").alias(
                "link"
            )
        )
        .select("geo", "link.turn", "link.factor", "link.start")
    )
    backfill = bases.join(link_factors, ["geo", "turn"]).where("date < start")
    return backfill.selectExpr("geo", "turn", "date", "value * factor AS value")


def splice_price_index(cube: DataFrame, product: str = HEADLINE_PRODUCT) -> DataFrame:
    """Backfill each geo's price index by chain-linking older bases to its highest-priority base.

    Bases are ordered active before terminated, then by most recent observation. Each link depends on the previous
    ones, so an iteration splices at most one base per geo, skipping bases that add no earlier months.
    """
    bases = materialize(_get_base_levels(cube, product))
    primary_bases = bases.groupBy("geo").agg(F.min("turn").alias("turn"))
    pending = series = bases.join(primary_bases, ["geo", "turn"], "left_semi").drop(
        "first_date"
    )
    while not (
        backfill := materialize_table(_backfill_from_next_base(pending, bases))
    ).isEmpty():
        series = series.unionByName(backfill)
        pending = series.join(backfill.select("geo").distinct(), "geo", "left_semi")
    return series.selectExpr(
        "geo", "date", "value AS price_index", "turn.uom AS source_uom"
    )
