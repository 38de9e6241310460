"""Point-in-time vintages of the index, as of the end of each month in which revisions were received.

Each (vintage, geo) pair is treated as a separate entity so that the standard indicator and scoring logic applies.
Raw rows are replicated per vintage only for revised geos; everything else is aggregated by month first. Geos
without volatility rows have no index in any vintage, so their macro data is filtered out before replication.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, first, lit, struct

from barograph.definitions import OVERALL_INDEX_NAME
from barograph.functions.months import month_start
from barograph.indicators import revisions as revising
from barograph.indicators.catalog import (
    CONFIDENCE,
    MARKET_INDICATORS,
    POLICY_RATE,
    UNEMPLOYMENT,
    VOLATILITY,
    YIELD_SLOPE,
)
from barograph.indicators.markets import (
    MONTHLY_QUOTE_AGGREGATION,
    build_monthly_facts,
    monthly_market_columns,
)
from barograph.indicators.observations import GEO
from barograph.indicators.scoring import select_headline_indices, score_panel
from barograph.operators.joins import Lookup, align_inner
from barograph.operators.resample import fill_calendar
from barograph.operators.reshape import repartition_by_entity, union_all
from barograph.operators.selection import drop_missing
from barograph.runtime import materialize, run_concurrently


def _with_known_from(df: DataFrame) -> DataFrame:
    return df.withColumn("known_from", month_start("received_at"))


def _explode_vintages(df: DataFrame, vintages: Sequence[date]) -> DataFrame:
    """Replicate each row per ``vintage_month``, starting at ``known_from`` if that column exists."""
    months = lit([vintage.isoformat() for vintage in vintages]).cast("array<date>")
    exploded = df.withColumn("vintage_month", explode(months))
    if "known_from" in df.columns:
        exploded = exploded.where("known_from <= vintage_month")
    return exploded.drop("known_from")


def _nest_vintage_in_geo(df: DataFrame) -> DataFrame:
    return df.withColumn("geo", struct("vintage_month", "geo")).drop("vintage_month")


def _key_by_vintage(df: DataFrame, vintages: Sequence[date]) -> DataFrame:
    return _nest_vintage_in_geo(_explode_vintages(df, vintages))


def _build_market_indicators(
    sources: Mapping[str, DataFrame], vintages: Sequence[date]
) -> list[DataFrame]:
    quotes = build_monthly_facts(
        *(_with_known_from(sources[ind.table]) for ind in MARKET_INDICATORS),
        kept=["known_from"],
    )
    by_arrival = replace(
        MONTHLY_QUOTE_AGGREGATION, keys=[*MONTHLY_QUOTE_AGGREGATION.keys, "known_from"]
    )(quotes)
    value_columns = (
        value.alias(ind.column)
        for ind, value in zip(MARKET_INDICATORS, monthly_market_columns())
    )
    # Explode after the shuffle so that the replicated rows are aggregated within their partitions.
    exploded = _explode_vintages(repartition_by_entity(by_arrival, GEO), vintages)
    by_vintage = replace(
        MONTHLY_QUOTE_AGGREGATION,
        keys=[*MONTHLY_QUOTE_AGGREGATION.keys, "vintage_month"],
    )(exploded)
    monthly_df = materialize(
        _nest_vintage_in_geo(by_vintage).select("geo", "date", *value_columns)
    )
    rates, volatility = (
        drop_missing(monthly_df, columns).select("geo", "date", *columns)
        for columns in ([POLICY_RATE.column, YIELD_SLOPE.column], [VOLATILITY.column])
    )
    return [rates, fill_calendar(volatility, GEO)]


def _group_vintages_by_seasonal_column(
    cube: DataFrame, revisions: DataFrame, vintages: Sequence[date]
) -> dict[str, Sequence[date]]:
    if column := revising.confirm_seasonal_column(
        revising.sample_seasonal_observations(cube), revisions
    ):
        return {column: vintages}
    groups = defaultdict(list)
    for vintage in vintages:
        latest_revisions = revising.LATEST_REVISION_AGGREGATION(
            revisions.where(col("known_from") <= vintage.isoformat())
        )
        groups[revising.find_revised_seasonal_column(cube, latest_revisions)].append(
            vintage
        )
    return groups


def _build_cube_indicators(
    candidates: Mapping[str, DataFrame],
    revisions: DataFrame,
    seasonal_column: str,
    vintages: Sequence[date],
) -> DataFrame:
    """Build and join the three cube indicators for vintages that share a seasonal column."""
    revised_geos = Lookup(revisions.select("geo").distinct(), GEO)

    def build_unrevised() -> DataFrame:
        cubes = {
            name: revised_geos.join(df, "left_anti") for name, df in candidates.items()
        }
        indicators = revising.build_revised_indicators(
            cubes, revisions.limit(0), seasonal_column
        )
        return _key_by_vintage(align_inner(indicators, GEO), vintages)

    def build_revised() -> DataFrame:
        cubes = {
            name: _key_by_vintage(revised_geos.join(df), vintages)
            for name, df in candidates.items()
        }
        latest_revisions = materialize(
            revising.LATEST_REVISION_AGGREGATION(_key_by_vintage(revisions, vintages))
        )
        return align_inner(
            revising.build_revised_indicators(cubes, latest_revisions, seasonal_column),
            GEO,
        )

    return union_all(
        run_concurrently(revisions.sparkSession, [build_unrevised, build_revised])
    )


def build_index_vintages(
    sources: Mapping[str, DataFrame], raw_revisions: DataFrame
) -> DataFrame:
    """Compute the overall index per ``vintage_month``, geo and month, and its change since first publication.

    Each vintage includes the revisions and daily quotes received by the end of its month, plus all original cube
    and confidence data.
    """
    dated_revisions = _with_known_from(raw_revisions)
    vintages = sorted(
        row.known_from
        for row in dated_revisions.select("known_from").dropna().distinct().collect()
    )
    revisions = materialize(revising.parse_revisions(dated_revisions, "known_from"))
    volatility_geos = Lookup(sources[VOLATILITY.table].select("geo").distinct(), GEO)

    def filter_geos(df: DataFrame) -> DataFrame:
        return volatility_geos.join(df, "left_semi")

    def build_cubes() -> DataFrame:
        groups = _group_vintages_by_seasonal_column(
            sources[UNEMPLOYMENT.table], revisions, vintages
        )
        candidates = {
            name: filter_geos(df)
            for name, df in revising.get_candidate_rows(sources).items()
        }
        return union_all(
            _build_cube_indicators(candidates, filter_geos(revisions), *group)
            for group in groups.items()
        )

    cubes, markets = run_concurrently(
        revisions.sparkSession,
        [build_cubes, lambda: _build_market_indicators(sources, vintages)],
    )
    confidence = _key_by_vintage(
        filter_geos(CONFIDENCE.build(sources[CONFIDENCE.table])), vintages
    )
    scores = select_headline_indices(
        score_panel(align_inner([cubes, confidence, *markets], GEO))
    ).select("geo.*", "date", OVERALL_INDEX_NAME)
    first_score = first(OVERALL_INDEX_NAME).over(
        Window.partitionBy("geo", "date").orderBy("vintage_month")
    )
    return scores.withColumn(
        "change_since_first", col(OVERALL_INDEX_NAME) - first_score
    )
