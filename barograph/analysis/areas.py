"""Series inheritance and roll-ups over an area hierarchy of arbitrary depth."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, inline, isnotnull, lit

from barograph.indicators.catalog import (
    CONFIDENCE,
    INDICATORS,
    MARKET_INDICATORS,
    UNEMPLOYMENT,
)
from barograph.indicators.observations import GEO
from barograph.operators.graph import find_terminal_nodes, leaf_ancestors
from barograph.operators.joins import align_inner, join_derived, salted_join
from barograph.operators.reshape import pack_series, union_all, union_tagged
from barograph.runtime import materialize, run_concurrently

# Indicators that an area inherits from an ancestor when it has no series of its own.
INHERITED_INDICATORS = (CONFIDENCE, *MARKET_INDICATORS)


def inherit_series(
    series: DataFrame, indicator_names: list[str], areas: DataFrame
) -> DataFrame:
    """Return each registered area's series per indicator, falling back to its nearest ancestor's entire series.

    ``series`` and the result have columns ``indicator``, ``geo``, ``date`` and ``value``. Each series is packed
    into one row, and the join is salted to avoid skew when many areas inherit from the same country.
    """
    join_keys = ["indicator", "geo"]
    packed = materialize(pack_series(series, join_keys, ["value"]))
    required = areas.select(
        explode(lit(indicator_names)).alias("indicator"), "geo", "parent_geo"
    )
    missing = required.join(packed, join_keys, "left_anti").where(
        isnotnull("parent_geo")
    )
    edges = missing.selectExpr(
        "struct(indicator, geo) AS node",
        "struct(indicator, parent_geo AS geo) AS target",
    )
    source_mapping = find_terminal_nodes(edges).selectExpr(
        "target.*", "node.geo AS borrower"
    )
    inherited = salted_join(source_mapping, packed, join_keys, ["borrower"]).selectExpr(
        "indicator", "borrower AS geo", "points"
    )
    own_series = packed.join(areas, "geo", "left_semi")
    return materialize(union_all([own_series, inherited])).select(
        *join_keys, inline("points")
    )


def build_regional_panel(
    indicators: Mapping[str, DataFrame], areas: DataFrame
) -> DataFrame:
    """Build each registered area's panel from its own statistics and inherited confidence and market series."""
    inheritable = {
        spec.name: indicators[spec.name].withColumnRenamed(spec.column, "value")
        for spec in INHERITED_INDICATORS
    }
    own_series = [
        indicators[spec.name] for spec in INDICATORS if spec not in INHERITED_INDICATORS
    ]
    statistics, inherited = run_concurrently(
        areas.sparkSession,
        [
            lambda: materialize(align_inner(own_series, GEO)),
            lambda: inherit_series(
                union_tagged(inheritable, "indicator"), list(inheritable), areas
            ),
        ],
    )
    inherited_series = [
        inherited.where(col("indicator") == spec.name).select(
            "geo", "date", col("value").alias(spec.column)
        )
        for spec in INHERITED_INDICATORS
    ]
    return align_inner([statistics, *inherited_series], GEO)


def roll_up_unemployment(unemployment: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the population-weighted rate of each ancestor's leaf areas, alongside the ancestor's own rate."""
    edges = areas.where(isnotnull("parent_geo")).selectExpr(
        "geo AS node", "parent_geo AS target"
    )
    rates, ancestors = run_concurrently(
        areas.sparkSession,
        [
            lambda: materialize(
                unemployment.withColumnRenamed(UNEMPLOYMENT.column, "rate")
            ),
            lambda: leaf_ancestors(edges),
        ],
    )
    weights = ancestors.selectExpr("node AS geo", "target AS ancestor").join(
        areas.where("population > 0").select("geo", "population"), "geo"
    )
    rolled_up = (
        rates.join(weights, "geo")
        .groupBy(col("ancestor").alias("geo"), "date")
        .agg(
            count("*").alias("n_leaves"),
            F.sum("population").alias("population"),
            (F.sum(col("rate") * col("population")) / F.sum("population")).alias(
                "rolled_rate_pct"
            ),
        )
    )
    return join_derived(
        rolled_up,
        rates.withColumnRenamed("rate", "own_rate_pct"),
        ["own_rate_pct"],
        GEO,
        "left",
    )
