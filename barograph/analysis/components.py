"""Index component analysis: moments, pairwise correlations and alternative index definitions."""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, lit, pandas_udf, when

from barograph.definitions import (
    FINANCIAL_INDEX_NAME,
    MACRO_INDEX_NAME,
    OVERALL_INDEX_NAME,
    STRESS_INDEX,
)
from barograph.functions.arithmetic import round_score, apply_sign
from barograph.indicators.catalog import PANEL_COLUMNS
from barograph.indicators.observations import GEO
from barograph.indicators.scoring import combine_z_scores, add_signed_components
from barograph.operators.correlation import pearson_corr
from barograph.operators.joins import Lookup, attach_columns
from barograph.operators.ranking import approx_quantiles
from barograph.operators.reshape import unpivot_long
from barograph.operators.schema import project_rename
from barograph.operators.timeseries import column_moments, zscore
from barograph.runtime import materialize

_UNKNOWN_INDICATOR = "unknown_indicator"


def compute_component_moments(panel: DataFrame) -> DataFrame:
    """Compute each signed component's mean and standard deviation. A constant component makes the index null."""
    component_names = [component.name for component in STRESS_INDEX.components]
    return column_moments(
        add_signed_components(panel), component_names, GEO, "component"
    )


def compute_pairwise_correlations(panel: DataFrame) -> DataFrame:
    """Correlate all 21 pairs of panel columns per geo, without applying stress signs."""
    pairs = ", ".join(
        f"'{a}', '{b}', {a}, {b}" for a, b in combinations(sorted(PANEL_COLUMNS), 2)
    )
    n_pairs = len(PANEL_COLUMNS) * (len(PANEL_COLUMNS) - 1) // 2
    stacked = panel.selectExpr(
        "geo", f"stack({n_pairs}, {pairs}) AS (indicator_a, indicator_b, a, b)"
    )
    return pearson_corr(stacked, "a", "b", ["geo", "indicator_a", "indicator_b"])


def score_variants(panel: DataFrame, specs: DataFrame) -> DataFrame:
    """Score every panel row under each index definition in ``specs``, which has one row per group member.

    A group's score is the mean of its members' non-null z-scores; unknown indicators always have a null
    z-score. The index is the weighted sum of the group scores, or null if any group score is null.
    """
    is_known = col("indicator_name").isin(*PANEL_COLUMNS)
    z_column = when(is_known, concat(lit("z_"), "indicator_name")).otherwise(
        _UNKNOWN_INDICATOR
    )
    member_lookup = Lookup(specs.withColumn("series", z_column), ["series"])

    z_scores = zscore(panel, PANEL_COLUMNS, GEO).withColumn(
        _UNKNOWN_INDICATOR, lit(None).cast("double")
    )
    unpivoted = unpivot_long(
        z_scores,
        ["geo", "date"],
        [*(f"z_{name}" for name in PANEL_COLUMNS), _UNKNOWN_INDICATOR],
    )
    group_scores = (
        member_lookup.join(unpivoted, spread_by=["geo"])
        .groupBy("spec_name", "geo", "date", "group_name", "group_weight")
        .agg(
            avg(col("direction") * col("value")).alias("score"),
            count("value").alias("n_members"),
        )
    )
    index_value = when(
        count("score") == count("*"), F.sum(col("group_weight") * col("score"))
    )
    return group_scores.groupBy("spec_name", "geo", "date").agg(
        index_value.alias("index_value"), F.sum("n_members").alias("n_members")
    )


def build_percentile_index(panel: DataFrame, n_quantiles: int = 1000) -> DataFrame:
    """Build an index from each component's percentile rank across all geos and months.

    Rows are ranked against ``n_quantiles`` approximate quantiles from one sketch per component, which
    avoids a global sort. The percentile error is at most slightly above ``1 / n_quantiles``.
    """
    signed_cols = {
        component.z_column: round_score(apply_sign(component.column, component.sign))
        for component in STRESS_INDEX.components
    }
    signed_panel = materialize(attach_columns(panel, ["geo", "date"], signed_cols))
    probabilities = (step / n_quantiles for step in range(1, n_quantiles + 1))
    quantiles_df = approx_quantiles(
        unpivot_long(signed_panel, [], list(signed_cols)), ["series"], probabilities
    )
    quantiles = dict(quantiles_df.select("series", "quantiles").collect())

    def percentile_rank(name: str, boundaries: np.ndarray) -> Column:
        @pandas_udf("double")
        def approx_cdf(values: pd.Series) -> pd.Series:
            return pd.Series(
                np.searchsorted(boundaries, values, side="right") / n_quantiles
            )

        return approx_cdf(name)

    percentiles = signed_panel.withColumns(
        {
            name: percentile_rank(name, np.array(quantiles.get(name, [])))
            for name in signed_cols
        }
    )
    renames = {
        MACRO_INDEX_NAME: "macro_percentile",
        FINANCIAL_INDEX_NAME: "financial_percentile",
        OVERALL_INDEX_NAME: "overall_percentile",
    }
    return project_rename(
        combine_z_scores(percentiles), {"geo": "geo", "date": "date", **renames}
    )
