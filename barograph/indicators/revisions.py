"""Resolve the latest revisions, apply them to the cubes and rebuild the index's cube indicators.

An observation's latest revision is the one with the greatest ``released_at``, with ties broken by the highest
``revision_id``. Arrival order and duplicate deliveries do not affect the result.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    date_format,
    lead,
    lit,
    row_number,
    when,
)

from barograph.definitions import SEASONALLY_ADJUSTED
from barograph.functions.parsing import parse_month, safe_numeric
from barograph.indicators.catalog import (
    GDP_GROWTH,
    INFLATION,
    UNEMPLOYMENT,
    Indicator,
    get_indicator_options,
)
from barograph.indicators.labour import find_seasonal_column, filter_unemployment_rates
from barograph.indicators.observations import SERIES_KEY
from barograph.operators.folding import MergeSpec
from barograph.operators.reshape import union_all
from barograph.operators.schema import require_columns, select_parsed
from barograph.operators.selection import drop_missing
from barograph.runtime import materialize, run_concurrently

OBSERVATION_KEY = ("cube_name", "geo", "vector_id", "date")

# Keeps the latest row per observation. Any revision supersedes the original row, which has no ``released_at``.
LATEST_REVISION_AGGREGATION = MergeSpec(
    OBSERVATION_KEY, latest=["released_at", "revision_id", "is_deleted", "value"]
)

# Maps each cube name to the indicator built from it.
REVISABLE_INDICATORS = {"cpi": INFLATION, "labour": UNEMPLOYMENT, "gdp": GDP_GROWTH}

# Row-level cube columns, as opposed to series-level metadata.
_ROW_COLUMNS = ("ref_date", "obs_value", "obs_status")

_SEASONAL_SAMPLE_SIZE = 1000


def parse_revisions(revisions_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse revisions, dropping those without a valid month. ``value`` is null if deleted or unparseable."""
    passthrough_cols = ["revision_id", "released_at", "is_deleted", *extra_cols]
    require_columns(
        revisions_df,
        ["cube_name", *SERIES_KEY, "ref_date", "obs_value", *passthrough_cols],
    )
    parsed_df = revisions_df.withColumns(
        {
            "date": parse_month("ref_date"),
            "value": when(~col("is_deleted"), safe_numeric("obs_value")),
        }
    )
    return drop_missing(parsed_df, ["date"]).select(
        *OBSERVATION_KEY, *passthrough_cols, "value"
    )


def find_invalid_date_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return raw revisions with a missing or invalid month, tagged with a rejection ``reason``."""
    return revisions_df.where(parse_month("ref_date").isNull()).withColumn(
        "reason", lit("bad_month")
    )


def build_vintage_history(
    observations_df: DataFrame, revisions_df: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of each observation, with each version valid from its release until the next.

    The original version has a null ``valid_from``. The window runs only over releases; the much larger
    observations table is joined to them once.
    """
    release_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("released_at")
    deduplicate_releases = replace(
        LATEST_REVISION_AGGREGATION,
        keys=[*OBSERVATION_KEY, "released_at"],
        latest=LATEST_REVISION_AGGREGATION.latest[1:],
    )
    releases_df = deduplicate_releases(parse_revisions(revisions_df)).withColumns(
        {
            "release_no": row_number().over(release_window),
            "superseded_at": lead("released_at").over(release_window),
        }
    )
    originals_df = observations_df.select(
        *OBSERVATION_KEY, col("value").alias("original")
    )
    versions_expr = """stack(
        2,
        if(original IS NOT NULL AND coalesce(release_no, 1) = 1, 1, NULL), original, NULL, released_at,
        release_no + int(original IS NOT NULL), value, released_at, superseded_at
    ) AS (version_no, value, valid_from, valid_to)"""
    joined_df = originals_df.join(releases_df, list(OBSERVATION_KEY), "full")
    return drop_missing(
        joined_df.selectExpr(*OBSERVATION_KEY, versions_expr), ["version_no"]
    )


def apply_cube_revisions(cube: DataFrame, latest_revisions_df: DataFrame) -> DataFrame:
    """Apply the latest revisions to a raw cube as upserts and deletes.

    Each revision removes the existing rows for its series and month. Unless it is a delete, it inserts one row
    per distinct label combination of that series, so a revision to an unknown series inserts nothing.

    Only rows in revised months are shuffled for the join. The calendar bounds the number of those months,
    so they are safe to broadcast.
    """
    join_keys = [*SERIES_KEY, "date"]
    parsed_df = select_parsed(cube.drop("date"), "*", date=parse_month("ref_date"))
    revised_months_df = broadcast(latest_revisions_df.select("date").distinct())
    candidates_df = parsed_df.join(revised_months_df, "date", "left_semi")
    unmatched_df = candidates_df.join(
        latest_revisions_df.select(*join_keys).hint("merge"), join_keys, "left_anti"
    )
    unchanged_df = union_all(
        [parsed_df.join(revised_months_df, "date", "left_anti"), unmatched_df]
    ).drop("date")
    upserts_df = latest_revisions_df.where("NOT is_deleted").select(
        *SERIES_KEY,
        date_format("date", "yyyy-MM").alias("ref_date"),
        col("value").cast("string").alias("obs_value")
    )
    return union_all(
        [
            unchanged_df,
            upserts_df.join(cube.drop(*_ROW_COLUMNS).distinct(), list(SERIES_KEY)),
        ]
    )


def get_candidate_rows(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the raw rows whose labels qualify for an indicator, keyed by cube name. Revisions never change labels."""
    return {
        name: (
            filter_unemployment_rates(sources[indicator.table])
            if indicator is UNEMPLOYMENT
            else indicator.select(sources[indicator.table]).candidates
        )
        for name, indicator in REVISABLE_INDICATORS.items()
    }


def build_revised_indicators(
    candidates: Mapping[str, DataFrame],
    latest_revisions_df: DataFrame,
    seasonal_column: str,
) -> list[DataFrame]:
    """Rebuild the three cube indicators with the latest revisions, recomputing label selection and growth rates.

    ``seasonal_column`` depends on the full labour cube, so it cannot be detected from ``candidates``.
    """
    options = {UNEMPLOYMENT.name: {"seasonal_column": seasonal_column}}

    def rebuild_indicator(cube_name: str, indicator: Indicator) -> DataFrame:
        revised_df = apply_cube_revisions(
            candidates[cube_name],
            latest_revisions_df.where(col("cube_name") == cube_name),
        )
        return materialize(
            indicator.build(revised_df, **get_indicator_options(indicator, options))
        )

    return run_concurrently(
        latest_revisions_df.sparkSession,
        (partial(rebuild_indicator, *pair) for pair in REVISABLE_INDICATORS.items()),
    )


def sample_seasonal_observations(cube: DataFrame) -> DataFrame:
    """Sample observations of the original labour cube that have the seasonal label in its ``seasonal_column``.

    Revisions can remove the label from a column but never add it to another. As long as one sampled observation
    has not been deleted, the detected column remains valid and the cube does not need to be rescanned.
    """
    seasonal_column = find_seasonal_column(cube)
    sample_df = cube.where(col(seasonal_column).contains(SEASONALLY_ADJUSTED)).limit(
        _SEASONAL_SAMPLE_SIZE
    )
    derived_cols = {
        "cube_name": lit("labour"),
        "date": parse_month("ref_date"),
        "seasonal_column": lit(seasonal_column),
    }
    return sample_df.withColumns(derived_cols).select(
        *OBSERVATION_KEY, "seasonal_column"
    )


def confirm_seasonal_column(
    sample_df: DataFrame, revisions_df: DataFrame
) -> str | None:
    """Return the original seasonal column, or ``None`` if the parsed revisions delete every sampled observation."""
    remaining_row = sample_df.join(
        revisions_df.where("is_deleted"), list(OBSERVATION_KEY), "left_anti"
    ).first()
    return remaining_row and remaining_row.seasonal_column


def find_revised_seasonal_column(
    cube: DataFrame, latest_revisions_df: DataFrame
) -> str:
    """Detect the seasonal column of the full labour cube after applying the latest revisions."""
    return find_seasonal_column(
        apply_cube_revisions(cube, latest_revisions_df.where("cube_name = 'labour'"))
    )
