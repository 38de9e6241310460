"""Extract consumer confidence per geo from an SDMX table of mixed measures and frequencies."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from barograph.definitions import (
    CONFIDENCE_CODES,
    HISTORY_START,
    SDMX_TIME_ALIASES,
    SDMX_VALUE_ALIASES,
)
from barograph.indicators.observations import SeriesSelection
from barograph.operators.joins import Lookup
from barograph.operators.schema import require_columns, resolve_column
from barograph.operators.selection import filter_optional, filter_since


def normalise_geo_column(table: DataFrame) -> DataFrame:
    """Normalise a source table's area column name (``ref_area`` in SDMX) to ``geo``."""
    return resolve_column(table, ("geo", "ref_area"), "geo")


def normalise_sdmx_columns(table: DataFrame) -> DataFrame:
    """Resolve SDMX column aliases to ``geo``, ``time_period`` and ``obs_value``."""
    with_time_period = resolve_column(
        normalise_geo_column(table), SDMX_TIME_ALIASES, "time_period"
    )
    return resolve_column(with_time_period, SDMX_VALUE_ALIASES, "obs_value")


def select_confidence(
    table: DataFrame,
    codes: Mapping[str, str] = CONFIDENCE_CODES,
    start: date | None = HISTORY_START,
) -> SeriesSelection:
    """Select the monthly observations that match ``codes``. Filters on missing columns are skipped."""
    filtered = filter_optional(normalise_sdmx_columns(table), equals=codes)
    return SeriesSelection(
        filtered.withColumn("ref_date", filtered["time_period"]),
        choose=partial(filter_since, start=start),
    )


def map_area_codes(
    table: DataFrame, area_codes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Map SDMX area codes to geos, emitting each row once per ``geo`` that matches its ``area_code``.

    Rows with unmatched codes are dropped. The second DataFrame lists those codes with their ``n_rows``.
    """
    mapping_df = (
        require_columns(area_codes, ["area_code", "geo"])
        .select("area_code", "geo")
        .dropna()
        .distinct()
    )
    lookup = Lookup(mapping_df, ["area_code"])
    observations = resolve_column(table, ("ref_area", "geo"), "area_code").drop("geo")
    row_counts = (
        observations.groupBy("area_code").count().withColumnRenamed("count", "n_rows")
    )
    return lookup.join(observations), lookup.join(row_counts, "left_anti")
