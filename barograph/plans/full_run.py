"""End-to-end pipelines that build and write indicators, indices and chart data from raw tables or downloads."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    broadcast,
    collect_set,
    count,
    lit,
)

from barograph.definitions import STRESS_INDEX
from barograph.functions.parsing import ISO_DATE_FORMATS
from barograph.indicators import catalog
from barograph.indicators.catalog import (
    INDICATORS,
    UNEMPLOYMENT,
    VOLATILITY,
    GeoFilter,
    IndicatorOptions,
    read_sources,
)
from barograph.indicators.confidence import map_area_codes
from barograph.indicators.observations import GEO
from barograph.indicators.scoring import select_headline_indices
from barograph.operators.joins import join_derived
from barograph.operators.reshape import union_all, union_tagged
from barograph.plans.publishing import EXPORT, INDEX, PANEL, open_run, publish
from barograph.runtime import run_concurrently
from barograph.sources import downloads
from barograph.sources.landing import read_downloads
from barograph.sources.layouts import REQUIRED_HEADERS
from barograph.sources.tables import read_table, read_tables
from barograph.storage.outputs import RunFolder, write_parquet

# Default geo filter and start date for stress_index_for_selection.
_LARGE_COUNTRIES = "area_kind = 'country' AND population >= 1000000"
_RECENT_START = date(2015, 1, 1)


def stress_index_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: IndicatorOptions | None = None,
) -> DataFrame:
    """Run the full pipeline for all geos and return the saved panel left-joined to the saved indices.

    Writes the following to ``output_dir`` as CSV: the seven indicators and their data quality findings (geos with
    no rows, duplicate months), the panel, the index with its z-scores, the long-format dashboard export, the
    lead-lag table, and the recession and contribution chart data. A rerun overwrites all outputs. The indices
    are null for panel months that have no overall index.
    """
    sources = read_sources(spark, data_dir)
    run = open_run(spark, data_dir, output_dir, options)
    publish(run, sources, options)
    return join_derived(
        run.read(PANEL), run.read(INDEX), STRESS_INDEX.index_columns, GEO, "left"
    )


def resume_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: IndicatorOptions | None = None,
) -> DataFrame:
    """Resume an interrupted full run, skipping completed outputs and rebuilding partial or missing ones.

    If the sources have changed, all outputs are recomputed. Returns the row count and date range per geo
    for each saved indicator, the panel and the export.
    """
    sources = read_sources(spark, data_dir)
    run = open_run(spark, data_dir, output_dir, options, resume=True)
    publish(run, sources, options)
    output_names = [*(indicator.name for indicator in INDICATORS), PANEL, EXPORT]
    outputs_df = union_tagged(
        {name: run.read(name).select("geo", "date") for name in output_names},
        "output_name",
    )
    return outputs_df.groupBy("output_name", "geo").agg(
        count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _find_geos_without_index(
    index: DataFrame,
    coverage_df: DataFrame,
    required_inputs: Sequence[str],
    reason: str,
) -> DataFrame:
    """Return the geos in ``coverage_df`` that have no index, listing their missing inputs in ``lacking``.

    ``coverage_df`` has a row for each input available to a geo, named in the nullable ``part`` column.
    """
    missing_inputs = array_join(
        array_except(lit(list(required_inputs)), collect_set("part")), " "
    )
    unmatched_df = (
        coverage_df.groupBy("geo")
        .agg(missing_inputs.alias("lacking"))
        .join(index.select("geo").distinct(), "geo", "left_anti")
    )
    return unmatched_df.selectExpr(
        "geo", f"if(lacking = '', 'no_scored_month', '{reason}') AS reason", "lacking"
    )


def stress_index_for_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    geos: GeoFilter = None,
    start: date = _RECENT_START,
) -> DataFrame:
    """Run the full pipeline for ``geos`` from ``start`` onwards, standardising over that period.

    ``geos`` defaults to countries with a population of at least one million. Writes the full-run outputs and
    ``geos_without_index`` for the selected geos only. Returns the three indices per geo and month.
    """
    if geos is None:
        geos = read_table(spark, data_dir, "areas").where(_LARGE_COUNTRIES)
    geo_lookup = catalog.build_geo_lookup(spark, geos)
    run = RunFolder(spark, output_dir)
    options = catalog.with_default_options(
        catalog.with_start_date(None, start), INDICATORS, geos=geo_lookup
    )
    publish(run, read_sources(spark, data_dir), options)
    index_df = select_headline_indices(run.read(INDEX))
    names = [indicator.name for indicator in INDICATORS]
    coverage_df = union_all(
        [
            geo_lookup.table,
            union_tagged(
                {name: run.read(name).select("geo") for name in names}, "part"
            ),
        ]
    )
    run.save(
        "geos_without_index",
        lambda: _find_geos_without_index(index_df, coverage_df, names, "no_indicator"),
        order=[],
    )
    return index_df


def stress_index_with_shared_volatility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline with one global volatility series, built from the entire feed and shared by all geos.

    Writes the full-run outputs. Returns the indices with the monthly volatility and its per-geo z-score.
    """
    run = RunFolder(spark, output_dir)
    publish(run, read_sources(spark, data_dir), shared=[VOLATILITY])
    # The volatility series has one row per month, so it is small enough to broadcast.
    scored_df = run.read(INDEX).join(
        broadcast(run.read(VOLATILITY.name).drop("geo")), "date"
    )
    return scored_df.select(
        "geo", "date", VOLATILITY.column, "z_vix_stress", *STRESS_INDEX.index_columns
    )


def stress_index_from_provider_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    area_codes: DataFrame | None = None,
    day_forms: Sequence[str] = ISO_DATE_FORMATS,
    feeds: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run the full pipeline on provider feeds, with confidence keyed by area code and date formats from ``day_forms``.

    ``area_codes`` maps each ``area_code`` to a ``geo`` and defaults to the table of that name in ``data_dir``.
    ``feeds`` overrides source tables by name. Writes the full-run outputs and ``unmapped_codes``. Returns the
    three indices with each geo's area code, using the minimum code if there are several.
    """
    area_codes = area_codes or read_table(spark, data_dir, "area_codes")
    feeds = dict(feeds or {})
    feeds |= read_tables(
        spark,
        data_dir,
        (indicator.table for indicator in INDICATORS if indicator.table not in feeds),
    )
    feeds["sdmx_obs"], unmapped_df = map_area_codes(feeds["sdmx_obs"], area_codes)
    run = RunFolder(spark, output_dir)
    publish(
        run,
        feeds,
        catalog.with_default_options(
            None, catalog.MARKET_INDICATORS, day_forms=day_forms
        ),
    )
    run.save("unmapped_codes", lambda: unmapped_df, order=None)
    geo_codes_df = area_codes.groupBy("geo").agg(F.min("area_code").alias("area_code"))
    return (
        run.read(INDEX)
        .join(geo_codes_df, "geo")
        .select("geo", "date", "area_code", *STRESS_INDEX.index_columns)
    )


def stress_index_from_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    area_codes: DataFrame | None = None,
) -> DataFrame:
    """Run the full pipeline from raw downloads, using the latest usable file per geo and dataset.

    Writes the full-run outputs plus ``quarantined_files`` and ``geos_without_index``, both with reasons.
    Returns the three indices per geo and month. If SDMX files identify geos by code instead of by name,
    pass an ``area_code`` to ``geo`` mapping in ``area_codes``.
    """
    decoded = downloads.decode_downloads(read_downloads(spark, data_dir))
    run = RunFolder(spark, output_dir)
    sources, _ = run_concurrently(
        spark,
        [
            lambda: downloads.build_source_tables(decoded, area_codes),
            lambda: write_parquet(
                downloads.rejected_files(decoded.verdicts),
                run.path,
                "quarantined_files",
            ),
        ],
    )
    publish(
        run, sources, {UNEMPLOYMENT.name: {"seasonal_column": "seasonal_adjustment"}}
    )
    index_df = select_headline_indices(run.read(INDEX))
    coverage_df = decoded.verdicts.selectExpr(
        "geo", "if(is_usable, dataset, NULL) AS part"
    )
    run.save(
        "geos_without_index",
        lambda: _find_geos_without_index(
            index_df, coverage_df, REQUIRED_HEADERS, "no_usable_file"
        ),
        [],
    )
    return index_df
