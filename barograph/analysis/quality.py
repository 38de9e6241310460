"""Data quality reports that profile the sources and identify data excluded from the panel."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    format_string,
    inline,
    isnotnull,
    lead,
    lit,
    min_by,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_element_at,
    when,
    xxhash64,
    year,
)

from barograph.definitions import CONFIDENCE_CODES
from barograph.functions.months import month_date, month_number
from barograph.functions.parsing import (
    parse_date,
    parse_month,
    period_form,
    safe_numeric,
)
from barograph.functions.text import normalize_text, strip
from barograph.indicators.catalog import INDICATORS, MACRO_INDICATORS
from barograph.indicators.confidence import normalise_sdmx_columns, normalise_geo_column
from barograph.indicators.observations import GEO, get_valid_cube_rows
from barograph.operators.joins import align_outer
from barograph.operators.reshape import (
    repartition_by_entity,
    union_all,
    union_tagged,
    unpivot_long,
)
from barograph.operators.schema import find_dropped_keys, require_columns, select_parsed
from barograph.operators.selection import drop_missing
from barograph.sources.tables import FEED_SERIES

CUBE_DIMENSIONS = {
    "cpi": ("product", "uom"),
    "labour": ("characteristic", "sex", "age_group", "statistic", "data_type", "uom"),
    "gdp": ("naics", "seasonal_adjustment", "prices", "estimates"),
}

_MONTHS_PER_MASK = 62
_SKETCH_BITS = 14
_SKETCH_LANES = 128


def indicator_findings(
    geos: DataFrame, levels: DataFrame, series: DataFrame
) -> DataFrame:
    """Report data quality issues for one indicator: ``geos`` with no output rows, and duplicate months."""
    empty_geos = find_dropped_keys(geos, series, GEO).selectExpr(
        "geo",
        "'empty_selection' AS finding",
        "CAST(NULL AS date) AS date",
        "CAST(NULL AS bigint) AS n_rows",
    )
    if "n_rows" not in levels.columns:
        return empty_geos
    duplicates = levels.where("n_rows > 1").selectExpr(
        "geo", "'repeated_month' AS finding", "date", "n_rows"
    )
    return union_all([empty_geos, duplicates])


def _audit_table(
    table: DataFrame, date_col: Column, value_cols: Sequence[str]
) -> DataFrame:
    def classify_value(name: str) -> Column:
        is_empty = coalesce(strip(name), lit("")) == ""
        return (
            when(safe_numeric(name).isNotNull(), "valid")
            .when(is_empty, "empty")
            .otherwise("unparseable")
        )

    def count_by_status(name: str) -> Column:
        status_counts = (
            f"count_if(is_dated AND {name} = '{status}') AS n_{status}"
            for status in ("empty", "unparseable", "valid")
        )
        totals = [
            f"'{name}' AS value_column",
            "count(*) AS n_rows",
            "count_if(NOT is_dated) AS n_bad_date",
        ]
        return expr(f"struct({', '.join([*totals, *status_counts])})")

    classified = select_parsed(
        table,
        "geo",
        is_dated=date_col.isNotNull(),
        **{name: classify_value(name) for name in value_cols},
    )
    return (
        classified.groupBy("geo")
        .agg(array(*map(count_by_status, value_cols)).alias("counts"))
        .select("geo", inline("counts"))
    )


def audit_values(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows with invalid dates and with empty, unparseable or valid values, per table, value column and geo."""

    def audit_source(name: str, table: DataFrame) -> DataFrame:
        if name in FEED_SERIES:
            return _audit_table(table, parse_date("obs_date"), FEED_SERIES[name])
        if name == "sdmx_obs":
            return _audit_table(
                normalise_sdmx_columns(table), parse_month("time_period"), ["obs_value"]
            )
        return _audit_table(table, parse_month("ref_date"), ["obs_value"])

    audits = union_tagged(
        {name: audit_source(name, table) for name, table in sources.items()},
        "source_table",
    )
    return audits.select("source_table", "value_column", "geo", *audits.columns[3:])


def find_missing_series(
    sources: Mapping[str, DataFrame], indicators: Mapping[str, DataFrame]
) -> DataFrame:
    """Find empty indicators for each geo present in any source, and report whether their source had rows."""
    source_counts = {
        spec.name: normalise_geo_column(sources[spec.table]).groupBy("geo").count()
        for spec in INDICATORS
    }
    output_geos = {
        name: series.select("geo", lit(True).alias("is_built")).distinct()
        for name, series in indicators.items()
    }
    availability = union_all(
        [
            union_tagged(source_counts, "indicator"),
            union_tagged(output_geos, "indicator"),
        ]
    )
    per_geo = availability.groupBy("geo").agg(
        expr(
            "map_from_entries(collect_list(struct(indicator, count)) FILTER (WHERE count > 0))"
        ).alias("supplied"),
        expr("collect_list(indicator) FILTER (WHERE is_built)").alias("built"),
    )
    missing = per_geo.withColumn(
        "indicator", explode(array_except(lit(list(indicators)), "built"))
    )
    n_rows = coalesce(try_element_at("supplied", "indicator"), lit(0))
    reason = when(n_rows == 0, "no_source_rows").otherwise("nothing_selected")
    return missing.select(
        "geo", "indicator", reason.alias("reason"), n_rows.alias("n_source_rows")
    )


def find_duplicate_months(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate months in the selected monthly series, with the count and range of their values."""
    duplicates = union_tagged(
        {
            spec.name: spec.select(sources[spec.table]).repeats()
            for spec in MACRO_INDICATORS
        },
        "indicator",
    )
    return duplicates.groupBy("indicator", "geo", "date").agg(
        count("*").alias("n_rows"),
        count_distinct("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def find_series_gaps(cubes: Mapping[str, DataFrame]) -> DataFrame:
    """Find runs of missing months between observations in each cube series.

    Observed months are packed into bitmasks before the shuffle. Only months at the start or end
    of a run are unpacked back into rows.
    """
    series_keys = ["cube_name", "geo", "vector_id"]
    bitmasks = (
        get_valid_cube_rows(cubes)
        .withColumn("month", month_number("date"))
        .withColumn("bit", col("month") % _MONTHS_PER_MASK)
        .groupBy(*series_keys, expr("month - bit").alias("origin"))
        .agg(expr("bit_or(shiftleft(1L, bit))").alias("had"))
    )
    run_boundaries = (
        repartition_by_entity(bitmasks, series_keys)
        .withColumn("bit", explode(sequence(lit(0), lit(_MONTHS_PER_MASK - 1))))
        .where("bit_get(had & ~(shiftleft(had, 1) & shiftright(had, 1)), bit) = 1")
        .selectExpr(
            *series_keys,
            "origin + bit AS month",
            "bit_get(had, bit + 1) = 0 AS may_end_run",
        )
        .withColumn(
            "next_month",
            lead("month").over(Window.partitionBy(*series_keys).orderBy("month")),
        )
    )
    return run_boundaries.where("may_end_run AND next_month > month + 1").select(
        *series_keys,
        month_date(col("month") + 1).alias("gap_start"),
        month_date(col("next_month") - 1).alias("gap_end"),
        expr("next_month - month - 1").alias("n_months"),
    )


def compute_coverage(indicators: Mapping[str, DataFrame]) -> DataFrame:
    """Per geo and indicator, count observed months, panel months and months where only that indicator is missing."""
    months = align_outer(
        [series.select("geo", "date") for series in indicators.values()], GEO
    )
    has_month = expr("bit_get(present, bit) = 1")
    n_present = bit_count("present")
    return (
        months.select("*", posexplode(lit(list(indicators))).alias("bit", "indicator"))
        .groupBy("geo", "indicator")
        .agg(
            count_if(has_month).alias("n_months"),
            F.min(when(has_month, col("date"))).alias("first_date"),
            F.max(when(has_month, col("date"))).alias("last_date"),
            count_if(n_present == len(indicators)).alias("n_in_panel"),
            count_if(~has_month & (n_present == len(indicators) - 1)).alias(
                "n_sole_missing"
            ),
        )
    )


def build_label_catalog(cubes: Mapping[str, DataFrame]) -> DataFrame:
    """List the normalised labels of each cube dimension, with row, geo and spelling counts."""

    def count_spellings(name: str, cube: DataFrame) -> DataFrame:
        dimensions = CUBE_DIMENSIONS[name]
        combinations = (
            require_columns(cube, ["geo", *dimensions])
            .groupBy("geo", *dimensions)
            .count()
        )
        return unpivot_long(
            combinations, ["geo", "count"], dimensions, "dimension", "spelling"
        )

    label_keys = ["cube_name", "dimension", "label"]
    spellings = union_tagged(
        {name: count_spellings(name, cube) for name, cube in cubes.items()}, "cube_name"
    )
    # Grouping sets aggregate by (label, spelling) and by (label, geo) in a single pass.
    label_counts = (
        drop_missing(spellings, ["spelling"])
        .withColumn("label", normalize_text("spelling"))
        .groupingSets(
            [[*label_keys, "spelling"], [*label_keys, "geo"]],
            *label_keys,
            "spelling",
            "geo",
        )
        .agg(F.sum("count").alias("count"))
    )
    is_spelling_row = isnotnull("spelling")
    return label_counts.groupBy(*label_keys).agg(
        F.sum(when(is_spelling_row, col("count"))).alias("n_rows"),
        count("geo").alias("n_geos"),
        count("spelling").alias("n_spellings"),
        min_by(
            "spelling", when(is_spelling_row, struct(-col("count"), "spelling"))
        ).alias("top_spelling"),
    )


def build_sdmx_series_catalog(table: DataFrame) -> DataFrame:
    """List each geo's SDMX series by dot-separated key, with counts per period format and the monthly date range."""
    series_key = array_join(array(*CONFIDENCE_CODES), ".", null_replacement="")
    valid_month = when(
        safe_numeric("obs_value").isNotNull(), parse_month("time_period")
    )
    normalised = require_columns(normalise_sdmx_columns(table), list(CONFIDENCE_CODES))
    parsed = select_parsed(
        normalised,
        "geo",
        series_key=series_key,
        form=period_form("time_period"),
        date=valid_month,
    )
    period_formats = ("monthly", "quarterly", "yearly", "daily", "other")
    return parsed.groupBy("geo", "series_key").agg(
        *(count_if(col("form") == fmt).alias(f"n_{fmt}") for fmt in period_formats),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def estimate_cube_cardinality(cubes: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct geo, series and observation counts for each cube, per year and overall (``all``).

    Totals are merged from the yearly theta sketches to avoid a second pass. Counts are exact up to
    16,384 and have a standard error of 0.8% above that, regardless of row order or duplicates.
    """
    keys_by_metric = {
        "approx_geos": ["geo"],
        "approx_series": ["geo", "vector_id"],
        "approx_observations": ["geo", "vector_id", "date"],
    }
    valid_rows = get_valid_cube_rows(cubes)
    # Salt the aggregation to merge sketches in two stages, so no task receives a sketch from every partition.
    # The result does not depend on which salt a row is assigned.
    salt = (spark_partition_id() % _SKETCH_LANES).alias("lane")
    yearly_sketches = valid_rows.groupBy(
        "cube_name", year("date").alias("year"), salt
    ).agg(
        count("*").alias("n_rows"),
        *(
            theta_sketch_agg(xxhash64(*keys), _SKETCH_BITS).alias(name)
            for name, keys in keys_by_metric.items()
        ),
    )
    period_sketches = yearly_sketches.withColumn(
        "period", explode(array(format_string("%04d", "year"), lit("all")))
    )
    return period_sketches.groupBy("cube_name", "period").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
            for name in keys_by_metric
        ),
    )
