"""Decode and validate landed downloads, and extract records from the usable ones.

Each payload is decoded once, in the task that scans it, and is never shuffled. Its records are emitted only after
the whole file decodes successfully, and carry the file's validation result. A corrupt file therefore never fails
a job or produces partial output.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from barograph.definitions import (
    CONFIDENCE_CODES,
    HISTORY_START,
    LABOUR_LABELS,
    REAL_OUTPUT_PHRASES,
    SEASONALLY_ADJUSTED,
    SEX_ALIASES,
)
from barograph.functions.parsing import parse_date, parse_month, safe_numeric
from barograph.functions.text import strip
from barograph.operators.joins import Lookup
from barograph.operators.reshape import union_all
from barograph.operators.schema import require_columns, select_parsed
from barograph.operators.selection import drop_missing, filter_since
from barograph.runtime import materialize_table, ensure_min_parallelism
from barograph.sources.layouts import (
    CODE_HEADERS,
    CUBE_LABEL_HEADERS,
    SEASONAL_HEADERS,
    SECTIONED_DATASETS,
    YIELD_HEADERS,
    check_layout,
    with_seasonal_column,
)
from barograph.sources.payloads import (
    decode_payloads,
    explode_records,
    payload_kind,
    header_position,
    select_cells,
)

# Identifies a processed download: its id and a hash of its geo, dataset and payload.
SEEN_SCHEMA = "file_id bigint, content_key bigint"
_IDENTITY_COLUMNS = ["file_id", "content_key"]

COLLIDING_ID = "colliding_id"

# Maps each dataset to its raw table name, time column and value column.
_SOURCE_TABLES = {
    "cpi": ("cpi_cube", "ref_date", "obs_value"),
    "labour": ("labour_cube", "ref_date", "obs_value"),
    "gdp": ("gdp_cube", "ref_date", "obs_value"),
    "confidence": ("sdmx_obs", "time_period", "obs_value"),
    "policy": ("policy_daily", "obs_date", "static_atable_v39079"),
    "yields": ("yields_daily", "obs_date", "yld_10y"),
    "volatility": ("volatility_daily", "obs_date", "vix"),
}

# Defaults for optional columns missing from a download, chosen to pass the indicators' filters.
_DEFAULT_LABELS = {
    "age_group": LABOUR_LABELS["age_group"].preferred[0],
    "estimates": REAL_OUTPUT_PHRASES["estimates"],
    **CONFIDENCE_CODES,
}


class DecodedDownloads(NamedTuple):
    """Validation results and decoded records for a set of downloads.

    ``verdicts`` has one validation result per download. ``chunks`` holds the record chunks of the readable
    downloads, each with its file's validation result.
    """

    verdicts: DataFrame
    chunks: DataFrame


def _resolve_duplicate_ids(df: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Deduplicate redelivered downloads, and reject downloads that share an id but differ in content."""
    new_keys = df.where("first_record_no IS NULL").select(
        *_IDENTITY_COLUMNS, lit(True).alias("is_new")
    )
    keys_by_id = (
        new_keys
        if seen is None
        else union_all([new_keys, seen.select(*_IDENTITY_COLUMNS)])
    ).groupBy("file_id")
    id_flags = keys_by_id.agg(
        (bool_or("is_new") & (count("*") > 1)).alias("is_shared"),
        (F.min("content_key") < F.max("content_key")).alias("collides"),
    )
    if id_flags.where("is_shared").isEmpty():
        return df
    duplicate_ids = Lookup(id_flags.where("is_shared").drop("is_shared"), ["file_id"])
    deduplicated = duplicate_ids.join(df, spread_by=["first_record_no"]).dropDuplicates(
        [*_IDENTITY_COLUMNS, "first_record_no"]
    )
    reason = when(col("collides"), COLLIDING_ID).otherwise(col("reason"))
    validated = deduplicated.withColumns(
        {"reason": reason, "is_usable": reason.isNull()}
    ).drop("collides")
    return union_all(
        [duplicate_ids.join(df, "left_anti", ["first_record_no"]), validated]
    )


def decode_downloads(
    files: DataFrame, seen: DataFrame | None = None, with_records: bool = True
) -> DecodedDownloads:
    """Decode and validate downloads, reporting each one's payload kind, decode outcome, header and usability.

    Downloads already in ``seen``, which follows ``SEEN_SCHEMA``, are skipped. A download that shares its id with
    a different download, new or seen, is rejected with reason ``colliding_id``.
    """

    def decode_and_validate(df: DataFrame) -> DataFrame:
        decoded = decode_payloads(
            df, SEASONALLY_ADJUSTED, SEASONAL_HEADERS, with_records
        )
        return check_layout(with_seasonal_column(decoded))

    classified = ensure_min_parallelism(files, "file_id").withColumns(
        {
            "content_key": xxhash64("geo", "dataset", "payload"),
            "payload_kind": payload_kind(),
            "is_sectioned": col("dataset").isin(*SECTIONED_DATASETS),
        }
    )
    if seen is None:
        decoded = decode_and_validate(classified)
    else:
        new_keys = classified.select(*_IDENTITY_COLUMNS).join(
            seen, _IDENTITY_COLUMNS, "left_anti"
        )
        decoded = Lookup(new_keys, _IDENTITY_COLUMNS).restrict(
            classified, decode_and_validate
        )
    deduplicated = _resolve_duplicate_ids(materialize_table(decoded), seen)
    is_chunk = isnotnull("first_record_no")
    return DecodedDownloads(
        deduplicated.where(~is_chunk).drop("first_record_no", "records"),
        deduplicated.where(is_chunk),
    )


def inspect_downloads(files: DataFrame) -> DataFrame:
    """Return only the validation results from ``decode_downloads``."""
    return decode_downloads(files, with_records=False).verdicts


def rejected_files(validation_results: DataFrame) -> DataFrame:
    """Return a quarantine record for each rejected download, with its ``reason`` and required and actual columns."""
    detail_columns = [
        "file_id",
        "geo",
        "dataset",
        "source_url",
        "fetched_at",
        "reason",
        "needed_columns",
    ]
    return validation_results.where(isnotnull("reason")).select(
        *detail_columns, col("header").alias("present_columns")
    )


def select_latest_usable(validation_results: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the latest usable download per geo and dataset, breaking ties by highest id."""
    latest_file_id = F.max(struct("fetched_at", "file_id"))["file_id"].alias("file_id")
    return (
        validation_results.where("is_usable")
        .groupBy("geo", "dataset")
        .agg(latest_file_id)
    )


def _label_positions() -> dict[str, Column]:
    sex_header = get(array_intersect(lit(list(SEX_ALIASES)), "header"), 0)
    return {
        name: header_position(sex_header if name == "sex" else header)
        for name, header in CUBE_LABEL_HEADERS.items()
    }


def _code_positions() -> dict[str, Column]:
    return {code: header_position(header) for code, header in CODE_HEADERS.items()}


def cube_records(
    chunks: DataFrame, labels: Sequence[str] = tuple(CUBE_LABEL_HEADERS)
) -> DataFrame:
    """Parse price, labour and GDP downloads into records with standard column names and typed date and value."""
    headers = {"geo": "GEO", "vector": "VECTOR", "date": "REF_DATE", "value": "VALUE"}
    positions = {name: header_position(header) for name, header in headers.items()}
    positions |= {
        name: position
        for name, position in _label_positions().items()
        if name in labels
    }
    raw_records = select_cells(chunks, ["file_id", "dataset"], positions)
    parsed_records = raw_records.withColumns(
        {"date": parse_month("date"), "value": safe_numeric("value")}
    )
    return parsed_records.select("file_id", "record_no", "dataset", *positions)


def sdmx_records(chunks: DataFrame) -> DataFrame:
    """Parse SDMX downloads into records. A file with no ``REF_AREA`` column defaults to the geo it was fetched for."""
    positions = {
        "ref_area": header_position("REF_AREA"),
        "time_period": header_position(col("time_column")),
        "value": header_position(col("value_column")),
        **_code_positions(),
    }
    with_default_geo = chunks.withColumn(
        "implied_geo", when(positions["ref_area"] < 0, col("geo"))
    )
    return select_cells(with_default_geo, ["file_id", "implied_geo"], positions).select(
        "file_id",
        "record_no",
        coalesce("implied_geo", "ref_area").alias("geo"),
        *CODE_HEADERS,
        strip("time_period").alias("time_period"),
        parse_month("time_period").alias("date"),
        safe_numeric("value").alias("value"),
    )


def positional_records(chunks: DataFrame) -> DataFrame:
    """Parse two-column volatility downloads by column position, ignoring header names."""
    raw_records = select_cells(
        chunks, ["file_id", "geo"], {"date": lit(0), "vix": lit(1)}
    )
    parsed_records = raw_records.withColumns(
        {"date": parse_date("date"), "vix": safe_numeric("vix")}
    )
    return parsed_records.select("file_id", "record_no", "geo", "date", "vix")


def parse_dated_records(chunks: DataFrame) -> DataFrame:
    """Parse wide-format downloads (one column per series) into ``date_text``, ``date``, ``cells`` and ``series``.

    ``series`` lists the ``series_id`` and ``position`` of each non-date column. If a column name is duplicated,
    only its first occurrence is used.
    """
    series_ids = array_remove(array_distinct("header"), "date")
    series = transform(
        series_ids,
        lambda name: struct(
            name.alias("series_id"), header_position(name).alias("position")
        ),
    )
    records = explode_records(
        chunks.withColumns({"series": series, "date_at": header_position("date")})
    )
    with_date_text = records.withColumn("date_text", get("cells", "date_at"))
    passthrough_columns = [
        "file_id",
        "record_no",
        "geo",
        "date_text",
        "cells",
        "series",
    ]
    return select_parsed(
        with_date_text, *passthrough_columns, date=parse_date("date_text")
    )


def unpivot_quotes(records: DataFrame, start: date | None = HISTORY_START) -> DataFrame:
    """Unpivot ``parse_dated_records`` output to one row per record and series, for valid dates from ``start`` on."""
    quotes = filter_since(drop_missing(records, ["date"]), start).select(
        "*", inline("series")
    )
    value = safe_numeric(get("cells", "position"))
    return quotes.select(
        "file_id", "record_no", "series_id", "geo", "date", value.alias("value")
    )


def extract_source_records(
    chunks: DataFrame, area_codes: DataFrame | None = None
) -> DataFrame:
    """Extract the records matching each download's geo, as strings with standard column names.

    The time and value fields become ``time_text`` and ``value_text``, and a labour file's detected seasonal
    column becomes ``seasonal_adjustment``. Missing optional columns default to a label that passes their filter.
    ``area_codes`` maps ``geo`` to ``area_code`` for geos that SDMX files identify by code rather than by name.
    """
    if area_codes is None:
        chunks = chunks.withColumn("codes", array().cast("array<string>"))
    else:
        codes_by_geo = (
            require_columns(area_codes, ["area_code", "geo"])
            .groupBy("geo")
            .agg(collect_set("area_code"))
        )
        chunks = Lookup(codes_by_geo.toDF("geo", "codes"), ["geo"]).join(
            chunks, "left", ["file_id", "first_record_no"]
        )
    is_positional = col("dataset") == "volatility"
    is_labour = col("dataset") == "labour"
    label_positions = _label_positions()
    seasonal_position = when(
        is_labour, header_position(col("seasonal_column"))
    ).otherwise(label_positions["seasonal_adjustment"])
    area_positions = {
        "stated_geo": header_position("GEO"),
        "stated_area": header_position("REF_AREA"),
    }
    positions = {
        "time_text": when(is_positional, 0).otherwise(
            header_position(col("time_column"))
        ),
        "value_text": when(is_positional, 1).otherwise(
            header_position(col("value_column"))
        ),
        "yld_2y": header_position(YIELD_HEADERS["yld_2y"]),
        **(label_positions | {"seasonal_adjustment": seasonal_position}),
        **_code_positions(),
        **area_positions,
    }
    defaults = {
        name: lit(label) for name, label in _DEFAULT_LABELS.items()
    } | dict.fromkeys(area_positions, col("geo"))
    defaults_struct = struct(
        *(
            when(positions[name] < 0, value).alias(name)
            for name, value in defaults.items()
        )
    )
    raw_records = select_cells(
        chunks.withColumn("assumed", defaults_struct),
        ["geo", "dataset", "codes", "assumed"],
        positions,
    )
    with_defaults = raw_records.withColumns(
        {name: coalesce(f"assumed.{name}", name) for name in defaults}
    )
    matching_records = with_defaults.where(
        "stated_geo = geo AND (stated_area = geo OR array_contains(codes, stated_area))"
    )
    return matching_records.drop("codes", "assumed", "record_no", *area_positions)


def build_source_tables(
    decoded: DecodedDownloads, area_codes: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the seven raw tables, keyed by name, from each geo's latest usable downloads."""
    latest_file_ids = Lookup(
        select_latest_usable(decoded.verdicts).select("file_id"), ["file_id"]
    )
    chunks = latest_file_ids.join(decoded.chunks, "left_semi", ["first_record_no"])
    records = materialize_table(
        extract_source_records(chunks, area_codes), partition_by=["dataset"]
    )
    return {
        table: records.where(col("dataset") == dataset).withColumnsRenamed(
            {"time_text": time_column, "value_text": value_column}
        )
        for dataset, (table, time_column, value_column) in _SOURCE_TABLES.items()
    }
