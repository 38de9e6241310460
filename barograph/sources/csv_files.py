"""Readers for folders of plain, zipped and sectioned CSV files of any layout.

All columns are read as strings, because schema inference would turn ``2020-01`` into a timestamp. Missing-value
markers are converted to null. Unlike the download jobs, these readers fail on an unreadable file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, col, concat_ws, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from barograph.functions.parsing import NULL_MARKERS, null_if_missing
from barograph.sources.payloads import (
    decode_payloads,
    payload_kind,
    header_position,
    select_cells,
)
from barograph.storage.outputs import CSV_OPTIONS


def _strict_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    # Disable column pruning: Spark only detects a wrong field count when it parses the whole record.
    return spark.read.options(
        **CSV_OPTIONS, multiLine=multi_line, mode="FAILFAST", columnPruning=False
    )


def _nullify_missing_values(df: DataFrame, null_markers: tuple[str, ...]) -> DataFrame:
    return df.select(
        *(null_if_missing(name, null_markers).alias(name) for name in df.columns)
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    null_markers: tuple[str, ...] = NULL_MARKERS,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that share a header. A mismatched header or field count in any file fails the job.

    Large files are split across tasks. Set ``multi_line`` if fields contain line breaks; each file is then read
    by a single task.
    """
    return _nullify_missing_values(
        _strict_reader(spark, multi_line).csv(str(path), enforceSchema=False),
        null_markers,
    )


def scan_positional_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Like ``scan_csv``, but ignore header names and assign ``columns`` by position."""
    header = _strict_reader(spark, multi_line).csv(str(path)).columns
    if len(header) != len(columns):
        raise ValueError(
            f"Expected {len(columns)} columns for {list(columns)}; the columns present are {header}."
        )
    schema = StructType([StructField(name, StringType()) for name in columns])
    return _nullify_missing_values(
        _strict_reader(spark, multi_line).csv(str(path), schema), NULL_MARKERS
    )


def scan_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's ``path`` and ``payload``, detecting ``payload_kind`` from its leading bytes only."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    responses = files.selectExpr(
        "path", "content AS payload", "200 AS http_status", "'' AS content_type"
    )
    return responses.select("path", "payload", payload_kind().alias("payload_kind"))


def _select_named_columns(
    files: DataFrame, columns: Sequence[str], kind: Column, is_sectioned: bool = False
) -> DataFrame:
    decoded = decode_payloads(
        files.withColumns({"payload_kind": kind, "is_sectioned": lit(is_sectioned)})
    )
    records = (
        when(col("payload_kind") == "json", array(array().cast("array<string>")))
        .when(col("outcome") == "ok", col("records"))
        .otherwise(raise_error(concat_ws(": ", "path", "outcome")))
    )
    positions = {name: header_position(name) for name in columns}
    return select_cells(
        decoded.withColumn("records", records), ["path", "payload_kind"], positions
    )


def scan_zip_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the first CSV member of each ZIP archive, returning ``path``, ``record_no`` and ``columns``."""
    return _select_named_columns(scan_payloads(spark, path), columns, lit("zip")).drop(
        "payload_kind"
    )


def scan_mixed_payloads(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Like ``scan_zip_csv``, but read a mix of ZIP, CSV and JSON files and include each file's ``payload_kind``.

    A JSON file has no tabular data, so it produces one row with null ``record_no`` and ``columns``.
    """
    return _select_named_columns(
        scan_payloads(spark, path), columns, col("payload_kind")
    )


def scan_sectioned_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the table after each file's preamble, returning ``path``, ``record_no`` and ``columns``."""
    return _select_named_columns(
        scan_payloads(spark, path), columns, lit("csv"), is_sectioned=True
    ).drop("payload_kind")
