"""Jobs that inspect landed downloads and load them into typed tables.

``data_dir`` either contains a ``landed_files`` table or is a landing folder partitioned as
``geo=<geo>/dataset=<dataset>``. The ``ingest`` jobs append to a records table and log unusable files in
``quarantine`` with a rejection reason. Ingestion is idempotent: reloading a file adds no rows to either table.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    when,
)

from barograph.runtime import resolve_output_folder, run_concurrently
from barograph.sources import downloads
from barograph.sources.envelopes import resolve_envelope_links
from barograph.sources.landing import read_downloads
from barograph.sources.layouts import CUBE_DATASETS, SECTIONED_DATASETS
from barograph.sources.payloads import payload_kind
from barograph.storage.outputs import write_parquet
from barograph.storage.table import StoredTable, add_new_rows


def route_landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify downloads as failures, JSON envelopes, archives or plain CSV by content type and leading bytes."""
    n_bytes = octet_length("payload").cast("bigint").alias("n_bytes")
    files_df = read_downloads(spark, data_dir)
    return files_df.select(
        "file_id", "geo", "dataset", payload_kind().alias("payload_kind"), n_bytes
    )


def follow_download_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each JSON envelope's links to a landed data file, or report why resolution failed."""
    return resolve_envelope_links(read_downloads(spark, data_dir))


def decode_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the header and record count of each archive and CSV download, or the reason it is unreadable.

    Unreadable files are quarantined in ``unreadable_files``.
    """
    decoded_df = downloads.inspect_downloads(read_downloads(spark, data_dir)).where(
        isnotnull("outcome")
    )
    unreadable_df = downloads.rejected_files(decoded_df.where("outcome <> 'ok'"))
    write_parquet(
        unreadable_df, resolve_output_folder(spark, output_dir), "unreadable_files"
    )
    return decoded_df.select("file_id", "outcome", "member_name", "header", "n_records")


def landed_schema_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each readable download for its dataset's required columns and report the aliases that matched.

    Files that fail validation are listed in ``unusable_files`` with their required and actual columns.
    """
    readable_df = downloads.inspect_downloads(read_downloads(spark, data_dir)).where(
        "outcome = 'ok'"
    )
    write_parquet(
        downloads.rejected_files(readable_df),
        resolve_output_folder(spark, output_dir),
        "unusable_files",
    )
    return readable_df.select(
        "file_id", "is_usable", "time_column", "value_column", "sex_column"
    )


def detect_seasonal_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column in which each readable labour download says that a series is seasonally adjusted."""
    inspection_df = downloads.inspect_downloads(
        read_downloads(spark, data_dir).where("dataset = 'labour'")
    )
    return inspection_df.where("outcome = 'ok'").select(
        "file_id", "seasonal_column", "n_adjusted"
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    datasets: Sequence[str],
    tables: Mapping[str, Callable[[DataFrame], DataFrame]],
    reason: Column | None = None,
) -> DataFrame:
    """Incrementally load new files into the target tables and return the contents of the first table.

    ``tables`` maps each table name to a transform over record chunks. The processed-files log is written last,
    so an interrupted run retries the same files and each table skips those it already contains.
    """
    folder = resolve_output_folder(spark, output_dir)
    processed_files = StoredTable(spark, f"{folder}/files_seen", downloads.SEEN_SCHEMA)
    files_df = read_downloads(spark, data_dir).where(col("dataset").isin(*datasets))
    inspection_df, chunks_df = downloads.decode_downloads(
        files_df, processed_files.read() if processed_files.exists else None
    )
    if reason is not None:
        inspection_df = inspection_df.withColumn("reason", reason)
        chunks_df = chunks_df.withColumn("reason", reason)

    valid_df = chunks_df.where(isnull("reason"))
    write_tasks = [
        partial(add_new_rows, transform(valid_df), f"{folder}/{name}", ["file_id"])
        for name, transform in tables.items()
    ]
    write_tasks.append(
        partial(
            add_new_rows,
            downloads.rejected_files(inspection_df),
            f"{folder}/quarantine",
        )
    )
    first_table, *_ = run_concurrently(spark, write_tasks)
    processed_files.append(inspection_df)
    return first_table.read()


def ingest_cube_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load zipped and plain CPI, labour and GDP downloads of any layout into one typed table."""
    return _ingest(
        spark,
        data_dir,
        output_dir,
        CUBE_DATASETS,
        {"cube_records": downloads.cube_records},
    )


def ingest_sdmx_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load SDMX downloads, handling varying time and value column names and optional code columns."""
    return _ingest(
        spark,
        data_dir,
        output_dir,
        ["confidence"],
        {"sdmx_records": downloads.sdmx_records},
    )


def ingest_positional_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load two-column volatility downloads by column position, ignoring header names."""
    return _ingest(
        spark,
        data_dir,
        output_dir,
        ["volatility"],
        {"volatility_records": downloads.positional_records},
    )


def ingest_sectioned_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot central-bank downloads, which have a preamble and one column per series, into a quotes table.

    All series are accepted, so ``date`` is the only required column. Records without a valid date are written to
    ``undated_records``.
    """

    def get_undated_records(chunks_df: DataFrame) -> DataFrame:
        undated_df = downloads.parse_dated_records(chunks_df).where(isnull("date"))
        return undated_df.select(
            "file_id",
            "record_no",
            "geo",
            "date_text",
            "cells",
            lit("bad_date").alias("reason"),
        )

    tables = {
        "quote_records": lambda chunks_df: downloads.unpivot_quotes(
            downloads.parse_dated_records(chunks_df)
        ),
        "undated_records": get_undated_records,
    }
    missing_date_reason = when(~array_contains("header", "date"), "no_date_column")
    reason = when(col("reason") == "missing_columns", missing_date_reason).otherwise(
        col("reason")
    )
    return _ingest(spark, data_dir, output_dir, SECTIONED_DATASETS, tables, reason)
