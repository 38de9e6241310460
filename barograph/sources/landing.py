"""Read raw downloads from a ``landed_files`` table or from a landing folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    xxhash64,
)

from barograph.operators.schema import require_columns
from barograph.runtime import create_local_dataframe
from barograph.sources.tables import read_table, table_path
from barograph.storage.files import Location

DOWNLOAD_COLUMNS = (
    "file_id",
    "geo",
    "dataset",
    "source_url",
    "fetched_at",
    "http_status",
    "content_type",
    "payload",
)

_FOLDER_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary, geo string, dataset string"


def _as_downloads(files: DataFrame) -> DataFrame:
    file_name = substring_index("path", "/", -1)
    explicit_id = regexp_extract(file_name, r"^id-(-?\d+)(\.|$)", 1).try_cast("bigint")
    return files.select(
        coalesce(explicit_id, xxhash64("geo", "dataset", file_name, "content")).alias(
            "file_id"
        ),
        "geo",
        "dataset",
        col("path").alias("source_url"),
        col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        lit(200).alias("http_status"),
        lit(None).cast("string").alias("content_type"),
        col("content").alias("payload"),
    )


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def list_empty_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return a landing folder's empty files, which Spark lists but skips on read. Their ``fetched_at`` is null."""
    files = spark.read.format("binaryFile").schema(_FOLDER_SCHEMA).load(str(folder))
    uris = create_local_dataframe(spark, list(zip(files.inputFiles())), "uri string")
    paths = uris.select(
        regexp_replace(_percent_decode(col("uri")), "^([^:/]+):///", "$1:/").alias(
            "path"
        )
    )
    partition_cols = {
        key: _percent_decode(regexp_extract("path", f".*/{key}=([^/]*)/", 1))
        for key in ("geo", "dataset")
    }
    defaults = {"content": lit(b""), "modificationTime": lit(None).cast("timestamp")}
    return _as_downloads(
        paths.join(files.select("path"), "path", "left_anti").withColumns(
            partition_cols | defaults
        )
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read files at ``<folder>/geo=<geo>/dataset=<dataset>/<name>`` into the ``landed_files`` schema.

    Each file is treated as a successful response of unknown content type, with its modification time as
    ``fetched_at``. A name such as ``id-17.zip`` sets the ``file_id`` explicitly. Otherwise the id is a hash of the
    geo, dataset, name and content, so overwriting a file with new content produces a new id. Characters that are
    not valid in a folder name are percent-encoded.
    """
    files = spark.read.format("binaryFile").schema(_FOLDER_SCHEMA).load(str(folder))
    return _as_downloads(files).unionByName(list_empty_downloads(spark, folder))


def stream_landing_folder(
    spark: SparkSession, folder: str, **options: object
) -> DataFrame:
    """Stream new files from a landing folder. Each path is read once, and empty files are skipped."""
    return _as_downloads(
        spark.readStream.load(str(folder), "binaryFile", _FOLDER_SCHEMA, **options)
    )


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``landed_files`` table if it exists, otherwise read ``data_dir`` as a landing folder."""
    if Location(spark, table_path(data_dir, "landed_files")).exists():
        return require_columns(
            read_table(spark, data_dir, "landed_files"), DOWNLOAD_COLUMNS
        )
    if not Location(spark, f"{data_dir}/geo=*").has_match():
        raise ValueError(
            f"{data_dir} holds neither landed_files.parquet nor geo=<geo>/dataset=<dataset> folders."
        )
    return read_landing_folder(spark, data_dir)
