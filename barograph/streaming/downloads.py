"""Streaming ingestion of downloaded files from the landing zone."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barograph.operators.folding import MergeSpec
from barograph.runtime import run_concurrently
from barograph.sources import downloads
from barograph.sources.landing import list_empty_downloads, stream_landing_folder
from barograph.sources.payloads import explode_records
from barograph.storage.table import BY_GEO, StoredTable
from barograph.streaming.job import StreamJob

_DOWNLOAD_STATS_FOLD = MergeSpec(
    ["geo", "dataset"],
    summed=["n_files", "n_usable", "n_records_loaded"],
    greatest=["current"],
)


class LandedFileIngest(StreamJob):
    """Loads records from usable downloads, quarantines the rest, and tracks statistics per geo and dataset.

    ``files`` lists each processed file with its header, which gives the column names for its records'
    ``cells``. Redelivered files are skipped without being decoded.
    """

    inputs = ("landed_files",)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._watched: str | None = None
        schema = f"{downloads.SEEN_SCHEMA}, geo string, dataset string, is_usable boolean, header array<string>"
        self.files = StoredTable(spark, f"{self.folder}/files", schema)
        schema = "file_id bigint, record_no bigint, cells array<string>"
        self.records = StoredTable(spark, f"{self.folder}/records", schema)
        schema = (
            "file_id bigint, geo string, dataset string, source_url string, fetched_at timestamp_ntz, "
            "reason string, needed_columns array<string>, present_columns array<string>"
        )
        self.quarantine = StoredTable(spark, f"{self.folder}/quarantine", schema)
        schema = (
            "geo string, dataset string, n_files bigint, n_usable bigint, n_records_loaded bigint, "
            "current struct<fetched_at: timestamp_ntz, file_id: bigint, n_records: bigint>"
        )
        self.tallies = StoredTable(spark, f"{self.folder}/tallies", schema, BY_GEO)

    def watch(self, landing_folder: str, **trigger: Any) -> StreamingQuery:
        """Start streaming raw downloads from ``landing_folder``. Each file must arrive under a unique name."""
        self._watched = landing_folder
        return self.start(
            stream_landing_folder(self.spark, landing_folder, **self._source_options()),
            **trigger,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.files.has_applied(batch_id):
            return
        if self._watched:
            batch = batch.unionByName(
                list_empty_downloads(batch.sparkSession, self._watched)
            )
        validation_results, chunks = downloads.decode_downloads(
            batch, self.files.read() if self.files.exists else None
        )
        records = explode_records(chunks.where("is_usable"))
        download_stats = validation_results.selectExpr(
            "geo",
            "dataset",
            "1 AS n_files",
            "int(is_usable) AS n_usable",
            "if(is_usable, n_records, 0) AS n_records_loaded",
            "if(is_usable, struct(fetched_at, file_id, n_records), NULL) AS current",
        )
        writes = [
            lambda: self.records.append(records, batch_id),
            lambda: self.quarantine.append(
                downloads.rejected_files(validation_results), batch_id
            ),
            lambda: self.tallies.merge(download_stats, _DOWNLOAD_STATS_FOLD, batch_id),
        ]
        run_concurrently(self.spark, writes)
        self.files.append(validation_results, batch_id)

    def result(self) -> DataFrame:
        return self.tallies.read().selectExpr(
            "geo",
            "dataset",
            "n_files",
            "n_usable",
            "n_records_loaded",
            "current.file_id AS current_file_id",
            "current.n_records AS current_records",
        )


def stream_landed_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new download once and track the latest usable file per geo and dataset."""
    return LandedFileIngest(spark, output_dir).backfill(data_dir)
