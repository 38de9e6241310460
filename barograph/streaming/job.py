"""Base class for streaming jobs, covering file sources, checkpointing and backfills from an archive."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barograph.operators.reshape import union_tagged
from barograph.runtime import resolve_output_folder, get_setting
from barograph.sources.tables import table_path
from barograph.storage.files import Location

SCHEMAS = {
    "policy_daily": (
        "geo string, obs_date string, static_atable_v39079 string, v39079 string, received_at timestamp_ntz"
    ),
    "yields_daily": "geo string, obs_date string, yld_2y string, yld_10y string, received_at timestamp_ntz",
    "volatility_daily": "geo string, obs_date string, vix string, received_at timestamp_ntz",
    "cube_revisions": (
        "revision_id bigint, cube_name string, geo string, vector_id bigint, ref_date string, is_deleted boolean, "
        "obs_value string, released_at timestamp_ntz, received_at timestamp_ntz, note string"
    ),
    "landed_files": (
        "file_id bigint, geo string, dataset string, source_url string, fetched_at timestamp_ntz, "
        "http_status int, content_type string, payload binary"
    ),
}


class StreamJob(ABC):
    """A streaming job that applies each micro-batch exactly once to the tables in its output folder.

    Spark checkpoints to the same folder and replays an unfinished batch after a restart. Each table records
    its last applied batch, so a replay performs only the missing writes. When one table is derived from
    another, the table being read is written last.
    """

    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all input processed so far."""

    def read_inbox(self, input_dir: str) -> DataFrame:
        """Read Parquet files under ``<input_dir>/<table>`` as one stream, with the table name in ``feed``."""
        return self._read({name: f"{input_dir}/{name}" for name in self.inputs})

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query from its checkpoint with the given ``trigger`` (``availableNow`` by default)."""
        writer = stream.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def backfill(self, data_dir: str) -> DataFrame:
        """Stream all available input files directly from ``data_dir`` and return the result.

        Later calls process only new files, and an interrupted backfill resumes from its checkpoint.
        """
        for name in self.inputs:
            if not Location(self.spark, table_path(data_dir, name)).exists():
                raise FileNotFoundError(f"{data_dir} has no table {name}.")
        metadata_file = Location(self.spark, f"{self.folder}/_backfill.json")
        if not metadata_file.exists():
            metadata_file.publish_json({"data_dir": str(data_dir)})
        if (recorded_dir := metadata_file.read_json()["data_dir"]) != str(data_dir):
            raise ValueError(
                f"{self.folder} already holds another backfill, of {recorded_dir}."
            )
        # The braces turn each path into a glob, which the streaming source needs to read a single-file table.
        self.start(
            self._read(
                {name: table_path(data_dir, f"{{{name}}}") for name in self.inputs}
            )
        ).awaitTermination()
        return self.result()

    def _source_options(self) -> dict[str, Any]:
        # By default, Spark ignores new files with a timestamp over a week older than the latest it has seen.
        return {
            "maxBytesPerTrigger": get_setting(self.spark, "batchBytes"),
            "maxFileAge": "36500d",
        }

    def _read(self, paths: Mapping[str, str]) -> DataFrame:
        def read_stream(name: str) -> DataFrame:
            reader = self.spark.readStream.options(
                recursiveFileLookup=True, **self._source_options()
            )
            return reader.schema(SCHEMAS[name]).parquet(paths[name])

        return union_tagged({name: read_stream(name) for name in paths}, "feed")
