"""Read and write named outputs in a folder. Rewriting an output overwrites only that output."""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from barograph.operators.reshape import sort_by_time
from barograph.runtime import resolve_output_folder
from barograph.storage.files import Location

log = logging.getLogger(__name__)

# RFC 4180 with a header, preserving leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_OUTPUT_OPTIONS = {**CSV_OPTIONS, "lineSep": "\n"}


def _join_path(folder: str, name: str) -> str:
    if not name.isidentifier():
        raise ValueError(f"An output's name is a plain word, not {name!r}.")
    return f"{folder}/{name}"


def claim_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Reserve and return an output's path. Raise if the path exists and is not a previous output."""
    path = _join_path(folder, name)
    marker = Location(spark, f"{folder}/_outputs/{name}")
    if not marker.exists():
        if Location(spark, path).exists():
            raise FileExistsError(
                f"{path} exists and is not an earlier output, so it is left alone."
            )
        marker.make_folder()
    return path


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a CSV output using the schema it was written with."""
    df = (
        spark.read.schema(schema)
        .options(**_OUTPUT_OPTIONS, multiLine=True)
        .csv(_join_path(folder, name))
    )
    # A geo is never null, so a null read from CSV was originally an empty string.
    return df.fillna(
        "", subset=[name for name in schema.names if name == "geo"]
    ).select(*schema.names)


def _overwrite_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def write_csv(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write CSV files with a header and no index column, and return a DataFrame that reads them back."""
    _overwrite_writer(df, partition_by).options(**_OUTPUT_OPTIONS).csv(
        claim_output_path(df.sparkSession, folder, name)
    )
    return read_csv(df.sparkSession, folder, name, df.schema)


def write_parquet(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, and return a DataFrame that reads it back."""
    path = claim_output_path(df.sparkSession, folder, name)
    _overwrite_writer(df, partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class RunFolder:
    """Manages the CSV outputs of one run and persists their completion status.

    An output is complete when its completion marker, written after its last file, has the current run id and
    matches the stored file count and size. A new run gets a new id, which invalidates all markers. With
    ``resume``, the folder's previous run continues instead, provided that it had the same ``inputs``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        inputs: str = "",
        resume: bool = False,
    ):
        self.spark = spark
        self.path = resolve_output_folder(spark, path)
        self._folder = Location(spark, self.path)
        run_file = self._folder / "_progress/_run.json"
        self._run = run_file.read_json() if resume else None
        if not self._run or self._run["inputs"] != inputs:
            self._run = {"id": uuid.uuid4().hex, "inputs": inputs}
            run_file.write_json(self._run)

    def _receipt(self, name: str) -> Location:
        return self._folder / f"_progress/{name}.json"

    def is_finished(self, name: str) -> bool:
        marker = self._receipt(name).read_json()
        return (
            bool(marker)
            and marker["run"] == self._run["id"]
            and marker["size"] == (self._folder / name).size()
        )

    def read(self, name: str) -> DataFrame:
        """Read a completed output."""
        return read_csv(
            self.spark,
            self.path,
            name,
            StructType.fromJson(self._receipt(name).read_json()["schema"]),
        )

    def save(
        self,
        name: str,
        build: Callable[[], DataFrame],
        order: Sequence[str] | None = ("date",),
    ) -> DataFrame:
        """Build and write an output unless it is already complete, and return a DataFrame that reads it back.

        Rows are sorted by ``order`` within each geo; pass ``None`` if they are already sorted.
        """
        if self.is_finished(name):
            log.info("Keeping %s/%s", self.path, name)
            return self.read(name)
        df = build()
        saved = write_csv(
            df if order is None else sort_by_time(df, ["geo"], order), self.path, name
        )
        size = (self._folder / name).size()
        self._receipt(name).write_json(
            {"run": self._run["id"], "size": size, "schema": saved.schema.jsonValue()}
        )
        log.info("Saved %s/%s", self.path, name)
        return saved
