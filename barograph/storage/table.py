"""A Parquet table that supports upserts, for clusters without a transactional table format."""

import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from barograph.operators.folding import MergeSpec
from barograph.operators.reshape import union_all
from barograph.runtime import DEFAULTS, get_setting
from barograph.sizing import read_series, repartition_if_large
from barograph.storage.files import Location

# Partition expressions. Recent data spans few periods; a geo's entire history hashes to one bucket.
BY_PERIOD = "(year(date) * 12 + month(date) - 1) div {monthsPerPartition}"
BY_GEO = "pmod(xxhash64(geo), {geoBuckets})"
UNPARTITIONED = "0"

# Per-row metadata: the version that wrote the row, and whether it is a tombstone marking its group as replaced.
_METADATA_FIELDS = [
    StructField("_version", IntegerType()),
    StructField("_is_marker", BooleanType()),
]


class StoredTable:
    """A table of Parquet folders tracked by versioned manifests.

    Each commit writes only its own rows, one new folder per partition, and publishes the next manifest with a
    single rename. A partition's folders are merged on read. When a partition has more than
    ``foldersPerPartition`` folders, the newest are compacted into one; an older folder is included only once
    the newer ones together outgrow it. Write cost therefore scales with the size of the change, not the table.

    Files are never overwritten or deleted, so a failed commit leaves the table unchanged. The manifest records
    the last applied ``batch_id``, and replayed batches are skipped. Concurrent writers are not supported.

    ``partitioning`` is a SQL expression that maps the key columns to an integer, with at most a few thousand
    distinct values. An existing table keeps its original partitioning and can be read without a ``schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partitioning: str = UNPARTITIONED,
    ):
        self.spark = spark
        self._folder = Location(spark, path)
        if version := self._last_version():
            self._manifest = self._manifest_file(version).read_json()
        elif schema is None:
            raise FileNotFoundError(f"There is no stored table at {path}.")
        else:
            partitioning = partitioning.format_map(
                {name: get_setting(spark, name) for name in DEFAULTS}
            )
            self._manifest = {
                "version": 0,
                "batch_id": None,
                "partitioning": partitioning,
                "folders": {},
            }
        schema = schema or StructType.fromJson(self._manifest["schema"])
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._manifest.setdefault("schema", self.schema.jsonValue())
        self._stored_schema = StructType(
            [*StructType.fromJson(self._manifest["schema"]), *_METADATA_FIELDS]
        )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one committed version."""
        return self._manifest["version"] > 0

    @property
    def note(self) -> str | None:
        """The note recorded by the most recent ``replace``."""
        return self._manifest.get("note")

    def has_applied(self, batch_id: int | None) -> bool:
        last_batch_id = self._manifest["batch_id"]
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table. If ``near`` is given, prune to the partitions that its rows map to."""
        folders = self._manifest["folders"]
        if folders and near is not None:
            partitions = {
                row[0]
                for row in near.selectExpr(self._manifest["partitioning"])
                .distinct()
                .collect()
            }
            folders = {
                name: partition
                for name, partition in folders.items()
                if partition in partitions
            }
        return self._read(folders)

    def as_of(self, version: int) -> DataFrame:
        """Read the snapshot at ``version``, provided its folders are still retained."""
        return self._read(self._manifest_file(version).read_json()["folders"])

    def append(
        self, rows: DataFrame, batch_id: int | None = None, is_placed: bool = False
    ) -> None:
        """Append rows unchanged. Set ``is_placed`` to skip the shuffle when each task holds few table partitions."""
        self._change(rows, batch_id, is_placed)

    def merge(
        self, changes: DataFrame, spec: MergeSpec, batch_id: int | None = None
    ) -> None:
        """Upsert ``changes``, combining them with existing rows according to ``spec``."""
        self._change(spec(changes), batch_id, fold=asdict(spec))

    def merge_folded(
        self,
        changes: DataFrame,
        spec: MergeSpec,
        batch_id: int,
        first: Callable[[DataFrame], None],
    ) -> None:
        """Like ``merge``, for changes that already have one row per key. They are written without a shuffle.

        ``first`` is a pre-commit callback that receives the written rows, including any extra columns.
        """
        self._change(changes, batch_id, is_placed=True, first=first, fold=asdict(spec))

    def replace(
        self,
        groups: DataFrame,
        rows: DataFrame,
        batch_id: int | None = None,
        note: str | None = None,
    ) -> None:
        """Replace all stored rows of the given groups with ``rows``. ``groups`` contains only the key columns."""
        with_tombstones = union_all(
            [
                rows.select(*self.schema.names),
                groups.withColumn("_is_marker", lit(True)),
            ]
        )
        self._change(with_tombstones, batch_id, group_keys=groups.columns, note=note)

    def superseded_folders(self) -> list[str]:
        """List folders not in the current manifest, for a retention job to delete while no writer is running."""
        data_dir = self._folder / "data"
        all_folders = (
            f"data/{commit}/{name}"
            for commit in data_dir.names()
            for name in (data_dir / commit).names()
        )
        active_folders = self._manifest["folders"]
        return [
            f"{self._folder.path}/{name}"
            for name in all_folders
            if "/part=" in name and name not in active_folders
        ]

    def _manifest_file(self, version: int) -> Location:
        return self._folder / f"_manifests/{version:08d}.json"

    def _last_version(self) -> int:
        """Find the latest version by exponential search; long-running streams leave too many manifests to list."""
        bound = 1
        while self._manifest_file(bound).exists():
            bound *= 2
        return bisect_left(
            range(1, bound),
            True,
            key=lambda version: not self._manifest_file(version).exists(),
        )

    def _stored_rows(self, folder_names: Iterable[str]) -> DataFrame:
        if paths := [f"{self._folder.path}/{name}" for name in folder_names]:
            return read_series(self.spark, paths, self._stored_schema)
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name)
            for field in self._stored_schema
        )
        return self.spark.range(0).limit(0).select(*null_columns)

    def _folded(self, rows: DataFrame) -> DataFrame:
        if merge_config := self._manifest.get("fold"):
            return MergeSpec(**merge_config)(
                repartition_if_large(rows, merge_config["keys"])
            )
        if keys := self._manifest.get("group_keys"):
            tombstones = (
                rows.where("_is_marker")
                .groupBy(*keys)
                .agg(F.max("_version").alias("_replaced_in"))
            )
            return rows.join(tombstones, keys, "left").where(
                "_version >= coalesce(_replaced_in, 0)"
            )
        return rows

    def _read(self, folders: Mapping[str, int]) -> DataFrame:
        folder_counts = Counter(folders.values())
        dfs = [
            self._stored_rows(
                name
                for name, partition in folders.items()
                if folder_counts[partition] == 1
            )
        ]
        if folders_to_merge := [
            name for name, partition in folders.items() if folder_counts[partition] > 1
        ]:
            dfs.append(self._folded(self._stored_rows(folders_to_merge)))
        return union_all(dfs).where("_is_marker IS NULL").select(*self.schema.names)

    def _change(
        self,
        rows: DataFrame,
        batch_id: int | None,
        is_placed: bool = False,
        first: Callable[[DataFrame], None] | None = None,
        **metadata: object,
    ) -> None:
        if self.has_applied(batch_id):
            return
        if batch_id is not None:
            metadata["batch_id"] = batch_id
        extra_columns = (
            [name for name in rows.columns if name not in self._stored_schema.names]
            if first
            else []
        )
        commit_dir = self._write(
            rows.withColumn("_version", lit(self._manifest["version"] + 1)),
            is_placed,
            extra_columns,
        )
        if first:
            first(
                self.spark.read.schema(rows.schema)
                .parquet((self._folder / commit_dir).path)
                .select(*rows.columns)
            )
        self._publish(commit_dir, set(), metadata)
        if to_compact := self._folders_to_gather():
            self._publish(
                self._write(self._folded(self._stored_rows(to_compact))), to_compact, {}
            )

    def _folders_to_gather(self) -> set[str]:
        by_partition = defaultdict(list)
        to_compact = set()
        limit = max(get_setting(self.spark, "foldersPerPartition"), 1)
        for name, partition in sorted(self._manifest["folders"].items()):
            by_partition[partition].append(name)
        for names in (names for names in by_partition.values() if len(names) > limit):
            sizes = [(self._folder / name).size()[1] for name in names]
            to_compact.update(
                names[
                    next(
                        (
                            i
                            for i, size in enumerate(sizes)
                            if size < sum(sizes[i + 1 :])
                        ),
                        -2,
                    ) :
                ]
            )
        return to_compact

    def _write(
        self,
        rows: DataFrame,
        is_placed: bool = False,
        extra_columns: Sequence[str] = (),
    ) -> str:
        """Write the partition folders for the next commit and return the relative path of their parent directory."""
        commit_dir = f"data/{self._manifest['version'] + 1:08d}-{uuid.uuid4().hex}"
        partitioning = self._manifest["partitioning"]
        aligned = union_all([self._stored_rows([]), rows])
        output = aligned.select(
            *self._stored_schema.names, *extra_columns, expr(partitioning).alias("part")
        )
        if not is_placed:
            # Rebalancing splits a large partition across many tasks and writes a small one as a single file.
            output = output.hint("rebalance", "part")
        if partitioning == UNPARTITIONED:
            # Avoid partitionBy, which would buffer all of a task's rows to sort them.
            output.drop("part").write.parquet(
                (self._folder / f"{commit_dir}/part={UNPARTITIONED}").path
            )
        else:
            output.write.partitionBy("part").parquet((self._folder / commit_dir).path)
        return commit_dir

    def _publish(
        self, commit_dir: str, superseded: set[str], metadata: Mapping[str, object]
    ) -> None:
        current = self._manifest
        version = current["version"] + 1
        folders = {
            name: partition
            for name, partition in current["folders"].items()
            if name not in superseded
        }
        for name in (self._folder / commit_dir).names():
            # Only an unpartitioned write can produce a folder with no rows.
            may_be_empty = current["partitioning"] == UNPARTITIONED
            if name.startswith("part=") and not (
                may_be_empty and self._stored_rows([f"{commit_dir}/{name}"]).isEmpty()
            ):
                folders[f"{commit_dir}/{name}"] = int(name.removeprefix("part="))
        manifest = current | metadata | {"version": version, "folders": folders}
        self._manifest_file(version).publish_json(manifest)
        self._manifest = manifest


def add_new_rows(
    rows: DataFrame, path: str, keys: Sequence[str] | None = None
) -> StoredTable:
    """Append rows whose ``keys`` (all columns by default) are not already in the table at ``path``."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    if table.exists:
        join_key = struct(*(keys or rows.columns)).alias("_key")
        rows = rows.select("*", join_key).join(
            table.read().select(join_key).distinct(), "_key", "left_anti"
        )
    table.append(rows)
    return table
