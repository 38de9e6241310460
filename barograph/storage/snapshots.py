"""Track repeated full downloads of cubes, storing the latest snapshot and a per-download change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, to_date

from barograph.operators.ranking import bucketed_rank
from barograph.operators.resample import dedupe_max
from barograph.operators.reshape import union_all
from barograph.operators.selection import drop_missing
from barograph.runtime import materialize, materialize_table, run_concurrently
from barograph.sources import downloads
from barograph.storage.table import BY_GEO, StoredTable

_CUBE_KEYS = ("geo", "dataset")


def extract_snapshot_observations(chunks: DataFrame) -> DataFrame:
    """Return one ``value`` per ``file_id``, ``vector`` and ``date`` from the usable cube downloads."""
    records = downloads.cube_records(chunks.where("is_usable"), labels=())
    return drop_missing(
        dedupe_max(records, "value", ["file_id", "vector"]), ["vector", "date", "value"]
    )


def add_previous_file_id(usable_files: DataFrame) -> DataFrame:
    """Return each usable download with the ``previous_file_id`` for the same geo and dataset."""
    files = usable_files.select("file_id", *_CUBE_KEYS, "fetched_at")
    ranked = bucketed_rank(
        files, _CUBE_KEYS, to_date("fetched_at"), ["fetched_at", "file_id"], "turn"
    )
    previous = ranked.selectExpr(
        *_CUBE_KEYS, "turn + 1 AS turn", "file_id AS previous_file_id"
    )
    return ranked.join(previous, [*_CUBE_KEYS, "turn"], "left").select(
        "file_id", *_CUBE_KEYS, "previous_file_id"
    )


def change_log(file_sequence: DataFrame, observations: DataFrame) -> DataFrame:
    """Count the inserted, updated, deleted and unchanged observations for each download.

    All downloads are compared in one pass: each observation is emitted as *new* for its own file and as *old*
    for the next file.
    """
    successors = file_sequence.selectExpr(
        "previous_file_id AS file_id", "file_id AS next_file_id"
    )
    stacked = observations.join(
        drop_missing(successors, ["file_id"]), "file_id", "left"
    ).selectExpr(
        "vector",
        "date",
        "stack(2, file_id, value, NULL, next_file_id, NULL, value) AS (file_id, new, old)",
    )
    conditions = {
        "n_inserted": "old IS NULL",
        "n_updated": "old <> new",
        "n_deleted": "new IS NULL",
        "n_unchanged": "old = new",
    }
    counts = (
        drop_missing(stacked, ["file_id"])
        .groupBy("file_id", "vector", "date")
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
        .groupBy("file_id")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return file_sequence.join(counts, "file_id", "left").fillna(0, list(conditions))


class SnapshotStore:
    """Stores the latest download per geo and dataset in ``snapshots``, and each download's change counts in ``log``.

    Applying downloads is idempotent and independent of batching and order. To support this, ``history`` retains
    the observations of every download: a late-arriving download is compared with its predecessor, and its
    successor's change counts are recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        file_ddl = "file_id bigint, geo string, dataset string"
        observation_ddl = "vector string, date date, value double"
        counts_ddl = (
            "n_inserted bigint, n_updated bigint, n_deleted bigint, n_unchanged bigint"
        )
        self.log = StoredTable(
            spark,
            f"{folder}/change_log",
            f"{file_ddl}, previous_file_id bigint, {counts_ddl}",
        )
        self.snapshots = StoredTable(
            spark, f"{folder}/snapshots", f"{file_ddl}, {observation_ddl}", BY_GEO
        )
        self.history = StoredTable(
            spark, f"{folder}/history", f"{file_ddl}, {observation_ddl}", BY_GEO
        )
        schema = f"{file_ddl}, content_key bigint, fetched_at timestamp_ntz, is_usable boolean"
        self.seen = StoredTable(spark, f"{folder}/files_seen", schema)

    def apply(self, files: DataFrame) -> None:
        """Ingest new cube downloads. They are marked as seen last, so an interrupted run can be retried."""
        validation_results, chunks = downloads.decode_downloads(
            files, self.seen.read() if self.seen.exists else None
        )
        new_files = validation_results.where("is_usable").select(
            *self.seen.schema.names
        )
        usable_files = union_all([self.seen.read().where("is_usable"), new_files])
        # Spark estimates the observations' size from the unexploded chunks and may broadcast them without this hint.
        file_keys = new_files.select("file_id", *_CUBE_KEYS).hint("merge")
        observations, file_sequence = run_concurrently(
            self.spark,
            [
                lambda: materialize_table(
                    extract_snapshot_observations(chunks).join(file_keys, "file_id")
                ),
                lambda: materialize(add_previous_file_id(usable_files)),
            ],
        )
        successors = file_sequence.join(
            new_files.selectExpr("file_id AS previous_file_id"), "previous_file_id"
        )
        to_log = union_all(
            [file_sequence.join(new_files, "file_id", "left_semi"), successors]
        ).distinct()
        compared_files = to_log.selectExpr(
            "geo", "explode(array(file_id, previous_file_id)) AS file_id"
        )
        history = self.history.read(near=compared_files).join(
            compared_files, "file_id", "left_semi"
        )
        latest_files = downloads.select_latest_usable(usable_files).join(
            new_files, "file_id", "left_semi"
        )
        writes = [
            lambda: self.log.replace(
                to_log.select("file_id"),
                change_log(to_log, union_all([observations, history])),
            ),
            lambda: self.snapshots.replace(
                latest_files.select(*_CUBE_KEYS),
                observations.join(latest_files, "file_id", "left_semi"),
            ),
            lambda: self.history.append(observations),
        ]
        run_concurrently(self.spark, writes)
        self.seen.append(validation_results)
