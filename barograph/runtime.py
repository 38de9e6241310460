"""Spark session configuration, the shared working folder, and materialization and concurrency helpers."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Every job is correct under Spark's defaults; these settings only affect performance and housekeeping.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Library defaults. Each can be overridden per session with ``spark.barograph.<name>``.
DEFAULTS = {
    # Maximum size of a broadcast lookup table, measured as serialized JSON.
    "broadcastBytes": 32 * 1024 * 1024,
    # A join key with more rows than this is considered skewed and is salted into buckets of about this size.
    "rowsPerSalt": 10_000,
    # Compressed bytes of series data per task. At about three bytes per row, this is over a million rows.
    "taskBytes": 4 * 1024 * 1024,
    # Partition granularity for new stored tables, by time or by geo.
    "monthsPerPartition": 12,
    "geoBuckets": 16,
    # A stored table partition is compacted once updates have fragmented it into more folders than this.
    "foldersPerPartition": 8,
    # Maximum input bytes per table in one streaming micro-batch, unless a single file is larger.
    "batchBytes": 16 * 1024**3,
}

_FOLDER_LOCK = threading.Lock()


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the recommended settings, for the caller to configure further."""
    return SparkSession.builder.appName("barograph").config(map=SESSION_SETTINGS)


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to ``DEFAULTS``."""
    return int(spark.conf.get(f"spark.barograph.{name}", str(DEFAULTS[name])))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="barograph-"))
        return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_folder(spark)}/work-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like ``materialize``, but write Parquet to enable column pruning and accurate planner size estimates."""
    path = resolve_output_folder(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Partitions on a lost executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. of fitted parameters) via Arrow, so using it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` only if it has fewer partitions than the cluster's default parallelism."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, key) if df.rdd.getNumPartitions() < n_cores else df


def submit_in_background(
    spark: SparkSession, action: Callable[[], Result]
) -> Future[Result]:
    """Run an action in a background thread that inherits the caller's job group and tags."""
    # No decorator is returned when pinned thread mode is disabled, as in some notebooks.
    decorator = inheritable_thread_target(spark)
    pool = ThreadPoolExecutor(max_workers=1)
    try:
        return pool.submit(decorator(action) if callable(decorator) else action)
    finally:
        pool.shutdown(wait=False)


def await_results(futures: Iterable[Future[Result]]) -> list[Result]:
    """Wait for all futures, even if one fails, then return their results or raise the first exception."""
    futures = list(futures)
    wait(futures)
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent actions concurrently, so straggler tasks do not leave the cluster idle."""
    return await_results(submit_in_background(spark, action) for action in actions)
