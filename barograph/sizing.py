"""Keep task sizes bounded as time series tables grow.

Parquet compresses series data to about three bytes per row, so a default Spark input split would hold fifty million
rows, and a fixed number of shuffle partitions would each grow without bound. This module sizes both from the input
files. Small tables keep Spark's own sizing, and the caller's session is never modified.
"""

import math
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barograph.runtime import get_setting
from barograph.storage.files import Location

_FILE_SAMPLE_SIZE = 16
_MAX_FILES_PER_TASK = 32

# Approximate ratio of a row's size in a shuffle to its size in Parquet.
_SHUFFLE_EXPANSION_FACTOR = 4


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks for ``df`` from its input file sizes, sampling if there are many files."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    sample_sizes = [
        Location(spark, unquote(uri)).size()[1]
        for uri in files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    ]
    return (
        math.ceil(
            sum(sample_sizes)
            / len(sample_sizes)
            * len(files)
            / get_setting(spark, "taskBytes")
        )
        if files
        else 0
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_large(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` to the estimated task count, if that exceeds the session's shuffle partitions."""
    n_tasks = estimate_task_count(df) if keys else 0
    return (
        df.repartition(n_tasks, *keys)
        if n_tasks > get_shuffle_partitions(df.sparkSession)
        else df
    )


def _clone_session(spark: SparkSession, overrides: Mapping[str, int]) -> SparkSession:
    session = spark.newSession()
    inherited_config = session.conf.getAll
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_config.get(name) != value:
            session.conf.set(name, value)
    return session


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``df`` to another session in the same application. Its scans keep their original split sizes."""
    if df.sparkSession is spark:
        return df
    view_name = f"barograph_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _split_size_config(split_bytes: int) -> dict[str, int]:
    return {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // _MAX_FILES_PER_TASK,
    }


def read_series(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read time series Parquet files in input splits of about ``taskBytes``."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(*paths)
    if estimate_task_count(df) <= spark.sparkContext.defaultParallelism:
        return df
    split_config = _split_size_config(get_setting(spark, "taskBytes"))
    return rebind_to_session(
        _clone_session(spark, split_config).read.schema(df.schema).parquet(*paths),
        spark,
    )


def scale_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a session with shuffles sized to its input, for aggregations that need a map-side combine."""
    spark = df.sparkSession
    n_tasks = estimate_task_count(df)
    if n_tasks <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df
    task_bytes = get_setting(spark, "taskBytes")
    shuffle_config = {
        "spark.sql.shuffle.partitions": max(n_tasks, get_shuffle_partitions(spark)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes
        * _SHUFFLE_EXPANSION_FACTOR,
    }
    return rebind_to_session(
        df, _clone_session(spark, shuffle_config | _split_size_config(task_bytes))
    )
