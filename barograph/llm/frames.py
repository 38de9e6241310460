"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    to_json,
    xxhash64,
)

from barograph.functions.columns import ColumnOrName, column
from barograph.runtime import resolve_output_folder, get_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_HOT_KEYS = 100_000


def text_bytes(source: ColumnOrName) -> Column:
    """Cast a text column to its raw bytes, treating null as empty."""
    return coalesce(column(source).cast("string"), lit("")).cast("binary")


def valid_text(source: ColumnOrName) -> Column:
    """Make a text column safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(source).cast("string"), lit("")))


def row_key(id_column: str, text_column: str) -> Column:
    """Return a non-null 128-bit hash key that identifies a row by its id and text."""
    row_id = coalesce(column(id_column).cast("string"), lit(""))
    text = text_bytes(text_column)
    return F.struct(
        xxhash64(row_id, text).alias("high"), xxhash64(text, row_id).alias("low")
    )


def hash_uniform(*sources: ColumnOrName) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(lit("draw"), *map(column, sources)), lit(2**53)) / 2**53


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a column name that does not collide with any in ``df``, ignoring the case of existing names."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_fields(df: DataFrame, struct: Column, field_names: Iterable[str]) -> DataFrame:
    """Add the named fields of a struct as columns, computing the struct once."""
    temp_column = unique_column_name(df, "_fields")
    return (
        df.withColumn(temp_column, struct)
        .withColumns({name: col(temp_column)[name] for name in field_names})
        .drop(temp_column)
    )


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as compressed Parquet in the shared folder and have Spark delete its shuffle files.

    Shuffle files otherwise remain until garbage collection, so a job would need disk space for all stages at once.
    """
    spark = df.sparkSession
    path = resolve_output_folder(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a bounded set of the most frequent ``row_key`` values (16 bytes each), with a broadcast hint.

    Identical rows have no column to salt on, so heavily duplicated rows must be split off before a join. Keys that
    are not returned account for too few of the rows to cause skew.
    """
    counts = (
        df.groupBy(key)
        .count()
        .where(col("count") > max(get_setting(df.sparkSession, "rowsPerSalt"), 1))
    )
    return broadcast(
        materialise(counts.orderBy(desc("count"), key).limit(_MAX_HOT_KEYS).select(key))
    )


def fold_shards(
    df: DataFrame,
    side_table: DataFrame,
    shard_bytes: int,
    apply_shard: Callable[[DataFrame, list[Row]], DataFrame],
) -> DataFrame:
    """Transform ``df`` with ``apply_shard`` once per shard of a side table, such as a list of rules.

    The side table is deduplicated and hash-partitioned into shards of about ``shard_bytes``, which ``apply_shard``
    may broadcast. Most tables fit in one shard. ``df`` is materialised between shards, so a task holds only one
    shard at a time.
    """
    side_table = side_table.distinct()
    total_bytes = side_table.agg(F.sum(octet_length(to_json(F.struct("*"))))).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    shard_expr = pmod(xxhash64(*side_table.columns), lit(n_shards))
    for shard_idx in range(n_shards):
        df = apply_shard(
            materialise(df) if shard_idx else df,
            side_table.where(shard_expr == shard_idx).collect(),
        )
    return df
