"""Time series alignment and skew-tolerant joins."""

from collections.abc import Callable, Mapping, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    last,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from barograph.functions.columns import column
from barograph.operators.reshape import repartition_by_entity, union_all
from barograph.operators.selection import drop_missing
from barograph.runtime import materialize, get_setting

_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 100_000


def align_outer(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Align series on entity and date, with full outer join semantics.

    Each frame must have one row per entity and date, and its own value columns. Bit ``i`` of ``present``
    is set if frame ``i`` has the row. This takes one shuffle for any number of frames, and leaves the result
    partitioned by entity for downstream window functions.
    """
    stacked = union_all(
        frame.withColumn("present", lit(1 << bit)) for bit, frame in enumerate(frames)
    )
    value_cols = [
        name for name in stacked.columns if name not in (*keys, "date", "present")
    ]
    return (
        repartition_by_entity(stacked, keys)
        .groupBy(*keys, "date")
        .agg(
            *(F.max(column(name)).alias(name) for name in value_cols),
            bit_or("present").alias("present"),
        )
    )


def align_inner(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Align series on the dates present in every frame. A row with a null value counts as present.

    A frame without the ``keys`` is a single series shared by all entities. It has only one row per date,
    so it is small enough to broadcast.
    """
    keyed_frames = [frame for frame in frames if set(keys) <= set(frame.columns)]
    aligned = (
        align_outer(keyed_frames, keys)
        .where(bit_count("present") == len(keyed_frames))
        .drop("present")
    )
    for shared in (frame for frame in frames if not set(keys) <= set(frame.columns)):
        joined = aligned.join(broadcast(shared), "date")
        aligned = joined.select(
            *map(column, dict.fromkeys(aligned.columns + shared.columns))
        )
    return aligned


def join_derived(
    left: DataFrame,
    right: DataFrame,
    value_cols: Sequence[str],
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``value_cols`` from ``right`` onto ``left`` by entity and date."""
    return left.join(right.select(*keys, "date", *value_cols), [*keys, "date"], how)


def attach_columns(
    df: DataFrame, id_cols: Sequence[str], expressions: Mapping[str, Column]
) -> DataFrame:
    """Select ``id_cols`` and the computed columns, dropping rows where any computed column is null."""
    computed = df.select(
        *id_cols, *(expression.alias(name) for name, expression in expressions.items())
    )
    return drop_missing(computed, list(expressions))


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], right_date_col: str
) -> DataFrame:
    """Join each left row to the entity's latest right row on or before its date; unmatched rows get nulls.

    Both sides must have one row per entity and date. Uses a union and forward fill instead of a
    range join. The matched row's date is returned in ``right_date_col``.
    """
    value_cols = [name for name in right.columns if name not in (*keys, "date")]
    updates = right.select(
        *keys,
        "date",
        struct(col("date").alias(right_date_col), *value_cols).alias("_update"),
    )
    is_left = col("_update").isNull()
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy("date", is_left)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([left, updates])
        .withColumn("_latest", last("_update", ignorenulls=True).over(fill_window))
        .where(is_left)
        .select(*left.columns, "_latest.*")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large ``df`` to a ``lookup`` with few rows per key, salting hot keys to mitigate skew.

    Rows with a hot key are salted by a hash of ``spread_by``, with more salts for more frequent keys. Only
    lookup rows for hot keys are replicated. The hot key list is capped in size and broadcast; any other
    key has too small a share to matter and is joined unsalted. ``df`` is read twice.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    rows_per_salt = get_setting(df.sparkSession, "rowsPerSalt")
    hot_key_counts = (
        df.groupBy(*keys)
        .count()
        .where(col("count") > rows_per_salt)
        .orderBy(desc("count"), *keys)
    )
    n_salts = least(ceil(col("count") / rows_per_salt), lit(_MAX_SALTS))
    hot_keys = broadcast(
        hot_key_counts.limit(_MAX_HOT_KEYS).select(*keys, n_salts.alias("_salt"))
    )

    row_salt = coalesce(pmod(xxhash64(*map(column, spread_by)), "_salt"), lit(0))
    all_salts = explode(sequence(lit(0), coalesce("_salt", lit(1)) - 1))
    salted = df.join(hot_keys, keys, "left").withColumn("_salt", row_salt)
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", all_salts
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


class Lookup:
    """A materialized lookup table with few rows per key, whose size determines the join strategy."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = materialize(table)
        self.keys = list(keys)
        size_bytes = self.table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[
            0
        ]
        self.is_small = (size_bytes or 0) <= get_setting(
            table.sparkSession, "broadcastBytes"
        )

    def where(self, condition: Column | str) -> "Lookup":
        """Return a filtered lookup. Filtering cannot grow the table, so its size is not recomputed."""
        filtered = copy(self)
        filtered.table = self.table.where(condition)
        return filtered

    def restrict(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate``, which must treat keys independently, and keep only keys found in the lookup.

        The semi join runs before aggregation if the lookup can be broadcast, and otherwise after it, to shuffle less.
        """
        if self.is_small:
            return aggregate(self.join(df, "left_semi"))
        return self.join(materialize(aggregate(df)), "left_semi")

    def join(
        self, df: DataFrame, how: str = "inner", spread_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup, broadcasting it if small and otherwise salting by ``spread_by``."""
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, spread_by or df.columns, how)
