"""Union, reshape, repartition and sort time series tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, inline, lit, sort_array, struct

from barograph.functions.arithmetic import total
from barograph.functions.columns import ColumnOrName, column
from barograph.sizing import repartition_if_large


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union all frames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Like ``union_all``, with each frame's name in a leading ``tag_col`` column."""
    return union_all(
        frame.select(lit(name).alias(tag_col), "*") for name, frame in frames.items()
    )


def repartition_by_entity(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by entity so that downstream aggregations and windows share one shuffle.

    A large input gets more partitions, not larger ones.
    """
    repartitioned = repartition_if_large(df, keys)
    return df.repartition(*keys) if keys and repartitioned is df else repartitioned


def sort_by_time(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("date",)
) -> DataFrame:
    """Co-locate and sort each entity's rows, avoiding a global sort across entities."""
    return (
        df.repartition(*keys).sortWithinPartitions(*keys, *order)
        if keys
        else df.orderBy(*order)
    )


def unpivot_long(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    var_name: str = "series",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot to long format, with one row per input row and value column, including nulls."""
    return df.unpivot(
        list(id_cols), [column(source) for source in value_cols], var_name, value_name
    )


def pack_series(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Collect each series into ``points``, an array of ``(date, value_cols...)`` structs sorted by date.

    ``df`` must have one row per series and month, so the number of months bounds the array size.
    """
    return df.groupBy(*keys).agg(
        sort_array(collect_list(struct("date", *value_cols))).alias("points")
    )


def stack_components(
    df: DataFrame, id_cols: Sequence[str], components: Mapping[str, str]
) -> DataFrame:
    """Build the layers of a stacked chart. ``components`` maps titles to columns, bottom layer first.

    ``stack_top`` is a layer's upper edge and ``contribution`` is what it adds to the mean of all layers.
    """
    sources = list(components.values())
    layers = [
        struct(
            lit(title).alias("component"),
            lit(stack_order).alias("stack_order"),
            column(source).alias("z"),
            total(sources[:stack_order]).alias("stack_top"),
            (column(source) / len(sources)).alias("contribution"),
        )
        for stack_order, (title, source) in enumerate(components.items(), start=1)
    ]
    return df.select(*id_cols, inline(array(*layers)))
