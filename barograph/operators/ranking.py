"""Ranks, order statistics and ROC AUC for groups too large to sort in one task.

Each group's values are split into range buckets. Only the bucket totals go to a single task; rows are sorted
within their bucket and then offset by the total of the preceding buckets.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    rint,
    row_number,
    spark_partition_id,
    try_divide,
    when,
)

from barograph.functions.columns import ColumnOrName, column
from barograph.operators.selection import drop_missing

# Bucket width suitable for z-scores and probabilities.
SCORE_BUCKET_WIDTH = 1 / 1024

_SKETCH_SIZE = 8192
_SKETCH_LANES = 128


def bucket_index(value: ColumnOrName, width: float) -> Column:
    """Return the value's bucket index, which is monotonically non-decreasing in the value."""
    return rint(column(value) / width) + 0.0


def _exclusive_running_sum(value_col: str, keys: Sequence[str], order: str) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered in ``rank_col``. Each task shuffles only its local top ``k``."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= k)


def bucketed_rank(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[ColumnOrName],
    rank_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Add each row's rank by ``order`` within its group; ties share a rank.

    ``bucket`` must be non-decreasing in that order. ``df`` is read twice. If very many rows may tie,
    pre-aggregate each set of ties to one row and pass the count column as ``weight``.
    """
    bucket_keys = [*keys, "_band"]
    bucketed = df.withColumns(
        {"_band": bucket, "_weight": column(weight) if weight else lit(1)}
    )
    sizes = bucketed.groupBy(*bucket_keys).agg(F.sum("_weight").alias("_size"))
    offsets = sizes.select(
        *bucket_keys, _exclusive_running_sum("_size", keys, "_band").alias("_offset")
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order)
    rank = (
        F.sum("_weight").over(bucket_window) - col("_weight") + 1
        if weight
        else F.rank().over(bucket_window)
    )
    ranked = bucketed.withColumn(rank_col, rank)
    return ranked.join(offsets, bucket_keys).select(
        *df.columns, (col(rank_col) + col("_offset")).alias(rank_col)
    )


def values_at_ranks(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    ranks: Callable[[Column], Sequence[Column]],
    width: float = SCORE_BUCKET_WIDTH,
) -> DataFrame:
    """Compute exact order statistics. ``ranks`` maps a group's count to a list of 1-based target ranks.

    Returns ``keys``, the index into that list as ``which``, and ``value``. ``df`` is read twice: to find
    the buckets containing the ranks, and to sort the distinct values of only those buckets.
    """
    bucket_keys = [*keys, "_band"]
    bucketed = drop_missing(df, [value]).select(
        *keys, value, bucket_index(value, width).alias("_band")
    )
    contains_rank = col("_rank").between(1, col("count"))
    target_buckets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumn("_before", _exclusive_running_sum("count", keys, "_band"))
        .withColumn("_size", F.sum("count").over(Window.partitionBy(*keys)))
        .select("*", posexplode(array(*ranks(col("_size")))).alias("which", "_rank"))
        .withColumn("_rank", col("_rank") - col("_before"))
        .where(contains_rank)
        .select(*bucket_keys, "which", "_rank")
    )
    return (
        bucketed.join(target_buckets, bucket_keys)
        .groupBy(*keys, "which", "_rank", value)
        .count()
        .withColumn(
            "_rank",
            col("_rank") - _exclusive_running_sum("count", [*keys, "which"], value),
        )
        .where(contains_rank)
        .select(*keys, "which", value)
    )


def exact_median(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    output_col: str,
    width: float = SCORE_BUCKET_WIDTH,
) -> DataFrame:
    """Compute each group's median, averaging the two middle values for an even count. ``df`` is read twice."""
    middle_values = values_at_ranks(
        df, value, keys, lambda size: [ceil(size / 2), floor(size / 2) + 1], width
    )
    return middle_values.groupBy(*keys).agg(avg(value).alias(output_col))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Compute approximate ``quantiles`` of ``value`` per group, with exact ``n_values``, ``least`` and ``greatest``.

    Each quantile is an observed value, exact for up to 8192 values and within about 0.0005 rank error beyond that.
    Sketches are merged in two stages, so no single task receives a sketch from every partition.
    """
    values = drop_missing(df, ["value"]).withColumn(
        "_lane", spark_partition_id() % _SKETCH_LANES
    )
    partial_sketches = values.groupBy(*keys, "_lane").agg(
        count("*").alias("n_values"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        kll_sketch_agg_double("value", _SKETCH_SIZE).alias("sketch"),
    )
    sketch = kll_merge_agg_double("sketch", _SKETCH_SIZE)
    probability_array = expr(
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    return partial_sketches.groupBy(*keys).agg(
        F.sum("n_values").alias("n_values"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        kll_sketch_get_quantile_double(sketch, probability_array).alias("quantiles"),
    )


def roc_summary(
    df: DataFrame,
    score_col: str,
    label_col: str,
    keys: Sequence[str],
    threshold: float,
    width: float = SCORE_BUCKET_WIDTH,
) -> DataFrame:
    """Compute the confusion matrix and ROC AUC per group.

    A score above ``threshold`` is a positive prediction, giving ``n_hits`` (TP), ``n_misses`` (FN),
    ``n_false_alarms`` (FP) and ``n_quiet`` (TN). ``auc`` is the exact fraction of (positive, negative) pairs where
    the positive scores higher, with ties counting half, or null if a class is empty. Pairs are never materialized.
    """
    bucket_keys = [*keys, "_band"]
    positives = col("positives")
    negatives = col("others")
    is_signal = col(score_col) > threshold
    by_score = df.groupBy(*keys, score_col).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("others"),
    )
    by_bucket = (
        by_score.withColumn("_band", bucket_index(score_col, width))
        .withColumn(
            "wins",
            positives
            * (
                _exclusive_running_sum("others", bucket_keys, score_col) + negatives / 2
            ),
        )
        .groupBy(*bucket_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("positives", "others", "wins")),
            F.sum(when(is_signal, positives).otherwise(0)).alias("hits"),
            F.sum(when(is_signal, negatives).otherwise(0)).alias("false_alarms"),
        )
        .withColumn(
            "wins",
            col("wins")
            + positives.cast("double")
            * _exclusive_running_sum("others", keys, "_band"),
        )
    )
    return by_bucket.groupBy(*keys).agg(
        F.sum("hits").alias("n_hits"),
        (F.sum(positives) - F.sum("hits")).alias("n_misses"),
        F.sum("false_alarms").alias("n_false_alarms"),
        (F.sum(negatives) - F.sum("false_alarms")).alias("n_quiet"),
        try_divide(
            F.sum("wins"), F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
