"""Pearson correlation and lagged cross-correlation between series.

For cross-correlation, each series is first packed into a single row. Each task then evaluates the lags for
many pairs of series at once with NumPy, which avoids exploding the input rows by the number of lags.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    inline,
    lit,
    posexplode,
    regr_count,
    sequence,
    size,
    struct,
    transform,
)

from barograph.functions.columns import ColumnOrName, column
from barograph.functions.months import month_number
from barograph.functions.statistics import pearson
from barograph.operators.joins import salted_join
from barograph.operators.reshape import repartition_by_entity, pack_series
from barograph.runtime import materialize

_SERIES_PER_BATCH = 128


def pearson_corr(
    df: DataFrame, x: ColumnOrName, y: ColumnOrName, keys: Sequence[str]
) -> DataFrame:
    """Compute the number of complete pairs (``n_pairs``) and their Pearson ``correlation`` for each group."""
    return df.groupBy(*keys).agg(
        regr_count(column(y), column(x)).alias("n_pairs"),
        pearson(x, y).alias("correlation"),
    )


def _demean_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Subtract each segment's mean. Segments must be non-empty; a constant segment becomes exactly 0."""
    starts = np.cumsum(sizes) - sizes
    shifted = values - np.repeat(values[starts], sizes)
    return shifted - np.repeat(np.add.reduceat(shifted, starts) / sizes, sizes)


def lagged_correlations(
    pairs: pa.StructArray, max_lag: int
) -> tuple[np.ndarray, np.ndarray]:
    """Correlate ``x`` at position ``t`` with ``y`` at ``t + lag``.

    Returns pair counts and correlations, indexed by [series, lag]. The positions ``x_at`` and ``y_at`` must be
    increasing integers. An undefined correlation is NaN.
    """
    x_at, x, y_at, y = (
        values.flatten().to_numpy(zero_copy_only=False) for values in pairs.flatten()
    )
    x_sizes, y_sizes = (
        pairs.field(name).value_lengths().to_numpy() for name in ("x_at", "y_at")
    )
    x_starts = np.cumsum(x_sizes) - x_sizes
    y_series_ids = np.repeat(np.arange(len(pairs)), y_sizes)

    # Store all followers in one dense array, each in a segment that covers its leader's range at every lag.
    range_starts = x_at[x_starts] - max_lag
    spans = x_at[x_starts + x_sizes - 1] + max_lag - range_starts + 1
    offsets = np.cumsum(spans) - spans - range_starts
    in_range = (y_at >= range_starts[y_series_ids]) & (
        y_at < (range_starts + spans)[y_series_ids]
    )
    y_dense = np.full(spans.sum(), np.nan)
    y_dense[(y_at + offsets[y_series_ids])[in_range]] = y[in_range]
    x_indices = x_at + np.repeat(offsets, x_sizes)
    has_x = ~np.isnan(x)

    n_pairs = np.zeros((len(pairs), 2 * max_lag + 1), np.int64)
    correlations = np.full(n_pairs.shape, np.nan)
    for lag_index in range(n_pairs.shape[1]):
        y_shifted = y_dense[x_indices + (lag_index - max_lag)]
        is_complete = has_x & ~np.isnan(y_shifted)
        n_pairs[:, lag_index] = sizes = np.add.reduceat(
            is_complete, x_starts, dtype=np.int64
        )
        dx, dy = (
            _demean_segments(values[is_complete], sizes[sizes > 0])
            for values in (x, y_shifted)
        )
        xy, xx, yy = np.add.reduceat(
            [dx * dy, dx * dx, dy * dy], (np.cumsum(sizes) - sizes)[sizes > 0], axis=1
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            correlations[sizes > 0, lag_index] = xy / np.sqrt(xx) / np.sqrt(yy)
    return n_pairs, correlations.clip(-1.0, 1.0)


def _correlogram(
    series_pairs: DataFrame, keys: Sequence[str], max_lag: int
) -> DataFrame:
    """Return one correlation row per lag for each input row of arrays ``x_at``, ``x``, ``y_at`` and ``y``."""

    @arrow_udf("n_pairs array<bigint>, correlation array<double>")
    def correlate_by_lag(pairs: pa.Array) -> pa.Array:
        batches = (
            pairs[start : start + _SERIES_PER_BATCH]
            for start in range(0, len(pairs), _SERIES_PER_BATCH)
        )
        results = map(
            np.concatenate,
            zip(*(lagged_correlations(batch, max_lag) for batch in batches)),
        )
        offsets = np.arange(len(pairs) + 1) * (2 * max_lag + 1)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, result.ravel()) for result in results
        ]
        return pa.StructArray.from_arrays(list_arrays, ["n_pairs", "correlation"])

    lags = series_pairs.select(
        *keys, correlate_by_lag(struct("x_at", "x", "y_at", "y")).alias("lags")
    )
    return lags.select("*", posexplode("lags.n_pairs").alias("slot", "n_pairs")).select(
        *keys,
        (col("slot") - max_lag).alias("lag_months"),
        "n_pairs",
        expr("nanvl(lags.correlation[slot], NULL)").alias("correlation"),
    )


def cross_correlation(
    df: DataFrame,
    leaders: Sequence[str],
    follower: str,
    keys: Sequence[str],
    max_lag: int,
) -> DataFrame:
    """Correlate each leader column at row ``t`` with the follower column at row ``t + lag_months``.

    A positive lag means the leader precedes the follower. The output has a row for every entity, lag and
    leader (named in ``series``), regardless of series length.
    """
    points = col("points")
    positions = sequence(lit(1), size(points))
    leader_structs = array(
        *(
            struct(lit(name).alias("series"), points[name].alias("x"))
            for name in leaders
        )
    )
    packed = pack_series(
        df, keys, [column(name) for name in dict.fromkeys([*leaders, follower])]
    )
    series_pairs = packed.withColumns(
        {"x_at": positions, "y_at": positions, "y": points[follower]}
    ).select("*", inline(leader_structs))
    return _correlogram(series_pairs, [*keys, "series"], max_lag)


def calendar_cross_correlation(
    leader: DataFrame,
    follower: DataFrame,
    keys: Sequence[str],
    max_lag: int,
    follower_keys: Sequence[str] = (),
) -> DataFrame:
    """Correlate the leader's ``value`` in month ``m`` with the follower's in month ``m + lag_months``.

    With ``follower_keys``, an entity can have any number of follower series. They are distributed across the
    cluster, and each is correlated with the entity's single leader.
    """

    def pack_by_month(
        df: DataFrame, entity_keys: Sequence[str], name: str
    ) -> DataFrame:
        months = transform(
            "points.date", lambda date_col: month_number(date_col)
        ).alias(f"{name}_at")
        return pack_series(df, entity_keys, ["value"]).select(
            *entity_keys, months, col("points.value").alias(name)
        )

    series_keys = [*keys, *follower_keys]
    leaders = pack_by_month(leader, keys, "x")
    followers = pack_by_month(follower, series_keys, "y")
    if follower_keys:
        series_pairs = repartition_by_entity(
            salted_join(materialize(followers), leaders, keys, follower_keys),
            series_keys,
        )
    else:
        series_pairs = followers.join(leaders, list(keys))
    return _correlogram(series_pairs, series_keys, max_lag)


def strongest_lag(
    correlogram: DataFrame, keys: Sequence[str], min_pairs: int, signed: bool
) -> DataFrame:
    """Return the lag with the highest correlation in each group, comparing absolute values unless ``signed``.

    Lags with fewer than ``min_pairs`` pairs are excluded. Correlations within 1e-9 of the maximum count as
    ties, which are broken by the smallest lag.
    """
    strength = col("correlation") if signed else F.abs("correlation")
    return (
        correlogram.where((col("n_pairs") >= min_pairs) & strength.isNotNull())
        .withColumn("_best", F.max(strength).over(Window.partitionBy(*keys)))
        .where(strength >= col("_best") - 1e-9)
        .groupBy(*keys)
        .agg(F.min(struct("lag_months", "n_pairs", "correlation")).alias("peak"))
        .select(*keys, "peak.*")
    )
